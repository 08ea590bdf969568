from collections import defaultdict

import pytest

from tests.llm.corpus import SCHEMA, documents, prose, rows, words
from vatledger.llm.mixing import mix_sources


def expected_targets(sizes, weights=(5, 2, 1), repeats=3):
    """Cuts off and shares again until no source is above its limit."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > repeats * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        for s in over:
            target[s] = repeats * sizes[s]
            left -= target[s]
        free -= over
    return target


def many(n=3000):
    return [(i, prose(i, 5 + i % 90), "en", "big" if i % 3 else f"s{i % 30}", 0) for i in range(n)]


@pytest.mark.parametrize("table", [rows(), many()], ids=["odd", "many"])
def test_targets_and_taken_words(spark, table):
    sizes, longest = defaultdict(int), defaultdict(int)
    for _, text, _, source, _ in table:
        sizes[source] += len(words(text))
        longest[source] = max(longest[source], len(words(text)))
    got = mix_sources(spark.createDataFrame(table, SCHEMA)).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in table)
    target, taken = expected_targets(sizes), defaultdict(int)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source])
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    for source, words_taken in taken.items():
        assert abs(words_taken - target[source]) <= longest[source]
        untaken = [r.size for r in got if r.source == source and r.size and r.copies == int(r.target / r.source_size)]
        assert words_taken >= min(0.99 * target[source], target[source] - min(untaken, default=0))


def test_long_documents_are_included_more_often(spark):
    table = [(i, prose(i, 10 if i % 2 else 40), "en", "ab"[i % 4 // 2], 0) for i in range(4000)]
    got = [r for r in mix_sources(spark.createDataFrame(table, SCHEMA)).collect() if r.source == "b"]
    share = {size: sum(r.copies for r in got if r.size == size) / 1000 for size in (10, 40)}
    odds = {size: p / (1 - p) for size, p in share.items()}
    assert 3 < odds[40] / odds[10] < 5.3


def test_reruns_and_partitioning_do_not_matter(spark):
    docs = spark.createDataFrame(many(500), SCHEMA)
    copies = lambda df: {r.doc_id: r.copies for r in mix_sources(df).collect()}
    assert copies(docs) == copies(docs.repartition(7))


def test_repeated_rows_nulls_and_empty_table(spark):
    docs = documents(spark, [(None, "no id here", None, None, None), (3, None, "en", "s1", None)])
    assert mix_sources(docs).count() == len(rows()) + 2
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_document_does_not_end_the_search(spark):
    table = [(i, prose(i, 5000 if i == 3 else 20 + i % 30), "en", "ab"[i % 2], 0) for i in range(300)]
    got = [r for r in mix_sources(spark.createDataFrame(table, SCHEMA), weights=(5, 1)).collect() if r.source == "b"]
    assert sum(r.copies * r.size for r in got) == pytest.approx(got[0].target, rel=0.01)


def test_other_columns_pass_whatever_their_names(spark):
    docs = documents(spark).selectExpr("*", "doc_id as p", "doc_id as u", "doc_id as `rank`", "doc_id as wanted")
    assert all(r.p == r.u == r.doc_id == r["rank"] == r.wanted for r in mix_sources(docs).collect())
