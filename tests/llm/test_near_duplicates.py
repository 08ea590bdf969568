import numpy as np
import pytest

from tests.llm.corpus import SCHEMA, ascii_lower, documents, prose, rows, words
from vatledger.llm import near_duplicates as module
from vatledger.llm.components import components
from vatledger.llm.near_duplicates import near_duplicates, super_minhash


def shingles(text):
    w = words(ascii_lower(text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def expected(table):
    """Compares every two documents."""
    sets = {r[0]: shingles(r[1]) for r in table}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = min(group[i], group[j])
    return {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def variants(n=60):
    """Copies of one text with one to thirty of its words changed."""
    base = prose(9, 150).split(" ")
    out = []
    for i in range(n):
        rng = np.random.default_rng(i)
        text = list(base)
        for k in rng.choice(150, 1 + i % 30, replace=False):
            text[k] = f"w{i}x{k}"
        out.append((1000 - i, " ".join(text), "en", "s", 0))
    return out


@pytest.mark.parametrize("table", [rows(), variants()], ids=["odd", "variants"])
def test_matches_comparing_all_pairs(spark, table):
    got = near_duplicates(spark.createDataFrame(table, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(table)


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "COMPARED_SHINGLES", 1500)
    got = near_duplicates(spark.createDataFrame(variants(), SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: v[1] for i, v in expected(variants()).items()}


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    text = prose(1, 50)
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (None, "alone in here")], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, 0, True), (0, 5, False), (5, 5, True), (5, 5, True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert near_duplicates(documents(spark).where("doc_id = 3")).collect()[0].kept


def test_repeated_id_with_a_null_text(spark):
    text = prose(1, 50)
    docs = spark.createDataFrame([(5, text), (5, None), (6, text + " end")], "doc_id bigint, text string")
    got = sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(5, 0, 5, True), (5, 46, 5, True), (6, 47, 5, False)]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    for n in (5, 40, 800):
        errors = []
        for _ in range(100):
            u = rng.integers(0, 1 << 63, n).astype(np.uint64)
            cut = n // 5
            same = (super_minhash(u[cut:], 251) == super_minhash(u[:n - cut], 251)).mean()
            errors.append(same - (n - 2 * cut) / n)
        assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.035


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    got = components(spark.createDataFrame(chain + star + [(7, 7), (500, 500)], "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
