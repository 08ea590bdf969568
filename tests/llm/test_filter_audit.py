"""The filter audit against counting every document for every order of the filters."""

from collections import Counter
from itertools import permutations

from tests.llm.corpus import prose, words
from vatledger.llm import filter_audit
from vatledger.llm.filter_audit import document_failures, filter_interactions, union


def failing(text: str, earlier: bool) -> str:
    found = words(text)
    return "".join(letter for letter, fails in {
        "A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
        "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), "D": any(c in "#$%&*|" for c in text), "E": earlier,
    }.items() if fails)


def brute_force(rows, labels) -> dict:
    texts = [(i, t or "", part or "") for i, t, part in rows]
    judged = [(i, part, failing(t, any(j is not None and i is not None and j < i and u == t for j, u, _ in texts)))
              for i, t, part in texts]
    out, shapley = {}, Counter()
    for part in {p for _, p, _ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, p, f in judged if p == part]
            everyone = list(left)
            for step, letter in enumerate(order, 1):
                gone = [i for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                fail = sum(letter in f for _, f in everyone)
                shapley[part, letter] += len(gone)
                out[part, order, step] = [
                    len(left), len(gone), fail - len(gone), sum(f == letter for _, f in everyone),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
    return {k: tuple(v + [shapley[k[0], k[1][k[2] - 1]]]) for k, v in out.items()}


def test_every_order_equals_counting(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "DOCUMENTS_PER_RANGE", 9)
    long = prose(1, 250)
    texts = [None, "", "a b c", long, long, long.upper(), long + " #", "x " * 300, "X " * 300, long[:900], prose(2, 400), "\n"]
    rows = [(i if i % 11 else None, texts[i * 7 % len(texts)], ["en", "de", None, ""][i % 5 % 4]) for i in range(60)]
    labels = {i: (i % 2, i % 3 % 2) for i in range(0, 60, 2)}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, lang string, part int")
    marked = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id bigint, quality int, toxic int")
    got = filter_interactions(document_failures(docs, marked), "ABCDE", ["good", "toxic"]).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == brute_force(rows, labels)
    assert len(got) == 3 * 120 * 5
    assert filter_interactions(document_failures(docs.limit(0), marked), "ABCDE", ["good", "toxic"]).isEmpty()


def test_union_merges_runs_and_shared_ids():
    lists = [[1, 2, 3, 50, 51], [], [3, 4, 51, 90], [3, *range(10, 40)], [51]]
    assert union(lists) == sorted(set().union(*lists))
    assert union([]) == []
