import numpy as np
import pytest

from tests.llm.corpus import SCHEMA, prose, rows, words
from vatledger.llm import substring_dedup as module
from vatledger.llm.recompression import name_parts
from vatledger.llm.substring_dedup import remove_repeats


def expected(table):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(table, key=lambda r: r[0]):
        w = words(text)
        gone = [False] * len(w)
        for i in range(len(w) - 19):
            window = tuple(w[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        out[doc_id] = (" ".join(x for x, g in zip(w, gone) if not g), len(w), sum(gone))
    return out


def passages():
    """Texts that share passages of 19 to 60 words, some with long runs of one word."""
    shared = [prose(900 + i, 19 + 7 * i) for i in range(6)] + ["again " * 45 + "end"]
    return [(7 * i, " ".join([prose(i, 30 + i), shared[i % 7], prose(50 + i, 5), shared[i * 3 % 7]]), "en", "s", 0) for i in range(60)]


@pytest.mark.parametrize("block_bytes", [1500, 4_000_000])
@pytest.mark.parametrize("table", [rows(), passages()], ids=["odd", "passages"])
def test_matches_plain_python(spark, monkeypatch, table, block_bytes):
    monkeypatch.setattr(module, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(module, "BLOCKS_PER_SHARE", 3)
    got = remove_repeats(spark.createDataFrame(table, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == expected(table)


def test_first_text_of_a_block_opens_with_a_passage_from_inside_another(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_BYTES", 150)
    shared = [prose(700 + i, 20) for i in range(30)]
    table = [(i, f"{prose(i, 15)} {text} {prose(50 + i, 5)}", "en", "s", 0) for i, text in enumerate(shared)]
    table += [(100 + i, text, "en", "s", 0) for i, text in enumerate(shared)]
    got = remove_repeats(spark.createDataFrame(table, SCHEMA)).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in got} == expected(table)


def test_equal_spans_get_equal_names():
    rng = np.random.default_rng(5)
    shared = rng.integers(1, 50, 40)
    shared[10:14] = 7
    a = np.concatenate([rng.integers(1, 50, 30), shared, rng.integers(1, 50, 30)]).astype(np.uint64) | np.uint64(1)
    b = np.concatenate([rng.integers(1, 50, 11), shared, rng.integers(1, 50, 30)]).astype(np.uint64) | np.uint64(1)
    inside = lambda t, at: {(n, f - at, l - at) for n, f, l in zip(*map(np.ndarray.tolist, name_parts(t))) if f >= at and l < at + 40}
    assert inside(a, 30) == inside(b, 11) and len(inside(a, 30)) >= 5


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = prose(1, 30)
    docs = spark.createDataFrame([(None, text), (5, text), (5, text)], "doc_id bigint, text string")
    got = sorted((r.doc_id or 99, r.n_removed) for r in remove_repeats(docs).collect())
    assert got == [(5, 0), (5, 30), (99, 30)]
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
