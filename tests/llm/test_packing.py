from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import SCHEMA, documents, prose, rows, words
from vatledger.llm.packing import best_fit, pack_documents


def fill(lengths, sources, clusters, capacity):
    """Looks at every bin for every item, and returns the rooms left."""
    bins = []
    for i in np.lexsort((sources, clusters, -lengths)):
        fits = [b for b in bins if b[0] >= lengths[i] and sources[i] not in b[1] and clusters[i] not in b[2]]
        b = min(fits, key=lambda b: b[0]) if fits else [capacity, set(), set()]
        if not fits:
            bins.append(b)
        b[0] -= lengths[i]
        b[1].add(sources[i])
        b[2].add(clusters[i])
    return [b[0] for b in bins]


@pytest.mark.parametrize("seed", range(8))
def test_best_fit_respects_conflicts_and_packs_as_tightly_as_trying_every_bin(seed):
    rng = np.random.default_rng(seed)
    n = 400
    lengths, sources = rng.integers(1, 101, n), rng.integers(0, 12, n)
    clusters = np.where(rng.random(n) < 0.3, 5000, np.arange(n))
    lengths[clusters == 5000] = 20
    bins = best_fit(lengths, sources, clusters, 100)
    for b in set(bins.tolist()):
        held = bins == b
        assert lengths[held].sum() <= 100
        assert len(set(sources[held])) == len(set(clusters[held])) == held.sum()
    assert len(set(bins.tolist())) <= 1.03 * len(fill(lengths, sources, clusters, 100)) + 1


def test_every_word_is_packed_once(spark):
    got = pack_documents(documents(spark), 50).collect()
    pieces, filled, texts = defaultdict(list), defaultdict(int), defaultdict(list)
    text = {r[0]: r[1] for r in rows()}
    for r in got:
        pieces[r.doc_id].append((r.first_word, r.n_words))
        if r.n_words:
            filled[r.sequence_id] += r.n_words
            texts[r.sequence_id].append((text[r.doc_id], r.piece))
        else:
            assert r.sequence_id is None
    for doc_id, own in pieces.items():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:]))
        assert sum(n for _, n in own) == len(words(text[doc_id]))
    assert set(pieces) == set(text) and max(filled.values()) <= 50
    assert all(len(set(t)) == len(t) for t in texts.values())


def test_sequences_are_nearly_full(spark):
    table = [(i, prose(i % 2000, 3 + i % 70), "en", f"s{i % 5}" if i % 3 == 0 else "hot", 0) for i in range(3000)]
    got = pack_documents(spark.createDataFrame(table, SCHEMA), 500).toPandas()
    assert got["n_words"].sum() / (500 * got["sequence_id"].nunique()) > 0.95


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b", None)] * 3, "doc_id bigint, text string, source string")
    assert len({r.sequence_id for r in pack_documents(docs).collect()}) == 3
    assert pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0
