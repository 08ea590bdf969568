"""Scores of the word model against its formula, written out with plain counters."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ascii_lower, documents, rows, words
from vatledger.llm import language_model
from vatledger.llm.language_model import BACKOFF_COUNT, model_scores


def plain_model(texts: list[list[str]], order: int):
    """The probability of a word after a context, from sequences that end with None."""
    counts, contexts = Counter(), Counter()
    for tokens in texts:
        padded = [None, *tokens, None]
        for i in range(1, len(padded)):
            for n in range(order):
                if i - n >= 0:
                    counts[tuple(padded[i - n:i]), padded[i]] += 1
                    contexts[tuple(padded[i - n:i])] += 1
    distinct = sum(1 for context, _ in counts if context == ())

    def chance(context: tuple, token) -> float:
        if not context:
            return (counts[(), token] + 0.5) / (contexts[()] + 0.5 * (distinct + 1))
        return (counts[context, token] + BACKOFF_COUNT * chance(context[1:], token)) / (contexts[context] + BACKOFF_COUNT)

    return chance, counts


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_the_formula(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    docs = documents(spark).withColumn("held_out", F.lit("x"))
    got = {r.doc_id: r for r in model_scores(docs, F.col("doc_id") % 5 == 1, order).collect()}
    texts = {r[0]: [ascii_lower(w) for w in words(r[1])] for r in rows()}
    chance, counts = plain_model([t for i, t in texts.items() if i % 5 != 1], order)
    assert got.keys() == texts.keys()
    for doc_id, tokens in texts.items():
        padded, row = [None, *tokens, None], got[doc_id]
        score = sum(math.log10(chance(tuple(padded[max(0, i - order + 1):i]), padded[i])) for i in range(1, len(padded)))
        base = sum(math.log10(chance((), t)) for t in padded[1:])
        assert (row.held_out, row.n_tokens, row.n_known) == (doc_id % 5 == 1, len(tokens) + 1, sum(counts[(), t] > 0 for t in padded[1:]))
        assert row.score == pytest.approx(score, rel=1e-9)
        assert row.base_score == pytest.approx(base, rel=1e-9)


def test_chances_add_up_to_one():
    chance, counts = plain_model([["a", "b", "a"], ["b"]], 3)
    for context in [(), ("a",), (None, "a"), ("new",)]:
        assert sum(chance(context, t) for t in ["a", "b", None, "new"]) == pytest.approx(1)


def test_nothing_to_learn_from_and_an_empty_table(spark):
    docs = documents(spark)
    assert {r.n_known for r in model_scores(docs, F.lit(True)).collect()} == {0}
    assert model_scores(docs.limit(0), F.lit(None).cast("boolean")).isEmpty()
