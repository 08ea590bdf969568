import os

import pytest
import regex
from tokenizers import Tokenizer, models

from tests.llm.corpus import documents, prose, rows
from vatledger.llm.token_counts import PRE_TOKENS, count_tokens, read_scores, token_counts, token_endings


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def best_split(word, scores):
    """Tries every split of a short word."""
    found = []

    def extend(at, score, n):
        if at == len(word):
            found.append((score, n))
        for end in range(at + 1, len(word) + 1):
            if word[at:end] in scores:
                extend(end, score + scores[word[at:end]], n + 1)

    extend(0, 0.0, 0)
    top = max(score for score, _ in found)
    return {n for score, n in found if score > top - 1e-9}


def test_counts_are_those_of_the_best_split(vocabulary):
    scores = read_scores(open(vocabulary, "rb"))
    words = {w[:11].encode()[:11] for w in prose(3, 80).split()} | {b"a", b"ab", b"abc", b" the", b" there", "ß é".encode()}
    for word, n in count_tokens(words, token_endings(scores)).items():
        assert n in best_split(word, scores), word


def test_agrees_with_a_unigram_tokenizer(vocabulary):
    scores = {t: s for t, s in read_scores(open(vocabulary, "rb")).items() if t.isascii()}
    pieces = [("<unk>", -100.0)] + [(t.decode(), s) for t, s in scores.items()]
    reference = Tokenizer(models.Unigram(pieces, unk_id=0))
    words = [w for w in prose(11, 600).split()]
    got = count_tokens({w.encode() for w in words}, token_endings(scores))
    assert sum(got[w.encode()] != len(reference.encode(w).ids) for w in words) <= 3  # equal scores may be split either way


def test_documents(spark, vocabulary):
    endings = token_endings(read_scores(open(vocabulary, "rb")))
    docs = documents(spark, [(3, None, "en", "s", 0)])
    got = [(r.doc_id, r.n_tokens) for r in token_counts(docs.withColumnRenamed("n_chars", "n_tokens"), vocabulary).collect()]
    for (doc_id, text, *_), result in zip(rows(), got):
        parts = regex.findall(PRE_TOKENS, text or "")
        counts = count_tokens({p.encode() for p in parts}, endings)
        assert result == (doc_id, sum(counts[p.encode()] for p in parts))
    assert got[-1] == (3, 0) and token_counts(docs.where("false"), vocabulary).count() == 0
