"""Token counts under a unigram model, with the work for shared beginnings of words done once."""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.llm.words import chunks

# How texts are split before tokens are looked for: contractions, words, numbers, signs, white space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of texts whose pre-tokens a task counts together.
TOGETHER_BYTES = 4 << 20


def read_scores(lines: Iterable[bytes]) -> dict[bytes, float]:
    """Log probabilities of a vocabulary's tokens, from lines of a base64 token and its rank.

    Ranks follow frequency, so by Zipf's law a token of rank r has a probability in
    proportion to 1 / (r + 1). The vocabulary must hold all single bytes.
    """
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


def token_endings(scores: dict[bytes, float]) -> dict[bytes, float]:
    """Every ending of a token, with the token's score if it is one itself and else minus infinity."""
    endings = dict.fromkeys((token[i:] for token in scores for i in range(1, len(token))), -math.inf)
    return endings | scores


def count_tokens(pre_tokens: Iterable[bytes], endings: dict[bytes, float]) -> dict[bytes, int]:
    """How many tokens the most probable split of each pre-token has.

    The pre-tokens form a trie. Every node of it, a beginning that pre-tokens share, gets
    the best score of any split and that split's number of tokens, found once from the
    nodes above it. Of equal scores, the split with the longest last token wins. Walking
    the pre-tokens in sorted order visits the trie depth first, so only the nodes from the
    root to the present one are held. ``endings`` (of
    :func:`token_endings`) tells when no longer last token is possible.
    """
    best, tokens, above = [0.0], [0], b""
    counts = {}
    find = endings.get
    for word in sorted(pre_tokens):
        shared = 0
        for a, b in zip(above, word):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top, last, start = -math.inf, 0, end - 1
            while start >= 0 and (score := find(word[start:end])) is not None:
                score += best[start]
                if score >= top:
                    top, last = score, start
                start -= 1
            best.append(top)
            tokens.append(tokens[last] + 1)
        counts[word] = tokens[-1]
        above = word
    return counts


def token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs(text, ...)`` with ``n_tokens``, in place of any column of this name.

    ``vocabulary`` is the path of a file with a base64 token and its rank per line; its
    tokens, some tens of thousands, go to every task. For some thousands of texts
    at a time, a task counts the tokens of each distinct pre-token once and adds them up per
    document where it is read, so nothing is shuffled. A null or empty text has no tokens, and repeated rows get equal counts.
    """
    spark = docs.sparkSession
    lines = [bytes(r.value, "ascii") for r in spark.read.text(vocabulary).collect()]
    endings = spark.sparkContext.broadcast(token_endings(read_scores(lines)))
    docs = docs.drop("n_tokens")
    place, names = docs.columns.index("text"), [*docs.columns, "n_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(PRE_TOKENS).findall
        for batch in batches:
            texts = [text or "" for text in batch.column(place).to_pylist()]
            totals: list[int] = []
            for part in chunks(map(len, texts), TOGETHER_BYTES):
                pre_tokens = [split(text) for text in texts[part]]
                distinct = {p.encode(): p for p in set().union(*pre_tokens)}
                known = {distinct[p]: n for p, n in count_tokens(distinct, endings.value).items()}
                totals += [sum(map(known.__getitem__, own)) for own in pre_tokens]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals, pa.int64())], names=names)

    return docs.mapInArrow(count, docs.withColumn("n_tokens", F.lit(None).cast("bigint")).schema)
