"""Log probabilities of texts under a word model that is learned from some of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatledger.llm.words import chunks, window_hashes, word_hashes

BLOCK_BYTES = 4_000_000
BLOCKS_PER_SHARE = 2
MOST_WORDS = 2_000_000   # distinct words that a task holds before it sends them
UNSEEN = 0.5         # what every word's count is raised by, that of an unknown word included
BACKOFF_COUNT = 300.0

_BOUNDARY = np.uint64(0x5DEECE66D5DEECE6)   # ends every text and stands before its first word; words have odd hashes
_MESSAGE = "share bigint, block bigint, n bigint, hashes binary, counts binary"


def pack(values: np.ndarray) -> bytes:
    """64-bit values as bytes, all first bytes before all second ones and so on, which small values make short."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    """The ``n`` unsigned values that :func:`pack` was given."""
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def _messages(block: int, hashes: np.ndarray, counts: np.ndarray, shares: int) -> pa.Table:
    """Sorted ``hashes`` with their counts, dealt to ``shares`` by value; each message has one hash at least."""
    share = (hashes >> np.uint64(32)) * np.uint64(shares) >> np.uint64(32)
    present, first = np.unique(share, return_index=True)
    sent = [(len(h), pack(np.diff(h, prepend=np.uint64(0))), pack(c))
            for h, c in zip(np.split(hashes, first[1:]), np.split(counts, first[1:])) if len(h)]
    return pa.table({
        "share": pa.array(present.astype(np.int64)), "block": pa.array([block] * len(sent), pa.int64()),
        "n": pa.array([m[0] for m in sent], pa.int64()), "hashes": pa.array([m[1] for m in sent], pa.binary()),
        "counts": pa.array([m[2] for m in sent], pa.binary())})


def _sums(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Per distinct hash of some messages its sum of counts, and the number of every message's hashes among these."""
    rows = messages.select(["n", "hashes", "counts"]).to_pylist()
    hashes = np.concatenate([np.cumsum(unpack(r["hashes"], r["n"])) for r in rows])
    distinct, number = np.unique(hashes, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, number, np.concatenate([unpack(r["counts"], r["n"]) for r in rows]).view(np.int64))
    return total, number


class _Block:
    """The texts of one block as one sequence of tokens, with every distinct sequence of up to ``order`` of them."""

    def __init__(self, table: pa.Table, order: int):
        self.rows = table.select(["doc_id", "held_out"])
        texts = [t or b"" for t in table.column("text").to_pylist()]
        parts = [np.array([_BOUNDARY])]
        for part in chunks(map(len, texts)):
            hashes, offsets = word_hashes(texts[part], fold_case=True)
            parts.append(np.insert(hashes | np.uint64(1), offsets[1:], _BOUNDARY))
        tokens = np.concatenate(parts)
        self.ends = np.flatnonzero(tokens == _BOUNDARY)
        inner = np.cumsum(tokens == _BOUNDARY)
        places, grams = [], []
        for n in range(1, order + 1):
            last = np.arange(max(1, n - 1), len(tokens))
            last = last[inner[last - 1] == inner[last - n + 1]] if n > 2 else last   # no boundary in the middle
            places.append(last)
            grams.append(window_hashes(tokens, n)[last - n + 1])
        self.grams, first, number = np.unique(np.concatenate(grams), return_index=True, return_inverse=True)
        self.length = 1 + np.searchsorted(np.cumsum([len(p) for p in places]), first, side="right")
        self.last = np.concatenate(places)[first]
        # number[n - 1][i]: the sequence of n tokens that ends with token i
        self.number = np.full((order, len(tokens)), -1)
        for row, last, found in zip(self.number, places, np.split(number, np.cumsum([len(p) for p in places])[:-1])):
            row[last] = found
        self.number[0, 0] = self.number[0, -1]

    def counts(self) -> np.ndarray:
        """How often each distinct sequence stands in the texts that are learned from."""
        learned = np.repeat(~np.array(self.rows.column("held_out").to_pylist(), bool), np.diff(self.ends))
        seen = self.number[:, 1:][:, learned]
        return np.bincount(seen[seen >= 0], minlength=len(self.grams))


class Automaton:
    """The states and arcs of the model that one block's texts can reach.

    A state is a context of up to ``order - 1`` tokens, state 0 the empty one. A word has an
    arc from a context after which it was seen, and from state 0 always. Any other word
    takes the state's failure arc, to the context without its first token.
    """

    def __init__(self, block: _Block, counts: np.ndarray, total: float, backoff: float):
        order = len(block.number)
        n, last = block.length, block.last
        suffix = block.number[np.maximum(n - 2, 0), last]       # without the first token
        context = block.number[np.maximum(n - 2, 0), last - 1]  # without the last one
        chance = (counts + UNSEEN) / total
        for length in range(2, order + 1):
            g = np.flatnonzero(n == length)
            chance[g] = (counts[g] + backoff * chance[suffix[g]]) / (counts[context[g]] + backoff)
        states = np.flatnonzero((n < order) & (counts > 0))
        state = np.zeros(len(n), np.int64)
        state[states] = np.arange(1, len(states) + 1)
        self.start = int(state[block.number[0, 0]]) if order > 1 else 0
        self.failure = [0, *np.where(n[states] > 1, state[suffix[states]], 0).tolist()]
        self.failure_weight = [0.0, *np.log10(backoff / (counts[states] + backoff)).tolist()]
        arcs = np.flatnonzero((n == 1) | (counts > 0))
        self.words = len(n)
        source = np.where(n[arcs] > 1, state[context[arcs]], 0)
        self.arcs = dict(zip((source * self.words + block.number[0, last[arcs]]).tolist(), range(len(arcs))))
        self.target = np.where((n[arcs] < order) | (n[arcs] == 1), state[arcs], state[suffix[arcs]]).tolist()
        self.weight = np.log10(chance[arcs]).tolist()

    def score(self, tokens: list[int]) -> float:
        """The log10 probability of ``tokens``, which end with the boundary, read from left to right."""
        arcs, target, weight, words = self.arcs, self.target, self.weight, self.words
        state, score = self.start, 0.0
        for token in tokens:
            arc = arcs.get(state * words + token)
            while arc is None:
                score += self.failure_weight[state]
                state = self.failure[state]
                arc = arcs.get(state * words + token)
            score += weight[arc]
            state = target[arc]
        return score


def _add_counts(messages: pa.Table) -> pa.Table:
    """The messages with the counts over all blocks in place of their own, and without the hashes."""
    total, number = _sums(messages)
    ends = np.cumsum(messages.column("n").to_pylist())[:-1]
    return pa.table({
        "share": messages.column("share"), "block": messages.column("block"), "n": messages.column("n"),
        "hashes": pa.array([b""] * messages.num_rows, pa.binary()),
        "counts": pa.array([pack(c) for c in np.split(total[number], ends)], pa.binary())})


def vocabulary(docs: DataFrame, shares: int) -> tuple[int, int]:
    """How many words the texts of ``docs(text binary)`` have, and how many distinct ones."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").to_pylist()]
            for part in chunks(map(len, texts)):
                new, n = np.unique(word_hashes(texts[part], fold_case=True)[0], return_counts=True)
                seen, number = np.unique(np.concatenate([seen, new]), return_inverse=True)
                counts = np.bincount(number, np.concatenate([counts, n]), len(seen)).astype(np.int64)
                if len(seen) > MOST_WORDS:
                    yield from _messages(0, seen, counts, shares).to_batches()
                    seen, counts = seen[:0], counts[:0]
        yield from _messages(0, seen, counts, shares).to_batches()

    def count(messages: pa.Table) -> pa.Table:
        total, _ = _sums(messages)
        return pa.table({"words": pa.array([int(total.sum())]), "distinct": pa.array([len(total)])})

    found = docs.select("text").mapInArrow(send, _MESSAGE).groupBy("share").applyInArrow(count, "words bigint, distinct bigint")
    row = found.agg(F.sum("words"), F.sum("distinct")).first()
    return row[0] or 0, row[1] or 0


def model_scores(docs: DataFrame, held_out: Column, order: int = 2, backoff: float = BACKOFF_COUNT) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row of ``docs(doc_id, text)``.

    Tokens are words, with A-Z as a-z, and one end per text. The model learns from all
    documents but the ``held_out`` ones. A token w after the context h, of which the
    shorter context is h', has the probability ::

        p(w | h) = (count(h w) + backoff * p(w | h')) / (count(h) + backoff)

    and without any context (count(w) + 0.5) / (N + 0.5 (V + 1)), with N tokens learned from,
    V of them distinct. ``backoff`` is how many occurrences the shorter context weighs as
    much as. ``score`` is the text's log10 probability, ``base_score`` that without
    contexts; ``n_known`` counts tokens that were learned.

    Documents are dealt to blocks of about 4 MB. Each block sends every distinct sequence of
    up to ``order`` tokens once, and gets back its count over all blocks. From these it builds
    its part of the automaton and reads its texts. No task holds the whole model, however
    large it grows, and a sequence found in every document is sent once per block.

    A null or blank text is one end. A null ``held_out`` counts as false. Repeated rows each
    count and get equal scores.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.count_if(~F.col("held_out")).alias("learned")).first()
    blocks = (size.bytes or 0) // BLOCK_BYTES + 1
    shares = blocks // BLOCKS_PER_SHARE + 1
    train_words, distinct = vocabulary(docs.where("not held_out"), shares)
    train_tokens = train_words + size.learned   # each text has an end too
    total = train_tokens + UNSEEN * (distinct + (size.learned > 0) + 1)
    by_block = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).groupBy("block")

    def send(key: tuple, table: pa.Table) -> pa.Table:
        block = _Block(table, order)
        return _messages(key[0].as_py(), block.grams, block.counts(), shares)

    def read(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table, order)
        replies = replies.sort_by("share").select(["n", "counts"]).to_pylist()
        counts = np.concatenate([unpack(r["counts"], r["n"]) for r in replies]).view(np.int64)
        automaton = Automaton(block, counts, total, backoff)
        tokens, seen = block.number[0, 1:], counts[block.number[0, 1:]]
        starts = block.ends[:-1]
        alone = np.log10((seen + UNSEEN) / total)
        return pa.table({
            "doc_id": block.rows.column("doc_id"), "held_out": block.rows.column("held_out"),
            "n_tokens": pa.array(np.diff(block.ends)), "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), starts)),
            "base_score": pa.array(np.add.reduceat(alone, starts)),
            "score": pa.array([automaton.score(text.tolist()) for text in np.split(tokens, starts[1:])], pa.float64())})

    counted = by_block.applyInArrow(send, _MESSAGE).groupBy("share").applyInArrow(_add_counts, _MESSAGE)
    return by_block.cogroup(counted.groupBy("block")).applyInArrow(
        read, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double",
    ).withColumn("train_tokens", F.lit(train_tokens).cast("bigint"))
