"""Removal of passages that repeat within or across documents."""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.llm.id_ranges import id_range
from vatledger.llm.recompression import BREAK, name_parts
from vatledger.llm.words import chunks, window_hashes, word_hashes

WINDOW_WORDS = 20
BLOCK_BYTES = 4_000_000
BLOCKS_PER_SHARE = 8

_MESSAGE = "share bigint, block bigint, hashes binary, again binary"


class _Block:
    """The documents of one range of ids, as one sequence of words with a break before the first and after each."""

    def __init__(self, table: pa.Table):
        # Spark's own order of the rows may differ between passes; ids and texts settle it.
        ids, texts = table.column("doc_id").to_pylist(), table.column("text").to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i] or 0, texts[i] or b""))
        self.ids = [ids[i] for i in order]
        self.texts = [texts[i] or b"" for i in order]
        # The first text needs a break before it too: without one, its first names would not depend on where they stand.
        parts = [np.array([BREAK])]
        for part in chunks(map(len, self.texts)):
            words, offsets = word_hashes(self.texts[part])
            parts.append(np.insert(words | np.uint64(1), offsets[1:], BREAK))
        self.words = np.concatenate(parts)
        breaks = np.cumsum(np.append(0, self.words == BREAK))
        n = max(0, len(self.words) - WINDOW_WORDS + 1)
        self.whole = breaks[WINDOW_WORDS:WINDOW_WORDS + n] == breaks[:n]
        self.windows = window_hashes(self.words, WINDOW_WORDS)

    def names(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The names that a window can hold with all they depend on, and these spans."""
        names, first, last = name_parts(self.words)
        fits = (names != BREAK) & (last - first < WINDOW_WORDS)
        return names[fits], first[fits], last[fits]

    def candidates(self, repeated: np.ndarray) -> np.ndarray:
        """Windows that may stand elsewhere too: all names in them do."""
        names, first, last = self.names()
        unique = ~np.isin(names, repeated)
        change = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(change, np.maximum(last[unique] - WINDOW_WORDS + 1, 0), 1)
        np.add.at(change, first[unique] + 1, -1)
        return self.whole & (np.cumsum(change)[:len(self.whole)] == 0)


def _messages(block: int, hashes: np.ndarray, shares: int) -> pa.Table:
    """Distinct ``hashes`` of a block, dealt to ``shares`` by value, and which occur twice in it."""
    distinct, counts = np.unique(hashes, return_counts=True)
    ends = np.searchsorted(distinct, [np.uint64((i << 64) // shares) for i in range(1, shares)])
    rows = [(i, h.tobytes(), np.packbits(c > 1).tobytes())
            for i, (h, c) in enumerate(zip(np.split(distinct, ends), np.split(counts, ends))) if len(h)]
    return pa.table({
        "share": pa.array([r[0] for r in rows], pa.int64()), "block": pa.array([block] * len(rows), pa.int64()),
        "hashes": pa.array([r[1] for r in rows], pa.binary()), "again": pa.array([r[2] for r in rows], pa.binary())})


def _read(messages: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The messages' hashes, the flags of all of them, and which message each belongs to."""
    hashes = [np.frombuffer(h, np.uint64) for h in messages.column("hashes").to_pylist()]
    flags = [np.unpackbits(np.frombuffer(a, np.uint8), count=len(h)) for h, a in zip(hashes, messages.column("again").to_pylist())]
    owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
    return hashes, np.concatenate(flags).astype(bool), owner


def _reply(messages: pa.Table, hashes: list[np.ndarray], flags: list[np.ndarray]) -> pa.Table:
    return pa.table({
        "share": messages.column("share"), "block": messages.column("block"),
        "hashes": pa.array([h.tobytes() for h in hashes], pa.binary()),
        "again": pa.array([np.packbits(f).tobytes() for f in flags], pa.binary())})


def _repeated_names(messages: pa.Table) -> pa.Table:
    """Of each message, the names that occur twice in its block or also in another block."""
    hashes, twice, owner = _read(messages)
    everything = np.concatenate(hashes)
    order = np.argsort(everything, kind="stable")
    same = np.diff(everything[order]) == 0
    shared = twice.copy()
    shared[order[np.append(same, False) | np.insert(same, 0, False)]] = True
    ends = np.cumsum([len(h) for h in hashes])[:-1]
    kept = [h[s] for h, s in zip(hashes, np.split(shared, ends))]
    return _reply(messages, kept, [np.empty(0, bool)] * len(kept))


def _seen_earlier(messages: pa.Table) -> pa.Table:
    """For each message's windows: whether an earlier block has them. The windows are not sent back."""
    messages = messages.sort_by("block")
    hashes, _, _ = _read(messages)
    everything = np.concatenate(hashes)
    order = np.argsort(everything, kind="stable")
    earlier = np.empty(len(everything), bool)
    earlier[order] = np.insert(np.diff(everything[order]) == 0, 0, False)
    return _reply(messages, [h[:0] for h in hashes], np.split(earlier, np.cumsum([len(h) for h in hashes])[:-1]))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` per row of ``docs(doc_id, text)``.

    A word goes if it lies in a window of 20 words of its document that also starts earlier:
    in a document with a smaller id, or further up in the same one. ``text`` is what is
    left, its words joined by one space.

    1. Documents are dealt to blocks of consecutive ids of about 4 MB.
    2. Each block names the parts of its texts by recompression and sends every name once.
       Names found nowhere else rule out all windows that hold them, most of all windows.
    3. Each block sends the hashes of the windows that are left, once each, and learns which
       of them an earlier block has. Within a block, the first of equal windows stays.

    A passage that a third of all documents share is sent once per block, never once per
    document. All passes read the same shuffled texts, and equal texts of 20 words have equal
    64-bit hashes. A null or blank text has no words and becomes empty. Rows without ``doc_id``
    come after all others; repeated rows count as separate documents, of which one stays.
    """
    size = docs.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first().bytes
    blocks = int(size) // BLOCK_BYTES + 1
    shares = blocks // BLOCKS_PER_SHARE + 1
    by_block = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                           id_range(docs, blocks).alias("block")).groupBy("block")

    def send_names(key: tuple, table: pa.Table) -> pa.Table:
        return _messages(key[0].as_py(), _Block(table).names()[0], shares)

    def joined(replies: pa.Table) -> np.ndarray:
        return np.frombuffer(b"".join(replies.column("hashes").to_pylist()), np.uint64)

    def send_windows(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table)
        return _messages(key[0].as_py(), block.windows[block.candidates(joined(replies))], shares)

    def remove(key: tuple, table: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(table)
        earlier = {r["share"]: r["again"] for r in replies.select(["share", "again"]).to_pylist() if r["again"]}
        at = np.flatnonzero(block.candidates(joined(replies)))
        distinct, first, place = np.unique(block.windows[at], return_index=True, return_inverse=True)
        ends = np.searchsorted(distinct, [np.uint64((i << 64) // shares) for i in range(1, shares)])
        counts = np.diff(np.concatenate([[0], ends, [len(distinct)]]))
        flags = [np.unpackbits(np.frombuffer(earlier[i], np.uint8), count=n) for i, n in enumerate(counts) if n]
        known = np.concatenate(flags).astype(bool) if flags else np.empty(0, bool)
        gone = at[known[place] | (first[place] != np.arange(len(at)))]
        change = np.zeros(len(block.words) + 1, np.int64)
        np.add.at(change, gone, 1)
        np.add.at(change, gone + WINDOW_WORDS, -1)
        removed = np.cumsum(change) > 0
        texts, n_words, n_removed, start = [], [], [], 1
        for text in block.texts:
            words = text.split()
            drop = removed[start:start + len(words)]
            start += len(words) + 1
            n_words.append(len(words))
            n_removed.append(int(drop.sum()))
            texts.append(b" ".join([w for w, d in zip(words, drop.tolist()) if not d] if n_removed[-1] else words))
        return pa.table({"doc_id": pa.array(block.ids, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    names = by_block.applyInArrow(send_names, _MESSAGE)
    repeated = names.groupBy("share").applyInArrow(_repeated_names, _MESSAGE)
    windows = by_block.cogroup(repeated.groupBy("block")).applyInArrow(send_windows, _MESSAGE)
    earlier = windows.groupBy("share").applyInArrow(_seen_earlier, _MESSAGE)
    return by_block.cogroup(repeated.unionByName(earlier).groupBy("block")).applyInArrow(
        remove, "doc_id bigint, text string, n_words bigint, n_removed bigint")
