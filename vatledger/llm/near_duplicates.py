"""Groups of near-duplicate documents: SuperMinHash signatures, banding, exact confirmation.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity
of at least 0.75. Signatures only propose which documents to compare; every link is
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatledger.llm.components import components
from vatledger.llm.words import chunks, mix, window_hashes, word_hashes
from vatledger.session import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# With 50 bands of 5 rows, a pair of similarity 0.75 shares no band once in 700,000 times.
BANDS, BAND_ROWS = 50, 5
SLOTS = 251  # the next prime
# A table of 64 million bits (8 MB) tells which texts may have to be compared, in 2,048 rows.
CANDIDATE_BITS, ROW_BITS = 1 << 26, 1 << 15
# Shingles that one task compares at a time.
COMPARED_SHINGLES = 2_000_000

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_NONE = np.uint64((1 << 64) - 1)
_BID = np.uint64((1 << 56) - 1)
_STEP = 0x9E3779B97F4A7C15


def super_minhash(elements: np.ndarray, size: int) -> np.ndarray:
    """The SuperMinHash signature of a non-empty set of distinct 64-bit hashes.

    Every element visits the ``size`` slots, a prime below 257, in an order of its own and
    bids its number of earlier visits plus a random fraction; a slot keeps its lowest bid.
    Once every slot holds a bid of some visit, later visits can't win, so large sets stop
    after the first. Small sets make several visits at once.
    """
    best = np.full(size, _NONE)
    path = mix(elements)
    first = (path & _LOW) % np.uint64(size)
    stride = (path >> _HALF) % np.uint64(size - 1) + np.uint64(1)
    visit, together = 0, max(1, 1024 // len(elements))
    while visit < size:
        visits = np.arange(visit, min(size, visit + together), dtype=np.uint64)[:, None]
        slots = (first + visits * stride) % np.uint64(size)
        fractions = mix(elements + (visits + np.uint64(1)) * np.uint64(_STEP)) >> np.uint64(16)
        # slot, visit and fraction in one number, so that sorting brings each slot's lowest bid first
        bids = np.sort((slots << np.uint64(56) | visits << np.uint64(48) | fractions).ravel())
        slots = (bids >> np.uint64(56)).astype(np.intp)
        lowest = np.flatnonzero(np.diff(slots, prepend=-1))
        best[slots[lowest]] = np.minimum(best[slots[lowest]], bids[lowest])
        visit += together
        if int((best & _BID).max()) >> 48 < visit:
            break
    return best


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """Each text's set of word shingles as sorted hashes, A-Z counting as a-z.

    A text of fewer than five words has its whole word sequence as its one shingle, a
    text without words an empty set.
    """
    for part in chunks(map(len, texts)):
        words, offsets = word_hashes(texts[part], fold_case=True)
        shingles = window_hashes(words, SHINGLE_WORDS)
        for start, end in zip(offsets[:-1], offsets[1:]):
            if end - start >= SHINGLE_WORDS:
                yield np.unique(shingles[start:end - SHINGLE_WORDS + 1])
            else:
                yield window_hashes(words[start:end], end - start) if end > start else words[:0]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    salts = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(_STEP)
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        sizes, sums, xors, bands = [], [], [], []
        for shingles in shingle_sets(texts):
            sizes.append(len(shingles))
            sums.append(shingles.sum(dtype=np.uint64))
            xors.append(np.bitwise_xor.reduce(mix(shingles + np.uint64(_STEP))) if len(shingles) else 0)
            band = salts[:0]
            if len(shingles):
                band = salts.copy()
                for row in super_minhash(shingles, SLOTS)[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T:
                    band = mix(band * np.uint64(_STEP) + row)
            bands.append(band)
        ends = np.cumsum([0] + [len(b) for b in bands]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
            pa.array(np.array(sums, np.uint64).view(np.int64)), pa.array(np.array(xors, np.uint64).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands).view(np.int64))),
        ], names=["doc_id", "text_hash", "n_shingles", "set_sum", "set_xor", "bands"])


def confirmed_links(ids: np.ndarray, sets: list[np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that join every two of the documents that similar documents connect.

    An index from each shared shingle to its documents counts the shingles that a
    document has in common with all later ones at once. Of the links found, those that
    connect what earlier links left apart are returned, fewer than there are documents.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    owner_sorted = owner[order]
    new = np.diff(shingles[order], prepend=shingles[order[:1]] + np.uint64(1)) != 0
    run = np.cumsum(new) - 1
    run_end = np.append(np.flatnonzero(new)[1:], len(order))[run]
    follow = np.empty(len(order), np.int64)   # later documents that have this shingle too
    follow[order] = run_end - np.arange(len(order)) - 1
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) + 1
    ends = np.cumsum(sizes)
    parent = list(range(len(sets)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    left, right = [], []
    for i, (start, end) in enumerate(zip(ends - sizes, ends)):
        counts = follow[start:end]
        total = int(counts.sum())
        if not total:
            continue
        shift = np.repeat(place[start:end] - np.cumsum(counts) + counts, counts)
        common = np.bincount(owner_sorted[shift + np.arange(total)], minlength=len(sets))
        linked = 100 * common >= SIMILAR_PERCENT * (sizes[i] + sizes - common)
        for j in np.flatnonzero(linked & (common > 0)).tolist():
            a, b = root(i), root(j)
            if a != b:
                parent[max(a, b)] = min(a, b)
                left.append(int(ids[i]))
                right.append(int(ids[j]))
    return left, right


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within each group of rows with equal ``work``, which arrive one after another."""
    ids, sets, ends, held = [], [], [], 0

    def found(upto: int) -> pd.DataFrame:
        a, b = confirmed_links(np.array(ids[:upto]), sets[:upto])
        return pd.DataFrame({"a": a, "b": b}, dtype="int64")

    last = None
    for batch in batches:
        for work, node, shingles in zip(batch["work"], batch["node"], shingle_sets([t or b"" for t in batch["text"]])):
            if work != last and held >= COMPARED_SHINGLES:
                yield found(len(ids))
                ids, sets, held = [], [], 0
            last = work
            ids.append(node)
            sets.append(shingles)
            held += len(shingles)
    if ids:
        yield found(len(ids))


def candidate_texts(texts: DataFrame, work: DataFrame) -> DataFrame:
    """The rows of ``texts`` that ``work`` names by ``text_hash``, and a few others.

    Each hash sets one bit of a table of fixed size, which is all that is broadcast. Texts
    whose bit isn't set go before they are shuffled.
    """
    slot = F.pmod("text_hash", F.lit(CANDIDATE_BITS))
    row, bit = F.floor(slot / ROW_BITS).cast("int"), slot % ROW_BITS
    bits = work.select(row.alias("_row"), bit.alias("_bit")).groupBy("_row").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, _shift) % 2 = 1")
    return (texts.join(F.broadcast(bits), row == F.col("_row"))
            .withColumns({"_byte": byte, "_shift": (bit % 8).cast("int")}).where(is_set).select(*texts.columns))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``doc_id, text_hash, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own
    included; ``kept`` marks the one document of each group to keep. A document is known by
    its id and its text, of which ``text_hash`` is the ``xxhash64``, so an id that stands for
    several texts gives each its own result. Other columns of ``docs`` are ignored.

    - Documents with equal sets count as one from the start, so a group of copies costs
      one comparison however large it is.
    - Documents that share a band of their signatures form a cluster; a cluster's
      documents are compared with each other in blocks of bounded size, and only links
      that connect something leave the task.
    - A null or blank text has no shingles and is linked with nothing. Repeated rows of a
      document share its result. A row without ``doc_id`` takes the group of its text; it
      is kept only if no row of the group has an id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
                        F.col("text").cast("binary").alias("text"))
    node = F.when(F.col("n_shingles") > 0, F.xxhash64("n_shingles", "set_sum", "set_xor"))
    signed = materialize(texts.mapInArrow(
        _sign, "doc_id bigint, text_hash bigint, n_shingles bigint, set_sum bigint, set_xor bigint, bands array<bigint>"
    ).select("doc_id", "text_hash", "n_shingles", node.alias("node"), "bands"))
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = materialize(signed.where("node is not null").groupBy("node", "n_shingles").agg(F.min(row).alias("first")))

    with_id = first.where("not first.no_id").select("node", "n_shingles", "first.doc_id", "first.text_hash")
    banded = signed.join(with_id, ["node", "doc_id", "text_hash"], "left_semi").select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    clusters = materialize(components(
        banded.join(shared, "band").select(F.col("node").alias("a"), "b")).toDF("node", "cluster").join(with_id, "node"))

    sizes = clusters.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / COMPARED_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.expr("filter(sequence(0, greatest(blocks - 1, 0)), i -> i <> block or blocks = 1)")
    work = materialize(clusters.join(sizes, "cluster").withColumn("block", block).withColumn("other", F.explode(others))
            .select("node", "doc_id", "text_hash",
                    F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("work")))
    links = candidate_texts(texts, work).join(work, ["doc_id", "text_hash"]).select("node", "text", "work").repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "work").sortWithinPartitions("work").mapInPandas(
        _compare, "a bigint, b bigint")
    groups = materialize(components(links).toDF("node", "component").join(first, "node"))
    chosen = groups.groupBy("component").agg(F.min("first").alias("chosen"))
    chosen = first.join(groups.join(chosen, "component").select("node", "chosen"), "node", "left").select(
        "node", F.coalesce("chosen", "first").alias("chosen"))
    return signed.drop("bands").join(chosen, "node", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("chosen").isNull(), F.col("doc_id")).otherwise(F.col("chosen.doc_id")).alias("component_id"),
        (F.col("chosen").isNull() | F.col("chosen").eqNullSafe(row)).alias("kept"))
