"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.session import materialize

STEPS = 1024              # integer steps per unit of a component
LARGEST = (1 << 27) - 1   # of an integer component; squared distances then fit 64 bits
BLOCK_VECTORS = 4096
LEAF_POINTS = 32


def exact(*arrays: np.ndarray) -> type:
    """The number type in which squared distances between these integer points are exact: the faster one if it is."""
    largest = max((int(np.abs(a).max()) for a in arrays if a.size), default=0)
    return np.float64 if 4 * largest * largest * arrays[0].shape[-1] < 1 << 53 else np.int64


class Tree:
    """A balanced tree over integer points: each node's box and sum, and the order that makes nodes ranges.

    Nodes are numbered level by level; node i has the children 2i + 1 and 2i + 2.
    """

    def __init__(self, points: np.ndarray, leaf: int, order: np.ndarray | None = None):
        n = len(points)
        self.depth = max(0, (n // leaf).bit_length() - 1)
        bounds = [np.arange((1 << level) + 1) * n >> level for level in range(self.depth + 1)]
        if order is None:
            order = np.arange(n)
            for level in range(self.depth):
                for start, half, end in zip(bounds[level][:-1], bounds[level + 1][1::2], bounds[level][1:]):
                    inside = points[order[start:end]]
                    widest = np.argmax(inside.max(0) - inside.min(0))
                    order[start:end] = order[start:end][np.argpartition(inside[:, widest], half - start)]
        self.order, self.points = order, points[order]
        self.start = np.concatenate([b[:-1] for b in bounds])
        self.end = np.concatenate([b[1:] for b in bounds])
        self.low = np.concatenate([np.minimum.reduceat(self.points, b[:-1]) for b in bounds])
        self.high = np.concatenate([np.maximum.reduceat(self.points, b[:-1]) for b in bounds])
        totals = np.vstack([np.zeros_like(points[:1], np.int64), np.cumsum(self.points.astype(np.int64), 0)])
        self.sums = totals[self.end] - totals[self.start]
        self.width = (self.high - self.low).max(1)
        self.leaf = np.arange(len(self.start)) >= (1 << self.depth) - 1


def nearest(points: Tree, entries: Tree) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every point in tree order, and each entry's sum and number of points.

    Pairs of a point node and an entry node are refined together. A pair goes when its
    boxes are farther apart than the farthest points of another pair of the same point
    node. A point node with a single entry left is assigned whole, by its stored sum.
    What is undecided in a leaf is settled by exact integer distances, ties by the lower entry.
    """
    codes = np.empty(len(points.points), np.int64)
    sums = np.zeros(entries.points.shape, np.int64)
    counts = np.zeros(len(entries.points), np.int64)
    p, e = np.zeros(1, np.int64), np.zeros(1, np.int64)
    norms = (entries.points * entries.points).sum(1)
    while len(p):
        apart = np.maximum(np.maximum(points.low[p] - entries.high[e], entries.low[e] - points.high[p]), 0)
        across = np.maximum(points.high[p] - entries.low[e], entries.high[e] - points.low[p])
        least, most = np.einsum("ij,ij->i", apart, apart), np.einsum("ij,ij->i", across, across)
        first = np.flatnonzero(np.diff(p, prepend=-1))   # pairs of one point node stand together
        run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(p))))
        near = least <= np.minimum.reduceat(most, first)[run]
        p, e = p[near], e[near]
        first = np.flatnonzero(np.diff(p, prepend=-1))
        length = np.diff(np.append(first, len(p)))
        run = np.repeat(np.arange(len(first)), length)
        nodes = p[first]

        final = np.minimum.reduceat(entries.leaf[e], first)   # no entry node left to split
        whole = final & (length == 1) & (entries.end[e[first]] - entries.start[e[first]] == 1)
        for node, entry in zip(nodes[whole], entries.order[entries.start[e[first[whole]]]]):
            codes[points.start[node]:points.end[node]] = entry
            sums[entry] += points.sums[node]
            counts[entry] += points.end[node] - points.start[node]
        settle = final & ~whole & points.leaf[nodes]
        for node, at, n in zip(nodes[settle], first[settle], length[settle]):
            inside = points.points[points.start[node]:points.end[node]]
            sizes = entries.end[e[at:at + n]] - entries.start[e[at:at + n]]
            left = np.arange(sizes.sum()) + np.repeat(entries.start[e[at:at + n]] - np.cumsum(sizes) + sizes, sizes)
            left = left[np.argsort(entries.order[left])]
            chosen = entries.order[left[np.argmin(norms[left] - 2 * (inside @ entries.points[left].T), 1)]]
            codes[points.start[node]:points.end[node]] = chosen
            np.add.at(sums, chosen, inside.astype(np.int64))
            np.add.at(counts, chosen, 1)

        # Of each undecided point node, split it or its entry nodes, whichever are wider.
        wider = points.width[nodes] >= np.maximum.reduceat(entries.width[e], first)
        split = (~points.leaf[nodes] & (wider | final))[run]
        going = ~(whole | settle)[run]
        halved, still = going & split, going & ~split & entries.leaf[e]
        inner = going & ~split & ~entries.leaf[e]
        p, e = (np.concatenate([2 * p[halved] + 1, 2 * p[halved] + 2, p[still], p[inner], p[inner]]),
                np.concatenate([e[halved], e[halved], e[still], 2 * e[inner] + 1, 2 * e[inner] + 2]))
        together = np.argsort(p, kind="stable")
        p, e = p[together], e[together]
    return codes, sums, counts


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Rows of up to 4096 vectors each: ids, labels, and every part's points in the order of their tree."""

    def block(ids: list, labels: list, vectors: list[np.ndarray]) -> pa.RecordBatch:
        points = np.concatenate(vectors).reshape(len(ids), parts, -1)
        trees = [Tree(points[:, k].astype(np.int64), LEAF_POINTS) for k in range(parts)]
        return pa.RecordBatch.from_arrays([
            pa.array([ids], pa.list_(pa.int64())), pa.array([labels], pa.list_(pa.int64())),
            pa.array([np.stack([t.order for t in trees]).astype(np.int32).tobytes()], pa.binary()),
            pa.array([np.stack([t.points for t in trees]).astype(np.int32).tobytes()], pa.binary()),
        ], names=["ids", "labels", "order", "points"])

    ids, labels, vectors = [], [], []
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_VECTORS):
            rows = batch.slice(start, BLOCK_VECTORS)
            if len(ids) + rows.num_rows > BLOCK_VECTORS:
                yield block(ids, labels, vectors)
                ids, labels, vectors = [], [], []
            ids += rows.column(0).to_pylist()
            labels += rows.column(1).to_pylist()
            vectors.append(rows.column(2).flatten().to_numpy())
    if ids:
        yield block(ids, labels, vectors)


def _trees(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[tuple[dict, list[tuple[Tree, Tree]]]]:
    """Each block of ``batch`` with, per part, the tree of its points and that of the codebook."""
    parts, _, width = codebooks.shape
    for row in batch.to_pylist():
        n = len(row["ids"])
        order = np.frombuffer(row["order"], np.int32).reshape(parts, n)
        ordered = np.frombuffer(row["points"], np.int32).reshape(parts, n, width)
        points = np.empty_like(ordered)
        kind = exact(ordered, codebooks)
        for k in range(parts):
            points[k][order[k]] = ordered[k]
        yield row, [(Tree(points[k].astype(kind), LEAF_POINTS, order[k]), Tree(codebooks[k].astype(kind), 1)) for k in range(parts)]


def _moved(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the mean of the parts nearest to it, rounded down."""
    parts, size, width = codebooks.shape

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for _, trees in _trees(batch, codebooks):
                for k, (points, entries) in enumerate(trees):
                    _, s, c = nearest(points, entries)
                    sums[k] += s
                    counts[k] += c
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(parts * size), pa.int32()), pa.array(counts.ravel()), pa.array(list(sums.reshape(-1, width)))],
            names=["entry", "n", "sums"])

    total = blocks.select("ids", "order", "points").mapInArrow(gather, "entry int, n bigint, sums array<bigint>").groupBy("entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(width)]).alias("sums"))
    moved = codebooks.reshape(-1, width).copy()
    for row in total.where("n > 0").collect():   # one row per codebook entry
        moved[row.entry] = np.array(row.sums) // row.n
    return moved.reshape(codebooks.shape)


def vector_codes(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` per row of ``vectors(vec_id, embedding, label)``, and the codebooks.

    Components become integers, ``floor(1024 * x)``. A vector is cut into ``parts`` equal
    consecutive parts, each with a codebook that starts as that part of the ``entries``
    smallest ids. A round moves every entry to the mean, rounded down, of the parts nearest
    to it; unused entries stay. ``code`` has two hexadecimal digits per part, ``error`` is
    the squared distance between the integers and their codes.

    Vectors are stored once in blocks, each with a tree per part; a round reads the blocks
    and brings one row of sums per entry to the driver. Codebooks of ``parts`` times
    ``entries`` rows are all that tasks receive.

    - Vectors that are null or hold null or non-finite components are left out.
    - Shorter vectors are filled up with zeros to the longest one's length, and all to a
      multiple of ``parts``.
    - Components beyond 131,071 in size count as that.
    - With fewer vectors than ``entries``, the codebooks are that much smaller. Repeated
      rows each get a code. Without any vector, the result and the codebooks are empty.
    """
    infinite = float("inf")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    integers = F.transform("embedding", lambda x: F.floor(F.greatest(
        F.least(x.cast("double") * STEPS, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    whole = vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"), integers.alias("v"))
    longest = whole.agg(F.max(F.size("v")).alias("n")).first().n or 0
    width = max(1, -(-longest // parts))
    whole = whole.withColumn("v", F.concat("v", F.array_repeat(F.lit(0), F.lit(parts * width) - F.size("v"))))
    start = [r.v for r in whole.orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()]
    codebooks = np.array(start, np.int64).reshape(len(start), parts, width).transpose(1, 0, 2)
    schema = "vec_id bigint, label bigint, code string, error bigint"
    if not start:
        return vectors.sparkSession.createDataFrame([], schema), codebooks

    blocks = materialize(whole.mapInArrow(
        lambda batches: _blocks(batches, parts), "ids array<bigint>, labels array<bigint>, order binary, points binary"))
    for _ in range(rounds):
        codebooks = _moved(blocks, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, trees in _trees(batch, codebooks):
                codes = np.empty((len(row["ids"]), parts), np.uint8)
                errors = np.zeros(len(row["ids"]), np.int64)
                for k, (points, book) in enumerate(trees):
                    chosen, _, _ = nearest(points, book)
                    away = points.points.astype(np.int64) - codebooks[k][chosen]
                    codes[points.order, k] = chosen
                    errors[points.order] += (away * away).sum(1)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"], pa.int64()), pa.array(row["labels"], pa.int64()),
                    pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)], names=["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(encode, schema), codebooks
