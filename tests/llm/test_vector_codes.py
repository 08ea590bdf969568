"""Vector codes against plain Lloyd rounds over all entries."""

import math

import numpy as np
import pytest

from vatledger.llm import vector_codes as module
from vatledger.llm.vector_codes import Tree, nearest, vector_codes


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    cut = vectors.reshape(len(vectors), parts, -1).astype(object)
    books = [[tuple(v) for v in cut[:entries, k]] for k in range(parts)]
    for last in range(rounds + 1):
        chosen = [[min((sum((x - y) ** 2 for x, y in zip(v, entry)), i) for i, entry in enumerate(books[k])) for v in cut[:, k]]
                  for k in range(parts)]
        if last == rounds:
            break
        for k in range(parts):
            for i in range(len(books[k])):
                mine = [v for v, (_, c) in zip(cut[:, k], chosen[k]) if c == i]
                if mine:
                    books[k][i] = tuple(sum(column) // len(mine) for column in zip(*mine))
    codes = ["".join(f"{chosen[k][i][1]:02x}" for k in range(parts)) for i in range(len(vectors))]
    return codes, [sum(chosen[k][i][0] for k in range(parts)) for i in range(len(vectors))], books


@pytest.mark.parametrize("scale", [0.1, 4000.0])
def test_codes_equal_plain_rounds(spark, monkeypatch, scale):
    monkeypatch.setattr(module, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(module, "LEAF_POINTS", 4)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(7, 12))
    points = (centres[rng.integers(0, 7, 300)] + rng.normal(size=(300, 12)) * 0.05) * scale
    points[20:40] = points[0]                      # ties and repeated vectors
    rows = [(i, [float(x) for x in v], i % 3 or None, "x") for i, v in enumerate(points.astype(np.float32))]
    odd = [(900, None, 1, ""), (901, [1.0] * 11 + [math.nan], 1, ""), (902, [None] * 12, 1, ""), (-5, [math.inf] * 12, 1, "")]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int, code string").repartition(3)
    codes, books = vector_codes(table, parts=3, entries=21, rounds=3)
    got = {r.vec_id: (r.code, r.error) for r in codes.collect()}
    want_codes, want_errors, want_books = plain_codes(
        np.array([[math.floor(1024 * x) for x in r[1]] for r in rows]), 3, 21, 3)
    assert books.tolist() == [[list(entry) for entry in book] for book in want_books]
    assert got == {i: (c, e) for i, (c, e) in enumerate(zip(want_codes, want_errors))}


def test_odd_lengths_few_vectors_and_none(spark):
    schema = "vec_id bigint, embedding array<float>, label int"
    table = spark.createDataFrame([(1, [0.5], None), (None, [0.5, 1.0, 2.0, 3.0, 1e30], 2), (1, [], 2)], schema)
    codes, books = vector_codes(table)
    assert books.shape == (4, 3, 2)
    assert [r.error for r in codes.collect()] == [0, 0, 0]
    codes, books = vector_codes(table.limit(0))
    assert codes.isEmpty() and not books.size


def test_whole_nodes_are_assigned_by_their_sums():
    rng = np.random.default_rng(1)
    entries = np.array([[0, 0], [1000, 0], [0, 1000]])
    points = np.concatenate([e + rng.integers(-9, 9, (500, 2)) for e in entries])
    codes, sums, counts = nearest(Tree(points, 8), Tree(entries, 1))
    assert counts.tolist() == [500, 500, 500] and sums.sum() == points.sum() and len(codes) == 1500
