"""Ranges of document ids that hold about equally many documents, in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds that reach the driver and each task; more ranges are made by dividing these evenly.
MAX_BOUNDS = 256


def _choose(value: Column, bounds: list[int], results: list[Column]) -> Column:
    """The result of the interval between ``bounds`` that ``value`` lies in, by halving."""
    if not bounds:
        return results[0]
    half = len(bounds) // 2
    return F.when(value < bounds[half], _choose(value, bounds[:half], results[:half + 1])).otherwise(
        _choose(value, bounds[half + 1:], results[half + 1:]))


def id_range(docs: DataFrame, ranges: int, without_id: Column | None = None) -> Column:
    """The number of the range that a row's ``doc_id`` lies in: 0 to about ``ranges``, ascending.

    At most 256 quantiles of the ids are fetched. If more ranges are wanted, the ids between
    two quantiles are divided evenly. Rows without ``doc_id`` are dealt by the hash
    ``without_id``, by default that of their text, to ranges of their own after all others.
    """
    intervals = max(1, min(ranges, MAX_BOUNDS))
    ids = docs.select(F.col("doc_id").cast("bigint").alias("doc_id")).where("doc_id is not null")
    quantiles = ids.approxQuantile("doc_id", [i / intervals for i in range(intervals + 1)], 0.1 / intervals)
    value = F.col("doc_id").cast("bigint")
    if not quantiles:
        number = F.lit(0).cast("bigint")
    else:
        edges = sorted({int(q) for q in quantiles})
        each = -(-ranges // intervals)
        lows, highs = edges[:-1] or edges, edges[1:] or edges
        parts = [F.lit(i * each) + F.least(F.greatest(F.floor((value - low) / max(1.0, (high - low) / each)), F.lit(0)), F.lit(each - 1))
                 for i, (low, high) in enumerate(zip(lows, highs))]
        number = _choose(value, lows[1:], parts).cast("bigint")
    last = 2 * ranges + MAX_BOUNDS
    return F.when(value.isNotNull(), number).otherwise(
        last + F.pmod(F.xxhash64("text") if without_id is None else without_id, F.lit(max(1, ranges))))
