"""Exact stratified sampling without collecting any stratum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.operators.layout import number_rows
from vatledger.session import materialize


def stratified_sample(df: DataFrame, strata: list[str], key: list[str], fraction: float,
                      seed: int, margin: float = 4.0) -> DataFrame:
    """Exactly ceil(fraction x n) rows of every stratum of n rows, each equally likely.

    Every row gets a uniform pseudo-random draw from a hash of ``seed`` and its ``key``,
    so the same seed and input give the same sample on any cluster and after any task
    retry. A stratum's sample is its rows with the smallest draws. To avoid sorting
    whole strata, only rows whose draw is below a threshold a few standard deviations
    above ``fraction`` are ranked; the rare stratum with too few such candidates is
    ranked in full, so the result is always exact. Ranking uses balanced range slices,
    so even a stratum holding a large share of all rows is spread over many tasks. ``df`` is
    stored once with its draws, as sizes, candidates and ranks all read it.
    """
    u = (F.xxhash64(F.lit(seed), *[F.col(k) for k in key]).bitwiseAND(F.lit((1 << 53) - 1))
         / F.lit(float(1 << 53)))
    rows = materialize(df.withColumn("_u", u))
    sizes = rows.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
    need = F.ceil(F.lit(fraction) * F.col("_n"))
    threshold = F.least(
        F.lit(1.0),
        F.lit(fraction) + F.lit(margin) * F.sqrt(F.lit(fraction * (1 - fraction)) / F.col("_n"))
        + F.lit(2.0) / F.col("_n"))
    sizes = sizes.select(*strata, "_n", need.alias("_need"), threshold.alias("_t"))
    joined = rows.join(sizes, strata, "inner")
    candidates = joined.where(F.col("_u") <= F.col("_t"))
    enough = candidates.groupBy(*strata).agg(F.count(F.lit(1)).alias("_c")).join(
        sizes, strata).where(F.col("_c") >= F.col("_need")).select(*strata, F.lit(True).alias("_ok"))
    pool_fast = candidates.join(enough, strata, "left_semi")
    pool_full = joined.join(enough, strata, "left_anti")
    pool = pool_fast.unionByName(pool_full)
    ranked = number_rows(pool, strata, "_u", [F.col(k) for k in key], out="_r")
    return ranked.where(F.col("_r") <= F.col("_need")).drop("_u", "_n", "_need", "_t", "_r")
