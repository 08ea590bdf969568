"""Order-dependent scans over audit report rows, split so no report lands in one task.

An audit report run is a sequence of rows keyed by ``(report_id, row_seq)``. A plain
window partitioned by report would give each report to one task, and one company's
report can hold a large share of all rows. Both scans here first work inside
fixed-size blocks of ``row_seq`` (many tasks per report), then fix up each block
with a carry-in computed from a table of one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def _blocked(df: DataFrame, seq: str, block: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col(seq) / F.lit(block)).cast("bigint"))


def last_value_before(df: DataFrame, part: list[str], seq: str, value: Column, out: str,
                      block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among earlier rows (by ``seq``) of the partition.

    Rows with no earlier non-null value get null.
    """
    df = _blocked(df.withColumn("_v", value), seq, block)
    in_block = Window.partitionBy(*part, "_block").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    per_block = df.groupBy(*part, "_block").agg(
        F.max_by("_v", F.when(F.col("_v").isNotNull(), F.col(seq))).alias("_block_last"))
    earlier = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*part, "_block",
                             F.last("_block_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (
        df.withColumn("_local", F.last("_v", ignorenulls=True).over(in_block))
        .join(carry, [*part, "_block"], "left")
        .withColumn(out, F.coalesce("_local", "_carry"))
        .drop("_v", "_block", "_local", "_carry")
    )


def count_before(df: DataFrame, part: list[str], seq: str, flag: Column, out: str,
                 block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: how many earlier rows (by ``seq``) of the partition have ``flag`` true."""
    df = _blocked(df.withColumn("_f", F.coalesce(flag, F.lit(False)).cast("bigint")), seq, block)
    in_block = Window.partitionBy(*part, "_block").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    per_block = df.groupBy(*part, "_block").agg(F.sum("_f").alias("_block_n"))
    earlier = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*part, "_block",
                             F.coalesce(F.sum("_block_n").over(earlier), F.lit(0)).alias("_carry"))
    return (
        df.withColumn("_local", F.coalesce(F.sum("_f").over(in_block), F.lit(0)))
        .join(carry, [*part, "_block"], "left")
        .withColumn(out, (F.col("_local") + F.coalesce("_carry", F.lit(0))).cast("bigint"))
        .drop("_f", "_block", "_local", "_carry")
    )


def max_before(df: DataFrame, part: list[str], seq: str, value: Column, out: str,
               block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows (by ``seq``) of the partition."""
    df = _blocked(df.withColumn("_v", value), seq, block)
    in_block = Window.partitionBy(*part, "_block").orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    per_block = df.groupBy(*part, "_block").agg(F.max("_v").alias("_block_max"))
    earlier = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*part, "_block", F.max("_block_max").over(earlier).alias("_carry"))
    return (
        df.withColumn("_local", F.max("_v").over(in_block))
        .join(carry, [*part, "_block"], "left")
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_v", "_block", "_local", "_carry")
    )
