"""Result tables that readers can rely on while they are written anew, whole or in part."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vatledger.streaming.state import VersionedTable

PARTIAL = "partial"
# Partial runs after which the next one writes the whole table again, so that reads stay fast.
MOST_PARTIAL_RUNS = 8


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None,
            only: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as the current state of the table at ``path`` and return that table read back.

    Every run writes a folder of its own and is recorded once all its rows are there. Until
    then, and if it fails, readers keep the last recorded state. Folders of earlier runs
    stay for those who are still reading them.

    A full run replaces the whole table, so what has left the ledger leaves the table too.
    With ``only``, rows of values of some partition columns, ``df`` covers just the partitions
    with these values: they are replaced, also by nothing, and all others stay as they are.

    Rows are first rebalanced on the partition columns: adaptive execution then gives each
    output partition few files, merging small ones and splitting a hot partition (one
    company's period) over several tasks.
    """
    spark = df.sparkSession
    table = VersionedTable(spark, path, df.schema)
    commits = table.commits()
    version = commits[-1][0] + 1 if commits else 0
    if only is None or not commits:
        table.write(df.hint("rebalance", *partition_by) if partition_by else df, version, partition_by=partition_by)
        return read_published(spark, path, df.schema)
    only.write.mode("overwrite").parquet(_covered(path, version))
    table.write(df.hint("rebalance", *partition_by), version, PARTIAL, partition_by)
    if len(_since_full(table)) > MOST_PARTIAL_RUNS:
        table.write(read_published(spark, path, df.schema).hint("rebalance", *partition_by), version + 1, partition_by=partition_by)
    return read_published(spark, path, df.schema)


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current state of the table at ``path``: its last full run, with what partial runs replaced since."""
    table = VersionedTable(spark, path, schema)
    full, *partial = _since_full(table)
    rows = spark.read.schema(schema).parquet(table.path(full)).select(*schema.fieldNames())
    for version in partial:
        covered = spark.read.parquet(_covered(path, version))
        rows = rows.join(covered, covered.columns, "left_anti").select(*schema.fieldNames()).unionByName(
            spark.read.schema(schema).parquet(table.path(version)))
    return rows


def _covered(path: str, version: int) -> str:
    """Where a partial run keeps which partitions it replaced."""
    return os.path.join(path, "_covered", f"v={version:012d}")


def _since_full(table: VersionedTable) -> list[int]:
    """The version of the last full run and those of all partial ones since."""
    commits = table.commits()
    full = max(version for version, mark in commits if mark != PARTIAL)
    return [version for version, _ in commits if version >= full]
