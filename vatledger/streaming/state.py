"""A keyed result table that stream batches update idempotently.

Each micro-batch ``k`` reads the last version committed before ``k``, merges its own
rows into it and writes version ``k`` in full, then records ``k`` in a commit log. A
batch that Structured Streaming replays after a failure carries the same id and the
same rows, so it rewrites the same version: nothing is counted twice or lost. The
tables kept this way are small aggregates (box figures, latest flag per invoice).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType()),
                              T.StructField("mark", T.StringType())])


class VersionedTable:
    """Versions of one table under ``root``, with a commit log of finished versions."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(os.path.join(self.root, COMMITS))
        except AnalysisException:
            return None

    def last_commit(self, before: int | None = None) -> tuple[int, str | None] | None:
        """The newest committed (version, mark), optionally older than ``before``."""
        commits = self._commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("version") < before)
        row = commits.orderBy(F.col("version").desc()).limit(1).collect()
        return (row[0]["version"], row[0]["mark"]) if row else None

    def commits(self) -> list[tuple[int, str | None]]:
        """All committed (version, mark) pairs (one per load or compaction; a short list)."""
        commits = self._commits()
        if commits is None:
            return []
        return sorted({(r["version"], r["mark"]) for r in commits.collect()})

    def committed_versions(self) -> list[int]:
        """Committed version numbers in order (one per load; a short list)."""
        commits = self._commits()
        if commits is None:
            return []
        return sorted({r["version"] for r in commits.select("version").distinct().collect()})

    def path(self, version: int) -> str:
        return os.path.join(self.root, f"v={version:012d}")

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version (older than ``before``), empty if there is none."""
        last = self.last_commit(before)
        if last is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(last[0]))

    def write(self, df: DataFrame, version: int, mark: str | None = None, partition_by: list[str] | None = None) -> None:
        """Write ``version`` in full, then record it as committed with an optional mark."""
        df.select(*self.schema.fieldNames()).write.mode("overwrite").partitionBy(*partition_by or []).parquet(self.path(version))
        self.commit(version, mark)

    def commit(self, version: int, mark: str | None = None) -> None:
        """Record ``version``, whose rows are written, as committed."""
        self.spark.createDataFrame([(version, mark)], COMMIT_SCHEMA).coalesce(1).write.mode(
            "append").json(os.path.join(self.root, COMMITS))
