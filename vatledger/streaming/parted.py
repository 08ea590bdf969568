"""A keyed table in parts, of which a stream batch rewrites only those that it touches."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatledger.streaming.state import VersionedTable

SEED = -1   # the version that holds the table before the first batch


class PartedTable:
    """Rows dealt to ``parts`` by a hash of ``key``; every part has its own newest version.

    Batch ``k`` reads the parts that its keys fall in, as committed before ``k``, and writes
    them as version ``k``. All other parts stay where they are, so a batch with one changed
    key costs one part, however large the table is. A batch that is replayed after a failure
    reads and writes the same versions again. The commit log lists the parts of each
    version; a version that isn't in it doesn't count.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: list[str], parts: int):
        self.spark, self.schema, self.key, self.n_parts = spark, schema, key, parts
        self.versions = VersionedTable(spark, root, schema)

    def part(self) -> Column:
        """The part that a row with the key columns belongs to."""
        return F.pmod(F.xxhash64(*self.key), F.lit(self.n_parts)).cast("int")

    def parts_of(self, rows: DataFrame) -> list[int]:
        """The parts that ``rows`` fall in, at most as many as the table has."""
        return sorted(r.part for r in rows.select(self.part().alias("part")).distinct().collect())

    def newest(self, before: int | None = None) -> dict[int, int]:
        """The newest committed version of every part, optionally older than ``before``."""
        found = {}
        for version, parts in self.versions.commits():
            if before is None or version < before:
                found.update(dict.fromkeys(map(int, parts.split()), version))
        return found

    def read(self, before: int | None = None, only: list[int] | None = None) -> DataFrame:
        """The newest committed rows, optionally of some parts ``only``."""
        folders = [os.path.join(self.versions.path(version), f"part={part}")
                   for part, version in self.newest(before).items() if only is None or part in only]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def write(self, rows: DataFrame, version: int, parts: list[int]) -> None:
        """Commit ``rows`` as all that ``parts`` hold; each of these parts must have a row."""
        if not parts:
            return
        (rows.select(*self.schema.fieldNames()).withColumn("part", self.part()).hint("rebalance", "part")
         .write.mode("overwrite").partitionBy("part").parquet(self.versions.path(version)))
        self.versions.commit(version, " ".join(map(str, parts)))
