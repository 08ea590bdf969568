"""Reading the ledger tables with their declared schemas.

A :class:`Ledger` bundles the tables that the jobs read. It is just a set of
lazy DataFrames: building one reads only parquet footers, never data, so jobs can
be composed freely and Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vatledger.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table does not carry a declared column with its declared type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one parquet file or folder each)."""
    return os.path.join(root, f"{name}.parquet")


def check_schema(found, declared, name: str) -> None:
    """Raise :class:`SchemaMismatch` when ``found`` lacks or retypes a declared column."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# Tables whose stored schema this application has already checked, by location.
_CHECKED: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, root: str, name: str, strict: bool = True) -> DataFrame:
    """Read one ledger table with its declared schema.

    With ``strict`` the file's own schema (footer metadata only) is compared first, so a
    column of the wrong type fails here instead of being coerced or nulled later. A
    location is checked once per application.
    """
    declared = schemas.TABLES[name]
    path = table_path(root, name)
    key = (spark.sparkContext.applicationId, path)
    if strict and key not in _CHECKED:
        check_schema(spark.read.parquet(path).schema, declared, name)
        _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


TABLE_NAMES = tuple(schemas.TABLES)


class Ledger:
    """The tables behind a VAT return, as lazy DataFrames.

    A ledger loaded from a folder reads each table (and checks its footer schema) only
    when a job first uses it, so a job touching two tables never opens the others.
    """

    def __init__(self, spark: SparkSession | None = None, root: str | None = None,
                 strict: bool = True, **tables: DataFrame):
        unknown = set(tables) - set(TABLE_NAMES)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._spark, self._root, self._strict = spark, root, strict
        self._tables: dict[str, DataFrame] = dict(tables)
        if root is None and set(tables) != set(TABLE_NAMES):
            raise TypeError("a ledger without a folder needs every table")

    @classmethod
    def load(cls, spark: SparkSession, root: str, strict: bool = True) -> "Ledger":
        """A ledger reading its tables from ``root`` with their declared schemas."""
        return cls(spark, root, strict)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._root, name, self._strict)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.table(name)
        raise AttributeError(name)

    def with_tables(self, **tables: DataFrame) -> "Ledger":
        """A copy with some tables replaced, e.g. restated invoices or a stream batch."""
        return Ledger(self._spark, self._root, self._strict, **{**self._tables, **tables})

    @property
    def spark(self) -> SparkSession:
        return self._spark or next(iter(self._tables.values())).sparkSession

    def invoices(self, side: str) -> DataFrame:
        return self.sales_invoice if side == "Sales" else self.purchase_invoice

    def lines(self, side: str) -> DataFrame:
        return self.sales_invoice_item if side == "Sales" else self.purchase_invoice_item
