"""A copy of the ledger whose invoices and lines lie together, in buckets by invoice name.

Every report joins lines with their invoice. On this copy the join and the sums per
invoice need no shuffle: bucket i of the lines holds just the lines of bucket i of the
invoices. It pays off when several reports read the same ledger.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from vatledger.session import location_digest
from vatledger.sources import schemas
from vatledger.sources.ledger import Ledger, table_path

BUCKETED_BY = {"sales_invoice": "name", "sales_invoice_item": "parent",
               "purchase_invoice": "name", "purchase_invoice_item": "parent"}


def store_in_buckets(ledger: Ledger, path: str, buckets: int) -> Ledger:
    """Write the invoices and lines of ``ledger`` in ``buckets`` buckets at the new folder ``path``.

    Choose as many buckets as make one about 128 MB of lines. The other tables stay where
    they are. Returns the ledger reading the buckets.
    """
    for table, key in BUCKETED_BY.items():
        (ledger.table(table).repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
         .option("path", table_path(path, table)).saveAsTable(_table_name(path, table)))
    return open_buckets(ledger, path, buckets)


def open_buckets(ledger: Ledger, path: str, buckets: int) -> Ledger:
    """``ledger`` with its invoices and lines read from the ``buckets`` stored at ``path``, also in another session."""
    spark: SparkSession = ledger.spark
    for table, key in BUCKETED_BY.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.TABLES[table].fields)
        location = os.path.abspath(table_path(path, table)) if ":/" not in path else table_path(path, table)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {_table_name(path, table)} ({columns}) USING parquet "
                  f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'")
    return ledger.with_tables(**{table: spark.table(_table_name(path, table)) for table in BUCKETED_BY})


def _table_name(path: str, table: str) -> str:
    return f"bucketed_{location_digest(path)}_{table}"
