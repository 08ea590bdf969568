"""Block-wise scans over report rows equal plain windows, whatever the block size."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import rows_of
from vatledger.operators.layout import number_rows
from vatledger.operators.sections import fill_sections, running_subtotals, tag_row_kinds
from vatledger.operators.sequence import count_before, last_value_before
from vatledger.sources.ledger import read_table


@pytest.mark.parametrize("block", [1, 3, 17, 1 << 16])
def test_block_scans_match_windows(spark, odd, block):
    rows = tag_row_kinds(read_table(spark, odd, "vat_audit_row"))
    w = Window.partitionBy("report_id").orderBy("row_seq").rowsBetween(Window.unboundedPreceding, -1)
    header = F.when(F.col("row_kind") == "header", F.col("caption"))
    expected = rows.select("report_id", "row_seq",
                           F.last(header, ignorenulls=True).over(w).alias("v"),
                           F.coalesce(F.count_if(F.col("row_kind") == "total").over(w), F.lit(0)).alias("n"))
    got = count_before(last_value_before(rows, ["report_id"], "row_seq", header, "v", block),
                       ["report_id"], "row_seq", F.col("row_kind") == "total", "n", block)
    assert rows_of(got.select("report_id", "row_seq", "v", "n").collect()) == rows_of(expected.collect())


def test_section_scans_do_not_depend_on_block_size(spark, sf001):
    rows = tag_row_kinds(read_table(spark, sf001, "vat_audit_row"))
    assert rows_of(fill_sections(rows, 5).collect()) == rows_of(fill_sections(rows).collect())
    assert rows_of(running_subtotals(rows, 4).collect()) == rows_of(running_subtotals(rows).collect())


def test_number_rows_matches_row_number(spark, sf001):
    lines = read_table(spark, sf001, "sales_invoice_item").select("parent", "name", "idx")
    got = number_rows(lines.withColumn("g", F.length("parent") % 3), ["g"], "idx", [F.col("name")])
    w = Window.partitionBy("g").orderBy("idx", "name")
    expected = lines.withColumn("g", F.length("parent") % 3).withColumn("row_seq", F.row_number().over(w))
    cols = ["g", "name", "idx", "row_seq"]
    assert rows_of(got.select(*cols).collect()) == rows_of(expected.select(*cols).collect())


def test_one_hot_group_is_numbered_across_slices(spark):
    """A group holding almost every row is cut into slices and still numbered 1..n."""
    rows = spark.range(0, 40000).select(
        F.when(F.col("id") % 50 == 0, F.lit("cold")).otherwise(F.lit("hot")).alias("g"),
        (F.col("id") % 97).alias("day"), (F.col("id") * 7919 % 40000).alias("key"))
    got = number_rows(rows, ["g"], "day", [F.col("key")], parts=8)
    w = Window.partitionBy("g").orderBy("day", "key")
    expected = rows.withColumn("row_seq", F.row_number().over(w))
    cols = ["g", "day", "key", "row_seq"]
    assert rows_of(got.select(*cols).collect()) == rows_of(expected.select(*cols).collect())
    sliced = rows.repartitionByRange(8, "g", "day", "key").groupBy(F.spark_partition_id()).count()
    assert sliced.count() == 8
