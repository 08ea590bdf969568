"""Keyed stream tables: what a batch rewrites, and totals that follow corrected invoices."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.test_streaming import split_table
from vatledger import jobs
from vatledger.plans.periods import vat_box_totals_restated
from vatledger.sources.ledger import Ledger
from vatledger.streaming import jobs as stream_jobs


def test_a_stopped_restatement_holds_the_changes_of_its_batches(spark, sf0001, work_dir):
    source = os.path.join(split_table(spark, sf0001, "bad_debt_change", 4, work_dir), "*")
    run = dict(source=source, files_per_batch=1, work_dir=work_dir)
    root = stream_jobs.stream_root(spark, "bad_debt_restatement", source, work_dir)
    stopped = stream_jobs.bad_debt_restatement_stream(spark, sf0001, stop_after_batches=2, **run)
    table = stream_jobs.restated_table(spark, root)
    assert len(table.versions.commits()) == 3   # the stored flags and two batches
    ledger = Ledger.load(spark, sf0001)
    seen = spark.read.schema(ledger.bad_debt_change.schema).parquet(*[source.replace("*", f"part-00{i}") for i in range(2)])
    expected = jobs.maintenance.bad_debt_restatement(ledger.sales_invoice, seen)
    assert rows_of(stopped.collect()) == rows_of(expected.collect())
    assert stream_jobs.bad_debt_restatement_stream(spark, sf0001, **run).where("changed").count() >= stopped.where("changed").count()


def test_a_batch_with_one_change_rewrites_one_part(spark, sf0001, work_dir):
    landing = os.path.join(work_dir, "landing")
    changes = Ledger.load(spark, sf0001).bad_debt_change
    name = Ledger.load(spark, sf0001).sales_invoice.agg(F.min("name")).first()[0]
    changes.limit(1).withColumn("name", F.lit(name)).withColumn("is_bad_debt_cf", F.lit(1)).coalesce(1).write.parquet(
        os.path.join(landing, "one"))
    source = os.path.join(landing, "*")
    result = stream_jobs.bad_debt_restatement_stream(spark, sf0001, source=source, work_dir=work_dir)
    table = stream_jobs.restated_table(spark, stream_jobs.stream_root(spark, "bad_debt_restatement", source, work_dir))
    assert [len(parts.split()) for _, parts in table.versions.commits()][1:] == [1]
    assert result.where("last_change_seq is not null").select("name", "is_bad_debt_cf").collect() == [(name, 1)]


@pytest.fixture()
def corrected(spark, sf0001, work_dir):
    """Landing folders in which some invoices arrive again: cancelled, moved to another period, or out of date."""
    sources = {}
    for kind, table, parts in (("Sales", "sales_invoice", 2), ("Purchase", "purchase_invoice", 2), ("Changes", "bad_debt_change", 3)):
        folder = split_table(spark, sf0001, table, parts, work_dir)
        if kind != "Changes":
            again = spark.read.parquet(os.path.join(folder, "part-000")).where("docstatus = 1").limit(40).withColumn(
                "_n", F.pmod(F.xxhash64("name"), F.lit(4)))
            day = F.expr("interval 1 day")
            again = again.withColumns({
                "docstatus": F.when(F.col("_n") == 0, 2).otherwise(F.col("docstatus")),
                "posting_date": F.when(F.col("_n") == 1, F.date_sub("posting_date", 70)).otherwise(F.col("posting_date")),
                "company": F.when(F.col("_n") == 3, "stale").otherwise(F.col("company")),
                "modified": F.when(F.col("_n") == 3, F.col("modified") - day).otherwise(F.col("modified") + day)})
            again.drop("_n").coalesce(1).write.parquet(os.path.join(folder, "part-002"))
        sources[kind] = os.path.join(folder, "*")
    return sources


def test_totals_equal_a_full_recomputation_after_every_batch(spark, sf0001, work_dir, corrected):
    run = dict(sources=corrected, files_per_batch=1, work_dir=work_dir)
    for batches in (1, 2, 3):
        got = stream_jobs.box_totals_with_corrections(spark, sf0001, stop_after_batches=1 if batches < 3 else None, **run)
        ledger = Ledger.load(spark, sf0001)
        arrived = {}
        for kind, table in (("Sales", "sales_invoice"), ("Purchase", "purchase_invoice"), ("Changes", "bad_debt_change")):
            files = [corrected[kind].replace("*", f"part-00{i}") for i in range(batches)]
            rows = spark.read.schema(ledger.table(table).schema).parquet(*files)
            if kind != "Changes":
                rows = rows.groupBy("name").agg(F.max_by(F.struct(*rows.columns), "modified").alias("r")).select("r.*")
            arrived[table] = rows
        expected = vat_box_totals_restated(ledger.with_tables(**arrived)).drop("moved_rows")
        assert got.columns == expected.columns
        assert rows_of(got.collect()) == rows_of(expected.collect())
    assert "stale" not in {r.company for r in got.select("company").distinct().collect()}
