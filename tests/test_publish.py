"""Published tables: a full rerun replaces the table, a partial one only what it covers."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from vatledger import jobs
from vatledger.session import location_digest
from vatledger.sources.publish import publish, read_published


def test_rerun_of_one_period_replaces_only_its_partition(spark, sf0001):
    full = jobs.vat_returns_all_periods(spark, sf0001)
    before = rows_of(full.collect())
    root = jobs._out(spark, "vat_returns_all_periods", sf0001).replace("file:", "")
    assert len(glob.glob(os.path.join(root, "v=*"))) == 1
    one = jobs.vat_returns_all_periods(spark, sf0001, company="Verdigris Tool Supply (Pty) Ltd",
                                       period_start="2023-03-01")
    assert rows_of(one.collect()) == before
    written = glob.glob(os.path.join(max(glob.glob(os.path.join(root, "v=*"))), "company=*", "period_start=*"))
    assert len(written) == 1 and "2023-03-01" in written[0]


ROWS = "company string, period_start date, net int"


def _figures(spark, *rows):
    return spark.createDataFrame([(c, dt.date.fromisoformat(p), n) for c, p, n in rows], ROWS)


def test_full_run_drops_what_has_left_the_input(spark, work_dir):
    keys = ["company", "period_start"]
    publish(_figures(spark, ("A (Pty) Ltd: x", "2023-01-01", 1), ("B", "2023-01-01", 2)), work_dir, keys)
    again = publish(_figures(spark, ("B", "2023-03-01", 3)), work_dir, keys)
    assert [r.net for r in again.collect()] == [3]


def test_partial_run_empties_a_period_that_has_no_rows_any_more(spark, work_dir):
    keys = ["company", "period_start"]
    publish(_figures(spark, ("A: x", "2023-01-01", 1), ("A: x", "2023-03-01", 2), ("B", "2023-01-01", 4)), work_dir, keys)
    one = spark.createDataFrame([("A: x", dt.date(2023, 1, 1))], keys)
    again = publish(_figures(spark, ("B", "2023-01-01", 0)).where("false"), work_dir, keys, one)
    assert sorted(r.net for r in again.collect()) == [2, 4]
    again = publish(_figures(spark, ("A: x", "2023-01-01", 8)), work_dir, keys, spark.createDataFrame([("A: x",)], keys[:1]))
    assert sorted(r.net for r in again.collect()) == [4, 8]


def test_a_failed_run_leaves_the_last_table_readable(spark, work_dir):
    keys = ["company", "period_start"]
    table = publish(_figures(spark, ("A", "2023-01-01", 1), ("B", "2023-01-01", 2)), work_dir, keys)
    broken = _figures(spark, ("A", "2023-01-01", 5)).withColumn("net", F.raise_error(F.lit("made up")).cast("int"))
    for only in (None, spark.createDataFrame([("A",)], keys[:1])):
        with pytest.raises(Exception, match="made up"):
            publish(broken, work_dir, keys, only)
        assert sorted(r.net for r in read_published(spark, work_dir, table.schema).collect()) == [1, 2]


def test_many_partial_runs_are_merged(spark, work_dir, monkeypatch):
    monkeypatch.setattr("vatledger.sources.publish.MOST_PARTIAL_RUNS", 2)
    keys = ["company", "period_start"]
    publish(_figures(spark, ("A", "2023-01-01", 1), ("B", "2023-01-01", 0)), work_dir, keys)
    for n in range(2, 6):
        table = publish(_figures(spark, ("A", "2023-01-01", n)), work_dir, keys, spark.createDataFrame([("A",)], keys[:1]))
        assert sorted(r.net for r in table.collect()) == [0, n]


def test_a_removed_report_leaves_the_published_return(spark, sf0001, work_dir):
    os.makedirs(work_dir)
    for name in os.listdir(sf0001):
        os.symlink(os.path.join(sf0001, name), os.path.join(work_dir, name))
    reports = {r.report_id for r in jobs.vat_return(spark, work_dir).select("report_id").distinct().collect()}
    gone = min(reports)
    rows = spark.read.parquet(os.path.join(sf0001, "vat_audit_row.parquet"))
    os.unlink(os.path.join(work_dir, "vat_audit_row.parquet"))
    rows.where(F.col("report_id") != gone).write.parquet(os.path.join(work_dir, "vat_audit_row.parquet"))
    left = {r.report_id for r in jobs.vat_return(spark, work_dir).select("report_id").distinct().collect()}
    assert left == reports - {gone}


def test_locations_given_as_uris_do_not_depend_on_the_working_folder(monkeypatch, tmp_path):
    before = location_digest("hdfs://store/ledger"), location_digest("/data/ledger/")
    monkeypatch.chdir(tmp_path)
    assert before == (location_digest("hdfs://store/ledger/"), location_digest("/data/ledger"))
