"""Stream consumers end where their batch twins do, across stops and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from vatledger import jobs
from vatledger.sources.ledger import read_table
from vatledger.streaming import jobs as stream_jobs


def split_table(spark, sf_dir, table, parts, work_dir):
    """Copy a table into ``parts`` files in a fresh folder, in its stored row order,
    so a stream can take it in several batches (a landing folder made for the test)."""
    out = os.path.join(work_dir, "landing", table)
    df = read_table(spark, sf_dir, table).withColumn("_pos", F.monotonically_increasing_id())
    n = df.count()
    size = max(1, -(-n // parts))
    for i in range(parts):
        chunk = df.where((F.col("_pos") >= F.lit(i * size)) & (F.col("_pos") < F.lit((i + 1) * size)))
        chunk.drop("_pos").coalesce(1).write.parquet(os.path.join(out, f"part-{i:03d}"))
    return out


def test_audit_box_totals_stream_survives_restart(spark, sf001, work_dir):
    landing = split_table(spark, sf001, "vat_audit_row", 4, work_dir)
    source = os.path.join(landing, "*")
    first = stream_jobs.audit_box_totals_stream(spark, sf001, source=source, files_per_batch=1,
                                                stop_after_batches=2, work_dir=work_dir)
    assert first.count() > 0
    final = stream_jobs.audit_box_totals_stream(spark, sf001, source=source, files_per_batch=1,
                                                work_dir=work_dir)
    again = stream_jobs.audit_box_totals_stream(spark, sf001, source=source, files_per_batch=1,
                                                work_dir=work_dir)
    expected = rows_of(jobs.audit_box_totals(spark, sf001).collect())
    assert rows_of(final.collect()) == expected
    assert rows_of(again.collect()) == expected


def test_bad_debt_restatement_stream_matches_batch(spark, sf001, work_dir):
    landing = split_table(spark, sf001, "bad_debt_change", 5, work_dir)
    source = os.path.join(landing, "*")
    stream_jobs.bad_debt_restatement_stream(spark, sf001, source=source, files_per_batch=1,
                                            stop_after_batches=3, work_dir=work_dir)
    final = stream_jobs.bad_debt_restatement_stream(spark, sf001, source=source, files_per_batch=2,
                                                    work_dir=work_dir)
    assert rows_of(final.collect()) == rows_of(jobs.bad_debt_restatement(spark, sf001).collect())


def test_box_totals_by_period_stream_takes_late_invoices(spark, sf001, work_dir):
    sources = {"Sales": os.path.join(split_table(spark, sf001, "sales_invoice", 3, work_dir), "*"),
               "Purchase": os.path.join(split_table(spark, sf001, "purchase_invoice", 2, work_dir), "*")}
    stream_jobs.box_totals_by_period_stream(spark, sf001, sources=sources, files_per_batch=1,
                                            stop_after_batches=1, work_dir=work_dir)
    final = stream_jobs.box_totals_by_period_stream(spark, sf001, sources=sources, files_per_batch=1,
                                                    work_dir=work_dir)
    expected = jobs.vat_box_totals_by_period(spark, sf001)
    assert final.columns == expected.columns
    assert rows_of(final.collect()) == rows_of(expected.collect())


def test_invoice_incremental_merge_resumes(spark, sf001, work_dir):
    partial = stream_jobs.invoice_incremental_merge(spark, sf001, batches=5, stop_after_batches=2,
                                                   work_dir=work_dir)
    full = stream_jobs.invoice_incremental_merge(spark, sf001, batches=5, work_dir=work_dir)
    expected = jobs.normalize_invoices(spark, sf001).join(
        jobs._normalize(jobs._ledger(spark, sf001), extra=("modified",)).select(
            "voucher_type", "voucher_no", "modified"), ["voucher_type", "voucher_no"])
    assert partial.count() < full.count()
    assert rows_of(full.collect()) == rows_of(expected.select(*full.columns).collect())


@pytest.mark.parametrize("batches", [1, 3])
def test_invoice_load_is_idempotent(spark, sf0001, batches, work_dir):
    once = stream_jobs.invoice_incremental_merge(spark, sf0001, batches=batches, work_dir=work_dir)
    twice = stream_jobs.invoice_incremental_merge(spark, sf0001, batches=batches, work_dir=work_dir)
    assert rows_of(once.collect()) == rows_of(twice.collect())


def test_compaction_keeps_the_merged_table(spark, sf0001, work_dir):
    from vatledger.streaming.jobs import compact_invoices, load_increment, merged_invoices
    ledger = stream_jobs.Ledger.load(spark, sf0001)
    invoices = stream_jobs.normalize_invoices(ledger, extra=("modified",))
    target = os.path.join(work_dir, "target")
    cuts = stream_jobs.invoice_batches(spark, invoices, 3)
    load_increment(spark, invoices, target, cuts[0])
    compact_invoices(spark, target, invoices.schema)
    for upto in cuts[1:]:
        load_increment(spark, invoices, target, upto)
    expected = rows_of(invoices.collect())
    assert rows_of(merged_invoices(spark, target, invoices.schema).collect()) == expected
    compact_invoices(spark, target, invoices.schema)
    assert rows_of(merged_invoices(spark, target, invoices.schema).collect()) == expected
    assert not load_increment(spark, invoices, target, cuts[-1])
