"""Plan checks: scope filters reach the parquet scan, columns are pruned, no Python runs per row."""

import pytest

from vatledger import jobs
from vatledger.operators.audit import audit_ledger, flagged_audit_ledger
from vatledger.operators.flags import invoice_flags
from vatledger.operators.scope import Scope
from vatledger.sources.ledger import Ledger

BATCH_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__]
PUBLISHING = {"vat_return", "vat_box_totals_by_period", "vat_returns_all_periods", "audit_report",
              "audit_row_intake", "ledger_intake", "flag_migration", "bad_debt_restatement"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scope_reaches_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = jobs.vat_box_totals(spark, sf0001, scope=Scope("Verdigris Tool Supply (Pty) Ltd",
                                                         "2023-03-01", "2023-04-30"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(docstatus), IsNotNull(company), IsNotNull(posting_date), " \
           "EqualTo(docstatus,1), EqualTo(company,Verdigris Tool Supply (Pty) Ltd), " \
           "GreaterThanOrEqual(posting_date,2023-03-01), LessThanOrEqual(posting_date,2023-04-30)" in plan


def test_line_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(jobs.vat_box_totals(spark, sf0001))
    line_scans = [ln for ln in plan.splitlines() if "sales_invoice_item.parquet" in ln]
    assert line_scans
    for scan in line_scans:
        assert "description" not in scan and "qty" not in scan


@pytest.mark.parametrize("rows", [flagged_audit_ledger, audit_ledger, invoice_flags])
def test_invoices_are_merged_with_lines_not_broadcast(spark, sf0001, rows):
    """A task's memory must not hold all invoices, however small their files look."""
    plan = plan_of(rows(Ledger.load(spark, sf0001), Scope("Verdigris Tool Supply (Pty) Ltd")))
    assert "SortMergeJoin [parent" in plan and "BroadcastHashJoin [parent" not in plan
    assert plan.count("REPARTITION_BY_NUM") == 2   # one of each side; adaptive execution leaves these as they are


def test_schema_mismatch_fails_at_read(spark, sf0001, work_dir):
    import os

    from vatledger.sources.ledger import SchemaMismatch, read_table

    # a made-up copy of the company table with a column of the wrong type
    folder = os.path.join(work_dir, "bad_ledger")
    df = read_table(spark, sf0001, "company")
    df.withColumn("date_of_incorporation", df.date_of_incorporation.cast("string")).write.parquet(
        os.path.join(folder, "company.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "company")
