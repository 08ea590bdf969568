"""Flag migration and bad-debt restatement change nothing when run on their own output."""

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.ledger_builder import frame
from vatledger.operators.maintenance import (
    add_flag_columns, bad_debt_restatement, rejected_changes, restated_sales,
)
from vatledger.sources.ledger import read_table


def test_migration_adds_missing_flags_and_is_idempotent(spark, odd):
    raw = read_table(spark, odd, "sales_invoice").drop("is_bad_debt_cf")
    once = add_flag_columns(raw, "sales_invoice")
    assert once.columns == raw.columns + ["is_bad_debt_cf"]
    assert once.where(F.col("is_bad_debt_cf") != 0).count() == 0
    twice = add_flag_columns(once, "sales_invoice")
    assert twice.columns == once.columns
    assert rows_of(twice.collect()) == rows_of(once.collect())
    kept = add_flag_columns(read_table(spark, odd, "purchase_invoice"), "purchase_invoice")
    assert kept.where(F.col("is_overseas_cf").isNull()).count() == \
        read_table(spark, odd, "purchase_invoice").where(F.col("is_overseas_cf").isNull()).count()


def test_restating_twice_changes_nothing(spark, sf001):
    sales = read_table(spark, sf001, "sales_invoice")
    changes = read_table(spark, sf001, "bad_debt_change")
    once = restated_sales(sales, changes)
    twice = restated_sales(once, changes)
    assert rows_of(twice.collect()) == rows_of(once.collect())
    result = bad_debt_restatement(once, changes).where(F.col("changed"))
    assert result.count() == 0


def test_late_and_repeated_changes(spark):
    # invented invoices and flag edits for the test
    sales = frame(spark, "sales_invoice", [
        {"name": "INV-1", "docstatus": 1, "is_bad_debt_cf": 0},
        {"name": "INV-2", "docstatus": 1, "is_bad_debt_cf": None},
    ])
    t = dt.datetime(2023, 1, 1)
    changes = frame(spark, "bad_debt_change", [
        {"change_seq": 5, "name": "INV-1", "is_bad_debt_cf": 1, "changed_at": t, "changed_by": "a"},
        {"change_seq": 9, "name": "INV-1", "is_bad_debt_cf": 0, "changed_at": t - dt.timedelta(days=9),
         "changed_by": "b"},
        {"change_seq": 9, "name": "INV-1", "is_bad_debt_cf": 0, "changed_at": t - dt.timedelta(days=9),
         "changed_by": "b"},
        {"change_seq": 11, "name": "inv-2", "is_bad_debt_cf": 1, "changed_at": t, "changed_by": "c"},
        {"change_seq": 12, "name": "INV-2", "is_bad_debt_cf": None, "changed_at": t, "changed_by": "c"},
    ])
    got = {r.name: r for r in bad_debt_restatement(sales, changes).collect()}
    assert got["INV-1"].is_bad_debt_cf == 0 and got["INV-1"].last_change_seq == 9
    assert not got["INV-1"].changed
    assert got["INV-2"].is_bad_debt_cf is None and got["INV-2"].last_change_seq is None
    reasons = sorted(r.reason for r in rejected_changes(sales, changes).collect())
    assert reasons == ["null_value", "repeated", "unknown_name"]
