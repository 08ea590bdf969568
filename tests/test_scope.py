"""Scope bounds apply only when given; the default window goes back two calendar months."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vatledger import jobs
from vatledger.operators.scope import Scope, default_window
from vatledger.sources.ledger import Ledger


def test_no_bounds_keep_every_submitted_invoice(spark, sf001):
    ledger = Ledger.load(spark, sf001)
    submitted = sum(ledger.invoices(side).where(F.col("docstatus") == 1).count()
                    for side in ("Sales", "Purchase"))
    assert jobs.scope_filter(spark, sf001, scope=Scope()).count() == submitted
    assert jobs.scope_filter(spark, sf001, scope=Scope("", "", "")).count() == submitted


@pytest.mark.parametrize("as_of, start", [("2023-04-30", "2023-02-28"), ("2024-03-31", "2024-01-31"),
                                          ("2023-01-15", "2022-11-15"), ("2024-04-30", "2024-02-29")])
def test_default_window(spark, as_of, start):
    lo, hi = default_window(as_of)
    row = spark.range(1).select(lo.alias("lo"), hi.alias("hi")).first()
    assert row.lo == dt.date.fromisoformat(start) and row.hi == dt.date.fromisoformat(as_of)


def test_scope_bounds_are_inclusive(spark, sf001):
    scoped = jobs.scope_filter(spark, sf001, scope=Scope(None, "2023-03-01", "2023-03-01"))
    dates = {r.posting_date for r in scoped.collect()}
    assert dates == {dt.date(2023, 3, 1)}
