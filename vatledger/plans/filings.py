"""Filed returns: the current audit runs of a company and period, and the ledger beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.functions.columns import money_sum, period_start
from vatledger.plans.box_totals import audit_box_totals, vat_box_totals_by_period
from vatledger.sources.ledger import Ledger
from vatledger.sources.schemas import MONEY_SUM


def current_runs(vat_audit_run: DataFrame) -> DataFrame:
    """The audit runs that no other run replaces."""
    replaced = vat_audit_run.where(F.col("replaces") != F.col("report_id")).select(F.col("replaces").alias("report_id"))
    return vat_audit_run.join(replaced, "report_id", "left_anti")


def audit_vs_ledger_box_totals(ledger: Ledger) -> DataFrame:
    """Per company, period and box: the filed figures, the ledger's figures now, and what they differ by.

    Filed figures are those of all current runs of the period added up. Both sides bring ten
    rows for each company and period, so stacking and summing them fills a missing side with 0.
    """
    runs = current_runs(ledger.vat_audit_run).select("report_id", "company", period_start("from_date").alias("period_start"))
    filed = audit_box_totals(ledger).withColumnRenamed("band_label", "label").join(runs, "report_id")
    booked = vat_box_totals_by_period(ledger)
    keys = ["company", "period_start", "band_ord", "band", "label"]
    figures = {"rows": "rows", "net_amount": "net", "tax_amount": "tax"}
    none = F.lit(None)
    both = filed.select(*keys, *[F.col(c).alias(f"filed_{n}") for c, n in figures.items()],
                        *[none.cast(filed.schema[c].dataType).alias(f"ledger_{n}") for c, n in figures.items()]).unionByName(
        booked.select(*keys, *[none.cast(booked.schema[c].dataType).alias(f"filed_{n}") for c, n in figures.items()],
                      *[F.col(c).alias(f"ledger_{n}") for c, n in figures.items()]))
    sums = [total for side in ("filed", "ledger") for total in (
        F.coalesce(F.sum(f"{side}_rows"), F.lit(0)).cast("bigint").alias(f"{side}_rows"),
        money_sum(f"{side}_net").alias(f"{side}_net"), money_sum(f"{side}_tax").alias(f"{side}_tax"))]
    return both.groupBy(*keys).agg(*sums).select(
        "*", *[(F.col(f"ledger_{n}") - F.col(f"filed_{n}")).cast(MONEY_SUM).alias(f"{n}_diff") for n in ("net", "tax")])
