"""Cross-checks between audit report runs, the ledger and the two classifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.functions.bands import BANDS, UNKNOWN_BAND
from vatledger.operators.analytics import band_list
from vatledger.operators.audit import audit_ledger, detail_rows
from vatledger.operators.scope import Scope
from vatledger.operators.templates import classify_by_template
from vatledger.plans.box_totals import classified_ledger
from vatledger.sources.ledger import Ledger
from vatledger.sources.schemas import MONEY_SUM


def audit_ledger_reconciliation(ledger: Ledger) -> DataFrame:
    """Per voucher: reported but unknown, never reported, or reported with other amounts.

    Both sides are first reduced to one row per voucher (and report), so the full
    outer join is one-to-one per voucher.
    """
    book = audit_ledger(ledger, extra=()).groupBy("voucher_type", "voucher_no").agg(
        F.sum("net_amount").cast(MONEY_SUM).alias("ledger_net"),
        F.sum("tax_amount").cast(MONEY_SUM).alias("ledger_tax"))
    reported = detail_rows(ledger.vat_audit_row).groupBy("report_id", "voucher_type", "voucher_no").agg(
        F.sum(F.coalesce("net_amount", F.lit(0))).cast(MONEY_SUM).alias("rep_net"),
        F.sum(F.coalesce("tax_amount", F.lit(0))).cast(MONEY_SUM).alias("rep_tax"))
    per_report = reported.join(book, ["voucher_type", "voucher_no"], "left")
    bad = F.coalesce((F.col("rep_net") != F.col("ledger_net"))
                     | (F.col("rep_tax") != F.col("ledger_tax")), F.lit(False))
    reports = per_report.groupBy("voucher_type", "voucher_no").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_if(bad).alias("bad_reports"))
    both = book.join(reports, ["voucher_type", "voucher_no"], "full")
    status = (F.when(F.col("n_reports").isNull(), F.lit("missing"))
              .when(F.col("ledger_net").isNull(), F.lit("unknown"))
              .when(F.col("bad_reports") > 0, F.lit("mismatch"))
              .otherwise(F.lit("ok")))
    return both.select(
        "voucher_type", "voucher_no", status.alias("status"), "ledger_net", "ledger_tax",
        F.coalesce("n_reports", F.lit(0)).cast("bigint").alias("n_reports"),
        F.coalesce("bad_reports", F.lit(0)).cast("bigint").alias("bad_reports"))


def _label_to_code():
    expr = F.when(F.col("band") == UNKNOWN_BAND, F.lit(UNKNOWN_BAND))
    for b in BANDS:
        expr = expr.when(F.col("band") == b.label, F.lit(b.code))
    return expr


def live_vs_template_bands(ledger: Ledger, scope: Scope) -> DataFrame:
    """Per in-scope invoice: boxes of its audit rows against its template box."""
    live = classified_ledger(ledger, scope).groupBy("voucher_type", "voucher_no").agg(
        band_list().alias("live_bands"))
    template = classify_by_template(ledger, scope).select(
        "voucher_type", "voucher_no", _label_to_code().alias("template_band"))
    both = live.join(template, ["voucher_type", "voucher_no"], "full")
    bands = F.coalesce("live_bands", F.array().cast("array<string>"))
    return both.select(
        "voucher_type", "voucher_no", bands.alias("live_bands"), "template_band",
        F.coalesce(bands == F.array(F.col("template_band")), F.lit(False)).alias("agree"))
