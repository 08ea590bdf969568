"""Box figures of the VAT return: per scope, per company and period, and restated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.functions.columns import period_start
from vatledger.operators.audit import detail_rows, enrich_audit_rows, flagged_audit_ledger
from vatledger.operators.bands import band_totals, classify_bands
from vatledger.operators.flags import invoice_flags
from vatledger.operators.scope import Scope
from vatledger.sources.ledger import Ledger

BOX_COLUMNS = ["band_ord", "band", "label", "rows", "net_amount", "tax_amount", "gross_amount"]


def classified_ledger(ledger: Ledger, scope: Scope | None = None) -> DataFrame:
    """Audit-ledger rows of the scope with their invoice flags and box.

    Flags are per invoice and do not depend on the scope beyond selecting invoices, so
    one pass over all submitted invoices serves every company and period at once.
    Unbanded rows keep a null ``band_ord``.
    """
    return classify_bands(flagged_audit_ledger(ledger, scope))


def with_period(df: DataFrame, date: str = "posting_date") -> DataFrame:
    return df.withColumn("period_start", period_start(date))


def vat_box_totals(ledger: Ledger, scope: Scope) -> DataFrame:
    """Always ten rows: the nine boxes of the scope's return and the unboxed remainder."""
    classified = classified_ledger(ledger, scope).withColumn("_all", F.lit(1))
    groups = ledger.spark.range(1).select(F.lit(1).alias("_all"))
    return (
        band_totals(classified, ["_all"], groups=groups)
        .withColumnRenamed("band_label", "label")
        .select(*BOX_COLUMNS)
    )


def vat_box_totals_by_period(ledger: Ledger, classified: DataFrame | None = None) -> DataFrame:
    """Ten box rows for every company and two-month period having audit-ledger rows."""
    if classified is None:
        classified = classified_ledger(ledger)
    return (
        band_totals(with_period(classified), ["company", "period_start"])
        .withColumnRenamed("band_label", "label")
        .select("company", "period_start", *BOX_COLUMNS)
    )


def audit_box_totals(ledger: Ledger) -> DataFrame:
    """Ten box rows for every audit report run that has detail rows."""
    details = detail_rows(ledger.vat_audit_row)
    classified = classify_bands(enrich_audit_rows(details, invoice_flags(ledger)))
    return band_totals(classified, ["report_id"]).select(
        "report_id", "band_ord", "band", "band_label", "rows", "net_amount", "tax_amount",
        "gross_amount")
