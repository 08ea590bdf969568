"""The banded VAT return layouts: from audit report runs, from the ledger, from templates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.functions.bands import UNKNOWN_BAND
from vatledger.operators.audit import detail_rows, enrich_audit_rows
from vatledger.operators.bands import band_totals, classify_bands
from vatledger.operators.flags import invoice_flags
from vatledger.operators.maintenance import restated_sales
from vatledger.operators.layout import band_layout, number_rows
from vatledger.operators.scope import Scope
from vatledger.operators.templates import classify_by_template, classify_lines_by_template
from vatledger.plans.box_totals import classified_ledger, with_period
from vatledger.session import materialize
from vatledger.sources.ledger import Ledger

RETURN_COLUMNS = [
    "group_ord", "kind_ord", "row_kind", "row_seq", "label", "bold", "band", "posting_date",
    "account", "voucher_type", "voucher_no", "party_type", "party", "remarks",
    "net_amount", "tax_amount", "gross_amount", "is_fixed_asset", "is_overseas",
]
LEDGER_RETURN_COLUMNS = RETURN_COLUMNS[:14] + ["tax_rate"] + RETURN_COLUMNS[14:]
TEMPLATE_RETURN_COLUMNS = [
    "group_ord", "kind_ord", "row_kind", "row_seq", "label", "bold", "band", "voucher_type",
    "voucher_no", "posting_date", "party_type", "party", "account", "remarks",
    "taxes_and_charges", "is_fixed_asset", "is_overseas", "is_zero_rated", "is_bad_debt_cf",
    "net_total", "total_taxes_and_charges", "grand_total",
]
TEMPLATE_AMOUNTS = ("net_total", "total_taxes_and_charges", "grand_total")


def vat_return(ledger: Ledger) -> DataFrame:
    """One banded return per audit report run, with flags attached and unboxed rows last.

    Flags come from all submitted invoices. Every report gets its 27 layout rows, even
    without details; details keep their row number and get ``posting_date`` as a date.
    """
    audit = ledger.vat_audit_row
    details = detail_rows(audit).withColumn("posting_date", F.col("posting_date").try_cast("date"))
    classified = materialize(classify_bands(enrich_audit_rows(details, invoice_flags(ledger))))
    reports = audit.select("report_id").distinct()
    return band_layout(classified, ["report_id"], ["report_id", *RETURN_COLUMNS], groups=reports)


def _numbered_ledger_details(classified: DataFrame, by: list[str]) -> DataFrame:
    return number_rows(classified, by, "posting_date",
                       [F.col("voucher_no"), F.col("tax_rate").desc()])


def vat_return_from_ledger(ledger: Ledger, scope: Scope) -> DataFrame:
    """The banded return of one scope, with audit details made from the ledger.

    Details are numbered across the whole return by date, voucher and rate (highest
    first). A scope without details gives an empty result with the same schema.
    """
    classified = classified_ledger(ledger, scope).withColumn("_return", F.lit(1))
    numbered = _numbered_ledger_details(classified, ["_return"])
    return band_layout(numbered, ["_return"], ["_return", *LEDGER_RETURN_COLUMNS]).drop("_return")


def vat_returns_all_periods(ledger: Ledger, scope: Scope | None = None) -> DataFrame:
    """The ledger-based return of every company and two-month period in one job.

    Flags do not depend on the scope, so one classification serves all periods; each
    return is numbered and framed separately, keyed by company and period. A
    ``scope`` limits the job to the periods it covers, e.g. to rerun one period.
    """
    classified = with_period(classified_ledger(ledger, scope))
    by = ["company", "period_start"]
    numbered = _numbered_ledger_details(classified, by)
    return band_layout(numbered, by, [*by, *LEDGER_RETURN_COLUMNS])


def _template_layout(numbered: DataFrame, classified: DataFrame) -> DataFrame:
    """Frame the numbered boxed invoices; the layout appears whenever any invoice was
    classified, even if all of them are ``Unknown``."""
    groups = classified.select(F.lit(1).alias("_return")).distinct()
    return band_layout(numbered.withColumn("_return", F.lit(1)), ["_return"],
                       ["_return", *TEMPLATE_RETURN_COLUMNS], groups=groups,
                       amounts=TEMPLATE_AMOUNTS).drop("_return")


def _known(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("band") != UNKNOWN_BAND)


def template_return(ledger: Ledger, scope: Scope) -> DataFrame:
    """The nine-box return from invoices and tax templates, one row per invoice.

    Invoices are numbered per box by date then voucher; ``Unknown`` invoices are left out.
    """
    rows = materialize(classify_by_template(ledger, scope))
    numbered = number_rows(_known(rows), ["band_ord"], "posting_date", [F.col("voucher_no")])
    return _template_layout(numbered, rows)


def template_return_line_grain(ledger: Ledger, scope: Scope) -> DataFrame:
    """The template return at line grain, repeating header totals once per known-item line.

    Rows tied on date, voucher and asset flag are identical in every output column, so
    the line name only makes the numbering deterministic.
    """
    rows = materialize(classify_lines_by_template(ledger, scope))
    numbered = number_rows(_known(rows), ["band_ord"], "posting_date",
                           [F.col("voucher_no"), F.col("is_fixed_asset").asc_nulls_first(),
                            F.col("line_name")])
    return _template_layout(numbered, rows)


def template_band_totals(ledger: Ledger) -> DataFrame:
    """Template-based box figures per company and period, ``Unknown`` kept as box 10."""
    rows = with_period(classify_by_template(ledger, None, extra=("company",)))
    totals = band_totals(rows, ["company", "period_start"], amounts=TEMPLATE_AMOUNTS,
                         count_name="invoices")
    return totals.select(
        "company", "period_start", "band_ord",
        F.when(F.col("band_ord") == 10, F.lit(UNKNOWN_BAND)).otherwise(F.col("band_label")).alias("band"),
        "invoices", *TEMPLATE_AMOUNTS)


def vat_returns_restated(ledger: Ledger) -> DataFrame:
    """Every company's period returns with bad-debt flags brought up to date from the log.

    The same layout as :func:`vat_returns_all_periods`, computed on the ledger whose
    sales invoices carry their latest logged bad-debt flag, so a filed return can be
    set beside its restated form.
    """
    restated = restated_sales(ledger.sales_invoice, ledger.bad_debt_change)
    return vat_returns_all_periods(ledger.with_tables(sales_invoice=restated))
