"""Box figures over time: period-on-period change, year to date, restatement and payable VAT."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatledger.functions.bands import UNBANDED_ORD, audit_row_rules, band_code_of
from vatledger.functions.columns import SALES_INVOICE
from vatledger.operators.audit import flagged_audit_ledger
from vatledger.operators.bands import band_totals, classify_bands
from vatledger.operators.maintenance import bad_debt_restatement
from vatledger.plans.box_totals import BOX_COLUMNS, audit_box_totals, with_period
from vatledger.sources.ledger import Ledger
from vatledger.sources.schemas import MONEY_SUM


def box_totals_period_change(by_period: DataFrame) -> DataFrame:
    """Each box's tax against the same box of the company's previous two-month period.

    The previous period is found by an equi-join on ``period_start`` shifted by two
    months, so a missing period reads as 0 rather than as the last period present.
    """
    prev = by_period.select("company", "band_ord",
                            F.add_months("period_start", 2).alias("period_start"),
                            F.col("tax_amount").alias("prev_tax"))
    joined = by_period.join(prev, ["company", "band_ord", "period_start"], "left")
    prev_tax = F.coalesce("prev_tax", F.lit(0)).cast(MONEY_SUM)
    return joined.select(
        "company", "period_start", "band_ord", "net_amount", "tax_amount",
        prev_tax.alias("prev_tax"),
        (F.col("tax_amount") - prev_tax).cast("decimal(29,2)").alias("tax_change"))


def box_totals_year_to_date(by_period: DataFrame) -> DataFrame:
    """Running box figures within each calendar year, period by period.

    The window runs over the already aggregated table (at most six periods per
    company, box and year), never over ledger rows.
    """
    w = (Window.partitionBy("company", "band_ord", F.year("period_start"))
         .orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0))
    return by_period.select(
        "company", "period_start", "band_ord",
        F.sum("rows").over(w).cast("bigint").alias("ytd_rows"),
        F.sum("net_amount").over(w).cast(MONEY_SUM).alias("ytd_net"),
        F.sum("tax_amount").over(w).cast(MONEY_SUM).alias("ytd_tax"))


def restated_classified_ledger(ledger: Ledger) -> DataFrame:
    """Audit-ledger rows boxed twice: with stored flags and with restated bad-debt flags.

    Only the sales bad-debt flag differs, so the rows and flags come from one pass
    over the lines and the restated value is attached per sales invoice;
    ``band_ord`` is the restated box and ``stored_band_ord`` the original one.
    """
    restated = bad_debt_restatement(ledger.sales_invoice, ledger.bad_debt_change).select(
        F.lit(SALES_INVOICE).alias("voucher_type"), F.col("name").alias("voucher_no"),
        F.col("is_bad_debt_cf").alias("_restated"))
    rows = flagged_audit_ledger(ledger).join(restated, ["voucher_type", "voucher_no"], "left")
    rows = rows.withColumn(
        "restated_bad_debt",
        F.when(F.col("flags_matched") & (F.col("voucher_type") == SALES_INVOICE), F.col("_restated"))
        .otherwise(F.col("is_bad_debt_cf"))).drop("_restated")
    stored = classify_bands(rows).withColumnRenamed("band_ord", "stored_band_ord").drop("band", "band_label")
    return classify_bands(stored, audit_row_rules(is_bad_debt="restated_bad_debt"))


def vat_box_totals_restated(ledger: Ledger) -> DataFrame:
    """Per-period box figures with bad-debt flags brought up to date, and rows moved in."""
    rows = with_period(restated_classified_ledger(ledger))
    moved = ~F.coalesce("band_ord", F.lit(UNBANDED_ORD)).eqNullSafe(
        F.coalesce("stored_band_ord", F.lit(UNBANDED_ORD)))
    totals = band_totals(rows.withColumn("_moved", moved.cast("decimal(18,2)")),
                         ["company", "period_start"],
                         amounts=("net_amount", "tax_amount", "gross_amount", "_moved"))
    return totals.withColumnRenamed("band_label", "label").select(
        "company", "period_start", *BOX_COLUMNS, F.col("_moved").cast("bigint").alias("moved_rows"))


def vat_payable(ledger: Ledger) -> DataFrame:
    """VAT payable (or refundable) per company and two-month period.

    Output tax is the tax charged on the sales of boxes 1, 1A and 17, input tax that of the
    purchase boxes 14 to 15A, and bad-debt relief the tax of box 17, all with restated
    bad-debt flags. A bad debt's tax was charged and is given back, so it nets to zero.
    ``vat_payable`` = output - input - relief; a negative figure is a refund.
    ``unboxed_output_tax`` is tax on sales that fit no box, such as taxed exports; it is
    listed for review and not part of the result.
    """
    rows = with_period(restated_classified_ledger(ledger))
    o = F.col("band_ord")
    tax = F.col("tax_amount")
    agg = rows.groupBy("company", "period_start").agg(
        F.sum(F.when(o.isin(1, 2, 9), tax).otherwise(0)).cast(MONEY_SUM).alias("output_tax"),
        F.sum(F.when(o.isin(5, 6, 7, 8), tax).otherwise(0)).cast(MONEY_SUM).alias("input_tax"),
        F.sum(F.when(o == 9, tax).otherwise(0)).cast(MONEY_SUM).alias("bad_debt_relief"),
        F.sum(F.when(o.isNull() & (F.col("voucher_type") == SALES_INVOICE), tax).otherwise(0))
        .cast(MONEY_SUM).alias("unboxed_output_tax"),
    )
    payable = (F.col("output_tax") - F.col("input_tax") - F.col("bad_debt_relief")).cast("decimal(30,2)")
    return agg.select(
        "company", "period_start", "output_tax", "input_tax", "bad_debt_relief",
        "unboxed_output_tax", payable.alias("vat_payable"),
        F.when(payable >= 0, F.lit("payable")).otherwise(F.lit("refundable")).alias("position"))


def audit_run_revisions(ledger: Ledger) -> DataFrame:
    """Box figures of each company-period's first audit run against its latest revision.

    A revision run repeats the vouchers of the first run and adds late ones; its
    ``report_id`` is the first run's with a ``-R<n>`` suffix. Per base run and box:
    the first run's rows, net and tax, the latest run's, and the tax added since.
    Only base runs that have a revision appear.
    """
    totals = audit_box_totals(ledger)
    pattern = r"^(.*?)(-R(\d+))?$"
    runs = totals.select(
        "*",
        F.regexp_extract("report_id", pattern, 1).alias("base_report_id"),
        F.coalesce(F.regexp_extract("report_id", pattern, 3).try_cast("int"), F.lit(1)).alias("revision"))
    latest_rev = runs.groupBy("base_report_id").agg(F.max("revision").alias("revision")).where(
        F.col("revision") > 1)
    first = runs.where(F.col("revision") == 1).select(
        "base_report_id", "band_ord", "band", "band_label", F.col("rows").alias("first_rows"),
        F.col("net_amount").alias("first_net"), F.col("tax_amount").alias("first_tax"))
    latest = runs.join(latest_rev, ["base_report_id", "revision"], "inner").select(
        "base_report_id", "band_ord", F.col("report_id").alias("latest_report_id"),
        F.col("rows").alias("latest_rows"), F.col("net_amount").alias("latest_net"),
        F.col("tax_amount").alias("latest_tax"))
    both = latest.join(first, ["base_report_id", "band_ord"], "left")
    zero = F.lit(0).cast(MONEY_SUM)
    return both.select(
        "base_report_id", "latest_report_id", "band_ord", band_code_of("band_ord").alias("band"),
        F.coalesce("first_rows", F.lit(0)).cast("bigint").alias("first_rows"),
        F.coalesce("first_net", zero).alias("first_net"), F.coalesce("first_tax", zero).alias("first_tax"),
        "latest_rows", "latest_net", "latest_tax",
        (F.col("latest_tax") - F.coalesce("first_tax", zero)).cast("decimal(29,2)").alias("tax_added"))
