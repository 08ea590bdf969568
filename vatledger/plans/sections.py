"""Audit reports by section: regrouping raw runs, and producing runs from the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatledger.functions.columns import SALES_INVOICE, period_start
from vatledger.operators.audit import audit_ledger
from vatledger.operators.layout import DETAIL, ROW_KINDS, frame_rows, number_rows
from vatledger.operators.lines import voucher_details
from vatledger.operators.sections import (
    attach_voucher_details, fill_sections, section_order, subsection_labels, tag_row_kinds,
)
from vatledger.operators.sequence import DEFAULT_BLOCK
from vatledger.sources.ledger import Ledger
from vatledger.sources.schemas import MONEY_SUM

AMOUNTS = ["net_amount", "tax_amount", "gross_amount"]
SECTION_REPORT_COLUMNS = [
    "report_id", "group_ord", "kind_ord", "row_kind", "row_seq", "label", "section",
    "sub_section", "posting_date", "account", "voucher_type", "voucher_no", "party_type",
    "party", "remarks", "taxes_and_charges", "is_fixed_asset", *AMOUNTS,
]
AUDIT_REPORT_COLUMNS = [
    "company", "period_start", "group_ord", "kind_ord", "row_kind", "row_seq", "label",
    "posting_date", "account", "voucher_type", "voucher_no", "party_type", "party", "remarks",
    *AMOUNTS,
]


def labelled_details(ledger: Ledger, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Detail rows of every run with section, section rank, template, asset flag, sub-section."""
    filled = fill_sections(tag_row_kinds(ledger.vat_audit_row), block)
    attached = attach_voucher_details(filled, voucher_details(ledger))
    labelled = subsection_labels(attached, ledger.company)
    return labelled.join(section_order(filled), ["report_id", "section"], "inner")


def numbered_groups(details: DataFrame) -> DataFrame:
    """Per report, number the (section rank, sub-section) groups in print order.

    The window runs over the small table of distinct groups, not over detail rows.
    """
    groups = details.groupBy("report_id", "section_rank", "sub_section").agg(
        *[F.sum(F.coalesce(F.col(a), F.lit(0))).cast(MONEY_SUM).alias(a) for a in AMOUNTS])
    w = Window.partitionBy("report_id").orderBy("section_rank", "sub_section")
    return groups.withColumn("group_ord", F.row_number().over(w))


def section_report(ledger: Ledger, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Each run regrouped into capital-goods, export and plain sub-sections with their own totals."""
    details = labelled_details(ledger, block)
    groups = numbered_groups(details)
    rows = details.join(groups.select("report_id", "section_rank", "sub_section", "group_ord"),
                        ["report_id", "section_rank", "sub_section"], "inner")
    detail_out = rows.select(
        "report_id", "group_ord", F.lit(DETAIL).alias("kind_ord"),
        F.lit(ROW_KINDS[DETAIL]).alias("row_kind"), "row_seq",
        F.lit(None).cast("string").alias("label"), "section", "sub_section",
        F.col("posting_date").try_cast("date").alias("posting_date"), "account", "voucher_type",
        "voucher_no", "party_type", "party", "remarks", "taxes_and_charges", "is_fixed_asset",
        *[F.col(a).cast(MONEY_SUM).alias(a) for a in AMOUNTS])
    layout = frame_rows(
        groups, ["report_id", "group_ord"], F.col("sub_section"),
        F.concat(F.lit("Total "), F.col("sub_section")), AMOUNTS, SECTION_REPORT_COLUMNS,
        detail_out)
    return detail_out.unionByName(layout)


def group_breaks(section_rows: DataFrame) -> DataFrame:
    """First and last detail of each sub-section group, from group bounds instead of a window."""
    details = section_rows.where(F.col("kind_ord") == DETAIL)
    bounds = details.groupBy("report_id", "group_ord").agg(
        F.min("row_seq").alias("_first"), F.max("row_seq").alias("_last"))
    return details.join(bounds, ["report_id", "group_ord"], "inner").select(
        "report_id", "row_seq", "group_ord",
        (F.col("row_seq") == F.col("_first")).alias("is_first"),
        (F.col("row_seq") == F.col("_last")).alias("is_last"))


def section_caption(voucher_type, tax_rate):
    side = F.when(voucher_type == SALES_INVOICE, F.lit("Sales at ")).otherwise(F.lit("Purchases at "))
    return F.concat(side, tax_rate.cast("string"), F.lit("%"))


def audit_report(ledger: Ledger) -> DataFrame:
    """The VAT audit report of every company and two-month period, from the ledger.

    Sections are one per side and tax rate, sales first and the highest rate first;
    rows are numbered within a section by date and voucher. The sections are summed from
    the numbered rows, which are stored, so the ledger is read once.
    """
    by = ["company", "period_start"]
    rows = audit_ledger(ledger).withColumn("period_start", period_start("posting_date"))
    rows = rows.withColumn("_sales_first", (F.col("voucher_type") != SALES_INVOICE).cast("int"))
    numbered = number_rows(rows, [*by, "voucher_type", "tax_rate"], "posting_date", [F.col("voucher_no")])
    sections = numbered.groupBy(*by, "_sales_first", "voucher_type", "tax_rate").agg(
        *[F.sum(a).cast(MONEY_SUM).alias(a) for a in AMOUNTS])
    w = Window.partitionBy(*by).orderBy("_sales_first", F.col("tax_rate").desc())
    sections = sections.withColumn("group_ord", F.row_number().over(w))
    keyed = numbered.join(sections.select(*by, "voucher_type", "tax_rate", "group_ord"),
                          [*by, "voucher_type", "tax_rate"], "inner")
    detail_out = keyed.select(
        *by, "group_ord", F.lit(DETAIL).alias("kind_ord"), F.lit(ROW_KINDS[DETAIL]).alias("row_kind"),
        "row_seq", F.lit(None).cast("string").alias("label"), "posting_date", "account",
        "voucher_type", "voucher_no", "party_type", "party", "remarks", *AMOUNTS)
    layout = frame_rows(
        sections, [*by, "group_ord"], section_caption(F.col("voucher_type"), F.col("tax_rate")),
        F.lit("Total"), AMOUNTS, AUDIT_REPORT_COLUMNS, detail_out)
    return detail_out.unionByName(layout)
