"""Reading raw audit report runs: row kinds, sections, sub-sections and their totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatledger.functions.columns import nonempty, truthy
from vatledger.operators.sequence import DEFAULT_BLOCK, count_before, last_value_before
from vatledger.sources.schemas import MONEY_SUM

AMOUNTS = ("net_amount", "tax_amount", "gross_amount")
CAPITAL_GOODS = "Capital Goods "
EXPORT_MARK = "Export"


def tag_row_kinds(audit_rows: DataFrame) -> DataFrame:
    """Add ``row_kind`` and ``caption``, deciding by content rather than by position.

    A row with a voucher is a detail (even with zero net or no account); otherwise one
    with a net amount is a total; otherwise one with text in ``posting_date`` is a
    header; the rest are spacers. Headers and totals keep their text as ``caption``.
    """
    kind = (
        F.when(nonempty("voucher_no"), F.lit("detail"))
        .when(F.col("net_amount").isNotNull(), F.lit("total"))
        .when(nonempty("posting_date"), F.lit("header"))
        .otherwise(F.lit("spacer"))
    )
    return audit_rows.withColumn("row_kind", kind).withColumn(
        "caption", F.when(F.col("row_kind").isin("header", "total"), F.col("posting_date")))


def fill_sections(tagged: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Detail rows with ``section``: the caption of the nearest header above, or ``""``."""
    header_caption = F.when(F.col("row_kind") == "header", F.col("caption"))
    filled = last_value_before(tagged, ["report_id"], "row_seq", header_caption, "section", block)
    return filled.where(F.col("row_kind") == "detail").withColumn(
        "section", F.coalesce("section", F.lit("")))


def section_order(filled: DataFrame) -> DataFrame:
    """Rank each report's sections by their first detail; a repeated caption is one section.

    The ranking window runs over the small table of distinct sections, not over rows.
    """
    firsts = filled.groupBy("report_id", "section").agg(F.min("row_seq").alias("first_row_seq"))
    w = Window.partitionBy("report_id").orderBy("first_row_seq")
    return firsts.withColumn("section_rank", F.row_number().over(w))


def attach_voucher_details(details: DataFrame, voucher_details: DataFrame) -> DataFrame:
    """Each detail row once, with its voucher's template and asset flag (``matched``)."""
    vd = voucher_details.select("voucher_type", "voucher_no", "taxes_and_charges",
                                "is_fixed_asset", F.lit(True).alias("matched"))
    return (
        details.join(vd, ["voucher_type", "voucher_no"], "left")
        .withColumn("matched", F.coalesce("matched", F.lit(False)))
    )


def restrict_to_vouchers(voucher_details: DataFrame, audit_rows: DataFrame) -> DataFrame:
    """Voucher details of vouchers that appear in some audit report run, each once."""
    seen = audit_rows.where(nonempty("voucher_no")).select("voucher_type", "voucher_no")
    return voucher_details.join(seen, ["voucher_type", "voucher_no"], "left_semi")


def subsection_labels(rows: DataFrame, company: DataFrame) -> DataFrame:
    """Add ``sub_section``: capital goods, a named export template, or the plain section.

    An export template's name loses its `` - <abbr>`` suffix when the suffix is the
    abbreviation of some company; the abbreviations come from the company table by a
    join on the text after the last `` - ``, so no list of companies is built in.
    """
    abbrs = company.select(F.col("abbr").alias("_abbr")).distinct()
    tc = F.col("taxes_and_charges")
    with_suffix = rows.withColumn("_suffix", F.substring_index(tc, " - ", -1))
    joined = with_suffix.join(abbrs, with_suffix._suffix == abbrs._abbr, "left")
    trimmed = F.when(
        F.col("_abbr").isNotNull() & tc.endswith(F.concat(F.lit(" - "), F.col("_abbr"))),
        F.expr("substring(taxes_and_charges, 1, length(taxes_and_charges) - length(_abbr) - 3)"),
    ).otherwise(tc)
    label = (
        F.when(truthy("is_fixed_asset"), F.concat(F.lit(CAPITAL_GOODS), F.col("section")))
        .when(F.coalesce(tc.contains(EXPORT_MARK), F.lit(False)),
              F.concat(trimmed, F.lit(" "), F.col("section")))
        .otherwise(F.col("section"))
    )
    return joined.withColumn("sub_section", label).drop("_suffix", "_abbr")


def running_subtotals(tagged: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every total row with the sums of the detail rows it closes, beside its own figures.

    Each row is keyed by the number of total rows before it; a total's segment is the
    details sharing its key. Sums are then a plain aggregation per (report, key).
    """
    keyed = count_before(tagged, ["report_id"], "row_seq", F.col("row_kind") == "total",
                         "_segment", block)
    sums = (
        keyed.where(F.col("row_kind") == "detail")
        .groupBy("report_id", "_segment")
        .agg(F.count(F.lit(1)).alias("rows_summed"),
             *[F.sum(F.coalesce(F.col(a), F.lit(0))).cast(MONEY_SUM).alias(f"{a[:-7]}_sum")
               for a in AMOUNTS])
    )
    totals = keyed.where(F.col("row_kind") == "total")
    return totals.join(sums, ["report_id", "_segment"], "left").select(
        "report_id", "row_seq",
        F.coalesce("rows_summed", F.lit(0)).cast("bigint").alias("rows_summed"),
        *[F.coalesce(F.col(f"{a[:-7]}_sum"), F.lit(0)).cast(MONEY_SUM).alias(f"{a[:-7]}_sum")
          for a in AMOUNTS],
        *[F.col(a).alias(f"printed_{a[:-7]}") for a in AMOUNTS],
    )


def audit_row_intake(tagged: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per report: row kinds counted, detail date range, and totals or gross that disagree."""
    dates = F.when(F.col("row_kind") == "detail", F.col("posting_date").try_cast("date"))
    gross_off = (F.col("row_kind") == "detail") & (
        F.coalesce("gross_amount", F.lit(0)) != F.coalesce("net_amount", F.lit(0)) + F.coalesce("tax_amount", F.lit(0)))
    per_report = tagged.groupBy("report_id").agg(
        *[F.count_if(F.col("row_kind") == k).alias(f"n_{k}") for k in ("header", "detail", "total", "spacer")],
        F.min(dates).alias("first_date"), F.max(dates).alias("last_date"),
        F.count_if(gross_off).alias("n_bad_gross"),
    )
    subtotals = running_subtotals(tagged, block)
    off = None
    for a in ("net", "tax", "gross"):
        cond = F.coalesce(f"printed_{a}", F.lit(0)) != F.col(f"{a}_sum")
        off = cond if off is None else off | cond
    bad = subtotals.groupBy("report_id").agg(F.count_if(off).alias("n_bad_total"))
    return per_report.join(bad, "report_id", "left").select(
        "report_id", "n_header", "n_detail", "n_total", "n_spacer", "first_date", "last_date",
        F.coalesce("n_bad_total", F.lit(0)).cast("bigint").alias("n_bad_total"), "n_bad_gross")
