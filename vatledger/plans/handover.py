"""Getting ready to file, and handing the ledger to an auditor: one record per submitted invoice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatledger.functions.bands import UNBANDED_ORD, band_code_of
from vatledger.functions.columns import PURCHASE_INVOICE, line_tax
from vatledger.operators.invoices import SIDES, VOUCHER_TYPE, normalize_invoices
from vatledger.operators.lines import side_lines
from vatledger.operators.quality import duplicate_supplier_bills, flag_template_conflicts
from vatledger.plans.box_totals import classified_ledger, with_period
from vatledger.sources.ledger import Ledger
from vatledger.sources.schemas import MONEY_SUM

VOUCHER = ["voucher_type", "voucher_no"]
READINESS_CHECKS = ("no_lines", "no_known_item", "no_overseas_flag", "flag_conflict", "unboxed", "duplicate_bill")


def checked_invoices(ledger: Ledger) -> DataFrame:
    """Every submitted invoice with its period and the ``checks`` that it fails.

    - ``no_lines``: the invoice has no line at all
    - ``no_known_item``: none of its lines names an item, so its flags are lost
    - ``no_overseas_flag``: the flag is missing
    - ``flag_conflict``: the flag contradicts the tax template
    - ``unboxed``: an amount of it fits no box
    - ``duplicate_bill``: the supplier's bill is entered more than once

    The first, second and fifth come from one pass over the classified ledger.
    """
    boxed = classified_ledger(ledger).groupBy(*VOUCHER).agg(
        F.bool_or("flags_matched").alias("_known"), F.bool_or(F.col("band_ord").isNull()).alias("_unboxed"))
    conflicts = flag_template_conflicts(ledger).select(*VOUCHER, F.lit(True).alias("_conflict")).distinct()
    repeated = duplicate_supplier_bills(ledger).select(
        F.lit(PURCHASE_INVOICE).alias("voucher_type"), F.explode("vouchers").alias("voucher_no"), F.lit(True).alias("_repeated")).distinct()
    invoices = with_period(normalize_invoices(ledger, submitted_only=True)).select(
        *VOUCHER, "company", "posting_date", "period_start", "total_taxes_and_charges", F.col("is_overseas_cf").isNull().alias("_no_flag"))
    rows = invoices.join(boxed, VOUCHER, "left").join(conflicts, VOUCHER, "left").join(repeated, VOUCHER, "left")
    fails = [F.col("_known").isNull(), ~F.col("_known"), F.col("_no_flag"), F.col("_conflict"), F.col("_unboxed"), F.col("_repeated")]
    return rows.select(
        *VOUCHER, "company", "posting_date", "period_start", "total_taxes_and_charges",
        F.array_compact(F.array(*[F.when(f, F.lit(name)) for name, f in zip(READINESS_CHECKS, fails)])).alias("checks"))


def return_readiness(checked: DataFrame) -> DataFrame:
    """Per company, period and check: how many of the ``checked`` invoices fail it, and their tax."""
    def failing(check: str, value: Column) -> Column:
        return F.when(F.array_contains("checks", check), value)

    totals = checked.groupBy("company", "period_start").agg(F.array(*[
        F.struct(F.lit(c).alias("check"), F.count(failing(c, F.lit(1))).alias("invoices"),
                 F.coalesce(F.sum(failing(c, F.col("total_taxes_and_charges"))), F.lit(0)).cast(MONEY_SUM).alias("tax"))
        for c in READINESS_CHECKS]).alias("_checks"))
    return totals.select("company", "period_start", F.inline("_checks"))


def invoice_audit_file(ledger: Ledger) -> DataFrame:
    """One self-contained record per submitted invoice of either side.

    Beside the header it holds the invoice's lines, the boxes that its amounts fall in, the
    credit notes against it and the audit runs that reported it. Lists without entries are
    empty. Each list is gathered per invoice before it meets the header.
    """
    line = ["idx", "item_code", "item_name", "description", "qty", "rate", "net_amount", "tax_rate", "tax_amount"]
    items = ledger.item.select(F.col("name").alias("item_code"), "item_name")
    lines, notes = [], []
    for side in SIDES:
        rows = side_lines(ledger, side, "idx", "item_code", "description", "qty", "rate", "net_amount", "tax_rate")
        lines.append(rows.join(items, "item_code", "left"))
        notes.append(ledger.invoices(side).where("docstatus = 1 and is_return = 1 and return_against is not null").select(
            F.lit(VOUCHER_TYPE[side]).alias("voucher_type"), F.col("return_against").alias("voucher_no"), "name"))
    rows = lines[0].unionByName(lines[1]).withColumn("tax_amount", line_tax().cast(MONEY_SUM))
    ordered = F.sort_array(F.collect_list(F.struct("idx", "name", *line[1:])))
    lines = rows.groupBy("voucher_type", F.col("parent").alias("voucher_no")).agg(
        F.transform(ordered, lambda r: F.struct(*[r[c].alias(c) for c in line])).alias("lines"))
    box = F.struct(F.coalesce("band_ord", F.lit(UNBANDED_ORD)).alias("ord"), F.coalesce(band_code_of("band_ord"), F.lit("none")).alias("band"))
    boxes = classified_ledger(ledger).groupBy(*VOUCHER).agg(F.sort_array(F.collect_set(box))["band"].alias("boxes"))
    notes = notes[0].unionByName(notes[1]).groupBy(*VOUCHER).agg(F.sort_array(F.collect_list("name")).alias("credit_notes"))
    reports = ledger.vat_audit_row.where("voucher_no is not null").groupBy(*VOUCHER).agg(
        F.sort_array(F.collect_set("report_id")).alias("reports"))
    found = normalize_invoices(ledger, submitted_only=True)
    for part in (lines, boxes, notes, reports):
        found = found.join(part, VOUCHER, "left")
    return found.select(
        *VOUCHER, "company", "posting_date", "party_type", "party", "remarks", "net_total", "total_taxes_and_charges", "grand_total",
        *[F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("lines", "boxes", "credit_notes", "reports")])
