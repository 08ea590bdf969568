"""Data checks on the ledger: lines and changes that point nowhere, and inconsistent records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.functions.columns import fold_case, fold_name, line_tax, money_sum, nonempty, strip_space
from vatledger.operators.invoices import PARTY_COLUMN, SIDES, VOUCHER_TYPE
from vatledger.operators.lines import distinct_lines
from vatledger.operators.maintenance import rejected_changes, valid_changes
from vatledger.operators.scope import scope_filter
from vatledger.session import materialize
from vatledger.sources.ledger import Ledger
from vatledger.sources.schemas import MONEY_SUM

OTHER_SIDE = {"Sales": "Purchase", "Purchase": "Sales"}


def _names(ledger: Ledger, side: str, alias: str = "parent") -> DataFrame:
    return ledger.invoices(side).select(F.col("name").alias(alias))


def orphan_invoice_lines(ledger: Ledger) -> DataFrame:
    """Distinct lines whose parent is no invoice of their side, with copies and other-side hint."""
    parts = []
    for side in SIDES:
        lines = ledger.lines(side)
        counted = lines.groupBy("name", "parent", "item_code", "net_amount").agg(
            F.count(F.lit(1)).alias("copies"))
        orphans = counted.join(_names(ledger, side), "parent", "left_anti")
        other = _names(ledger, OTHER_SIDE[side]).distinct().withColumn("other_side", F.lit(True))
        parts.append(
            orphans.join(other, "parent", "left").select(
                F.lit(side).alias("side"), F.col("name").alias("line_name"), "parent",
                "item_code", "net_amount", "copies",
                F.coalesce("other_side", F.lit(False)).alias("other_side")))
    return parts[0].unionByName(parts[1])


def unknown_item_lines(ledger: Ledger) -> DataFrame:
    """Lines of existing invoices whose item code names no item, with the likely intended item.

    The suggestion matches the code, trimmed and case-folded, against folded item
    names; among several candidates the least name is taken.
    """
    items = ledger.item.select(F.col("name").alias("item_code"))
    near = ledger.item.select(fold_case("name").alias("_fold"), F.col("name").alias("near_item")) \
        .groupBy("_fold").agg(F.min("near_item").alias("near_item"))
    parts = []
    for side in SIDES:
        lines = distinct_lines(ledger.lines(side), "item_code", "net_amount") \
            .join(_names(ledger, side), "parent", "left_semi") \
            .join(items, "item_code", "left_anti")
        parts.append(
            lines.withColumn("_fold", fold_case(strip_space("item_code")))
            .join(near, "_fold", "left")
            .select(F.lit(side).alias("side"), F.col("name").alias("line_name"),
                    F.col("parent").alias("voucher_no"), "item_code", "net_amount", "near_item"))
    return parts[0].unionByName(parts[1])


def invoices_without_lines(ledger: Ledger) -> DataFrame:
    """Invoices of either side, any status, with no line at all in their side's line table."""
    parts = []
    for side in SIDES:
        parents = ledger.lines(side).select(F.col("parent").alias("name"))
        parts.append(
            ledger.invoices(side).join(parents, "name", "left_anti").select(
                F.lit(VOUCHER_TYPE[side]).alias("voucher_type"), F.col("name").alias("voucher_no"),
                "docstatus", "company", "posting_date", "net_total"))
    return parts[0].unionByName(parts[1])


def untemplated_invoices(ledger: Ledger) -> DataFrame:
    """Submitted invoices the template return cannot classify, with the reason."""
    rated = ledger.template_tax.select("side", F.col("parent").alias("name")).distinct() \
        .withColumn("_rated", F.lit(True))
    known = ledger.tax_template.select("side", "name").distinct().join(rated, ["side", "name"], "left") \
        .withColumn("_known", F.lit(True))
    parts = []
    for side in SIDES:
        inv = scope_filter(ledger.invoices(side)).select(
            F.lit(VOUCHER_TYPE[side]).alias("voucher_type"), F.col("name").alias("voucher_no"),
            "company", "posting_date", "taxes_and_charges", F.lit(side).alias("side"))
        parts.append(inv)
    k = known.withColumnRenamed("name", "taxes_and_charges")
    inv = parts[0].unionByName(parts[1]).join(k, ["side", "taxes_and_charges"], "left")
    return inv.where(F.col("_rated").isNull()).select(
        "voucher_type", "voucher_no", "company", "posting_date", "taxes_and_charges",
        F.when(~nonempty("taxes_and_charges"), F.lit("none"))
        .when(F.col("_known").isNull(), F.lit("unknown"))
        .otherwise(F.lit("no_tax_rows")).alias("reason"))


def flag_template_conflicts(ledger: Ledger) -> DataFrame:
    """Submitted invoices whose overseas flag contradicts their template's."""
    templates = ledger.tax_template.select(
        "side", F.col("name").alias("taxes_and_charges"),
        F.col("is_overseas_cf").alias("template_overseas")).dropDuplicates(["side", "taxes_and_charges"])
    parts = []
    for side in SIDES:
        inv = scope_filter(ledger.invoices(side)).select(
            F.lit(VOUCHER_TYPE[side]).alias("voucher_type"), F.col("name").alias("voucher_no"),
            "company", "posting_date", "taxes_and_charges",
            F.col("is_overseas_cf").alias("invoice_overseas"), F.lit(side).alias("side"))
        parts.append(inv.join(templates, ["side", "taxes_and_charges"], "inner"))
    both = parts[0].unionByName(parts[1])
    return both.where(F.col("invoice_overseas") != F.col("template_overseas")).select(
        "voucher_type", "voucher_no", "company", "posting_date", "taxes_and_charges",
        "invoice_overseas", "template_overseas")


def party_name_variants(ledger: Ledger) -> DataFrame:
    """Parties stored under several names that differ only in case or white space.

    Invoices are first counted per stored name (a hot party is reduced map-side);
    only the handful of distinct names per normal form are then collected.
    """
    parts = []
    for side in SIDES:
        counts = ledger.invoices(side).groupBy(F.col(PARTY_COLUMN[side]).alias("party")) \
            .agg(F.count(F.lit(1)).alias("n"))
        parts.append(counts.withColumn("side", F.lit(side)))
    counts = parts[0].unionByName(parts[1]).where(F.col("party").isNotNull())
    grouped = counts.groupBy("side", fold_name("party").alias("normal_name")).agg(
        F.sort_array(F.collect_list("party")).alias("variants"),
        F.sum("n").cast("bigint").alias("invoices"))
    return grouped.where(F.size("variants") >= 2).select("side", "normal_name", "variants", "invoices")


def duplicate_supplier_bills(ledger: Ledger) -> DataFrame:
    """Supplier bills entered more than once, with the input tax claimed beyond one entry.

    Supplier and bill number are compared in normal form; credit notes, drafts, cancelled
    invoices and entries without a bill number do not count.
    """
    entries = scope_filter(ledger.purchase_invoice).where(
        (F.col("is_return") == 0) & (strip_space("bill_no") != ""))
    bills = entries.groupBy("company", fold_name("supplier").alias("supplier"), fold_name("bill_no").alias("bill_no")).agg(
        F.count(F.lit(1)).alias("entries"), F.sort_array(F.collect_list("name")).alias("vouchers"),
        F.min("posting_date").alias("first_date"), F.max("posting_date").alias("last_date"),
        F.count_distinct("grand_total").alias("amounts"),
        money_sum("total_taxes_and_charges").alias("tax_total"),
        F.coalesce(F.max("total_taxes_and_charges"), F.lit(0)).alias("_greatest"))
    return bills.where("entries >= 2").select(
        "*", (F.col("tax_total") - F.col("_greatest")).cast(MONEY_SUM).alias("tax_at_risk")).drop("_greatest")


def undercharged_output_tax(ledger: Ledger) -> DataFrame:
    """Items sold at home below their usual VAT rate, with the output tax that may be missing.

    An item's usual rate in a company is that of most of its lines, the highest on a tie.
    Lines are first counted per rate; only items with several rates are then looked at
    line by line, because the missing tax is rounded per line.
    """
    at_home = scope_filter(ledger.sales_invoice).where(F.coalesce("is_overseas_cf", F.lit(0)) == 0)
    lines = materialize(distinct_lines(ledger.sales_invoice_item, "item_code", "net_amount", "tax_rate").join(
        at_home.select(F.col("name").alias("parent"), "company").distinct(), "parent").select(
        "company", "item_code", "net_amount", F.coalesce("tax_rate", F.lit(0)).cast("decimal(5,2)").alias("tax_rate")))
    usual = (
        lines.groupBy("company", "item_code", "tax_rate").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("company").alias("_company"), F.col("item_code").alias("_item")).agg(
            F.max_by("tax_rate", F.struct("n", "tax_rate")).alias("usual_rate"),
            F.sum("n").alias("lines"), F.min("tax_rate").alias("_least"))
        .where(F.col("_least") < F.col("usual_rate")))
    low = lines.join(usual, F.col("company").eqNullSafe(F.col("_company"))
                     & F.col("item_code").eqNullSafe(F.col("_item")) & (F.col("tax_rate") < F.col("usual_rate")))
    missing = line_tax("net_amount", F.col("usual_rate") - F.col("tax_rate"))
    return low.groupBy("company", "item_code", "usual_rate", "lines").agg(
        F.count(F.lit(1)).alias("low_lines"), money_sum("net_amount").alias("low_net"),
        money_sum(missing).alias("missing_tax"))


def header_line_mismatch(ledger: Ledger) -> DataFrame:
    """Invoices whose header totals disagree with their distinct lines or with each other."""
    parts = []
    for side in SIDES:
        sums = distinct_lines(ledger.lines(side), "net_amount", "tax_rate").groupBy("parent").agg(
            F.sum("net_amount").cast(MONEY_SUM).alias("line_net"),
            F.sum(line_tax()).cast(MONEY_SUM).alias("line_tax"))
        inv = ledger.invoices(side).select(
            F.lit(VOUCHER_TYPE[side]).alias("voucher_type"), F.col("name").alias("parent"),
            "docstatus", "net_total", "total_taxes_and_charges", "grand_total")
        parts.append(inv.join(sums, "parent", "inner"))
    both = parts[0].unionByName(parts[1])
    off = ((F.col("net_total") != F.col("line_net"))
           | (F.col("total_taxes_and_charges") != F.col("line_tax"))
           | (F.col("grand_total") != F.col("net_total") + F.col("total_taxes_and_charges")))
    return both.where(off).select(
        "voucher_type", F.col("parent").alias("voucher_no"), "docstatus", "net_total",
        "total_taxes_and_charges", "grand_total", "line_net", "line_tax",
        (F.col("total_taxes_and_charges") - F.col("line_tax")).cast("decimal(29,2)").alias("tax_diff"))


def intake_outcomes(ledger: Ledger) -> tuple[DataFrame, DataFrame, dict[str, DataFrame]]:
    """Counts per table and outcome, the quarantined rows, and the clean tables.

    Lines keep one row per line name and leave out lines whose parent is no invoice of
    their side; the change log keeps one row per change_seq and leaves out changes to
    unknown invoices or without a value. Every other table is kept whole. Lines are judged
    once and stored; counts, clean rows and quarantine are read from that copy.
    """
    counts, quarantine, clean = [], [], {}
    for side in SIDES:
        table = "sales_invoice_item" if side == "Sales" else "purchase_invoice_item"
        lines = ledger.lines(side)
        numbered = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_copies"))
        known = _names(ledger, side).distinct().withColumn("_known", F.lit(True))
        firsts = materialize(numbered.join(known, "parent", "left"))
        clean[table] = firsts.where(F.col("_known")).select(*lines.columns)
        counts.append(firsts.select(
            F.lit(table).alias("table_name"),
            F.when(F.col("_known"), F.lit("kept")).otherwise(F.lit("orphan")).alias("outcome"),
            F.lit(1).alias("_n")))
        counts.append(firsts.where(F.col("_copies") > 1).select(
            F.lit(table).alias("table_name"), F.lit("repeated").alias("outcome"),
            (F.col("_copies") - 1).alias("_n")))
        quarantine.append(_quarantine(firsts, table, lines.columns, "orphan"))
    changes = ledger.bad_debt_change
    clean["bad_debt_change"] = valid_changes(ledger.sales_invoice, changes)
    rejected = rejected_changes(ledger.sales_invoice, changes)
    counts.append(clean["bad_debt_change"].select(
        F.lit("bad_debt_change").alias("table_name"), F.lit("kept").alias("outcome"), F.lit(1).alias("_n")))
    counts.append(rejected.select(
        F.lit("bad_debt_change").alias("table_name"),
        F.when(F.col("reason") == "repeated", F.lit("repeated")).otherwise(F.lit("unmatched")).alias("outcome"),
        F.lit(1).alias("_n")))
    quarantine.append(rejected.select(
        F.lit("bad_debt_change").alias("table_name"), "reason",
        F.to_json(F.struct(*changes.columns)).alias("row")))
    for name in ("company", "item", "tax_template", "template_tax", "sales_invoice",
                 "purchase_invoice", "vat_audit_row"):
        df = getattr(ledger, name)
        clean[name] = df
        counts.append(df.select(F.lit(name).alias("table_name"), F.lit("kept").alias("outcome"),
                                F.lit(1).alias("_n")))
    all_counts = counts[0]
    for c in counts[1:]:
        all_counts = all_counts.unionByName(c)
    summary = all_counts.groupBy("table_name", "outcome").agg(F.sum("_n").cast("bigint").alias("rows"))
    q = quarantine[0]
    for part in quarantine[1:]:
        q = q.unionByName(part)
    return summary.where(F.col("rows") > 0), q, clean


def _quarantine(firsts: DataFrame, table: str, columns: list[str], reason: str) -> DataFrame:
    repeated = firsts.where(F.col("_copies") > 1).select(
        *columns, F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_copy"))
    orphans = firsts.where(F.col("_known").isNull()).select(*columns)
    row = F.to_json(F.struct(*columns)).alias("row")
    return repeated.select(F.lit(table).alias("table_name"), F.lit("repeated").alias("reason"), row) \
        .unionByName(orphans.select(F.lit(table).alias("table_name"), F.lit(reason).alias("reason"), row))
