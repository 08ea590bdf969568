"""Analyses around the return: per item, per party, per period, credit notes and late entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatledger.functions.bands import NO_BAND_CODE, UNBANDED_ORD
from vatledger.functions.columns import (
    SALES_INVOICE, line_tax, money_sum, period_end, period_start,
)
from vatledger.operators.invoices import SIDES, VOUCHER_TYPE, normalize_invoices
from vatledger.operators.lines import distinct_lines, item_flags
from vatledger.operators.scope import scope_filter
from vatledger.sources.ledger import Ledger
from vatledger.sources.schemas import MONEY_SUM


def item_vat_summary(ledger: Ledger) -> DataFrame:
    """Per side and stored item code: lines, invoices, quantity, net and tax of submitted invoices."""
    parts = []
    for side in SIDES:
        names = scope_filter(ledger.invoices(side)).select(F.col("name").alias("parent"))
        lines = distinct_lines(ledger.lines(side), "item_code", "qty", "net_amount", "tax_rate") \
            .join(names, "parent", "left_semi")
        parts.append(lines.select(F.lit(side).alias("side"), "item_code", "parent", "qty",
                                  "net_amount", line_tax().alias("line_tax")))
    lines = parts[0].unionByName(parts[1])
    return lines.groupBy("side", "item_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("parent").alias("invoices"),
        F.sum("qty").cast("double").alias("qty"),
        F.sum("net_amount").cast(MONEY_SUM).alias("net_amount"),
        F.sum("line_tax").cast(MONEY_SUM).alias("tax_amount"))


def vat_by_party_period(audit_rows: DataFrame) -> DataFrame:
    """Output and input VAT per side, company, two-month period and party as stored.

    ``audit_rows`` are audit-ledger rows carrying ``company``. A party holding a large
    share of invoices is reduced by partial aggregation; the distinct voucher count is
    planned by Spark as a two-step aggregation keyed first by voucher.
    """
    rows = audit_rows.withColumn("period_start", period_start())
    return rows.groupBy("voucher_type", "company", "period_start", "party").agg(
        F.countDistinct("voucher_no").alias("vouchers"),
        F.sum("net_amount").cast(MONEY_SUM).alias("net_amount"),
        F.sum("tax_amount").cast(MONEY_SUM).alias("tax_amount"),
        F.sum("gross_amount").cast(MONEY_SUM).alias("gross_amount"))


def top_parties_by_output_tax(by_party: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most output tax per company and period.

    A row-number filter lets Spark cut each group to its top ``k`` inside every task
    before the shuffle, so a period with millions of customers sends little data.
    """
    sales = by_party.where(F.col("voucher_type") == SALES_INVOICE)
    w = Window.partitionBy("company", "period_start").orderBy(F.col("tax_amount").desc(), F.col("party"))
    return sales.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "company", "period_start", "rank", "party", "tax_amount", "net_amount")


def box_party_counts(classified: DataFrame, approximate: bool = False, lg_k: int = 14) -> DataFrame:
    """Rows and distinct parties behind each box of each company's period.

    With ``approximate`` the party count comes from an HLL sketch (2^lg_k buckets)
    built per task and merged, so it costs one pass without a per-party shuffle. The
    sketch keeps exact coupons while a group is small, so small counts stay exact,
    and its relative error for large ones is about 1.04 / sqrt(2^lg_k) (0.8% at 14).
    """
    rows = classified.select(
        "company", period_start().alias("period_start"),
        F.coalesce("band_ord", F.lit(UNBANDED_ORD)).alias("band_ord"), "party")
    if not approximate:
        return rows.groupBy("company", "period_start", "band_ord").agg(
            F.count(F.lit(1)).alias("rows"), F.countDistinct("party").alias("parties"))
    return rows.groupBy("company", "period_start", "band_ord").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg("party", lg_k).alias("_sketch")
    ).select("company", "period_start", "band_ord", "rows",
             F.hll_sketch_estimate("_sketch").cast("double").alias("parties_est"))


def invoice_gross_quantiles_approx(ledger: Ledger, accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile grand total per company and side.

    ``percentile_approx`` keeps a mergeable quantile summary per task; ``accuracy``
    bounds the rank error to n / accuracy.
    """
    inv = normalize_invoices(ledger, submitted_only=True)
    q = F.percentile_approx(F.col("grand_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return inv.groupBy("company", "voucher_type").agg(
        F.count(F.lit(1)).alias("invoices"), q.alias("_q")).select(
        "company", "voucher_type", "invoices",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def export_sales_by_customer(ledger: Ledger) -> DataFrame:
    """Overseas sales per company, period and customer, split into zero-rated and taxed value."""
    zero = F.coalesce(F.col("tax_rate"), F.lit(0)) == 0
    per_invoice = distinct_lines(ledger.sales_invoice_item, "net_amount", "tax_rate").groupBy("parent").agg(
        F.sum(F.when(zero, F.col("net_amount"))).alias("zero_net"),
        F.sum(F.when(~zero, F.col("net_amount"))).alias("taxed_net"))
    inv = scope_filter(ledger.sales_invoice).where(F.col("is_overseas_cf") == 1).select(
        F.col("name").alias("parent"), "company", period_start().alias("period_start"),
        "customer", "net_total")
    return inv.join(per_invoice, "parent", "left").groupBy("company", "period_start", "customer").agg(
        F.count(F.lit(1)).alias("invoices"),
        money_sum("net_total").alias("net_total"),
        money_sum("zero_net").alias("zero_rated_net"),
        money_sum("taxed_net").alias("taxed_net"))


def credit_note_balances(ledger: Ledger) -> DataFrame:
    """Per credited invoice: notes against it, amount credited, what remains, over-credit."""
    inv = normalize_invoices(ledger, extra=("is_return", "return_against"))
    notes = inv.where((F.col("docstatus") == 1) & (F.col("is_return") == 1)
                      & F.col("return_against").isNotNull()) \
        .groupBy("voucher_type", F.col("return_against").alias("voucher_no")).agg(
            F.count(F.lit(1)).alias("notes"),
            F.sum("net_total").cast(MONEY_SUM).alias("credited_net"))
    credited = inv.select("voucher_type", "voucher_no", "net_total").join(
        notes, ["voucher_type", "voucher_no"], "inner")
    remaining = (F.col("net_total") + F.col("credited_net")).cast(MONEY_SUM)
    return credited.select(
        "voucher_type", "voucher_no", "net_total", "notes", "credited_net",
        remaining.alias("remaining_net"),
        ((F.col("net_total") > 0) & (remaining < 0)).alias("over_credited"))


def docstatus_summary(ledger: Ledger) -> DataFrame:
    """Invoices per company, side, month and status, with returns, amendments and totals."""
    inv = normalize_invoices(ledger, extra=("is_return", "amended_from"))
    return inv.groupBy("company", "voucher_type", F.trunc("posting_date", "month").alias("month"),
                       "docstatus").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("is_return") == 1).alias("returns"),
        F.count("amended_from").alias("amended"),
        F.sum("net_total").cast(MONEY_SUM).alias("net_total"),
        F.sum("grand_total").cast(MONEY_SUM).alias("grand_total"))


def late_entries(ledger: Ledger, grace_days: int = 20) -> DataFrame:
    """Submitted invoices last saved after their period's filing cut-off.

    The cut-off is the end of the day ``grace_days`` after the period's last day;
    ``days_late`` counts days from that day to the day of the last save.
    """
    inv = normalize_invoices(ledger, submitted_only=True, extra=("modified",))
    start = period_start()
    cutoff_day = F.date_add(period_end(start), grace_days)
    return inv.select(
        "voucher_type", "voucher_no", "company", "posting_date", start.alias("period_start"),
        "modified", cutoff_day.alias("_cutoff")).where(
        F.to_date("modified") > F.col("_cutoff")).select(
        "voucher_type", "voucher_no", "company", "posting_date", "period_start", "modified",
        F.datediff(F.to_date("modified"), F.col("_cutoff")).cast("int").alias("days_late"))


def capital_goods_register(ledger: Ledger, flags: DataFrame) -> DataFrame:
    """Submitted capital-goods invoices with their fixed-asset and other line value."""
    items = item_flags(ledger)
    parts = []
    for side in SIDES:
        lines = distinct_lines(ledger.lines(side), "item_code", "net_amount")
        split = lines.join(items, lines.item_code == items.item_key, "left").groupBy("parent").agg(
            F.sum(F.when(F.col("is_fixed_asset") == 1, F.col("net_amount"))).alias("asset_net"),
            F.sum(F.when(F.coalesce(F.col("is_fixed_asset") != 1, F.lit(True)), F.col("net_amount"))).alias("other_net"))
        inv = ledger.invoices(side).select(
            F.lit(VOUCHER_TYPE[side]).alias("voucher_type"), F.col("name").alias("parent"),
            "company", "posting_date", F.col("customer" if side == "Sales" else "supplier").alias("party"),
            "net_total")
        parts.append(inv.join(split, "parent", "inner").withColumnRenamed("parent", "voucher_no"))
    capital = flags.where(F.col("is_fixed_asset") == 1).select("voucher_type", "voucher_no")
    return parts[0].unionByName(parts[1]).join(capital, ["voucher_type", "voucher_no"], "inner").select(
        "voucher_type", "voucher_no", "company", "posting_date", "party",
        money_sum_col("asset_net"), money_sum_col("other_net"), "net_total")


def money_sum_col(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast(MONEY_SUM).alias(c)


def band_list(band_ord: str = "band_ord", band: str = "band"):
    """Distinct box codes of a group sorted by box order, unboxed rows as ``none`` last."""
    pair = F.struct(F.coalesce(F.col(band_ord), F.lit(UNBANDED_ORD)).alias("o"),
                    F.coalesce(F.col(band), F.lit(NO_BAND_CODE)).alias("c"))
    return F.transform(F.sort_array(F.collect_set(pair)), lambda s: s["c"])


def multi_band_vouchers(classified: DataFrame) -> DataFrame:
    """Vouchers whose audit rows fall in two or more boxes (rates taxed differently)."""
    per_voucher = classified.groupBy("voucher_type", "voucher_no").agg(
        F.first("company").alias("company"), F.first("posting_date").alias("posting_date"),
        band_list().alias("bands"), F.count(F.lit(1)).alias("rows"))
    return per_voucher.where(F.size("bands") >= 2).select(
        "voucher_type", "voucher_no", "company", "posting_date", "bands", "rows")
