"""Histories: bad-debt flag changes over time and chains of amended invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.functions.columns import SALES_INVOICE, money_sum, period_start
from vatledger.sources.schemas import MONEY_SUM
from vatledger.operators.invoices import normalize_invoices
from vatledger.operators.layout import number_rows
from vatledger.operators.maintenance import valid_changes
from vatledger.operators.sequence import max_before
from vatledger.session import work_root
from vatledger.sources.ledger import Ledger


def bad_debt_history(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Per sales invoice with valid changes: count, first flagging, last value, flips, late arrivals.

    Each invoice's changes are numbered in change_seq order in balanced slices; a flip
    is found by joining every change to the one numbered just before it, and a late
    arrival by a block-wise running maximum of ``changed_at``. No step puts one
    invoice's whole log into a single task.
    """
    valid = valid_changes(sales, changes).select("name", "change_seq", "changed_at", "is_bad_debt_cf")
    numbered = number_rows(valid, ["name"], "change_seq", [], out="_k")
    prev = numbered.select("name", (F.col("_k") + 1).alias("_k"), F.col("is_bad_debt_cf").alias("_prev"))
    marked = max_before(numbered.join(prev, ["name", "_k"], "left"), ["name"], "_k",
                        F.col("changed_at"), "_prev_max_at")
    return marked.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.min(F.when(F.col("is_bad_debt_cf") == 1, F.col("changed_at"))).alias("first_flagged_at"),
        F.max_by("is_bad_debt_cf", "change_seq").alias("last_value"),
        F.count_if(F.coalesce(F.col("_prev") != F.col("is_bad_debt_cf"), F.lit(False))).alias("flips"),
        F.count_if(F.coalesce(F.col("_prev_max_at") > F.col("changed_at"), F.lit(False))).alias("n_late"))


def bad_debt_by_flag_period(restated: DataFrame, sales: DataFrame) -> DataFrame:
    """Bad debts counted by invoice period (as the return does) and by flagging period."""
    bad = restated.where((F.col("docstatus") == 1) & (F.col("is_bad_debt_cf") == 1)).join(
        sales.select("name", "company", "net_total"), "name", "inner")
    by_posting = bad.select("company", period_start("posting_date").alias("period_start"),
                            F.lit(1).alias("p"), F.col("net_total").alias("p_net"),
                            F.lit(0).alias("f"), F.lit(None).cast("decimal(18,2)").alias("f_net"))
    by_flag = bad.where(F.col("last_changed_at").isNotNull()).select(
        "company", period_start(F.to_date("last_changed_at")).alias("period_start"),
        F.lit(0).alias("p"), F.lit(None).cast("decimal(18,2)").alias("p_net"),
        F.lit(1).alias("f"), F.col("net_total").alias("f_net"))
    return by_posting.unionByName(by_flag).groupBy("company", "period_start").agg(
        F.sum("p").cast("bigint").alias("by_posting"), money_sum("p_net").alias("by_posting_net"),
        F.sum("f").cast("bigint").alias("by_flag"), money_sum("f_net").alias("by_flag_net"))


def amendment_chains(ledger: Ledger) -> DataFrame:
    """Root, depth and latest-version flag of every invoice's amendment chain.

    Only the few invoices that amend a known one are followed. Each holds a pointer to an
    ancestor; every round replaces it by that ancestor's own pointer and adds the depths, so
    a chain of length n takes about log2(n) joins. Pointers that still move when their number
    no longer falls run in a cycle; these invoices are left out. Each round is checkpointed
    to keep the lineage short.
    """
    work_root(ledger.spark)
    inv = normalize_invoices(ledger, extra=("amended_from",)).select("voucher_type", "voucher_no", "amended_from")
    names = inv.select("voucher_type", F.col("voucher_no").alias("amended_from"))
    amended = inv.where(F.col("amended_from").isNotNull()).join(names, ["voucher_type", "amended_from"], "left_semi")
    links = amended.select("voucher_type", "voucher_no", F.col("amended_from").alias("root_no"),
                           F.lit(1).alias("depth")).checkpoint()
    replaced = links.select("voucher_type", F.col("root_no").alias("voucher_no"), F.lit(True).alias("_replaced")).distinct()
    chains, moving, before = links, None, None
    while moving is None or 0 < moving != before:
        hop = chains.select("voucher_type", F.col("voucher_no").alias("root_no"),
                            F.col("root_no").alias("_next"), F.col("depth").alias("_more"))
        chains = chains.join(hop, ["voucher_type", "root_no"], "left").select(
            "voucher_type", "voucher_no", F.coalesce("_next", "root_no").alias("root_no"),
            (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"),
            F.col("_next").isNotNull().alias("_moving")).checkpoint()
        before, moving = moving, chains.where("_moving").count()
    return (
        inv.join(chains, ["voucher_type", "voucher_no"], "left").where(~F.coalesce("_moving", F.lit(False)))
        .join(replaced, ["voucher_type", "voucher_no"], "left")
        .select("voucher_type", "voucher_no", F.coalesce("root_no", "voucher_no").alias("root_no"),
                F.coalesce("depth", F.lit(0)).cast("int").alias("depth"), F.col("_replaced").isNull().alias("is_latest"))
    )


def bad_debt_relief_by_invoice(audit_rows: DataFrame, restated: DataFrame) -> DataFrame:
    """Per submitted sales invoice whose latest bad-debt flag is 1: the VAT it carries.

    ``audit_rows`` are audit-ledger rows of submitted invoices with ``company``;
    ``restated`` is the bad-debt restatement. The invoice's net and output tax are its
    audit rows summed. The period is given twice: by posting date, as the return counts
    it, and by the date the flag was last logged (null without a logged change).
    """
    bad = restated.where((F.col("docstatus") == 1) & (F.col("is_bad_debt_cf") == 1)).select(
        F.col("name").alias("voucher_no"), "last_changed_at")
    sums = audit_rows.where(F.col("voucher_type") == SALES_INVOICE).groupBy(
        "voucher_no", "company", "posting_date").agg(
        F.sum("net_amount").cast(MONEY_SUM).alias("net_amount"),
        F.sum("tax_amount").cast(MONEY_SUM).alias("tax_amount"))
    return sums.join(bad, "voucher_no", "inner").select(
        "voucher_no", "company", "posting_date", period_start("posting_date").alias("period_start"),
        F.col("last_changed_at").alias("flagged_at"),
        period_start(F.to_date("last_changed_at")).alias("flag_period_start"),
        "net_amount", "tax_amount")
