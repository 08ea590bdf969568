"""VAT audit rows: made from the ledger, or read from audit report runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatledger.functions.columns import line_tax, nonempty
from vatledger.operators.invoices import SIDES, normalize_side
from vatledger.operators.lines import item_flags, side_lines
from vatledger.operators.scope import Scope, scope_filter
from vatledger.sources.ledger import Ledger
from vatledger.sources.schemas import MONEY_SUM, RATE

AUDIT_LEDGER_COLUMNS = [
    "voucher_type", "voucher_no", "tax_rate", "posting_date", "account", "party_type",
    "party", "remarks", "net_amount", "tax_amount", "gross_amount",
]

AUDIT_ROW_COLUMNS = [
    "report_id", "row_seq", "posting_date", "account", "voucher_type", "voucher_no",
    "party_type", "party", "remarks", "net_amount", "tax_amount", "gross_amount",
]


def line_rate_totals(ledger: Ledger, side: str, scope: Scope | None = None) -> DataFrame:
    """Per invoice (``parent``) and tax rate: summed net and summed per-line rounded tax.

    A missing rate counts as 0.00. Tax is rounded per line before summing.
    """
    lines = side_lines(ledger, side, "net_amount", "tax_rate", scope=scope)
    rate = F.coalesce(F.col("tax_rate"), F.lit(0)).cast(RATE)
    return (
        lines.select("voucher_type", "parent", rate.alias("tax_rate"), "net_amount",
                     line_tax("net_amount", "tax_rate").alias("line_tax"))
        .groupBy("voucher_type", "parent", "tax_rate")
        .agg(F.sum("net_amount").cast(MONEY_SUM).alias("net_amount"),
             F.sum("line_tax").cast(MONEY_SUM).alias("tax_amount"))
    )


def audit_ledger(ledger: Ledger, scope: Scope | None = None,
                 extra: tuple[str, ...] = ("company",)) -> DataFrame:
    """Audit detail rows: one per submitted in-scope invoice and tax rate.

    Lines are summed per invoice and rate before they meet the invoice headers, so
    the wide header columns (long remarks) join a compact aggregate. The headers grow
    with the ledger, so they are merged with it, never broadcast.
    ``extra`` carries further invoice columns (by default the company).
    """
    parts = []
    for side in SIDES:
        totals = line_rate_totals(ledger, side, scope)
        inv = normalize_side(scope_filter(ledger.invoices(side), scope), side).select(
            F.col("voucher_no").alias("parent"), "posting_date", "account", "party_type",
            "party", "remarks", *extra)
        parts.append(
            totals.join(inv.hint("merge"), "parent", "inner").select(
                "voucher_type", F.col("parent").alias("voucher_no"), "tax_rate",
                "posting_date", "account", "party_type", "party", "remarks",
                "net_amount", "tax_amount",
                (F.col("net_amount") + F.col("tax_amount")).cast(MONEY_SUM).alias("gross_amount"),
                *extra)
        )
    return parts[0].unionByName(parts[1])


def detail_rows(audit_rows: DataFrame) -> DataFrame:
    """Detail rows of audit report runs: those with a non-empty ``voucher_no``."""
    return audit_rows.where(nonempty("voucher_no"))


def enrich_audit_rows(details: DataFrame, flags: DataFrame) -> DataFrame:
    """Each detail row once, with its invoice flags matched on voucher type and number.

    Matching on both keys keeps a sale and a purchase with the same name apart.
    ``flags_matched`` tells rows that found flags from journal entries and vouchers
    without flags. ``flags`` holds one row per voucher, so the left join cannot
    multiply detail rows.
    """
    f = flags.select("voucher_type", "voucher_no", "is_fixed_asset", "is_overseas",
                     "is_bad_debt_cf", F.lit(True).alias("flags_matched"))
    return (
        details.join(f, ["voucher_type", "voucher_no"], "left")
        .withColumn("flags_matched", F.coalesce("flags_matched", F.lit(False)))
    )


def line_rate_facts(ledger: Ledger, side: str, scope: Scope | None = None) -> DataFrame:
    """Per invoice and tax rate: net, rounded tax, greatest item asset flag, known-item lines.

    One pass over the lines yields both the audit amounts and the facts behind the
    invoice flags, so the largest table is scanned and shuffled once per report. The
    item master is a dimension keyed by its unique name; the planner broadcasts it
    when its measured size allows and otherwise shuffles (adaptive execution splits a
    hot item's partition).
    """
    lines = side_lines(ledger, side, "item_code", "net_amount", "tax_rate", scope=scope)
    items = item_flags(ledger)
    rate = F.coalesce(F.col("tax_rate"), F.lit(0)).cast(RATE)
    return (
        lines.join(items, lines.item_code == items.item_key, "left")
        .groupBy("voucher_type", "parent", rate.alias("tax_rate"))
        .agg(F.sum("net_amount").cast(MONEY_SUM).alias("net_amount"),
             F.sum(line_tax("net_amount", "tax_rate")).cast(MONEY_SUM).alias("tax_amount"),
             F.max("is_fixed_asset").alias("line_asset"),
             F.count("item_key").alias("known_lines"))
    )


def flagged_audit_ledger(ledger: Ledger, scope: Scope | None = None,
                         extra: tuple[str, ...] = ("company",)) -> DataFrame:
    """Audit-ledger rows with the invoice flags of the same scope attached.

    Equal to joining :func:`audit_ledger` with the invoice flags, but computed in one
    pass: the per-invoice flags come from a window over the invoice's few rate rows,
    which the merge join has already placed together. An invoice with no known-item line
    has null flags, as it has no flags row; ``flags_matched`` tells which rows found
    flags.
    """
    parts = []
    for side in SIDES:
        facts = line_rate_facts(ledger, side, scope)
        bad_debt = F.col("is_bad_debt_cf") if side == "Sales" else F.lit(0)
        inv = scope_filter(ledger.invoices(side), scope)
        inv = normalize_side(inv, side).select(
            F.col("voucher_no").alias("parent"), "posting_date", "account", "party_type", "party",
            "remarks", "is_overseas_cf", bad_debt.cast("int").alias("_bad"), *extra)
        per_invoice = Window.partitionBy("parent")
        known = F.sum("known_lines").over(per_invoice) > 0
        parts.append(
            facts.join(inv.hint("merge"), "parent", "inner").select(
                "voucher_type", F.col("parent").alias("voucher_no"), "tax_rate", "posting_date",
                "account", "party_type", "party", "remarks", "net_amount", "tax_amount",
                (F.col("net_amount") + F.col("tax_amount")).cast(MONEY_SUM).alias("gross_amount"),
                *extra,
                F.when(known, F.max("line_asset").over(per_invoice)).alias("is_fixed_asset"),
                F.when(known, F.col("is_overseas_cf")).alias("is_overseas"),
                F.when(known, F.col("_bad")).alias("is_bad_debt_cf"),
                known.alias("flags_matched"))
        )
    return parts[0].unionByName(parts[1])
