"""Invoice lines: de-duplication, the item master and per-invoice line facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.operators.invoices import SIDES, VOUCHER_TYPE
from vatledger.operators.scope import Scope, scope_filter
from vatledger.sources.ledger import Ledger


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per line name; a repeated row (same name) is an exact copy and counts once.

    Because copies are identical, a plain ``distinct`` over the needed columns removes
    them: it runs as a hash aggregate that drops copies map-side before the shuffle, and
    only the named columns (never the long descriptions) cross the network.
    """
    cols = list(dict.fromkeys(["name", "parent", *columns]))
    return lines.select(*cols).distinct()


def side_lines(ledger: Ledger, side: str, *columns: str, scope: Scope | None = None) -> DataFrame:
    """Distinct lines of one side with ``voucher_type``, optionally only of in-scope invoices.

    A bounded scope semi-joins the lines to the in-scope invoice names first, so a
    one-period report never aggregates the whole history. The names grow with the ledger
    and take far more memory than their files suggest, so they are merged with the lines,
    never broadcast. They keep the session's number of shuffle partitions: the sums per
    invoice follow in the same tasks, and joined partitions would multiply their memory.
    """
    lines = ledger.lines(side)
    if scope is not None and scope.bounded:
        partitions = int(ledger.spark.conf.get("spark.sql.shuffle.partitions"))
        names = scope_filter(ledger.invoices(side), scope).select(F.col("name").alias("parent"))
        lines = lines.join(names.repartition(partitions, "parent").hint("merge"), "parent", "left_semi")
    return distinct_lines(lines, *columns).withColumn("voucher_type", F.lit(VOUCHER_TYPE[side]))


def item_flags(ledger: Ledger, key: str = "name") -> DataFrame:
    """Item key (``name`` or ``item_code``) and fixed-asset flag, as ``item_key``."""
    return ledger.item.select(F.col(key).alias("item_key"), "is_fixed_asset")


def invoice_items(ledger: Ledger) -> DataFrame:
    """Distinct lines whose invoice (same side) and item (by name) both exist, any docstatus."""
    items = item_flags(ledger)
    parts = []
    for side in SIDES:
        inv = ledger.invoices(side).select(F.col("name").alias("parent"))
        lines = side_lines(ledger, side, "idx", "item_code", "net_amount", "tax_rate")
        parts.append(
            lines.join(inv, "parent", "left_semi")
            .join(items, lines.item_code == items.item_key, "inner")
            .select("voucher_type", F.col("parent").alias("voucher_no"),
                    F.col("name").alias("line_name"), "idx", "item_code", "is_fixed_asset",
                    "net_amount", "tax_rate")
        )
    return parts[0].unionByName(parts[1])


def line_asset_flags(ledger: Ledger, side: str, key: str = "name",
                     scope: Scope | None = None) -> DataFrame:
    """Per invoice (``parent``) with a line matching an item: the greatest asset flag.

    Lines are aggregated per invoice before anything joins them, so an invoice with a
    huge number of lines is reduced map-side and never lands in one task whole.
    """
    lines = side_lines(ledger, side, "item_code", scope=scope)
    items = item_flags(ledger, key)
    return (
        lines.join(items, lines.item_code == items.item_key, "inner")
        .groupBy("voucher_type", "parent")
        .agg(F.max("is_fixed_asset").alias("is_fixed_asset"))
    )


def voucher_details(ledger: Ledger) -> DataFrame:
    """Per invoice of either side, any status: tax template and greatest asset flag.

    Items are matched on ``item_code`` (not ``name``); invoices without such a line
    do not appear.
    """
    parts = []
    for side in SIDES:
        assets = line_asset_flags(ledger, side, key="item_code")
        inv = ledger.invoices(side).select(F.col("name").alias("parent"), "taxes_and_charges")
        parts.append(
            assets.join(inv, "parent", "inner").select(
                "voucher_type", F.col("parent").alias("voucher_no"), "taxes_and_charges",
                "is_fixed_asset")
        )
    return parts[0].unionByName(parts[1])
