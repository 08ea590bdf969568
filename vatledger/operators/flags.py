"""Per-invoice flags that decide the boxes: capital goods, overseas and bad debt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.operators.invoices import SIDES, VOUCHER_TYPE
from vatledger.operators.lines import line_asset_flags
from vatledger.operators.scope import Scope, scope_filter
from vatledger.sources.ledger import Ledger

FLAG_COLUMNS = ["voucher_type", "voucher_no", "is_fixed_asset", "is_overseas", "is_bad_debt_cf"]


def invoice_flags(ledger: Ledger, scope: Scope | None = None) -> DataFrame:
    """One row per submitted in-scope invoice having a line whose item code names an item.

    ``is_fixed_asset`` is the greatest flag of those items, so one asset line makes the
    whole invoice capital. ``is_overseas`` is the stored flag; ``is_bad_debt_cf`` the
    stored sales flag and 0 for purchases. An invoice without a known item has no row,
    so its other flags are lost too, as in the original report.
    """
    parts = []
    for side in SIDES:
        assets = line_asset_flags(ledger, side, scope=scope)
        bad_debt = F.col("is_bad_debt_cf") if side == "Sales" else F.lit(0)
        inv = scope_filter(ledger.invoices(side), scope).select(
            F.col("name").alias("parent"),
            F.col("is_overseas_cf").alias("is_overseas"),
            bad_debt.cast("int").alias("is_bad_debt_cf"),
        )
        parts.append(
            assets.join(inv.hint("merge"), "parent", "inner").select(
                F.lit(VOUCHER_TYPE[side]).alias("voucher_type"),
                F.col("parent").alias("voucher_no"), "is_fixed_asset", "is_overseas",
                "is_bad_debt_cf")
        )
    return parts[0].unionByName(parts[1])
