"""Sales and purchase invoices in one shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatledger.functions.columns import PURCHASE_INVOICE, SALES_INVOICE
from vatledger.operators.scope import Scope, scope_filter
from vatledger.sources.ledger import Ledger

SIDES = ("Sales", "Purchase")
VOUCHER_TYPE = {"Sales": SALES_INVOICE, "Purchase": PURCHASE_INVOICE}
PARTY_TYPE = {"Sales": "Customer", "Purchase": "Supplier"}
PARTY_COLUMN = {"Sales": "customer", "Purchase": "supplier"}
ACCOUNT_COLUMN = {"Sales": "debit_to", "Purchase": "credit_to"}

NORMALIZED_COLUMNS = [
    "voucher_type", "voucher_no", "docstatus", "company", "posting_date", "party_type",
    "party", "account", "remarks", "taxes_and_charges", "net_total",
    "total_taxes_and_charges", "grand_total", "write_off_amount", "is_overseas_cf",
    "is_bad_debt_cf",
]


def normalize_side(invoices: DataFrame, side: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One side's invoices with the shared column names.

    Customers and suppliers become ``party``, receivable and payable accounts become
    ``account``, and purchases, which have no bad-debt flag, get 0.
    """
    bad_debt = F.col("is_bad_debt_cf") if side == "Sales" else F.lit(0)
    return invoices.select(
        F.lit(VOUCHER_TYPE[side]).alias("voucher_type"),
        F.col("name").alias("voucher_no"),
        "docstatus", "company", "posting_date",
        F.lit(PARTY_TYPE[side]).alias("party_type"),
        F.col(PARTY_COLUMN[side]).alias("party"),
        F.col(ACCOUNT_COLUMN[side]).alias("account"),
        "remarks", "taxes_and_charges", "net_total", "total_taxes_and_charges",
        "grand_total", "write_off_amount", "is_overseas_cf",
        bad_debt.cast("int").alias("is_bad_debt_cf"),
        *extra,
    )


def normalize_invoices(ledger: Ledger, scope: Scope | None = None,
                       extra: tuple[str, ...] = (), submitted_only: bool = False) -> DataFrame:
    """Both sides stacked, duplicates kept; a sale and a purchase sharing a name stay two rows.

    With a ``scope`` (or ``submitted_only``) only submitted invoices inside it remain.
    """
    parts = []
    for side in SIDES:
        inv = ledger.invoices(side)
        if scope is not None or submitted_only:
            inv = scope_filter(inv, scope)
        parts.append(normalize_side(inv, side, extra))
    return parts[0].unionByName(parts[1])
