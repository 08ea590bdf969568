"""Declared schemas of the ledger tables.

Every table is read with one of these schemas instead of an inferred one, so a
file that drifts from its declared layout fails loudly at read time rather than
silently changing the meaning of a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 2)
# Sums of money keep two decimals and widen by ten digits, as Spark's sum does.
MONEY_SUM = T.DecimalType(28, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMPANY = _schema(
    ("name", T.StringType()),
    ("abbr", T.StringType()),
    ("country", T.StringType()),
    ("default_currency", T.StringType()),
    ("date_of_incorporation", T.DateType()),
)

ITEM = _schema(
    ("name", T.StringType()),
    ("item_code", T.StringType()),
    ("item_name", T.StringType()),
    ("item_group", T.StringType()),
    ("stock_uom", T.StringType()),
    ("is_fixed_asset", T.IntegerType()),
    ("disabled", T.IntegerType()),
    ("modified", T.TimestampNTZType()),
)

TAX_TEMPLATE = _schema(
    ("name", T.StringType()),
    ("side", T.StringType()),
    ("company", T.StringType()),
    ("title", T.StringType()),
    ("is_overseas_cf", T.IntegerType()),
    ("disabled", T.IntegerType()),
)

TEMPLATE_TAX = _schema(
    ("parent", T.StringType()),
    ("side", T.StringType()),
    ("idx", T.IntegerType()),
    ("account_head", T.StringType()),
    ("charge_type", T.StringType()),
    ("rate", RATE),
    ("description", T.StringType()),
)

SALES_INVOICE = _schema(
    ("name", T.StringType()),
    ("docstatus", T.IntegerType()),
    ("company", T.StringType()),
    ("posting_date", T.DateType()),
    ("customer", T.StringType()),
    ("debit_to", T.StringType()),
    ("remarks", T.StringType()),
    ("taxes_and_charges", T.StringType()),
    ("net_total", MONEY),
    ("total_taxes_and_charges", MONEY),
    ("grand_total", MONEY),
    ("write_off_amount", MONEY),
    ("is_overseas_cf", T.IntegerType()),
    ("is_bad_debt_cf", T.IntegerType()),
    ("is_return", T.IntegerType()),
    ("return_against", T.StringType()),
    ("amended_from", T.StringType()),
    ("modified", T.TimestampNTZType()),
)

PURCHASE_INVOICE = _schema(
    ("name", T.StringType()),
    ("docstatus", T.IntegerType()),
    ("company", T.StringType()),
    ("posting_date", T.DateType()),
    ("supplier", T.StringType()),
    ("credit_to", T.StringType()),
    ("bill_no", T.StringType()),
    ("bill_date", T.DateType()),
    ("remarks", T.StringType()),
    ("taxes_and_charges", T.StringType()),
    ("net_total", MONEY),
    ("total_taxes_and_charges", MONEY),
    ("grand_total", MONEY),
    ("write_off_amount", MONEY),
    ("is_overseas_cf", T.IntegerType()),
    ("is_return", T.IntegerType()),
    ("return_against", T.StringType()),
    ("amended_from", T.StringType()),
    ("modified", T.TimestampNTZType()),
)

INVOICE_ITEM = _schema(
    ("name", T.StringType()),
    ("parent", T.StringType()),
    ("idx", T.IntegerType()),
    ("item_code", T.StringType()),
    ("description", T.StringType()),
    ("qty", T.DoubleType()),
    ("rate", MONEY),
    ("net_amount", MONEY),
    ("tax_rate", RATE),
)

BAD_DEBT_CHANGE = _schema(
    ("change_seq", T.LongType()),
    ("name", T.StringType()),
    ("is_bad_debt_cf", T.IntegerType()),
    ("changed_at", T.TimestampNTZType()),
    ("changed_by", T.StringType()),
)

VAT_AUDIT_ROW = _schema(
    ("report_id", T.StringType()),
    ("row_seq", T.LongType()),
    ("posting_date", T.StringType()),
    ("account", T.StringType()),
    ("voucher_type", T.StringType()),
    ("voucher_no", T.StringType()),
    ("party_type", T.StringType()),
    ("party", T.StringType()),
    ("remarks", T.StringType()),
    ("net_amount", MONEY),
    ("tax_amount", MONEY),
    ("gross_amount", MONEY),
)

VAT_AUDIT_RUN = _schema(
    ("report_id", T.StringType()),
    ("company", T.StringType()),
    ("from_date", T.DateType()),
    ("to_date", T.DateType()),
    ("run_at", T.TimestampNTZType()),
    ("replaces", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "company": COMPANY,
    "item": ITEM,
    "tax_template": TAX_TEMPLATE,
    "template_tax": TEMPLATE_TAX,
    "sales_invoice": SALES_INVOICE,
    "sales_invoice_item": INVOICE_ITEM,
    "purchase_invoice": PURCHASE_INVOICE,
    "purchase_invoice_item": INVOICE_ITEM,
    "bad_debt_change": BAD_DEBT_CHANGE,
    "vat_audit_row": VAT_AUDIT_ROW,
    "vat_audit_run": VAT_AUDIT_RUN,
}
