"""Shared pieces of the cross-check SQL that tests the DataFrame jobs.

The cross-check SQL states what a job returns in plain SQL over the stored tables
(registered as views under their table names), written independently of the
DataFrame code. These fragments are the common views: stacked invoices, distinct
lines, the audit ledger, invoice flags and the nine box rules.
"""

from __future__ import annotations

INVOICES = """
inv AS (
  SELECT 'Sales Invoice' AS voucher_type, name AS voucher_no, docstatus, company, posting_date,
         'Customer' AS party_type, customer AS party, debit_to AS account, remarks,
         taxes_and_charges, net_total, total_taxes_and_charges, grand_total, write_off_amount,
         is_overseas_cf, is_bad_debt_cf, is_return, return_against, amended_from, modified,
         'Sales' AS side
  FROM sales_invoice
  UNION ALL
  SELECT 'Purchase Invoice', name, docstatus, company, posting_date, 'Supplier', supplier,
         credit_to, remarks, taxes_and_charges, net_total, total_taxes_and_charges, grand_total,
         write_off_amount, is_overseas_cf, 0, is_return, return_against, amended_from, modified,
         'Purchase'
  FROM purchase_invoice
)"""

LINES = """
sl AS (
  SELECT DISTINCT 'Sales Invoice' AS voucher_type, name, parent, idx, item_code, qty,
         net_amount, tax_rate
  FROM sales_invoice_item
  UNION ALL
  SELECT DISTINCT 'Purchase Invoice', name, parent, idx, item_code, qty, net_amount, tax_rate
  FROM purchase_invoice_item
)"""


def audit_ledger(scope: str = "TRUE") -> str:
    """View ``al``: audit-ledger rows of submitted invoices meeting ``scope`` (on ``i``)."""
    return f"""
al AS (
  SELECT i.voucher_type, i.voucher_no, CAST(COALESCE(l.tax_rate, 0) AS DECIMAL(5,2)) AS tax_rate,
         i.posting_date, i.account, i.party_type, i.party, i.remarks, i.company,
         CAST(SUM(l.net_amount) AS DECIMAL(28,2)) AS net_amount,
         CAST(SUM(ROUND(l.net_amount * COALESCE(l.tax_rate, 0) * 0.01, 2)) AS DECIMAL(28,2)) AS tax_amount
  FROM inv i JOIN sl l ON l.voucher_type = i.voucher_type AND l.parent = i.voucher_no
  WHERE i.docstatus = 1 AND ({scope})
  GROUP BY ALL
)"""


def flags(scope: str = "TRUE") -> str:
    """View ``fl``: invoice flags of submitted invoices meeting ``scope`` (on ``i``)."""
    return f"""
fl AS (
  SELECT i.voucher_type, i.voucher_no, MAX(it.is_fixed_asset) AS is_fixed_asset,
         i.is_overseas_cf AS is_overseas, i.is_bad_debt_cf
  FROM inv i
  JOIN sl l ON l.voucher_type = i.voucher_type AND l.parent = i.voucher_no
  JOIN item it ON it.name = l.item_code
  WHERE i.docstatus = 1 AND ({scope})
  GROUP BY i.voucher_type, i.voucher_no, i.is_overseas_cf, i.is_bad_debt_cf
)"""


def band_ord(vt="voucher_type", a="is_fixed_asset", o="is_overseas", b="is_bad_debt_cf",
             t="tax_amount") -> str:
    """The live box rules as one CASE giving the box ordinal (null when none holds)."""
    A = f"COALESCE({a} <> 0, FALSE)"
    O = f"COALESCE({o} <> 0, FALSE)"
    B = f"COALESCE({b} <> 0, FALSE)"
    T = f"COALESCE({t} <> 0, FALSE)"
    S = f"{vt} = 'Sales Invoice'"
    P = f"{vt} = 'Purchase Invoice'"
    return f"""CASE
  WHEN {S} AND NOT {A} AND {T} AND NOT {O} AND NOT {B} THEN 1
  WHEN {S} AND {A} AND {T} AND NOT {O} AND NOT {B} THEN 2
  WHEN {S} AND NOT {A} AND NOT {T} AND NOT {O} AND NOT {B} THEN 3
  WHEN {S} AND NOT {T} AND {O} AND NOT {B} THEN 4
  WHEN {P} AND {A} AND {T} AND NOT {O} AND NOT {B} THEN 5
  WHEN {P} AND {A} AND {T} AND {O} AND NOT {B} THEN 6
  WHEN {P} AND NOT {A} AND {T} AND NOT {O} AND NOT {B} THEN 7
  WHEN {P} AND NOT {A} AND {T} AND {O} AND NOT {B} THEN 8
  WHEN {S} AND {B} THEN 9
END"""


BAND_NAMES = """
bands AS (
  SELECT * FROM (VALUES
    (1, '1', 'SALES RATE TOTAL (1)'),
    (2, '1A', 'CAPITAL GOODS SOLD TOTAL (1A)'),
    (3, '2', 'ZERO RATED EXCLUDING GOODS EXPORTED TOTAL (2)'),
    (4, '2A', 'ZERO RATED ONLY EXPORT GOODS TOTAL (2A)'),
    (5, '14', 'CAPITAL GOODS AND SERVICES PURCHASED TOTAL (14)'),
    (6, '14A', 'CAPITAL GOODS IMPORTED TOTAL (14A)'),
    (7, '15', 'OTHER GOODS OR SERVICES PURCHASED TOTAL (15)'),
    (8, '15A', 'OTHER GOODS IMPORTED NOT CAPITAL GOODS TOTAL (15A)'),
    (9, '17', 'BAD DEBTS SALES TOTAL (17)'),
    (10, NULL, 'UNBANDED')
  ) AS t(band_ord, band, label)
)"""


def period(col: str = "posting_date") -> str:
    """First day of the two-month period holding ``col``."""
    return f"make_date(year({col}), ((month({col}) - 1) // 2) * 2 + 1, 1)"


def in_scope(company: str | None, from_date: str | None, to_date: str | None, alias: str = "i") -> str:
    conds = ["TRUE"]
    if company:
        conds.append(f"{alias}.company = '{company}'")
    if from_date:
        conds.append(f"{alias}.posting_date >= DATE '{from_date}'")
    if to_date:
        conds.append(f"{alias}.posting_date <= DATE '{to_date}'")
    return " AND ".join(conds)


REPORT_SCOPE = in_scope("Verdigris Tool Supply (Pty) Ltd", "2022-03-01", "2024-02-29")
RETURN_SCOPE = in_scope("Verdigris Tool Supply (Pty) Ltd", "2023-03-01", "2023-04-30")
