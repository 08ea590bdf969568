"""The nine boxes of the VAT 201 return and the rules that put rows into them.

Rules are plain boolean Columns, so a classification is one ``CASE`` expression that
Spark evaluates inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vatledger.functions.columns import PURCHASE_INVOICE, SALES_INVOICE, col, truthy


@dataclass(frozen=True)
class Band:
    ord: int
    code: str
    label: str

    @property
    def header(self) -> str:
        """Caption of the band's header row: the total label without the word TOTAL."""
        return self.label.replace(" TOTAL ", " ")


# The boxes of the South African VAT 201 return in print order: box number and the
# caption of its total row. These texts are part of the report's output.
BANDS: tuple[Band, ...] = (
    Band(1, "1", "SALES RATE TOTAL (1)"),
    Band(2, "1A", "CAPITAL GOODS SOLD TOTAL (1A)"),
    Band(3, "2", "ZERO RATED EXCLUDING GOODS EXPORTED TOTAL (2)"),
    Band(4, "2A", "ZERO RATED ONLY EXPORT GOODS TOTAL (2A)"),
    Band(5, "14", "CAPITAL GOODS AND SERVICES PURCHASED TOTAL (14)"),
    Band(6, "14A", "CAPITAL GOODS IMPORTED TOTAL (14A)"),
    Band(7, "15", "OTHER GOODS OR SERVICES PURCHASED TOTAL (15)"),
    Band(8, "15A", "OTHER GOODS IMPORTED NOT CAPITAL GOODS TOTAL (15A)"),
    Band(9, "17", "BAD DEBTS SALES TOTAL (17)"),
)
UNBANDED_ORD = 10
UNBANDED_LABEL = "UNBANDED"
UNKNOWN_BAND = "Unknown"
NO_BAND_CODE = "none"

def audit_row_rules(voucher_type="voucher_type", is_fixed_asset="is_fixed_asset",
                    is_overseas="is_overseas", is_bad_debt="is_bad_debt_cf",
                    tax_amount="tax_amount") -> list[tuple[Band, Column]]:
    """The rule of each box for audit rows, where missing flags count as false.

    ``taxed`` is per row (a non-zero tax amount, negative included) while the flags are
    per invoice, so one invoice can reach several boxes through rows at different rates.
    """
    s = col(voucher_type) == SALES_INVOICE
    p = col(voucher_type) == PURCHASE_INVOICE
    a, o, b = truthy(is_fixed_asset), truthy(is_overseas), truthy(is_bad_debt)
    t = truthy(tax_amount)
    exprs = [
        s & ~a & t & ~o & ~b,
        s & a & t & ~o & ~b,
        s & ~a & ~t & ~o & ~b,
        s & ~t & o & ~b,
        p & a & t & ~o & ~b,
        p & a & t & o & ~b,
        p & ~a & t & ~o & ~b,
        p & ~a & t & o & ~b,
        s & b,
    ]
    return [(band, F.coalesce(e, F.lit(False))) for band, e in zip(BANDS, exprs)]


def template_rules(voucher_type="voucher_type", is_fixed_asset="is_fixed_asset",
                   is_overseas="is_overseas", is_zero_rated="is_zero_rated",
                   is_bad_debt="is_bad_debt_cf") -> list[tuple[Band, Column]]:
    """The rules of the template-based classification, in the order they are tried.

    They follow SQL logic: a comparison with null is unknown, its negation too, and a
    rule holds only when it is true, so a null flag never satisfies a rule testing it.
    The bad-debt rule comes first.
    """
    s = col(voucher_type) == SALES_INVOICE
    p = col(voucher_type) == PURCHASE_INVOICE
    a = col(is_fixed_asset) == 1
    o = col(is_overseas) == 1
    z = col(is_zero_rated)
    bd = col(is_bad_debt) == 1
    by_code = {b.code: b for b in BANDS}
    ordered = [
        ("17", bd),
        ("1", s & ~a & ~o & ~z),
        ("1A", s & a & ~o & ~z),
        ("2", s & ~a & ~o & z),
        ("2A", s & o & z),
        ("14", p & a & ~o & ~z),
        ("14A", p & a & o & ~z),
        ("15", p & ~a & ~o & ~z),
        ("15A", p & ~a & o & ~z),
    ]
    return [(by_code[code], F.coalesce(e, F.lit(False))) for code, e in ordered]


def first_match(rules: list[tuple[Band, Column]], attr: str) -> Column:
    """One CASE over the rules: the attribute (ord, code or label) of the first that holds."""
    expr = None
    for band, cond in rules:
        value = F.lit(getattr(band, attr))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def band_code_of(band_ord: str | Column) -> Column:
    """Box code for a band ordinal, null for the unbanded remainder."""
    expr = None
    for band in BANDS:
        cond = col(band_ord) == band.ord
        expr = F.when(cond, F.lit(band.code)) if expr is None else expr.when(cond, F.lit(band.code))
    return expr


def band_label_of(band_ord: str | Column) -> Column:
    """Total label for a band ordinal, ``UNBANDED`` for 10."""
    expr = F.when(col(band_ord) == UNBANDED_ORD, F.lit(UNBANDED_LABEL))
    for band in BANDS:
        expr = expr.when(col(band_ord) == band.ord, F.lit(band.label))
    return expr
