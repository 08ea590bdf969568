"""Small column expressions: flag truthiness, money, periods and name folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vatledger.sources.schemas import MONEY_SUM

SALES_INVOICE = "Sales Invoice"
PURCHASE_INVOICE = "Purchase Invoice"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truthy(c: str | Column) -> Column:
    """A 0/1 flag read as a boolean: null and 0 are false, anything else true."""
    return F.coalesce(col(c) != 0, F.lit(False))


def nonempty(c: str | Column) -> Column:
    """True when a text column is neither null nor the empty string."""
    return F.coalesce(col(c) != "", F.lit(False))


def line_tax(net_amount: str | Column = "net_amount", tax_rate: str | Column = "tax_rate") -> Column:
    """Tax of one line: net x rate percent, rounded to cents with halves away from zero.

    A missing rate counts as 0. Multiplying by 0.01 keeps the arithmetic in exact
    decimals; Spark's ``round`` rounds decimal halves away from zero.
    """
    rate = F.coalesce(col(tax_rate), F.lit(0).cast("decimal(5,2)"))
    return F.round(col(net_amount) * rate * F.lit(0.01).cast("decimal(3,2)"), 2).cast("decimal(18,2)")


def money_sum(c: str | Column) -> Column:
    """Sum of a money column, 0 over no rows or only nulls."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(MONEY_SUM)


def period_start(date: str | Column = "posting_date") -> Column:
    """First day of the two-month return period holding ``date`` (Jan-Feb, Mar-Apr, ...)."""
    d = col(date)
    return F.make_date(F.year(d), F.floor((F.month(d) - 1) / 2).cast("int") * 2 + 1, F.lit(1))


def period_end(start: str | Column = "period_start") -> Column:
    """Last day of the two-month period starting at ``start``."""
    return F.date_sub(F.add_months(col(start), 2), 1)


def fold_case(c: str | Column) -> Column:
    """Text without case differences, as Unicode case folding: ß equals ss, a final sigma any other.

    Upper-casing spells out letters that have no single capital; dotless i folds to i. The
    translation in between also keeps the optimizer from dropping the upper-casing.
    """
    capitals = F.upper(F.translate(col(c), "ẞ", "ß"))
    return F.lower(F.translate(capitals, "Σ", "σ"))


def strip_space(c: str | Column) -> Column:
    """Text without leading and trailing Unicode white space."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def fold_name(c: str | Column) -> Column:
    """Normal form of a party name: outer white space trimmed, inner runs collapsed, case folded.

    White space is any Unicode white space.
    """
    return fold_case(F.trim(F.regexp_replace(col(c), r"(?U)\s+", " ")))
