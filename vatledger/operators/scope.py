"""Report scope: submitted invoices of one company between two dates."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = str | dt.date | None


def _given(value) -> bool:
    return value is not None and value != ""


def _date(value: DateLike) -> Column:
    return F.lit(value).cast("date") if isinstance(value, str) else F.lit(value)


@dataclass(frozen=True)
class Scope:
    """Company and inclusive date bounds; a bound that is None or empty is not applied."""

    company: str | None = None
    from_date: DateLike = None
    to_date: DateLike = None

    @property
    def bounded(self) -> bool:
        return any(_given(v) for v in (self.company, self.from_date, self.to_date))

    def condition(self, company: str = "company", date: str = "posting_date") -> Column:
        cond = F.lit(True)
        if _given(self.company):
            cond = cond & (F.col(company) == F.lit(self.company))
        if _given(self.from_date):
            cond = cond & (F.col(date) >= _date(self.from_date))
        if _given(self.to_date):
            cond = cond & (F.col(date) <= _date(self.to_date))
        return cond


ALL_SUBMITTED = Scope()


def scope_filter(invoices: DataFrame, scope: Scope | None = None) -> DataFrame:
    """Submitted invoices (docstatus 1) inside the scope.

    The bounds are plain comparisons on stored columns, so Spark pushes them into the
    parquet scan and skips row groups outside the period.
    """
    scope = scope or ALL_SUBMITTED
    return invoices.where((F.col("docstatus") == 1) & scope.condition())


def default_window(as_of: str | dt.date) -> tuple[Column, Column]:
    """The default report window: two calendar months before ``as_of`` through ``as_of``.

    ``add_months`` keeps the day of month but not beyond the month's last day, so
    30 April gives 28 February.
    """
    to_date = _date(as_of)
    return F.add_months(to_date, -2), to_date
