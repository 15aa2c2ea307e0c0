"""Date helpers.  Month filters are half-open ranges so that they reach the Parquet scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_bounds(year: int, month: int) -> tuple[dt.date, dt.date]:
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return start, end


def in_month(col: str, year: int, month: int) -> Column:
    start, end = month_bounds(year, month)
    return (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))


def in_range(col: str, start, end) -> Column:
    """Both ends included."""
    return F.col(col).between(F.lit(_date(start)), F.lit(_date(end)))


def _date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_cutoff(as_of=None, months: int = 1) -> Column:
    """``as_of`` (today when None) less whole calendar months, the day clamped to the month's end."""
    base = F.current_date() if as_of is None else F.lit(_date(as_of))
    return F.add_months(base, -months)


def month_start(col: str) -> Column:
    return F.trunc(F.col(col), "month")
