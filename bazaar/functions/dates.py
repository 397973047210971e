"""Inclusive day ranges on timestamp columns.

Bounds become timestamp literals (``>= start`` and ``< end + 1 day``) so that
the comparison reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _day(value) -> dt.date | None:
    if value is None or value == "":
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast("timestamp_ntz")


def day_range(col: Column | str, start=None, end=None) -> Column | None:
    """``start <= date(col) <= end``; either bound may be None.  None when both are."""
    col = F.col(col) if isinstance(col, str) else col
    lo, hi = _day(start), _day(end)
    cond = None
    if lo is not None:
        cond = col >= ts_literal(lo)
    if hi is not None:
        upper = col < ts_literal(hi + dt.timedelta(days=1))
        cond = upper if cond is None else cond & upper
    return cond


def fmt_datetime(col: Column | str) -> Column:
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM-dd HH:mm:ss")


def fmt_date(col: Column | str) -> Column:
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM-dd")
