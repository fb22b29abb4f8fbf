"""Period labels and calendars.

Periods are labelled by their first day. Calendars are generated with
``sequence`` on a single row and exploded, so they are a few thousand rows at
most and safe to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.columns import ColumnLike, _col


def month_start(c: ColumnLike) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_start(c: ColumnLike) -> Column:
    """Monday of the week of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "week")


def month_index(c: ColumnLike) -> Column:
    """``year * 12 + month``: calendar-month arithmetic without fractions."""
    d = F.to_date(_col(c))
    return F.year(d) * 12 + F.month(d)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_calendar(spark: SparkSession, first: dt.date | str, last: dt.date | str,
                   name: str = "month") -> DataFrame:
    """One row per month start from ``first`` to ``last`` inclusive."""
    a, b = _as_date(first).replace(day=1), _as_date(last).replace(day=1)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(a), F.lit(b), F.expr("interval 1 month"))).alias(name))


def day_calendar(spark: SparkSession, first: dt.date | str, last: dt.date | str,
                 name: str = "day") -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive."""
    a, b = _as_date(first), _as_date(last)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(a), F.lit(b), F.expr("interval 1 day"))).alias(name))


def last_complete_month(as_of: dt.date | str) -> dt.date:
    """Start of the last calendar month that ends on or before ``as_of``."""
    d = _as_date(as_of).replace(day=1)
    return (d - dt.timedelta(days=1)).replace(day=1)


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal for a date or datetime, free of any time zone."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    else:
        text = f"{_as_date(value).isoformat()} 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A ``date`` literal."""
    return F.lit(_as_date(value).isoformat()).cast("date")
