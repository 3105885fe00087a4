"""Date parsing and calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Accepted date layouts, tried in this order; the first real day wins:
# year-month-day (unpadded allowed), day/month/year, month/day/year, yyyymmdd.
DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "M/d/yyyy", "yyyyMMdd")


def parse_date(c: Column) -> Column:
    """First of the accepted layouts that reads ``c`` as a real calendar day, else null."""
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in DATE_FORMATS])


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def is_weekday(c: Column) -> Column:
    """True Monday to Friday (Spark's weekday() is 0 for Monday)."""
    return F.weekday(c) < 5


def next_weekday(c: Column) -> Column:
    """The date itself on a weekday; the following Monday on a weekend."""
    wd = F.weekday(c)
    return F.when(wd == 5, F.date_add(c, 2)).when(wd == 6, F.date_add(c, 1)).otherwise(c)


def add_business_days_2(c: Column) -> Column:
    """Two weekdays later: Thursday and Friday +4, Saturday +3, otherwise +2 calendar days."""
    wd = F.weekday(c)
    return F.when(wd.isin(3, 4), F.date_add(c, 4)).when(wd == 5, F.date_add(c, 3)).otherwise(F.date_add(c, 2))


def week_key(c: Column) -> Column:
    """Year and Monday-based week number as strftime ``%Y-%W`` writes them.

    Days before the year's first Monday are week 00, so a week spanning New Year splits.
    """
    week = F.floor((F.dayofyear(c) + 6 - F.weekday(c)) / 7).cast("int")
    return F.format_string("%04d-%02d", F.year(c), week)


def month_key(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")
