"""Date expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    get,
    lit,
    month,
    split,
    to_date,
    trunc,
    weekday,
    year,
)

MONTH_NAMES = "January February March April May June July August September October November December"
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday"


def date_literal(value: date) -> Column:
    """Return ``value`` as a DATE literal column."""
    return expr(f"DATE '{value.isoformat()}'")


def date_array(dates: Iterable[date]) -> str:
    """Build the SQL for an array literal of ``dates``."""
    return f"CAST(array({', '.join(repr(day.isoformat()) for day in dates)}) AS ARRAY<DATE>)"


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a TIMESTAMP_NTZ literal column."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def to_datetime(value: date | datetime) -> datetime:
    """Convert a date to a datetime at midnight; return a datetime unchanged."""
    return value if isinstance(value, datetime) else datetime.combine(value, time.min)


def date_key(date_col: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def date_from_key(key: int) -> date:
    """Convert a YYYYMMDD integer key to a date."""
    return date(key // 10000, key // 100 % 100, key % 100)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(to_date(date_col), "month")


def month_name(date_col: Column | str) -> Column:
    """Return the full English name of the month."""
    return get(split(lit(MONTH_NAMES), " "), month(date_col) - 1)


def weekday_name(date_col: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return get(split(lit(WEEKDAY_NAMES), " "), weekday(date_col))


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(date_col) >= 5
