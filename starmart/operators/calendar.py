"""The calendar dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import dayofmonth, month, quarter, weekofyear, year

from starmart.functions.dates import date_key, is_weekend, month_name

YEARS_AHEAD = 2


def build_calendar(
    rows: DataFrame, timestamp_col: str, existing: DataFrame | None = None
) -> DataFrame:
    """Build one row per day from the earliest ``timestamp_col`` to the end of the second year after the latest.

    The range also covers all dates in an ``existing`` calendar. It is capped at the year 9999,
    so the result size is bounded regardless of data volume.
    """
    ranges = rows.filter(f"{timestamp_col} IS NOT NULL").selectExpr(
        f"to_date({timestamp_col}) AS first_day",
        f"year({timestamp_col}) + {YEARS_AHEAD} AS last_year",
    )
    if existing is not None:
        ranges = ranges.unionByName(
            existing.selectExpr("date AS first_day", "year AS last_year")
        )
    bounds = ranges.selectExpr(
        "min(first_day) AS first_day",
        "make_date(least(max(last_year), 9999), 12, 31) AS last_day",
    )
    dates = bounds.filter("first_day <= last_day").selectExpr(
        "explode(sequence(first_day, last_day)) AS date"
    )
    key, *parts = (part.alias(name) for name, part in date_parts("date").items())
    return dates.select(key, "date", *parts)


def date_parts(date_col: str) -> dict[str, Column]:
    """Return the calendar attributes derived from ``date_col`` by name, with the date key first."""
    return {
        "date_key": date_key(date_col),
        "day": dayofmonth(date_col).cast("short"),
        "month": month(date_col).cast("short"),
        "month_name": month_name(date_col),
        "quarter": quarter(date_col).cast("short"),
        "year": year(date_col).cast("short"),
        "week_of_year": weekofyear(date_col).cast("short"),
        "is_weekend": is_weekend(date_col),
    }
