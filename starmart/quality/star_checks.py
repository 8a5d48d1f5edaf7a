"""Star schema integrity checks: the keys and constraints a database would enforce, plus SCD Type 2 rules.

Nulls only violate ``required``; all other checks need non-null values to report a violation. Every row involved in a
conflict is flagged. ``gap`` marks a version or date with no immediate successor and does not invalidate the row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    date_sub,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from starmart.functions.dates import date_key
from starmart.operators.calendar import date_parts
from starmart.operators.constraints import not_null_sql
from starmart.operators.joins import lookup
from starmart.operators.relational import union_all
from starmart.plans.dimensions import CALENDAR, DIMENSIONS, Dimension
from starmart.plans.facts import FACT_SALES, DimensionFrames
from starmart.plans.mart import build_full_load_warehouse
from starmart.plans.star import Star, stored_star
from starmart.session import write_and_reread
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table

GAP = "gap"

_SURROGATE_KEYS = [dimension.rules.surrogate_key for dimension in DIMENSIONS]
_VERSIONED_DIMENSIONS = [
    dimension for dimension in DIMENSIONS if dimension.rules.versioned
]
_MEASURES = ("order_qty", "unit_price", "discount", "extended_amount")

# Row-level fact checks, each mapped to the condition that indicates a violation.
ROW_VIOLATION_CONDITIONS = {
    "required": f"NOT ({not_null_sql('fact_sales_key', 'order_date_key', 'order_number', *_SURROGATE_KEYS, *_MEASURES)})",
    "quantity_positive": "order_qty <= 0",
    "price_positive": "unit_price <= 0",
    "discount_range": "discount NOT BETWEEN 0 AND 1",
    "computed_amount": f"""{not_null_sql(*_MEASURES)}
        AND extended_amount IS DISTINCT FROM try_cast(order_qty * unit_price * (1 - discount) AS DECIMAL(19,4))""",
}

# Checks that depend on other rows, each mapped to the fact columns it is keyed on.
UNIQUE_KEYS = {
    "primary_key": ("fact_sales_key",),
    "grain": ("order_number", "order_date_key", "product_key"),
}
KEYED_CHECKS = (
    UNIQUE_KEYS
    | {f"{key}_exists": (key,) for key in ("order_date_key", *_SURROGATE_KEYS)}
    | {
        f"{dimension.name}_version": (dimension.rules.surrogate_key, "order_date_key")
        for dimension in _VERSIONED_DIMENSIONS
    }
)
_CHECK_VALUE_FIELDS = ("key", "day", "detail")


def flag_members(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Add a ``faults`` struct to dimension rows, with one field per check that is true if the row fails it."""
    rules = dimension.rules
    conditions = {"required": _has_missing_required(dimension.table)}
    flagged = _flag_duplicates(rows, rows, rules.surrogate_key, "primary_key")
    if not rules.versioned:
        return _collect_violation_flags(
            rows,
            _flag_duplicates(flagged, rows, rules.natural_key, "natural_key"),
            conditions,
        )

    # Exclude versions with an empty validity period. Identical periods are grouped before the window sort.
    has_valid_period = f"{not_null_sql(rules.natural_key, 'start_date')} AND (end_date > start_date) IS NOT FALSE"
    period_columns = [rules.natural_key, "start_date", "end_date"]
    window_spec = (
        f"PARTITION BY {rules.natural_key} ORDER BY start_date, end_date NULLS LAST"
    )
    effective_end = "coalesce(end_date, DATE '+99999-01-01')"
    max_previous_end = f"max({effective_end}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    next_start = f"lead(start_date) OVER ({window_spec})"
    periods = rows.filter(has_valid_period).groupBy(*period_columns).count()
    period_flags = periods.selectExpr(
        *period_columns,
        f"count > 1 OR {max_previous_end} > start_date OR {next_start} < {effective_end} AS overlap",
        f"end_date IS NOT NULL AND ({max_previous_end} > end_date OR {next_start} <= end_date) IS NOT TRUE AS {GAP}",
    )
    conditions["ends_before_start"] = expr("end_date < start_date")
    conditions["current_flag"] = expr("is_current <> (end_date IS NULL)")
    return _collect_violation_flags(
        rows, lookup(flagged, period_flags, period_columns), conditions
    )


def flag_days(rows: DataFrame) -> DataFrame:
    """Add a ``faults`` struct to calendar rows. Each row's key and date parts must match its date."""
    dates = rows.select("date").distinct()
    dates_before_max = dates.filter(col("date") < dates.agg(F.max("date")).scalar())
    gaps = dates_before_max.subtract(dates.select(date_sub("date", 1))).withColumn(
        GAP, lit(True)
    )
    part_mismatches = array(
        *(col(name) != part for name, part in date_parts("date").items())
    )
    conditions = {
        "required": _has_missing_required(CALENDAR),
        "date_parts": array_contains(part_mismatches, True),
    }
    return _collect_violation_flags(
        rows,
        lookup(_flag_duplicates(rows, rows, "date_key", "primary_key"), gaps, ["date"]),
        conditions,
    )


def count_fact_violations(star: Star) -> DataFrame:
    """Count ``violations`` per ``check_name`` and offending value in a single scan of the facts.

    Each fact is exploded into one entry per check. Map-side aggregation combines identical entries, so hot keys do
    not cause skew, and foreign keys are validated against all six dimensions in a single join.
    """
    entries = [
        when(expr(condition), _build_check_entry(name, ()))
        for name, condition in ROW_VIOLATION_CONDITIONS.items()
    ]
    entries += [
        when(expr(not_null_sql(*columns)), _build_check_entry(name, columns))
        for name, columns in KEYED_CHECKS.items()
    ]
    exploded = star.facts.select(inline(array(*entries))).filter(
        "check_name IS NOT NULL"
    )
    entry_counts = exploded.groupBy("check_name", *_CHECK_VALUE_FIELDS).agg(
        count("*").alias("violations")
    )
    candidates = entry_counts.filter(
        ~col("check_name").isin(*UNIQUE_KEYS) | (col("violations") > 1)
    )
    # Foreign key checks fail if there is no parent. Version checks fail only if parents exist but none was valid on
    # the order date.
    is_valid_on_date = "exists(periods, period -> (day < period.since OR day >= period.until) IS NOT TRUE)"
    is_violation = (
        f"IF(check_name LIKE '%version', NOT {is_valid_on_date}, periods IS NULL)"
    )
    return (
        lookup(
            candidates, _get_key_validity_ranges(star.dimensions), ["check_name", "key"]
        )
        .filter(is_violation)
        .drop("periods")
    )


def flag_facts(star: Star) -> DataFrame:
    """Add a ``faults`` struct to the facts. Violations are materialized first so Spark can broadcast them if small."""
    violations = write_and_reread(count_fact_violations(star))
    flagged = star.facts
    for name, columns in KEYED_CHECKS.items():
        key_exprs = (
            f"{field} AS {column}"
            for field, column in zip(_CHECK_VALUE_FIELDS, columns)
        )
        violating_keys = violations.filter(col("check_name") == name).selectExpr(
            *key_exprs, f"true AS {name}"
        )
        flagged = lookup(flagged, violating_keys, columns)
    return _collect_violation_flags(
        star.facts,
        flagged,
        {name: expr(condition) for name, condition in ROW_VIOLATION_CONDITIONS.items()},
    )


def integrity_report(star: Star) -> DataFrame:
    """Return one row per table and check, with the number of failing rows in ``violations``."""
    check_names = explode(lit([*ROW_VIOLATION_CONDITIONS, *KEYED_CHECKS])).alias(
        "check_name"
    )
    zero_counts = star.facts.sparkSession.range(1).select(
        check_names, lit(0).alias("violations")
    )
    by_check = union_all([zero_counts, count_fact_violations(star)]).groupBy(
        lit(FACT_SALES.name).alias("table_name"), "check_name"
    )
    reports = [by_check.agg(F.sum("violations").alias("violations"))]
    reports.append(_count_violations(flag_days(star.dimensions.calendar), CALENDAR))
    for dimension in DIMENSIONS:
        reports.append(
            _count_violations(
                flag_members(getattr(star.dimensions, dimension.name), dimension),
                dimension.table,
            )
        )
    return union_all(reports)


def check_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the star schema, then count violations of its keys, grain, value rules and validity periods."""
    return integrity_report(
        stored_star(build_full_load_warehouse(Sources(spark, source_dir)))
    )


def _has_missing_required(table: Table) -> Column:
    return ~expr(
        not_null_sql(*(column.name for column in table.schema if not column.nullable))
    )


def _flag_duplicates(
    flagged: DataFrame, rows: DataFrame, column: str, check_name: str
) -> DataFrame:
    duplicate_keys = (
        rows.groupBy(column).count().filter(f"count > 1 AND {not_null_sql(column)}")
    )
    return lookup(
        flagged, duplicate_keys.selectExpr(column, f"true AS {check_name}"), [column]
    )


def _collect_violation_flags(
    rows: DataFrame, flagged: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Combine ``conditions`` and the columns that ``flagged`` adds to ``rows`` into a single ``faults`` struct."""
    flag_columns = [
        *(condition.alias(name) for name, condition in conditions.items()),
        *flagged.columns[len(rows.columns) :],
    ]
    return flagged.select(*rows.columns, struct(*flag_columns).alias("faults"))


def _build_check_entry(check_name: str, columns: Sequence[str]) -> Column:
    field_exprs = (
        f"bigint({value}) AS {field}"
        for field, value in zip(_CHECK_VALUE_FIELDS, [*columns, "NULL", "NULL", "NULL"])
    )
    return expr(f"struct('{check_name}' AS check_name, {', '.join(field_exprs)})")


def _get_key_validity_ranges(dimensions: DimensionFrames) -> DataFrame:
    """Return the validity periods, expressed as date keys, for each check and dimension key."""

    def select_keys(
        rows: DataFrame, check_name: str, key: str, *period_columns: Column
    ) -> DataFrame:
        return rows.select(
            lit(check_name).alias("check_name"),
            col(key).cast("long").alias("key"),
            *period_columns,
        )

    parent_keys = [
        select_keys(dimensions.calendar, "order_date_key_exists", "date_key")
    ]
    for dimension in DIMENSIONS:
        rows, key = getattr(dimensions, dimension.name), dimension.rules.surrogate_key
        parent_keys.append(select_keys(rows, f"{key}_exists", key))
        if dimension.rules.versioned:
            period_columns = date_key("start_date").alias("since"), date_key(
                "end_date"
            ).alias("until")
            parent_keys.append(
                select_keys(rows, f"{dimension.name}_version", key, *period_columns)
            )
    periods = collect_set(struct("since", "until")).alias("periods")
    return union_all(parent_keys).groupBy("check_name", "key").agg(periods)


def _count_violations(flagged: DataFrame, table: Table) -> DataFrame:
    count_exprs = (
        f"count_if(faults.{name}) AS {name}"
        for name in flagged.schema["faults"].dataType.names
    )
    totals = flagged.selectExpr(f"'{table.name}' AS table_name", *count_exprs)
    return totals.unpivot("table_name", None, "check_name", "violations")
