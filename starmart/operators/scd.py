"""Slowly changing dimension (SCD) operators.

A member's stored current version and its incoming snapshots form a timeline, in which each row is compared with
the previous one. A single window over the natural key therefore handles daily loads, streaming micro-batches and
multi-year backfills. A timeline has one row per snapshot, so the window is not prone to key skew.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

# A member's first version starts long before any order, so that sales predating its first snapshot still match it.
INITIAL_START_DATE = date(1900, 1, 1)

IS_MODIFIED = "change_type IN ('historical', 'changing')"


@dataclass(frozen=True)
class ScdConfig:
    """The key columns of a dimension and the SCD type of each attribute.

    Attributes:
        versioned: Type 2 attributes. A change closes the current version and opens a new one.
        overwritten: Type 1 attributes. A change overwrites the current version.
        carried: Attributes that are also overwritten, but whose changes do not count as a modification.
    """

    surrogate_key: str
    natural_key: str
    versioned: tuple[str, ...] = ()
    overwritten: tuple[str, ...] = ()
    carried: tuple[str, ...] = ()

    @property
    def attributes(self) -> tuple[str, ...]:
        """All versioned, overwritten and carried attributes."""
        return self.versioned + self.overwritten + self.carried

    def restricted_to(self, attributes: Collection[str]) -> ScdConfig:
        """Return a copy of this config that includes only the given attributes."""
        groups = (self.versioned, self.overwritten, self.carried)
        filtered_groups = (
            tuple(name for name in group if name in attributes) for group in groups
        )
        return ScdConfig(self.surrogate_key, self.natural_key, *filtered_groups)


def classify_changes(snapshots: DataFrame, config: ScdConfig) -> DataFrame:
    """Classify each row by exact, null-safe comparison with the member's previous row by ``snapshot_date``.

    Adds ``change_type``, the first match among ``new``, ``historical`` (a versioned attribute changed),
    ``changing`` (an overwritten attribute changed), ``carried`` and ``unchanged``. Also adds ``is_conflict``,
    which is true where the same snapshot contains a duplicate of the member with different values.
    """
    window_sql = _timeline_window_sql(config)

    def any_changed_sql(columns: Sequence[str]) -> str:
        # Compare column by column: a struct would be built before the shuffle and duplicate the shuffled data.
        return (
            " OR ".join(
                f"({name} IS DISTINCT FROM lag({name}) OVER ({window_sql}))"
                for name in columns
            )
            or "false"
        )

    classified = snapshots.selectExpr(
        "*",
        f"""CASE WHEN row_number() OVER ({window_sql}) = 1 THEN 'new'
                 WHEN {any_changed_sql(config.versioned)} THEN 'historical'
                 WHEN {any_changed_sql(config.overwritten)} THEN 'changing'
                 WHEN {any_changed_sql(config.carried)} THEN 'carried'
                 ELSE 'unchanged' END AS change_type""",
        f"(snapshot_date = lag(snapshot_date) OVER ({window_sql})) IS TRUE AS is_repeat",
    )
    return classified.selectExpr(
        "* EXCEPT (is_repeat)",
        "is_repeat AND change_type <> 'unchanged' AS is_conflict",
    )


def merge_timeline(
    existing: DataFrame | None,
    snapshots: DataFrame,
    config: ScdConfig,
    initial_start_date: date = INITIAL_START_DATE,
) -> DataFrame:
    """Merge ``snapshots`` in date order with the current versions of the ``existing`` dimension, if any.

    The result has one row per current version and per change, with these columns besides the attributes:

    - ``snapshot_date``, ``change_type`` and ``is_conflict``: as in :func:`classify_changes`. Existing rows have
      a null ``snapshot_date`` and the change type ``stored``.
    - ``start_date``, ``end_date`` and the surrogate key: those of the version that the row belongs to. The key is
      null for a version that is not stored yet.
    - ``is_final``: whether the row holds the latest values of its version.
    """
    key = config.surrogate_key
    member_columns = (config.natural_key, *config.attributes)
    rows = snapshots.selectExpr(
        *member_columns,
        "snapshot_date",
        f"bigint(NULL) AS {key}",
        "date(NULL) AS start_date",
    )
    if existing is not None:
        current, start = (
            (existing.filter("is_current"), "start_date")
            if config.versioned
            else (existing, "NULL")
        )
        rows = rows.unionByName(
            current.selectExpr(
                *member_columns, "NULL AS snapshot_date", key, f"{start} AS start_date"
            )
        )

    window_sql = _timeline_window_sql(config)
    running_window = f"{window_sql} ROWS UNBOUNDED PRECEDING"
    last_type2_date = f"max(IF(change_type = 'historical', snapshot_date, NULL)) OVER ({running_window})"
    next_change_type = f"lead(change_type) OVER ({window_sql})"
    changes = classify_changes(rows, config).filter("change_type <> 'unchanged'")
    return changes.selectExpr(
        *member_columns,
        "snapshot_date",
        "IF(snapshot_date IS NULL, 'stored', change_type) AS change_type",
        "is_conflict",
        f"IF({last_type2_date} IS NULL, first({key}) OVER ({running_window}), NULL) AS {key}",
        f"coalesce({last_type2_date}, first(start_date) OVER ({running_window}), DATE '{initial_start_date}') AS start_date",
        f"IF({next_change_type} = 'historical', lead(snapshot_date) OVER ({window_sql}), NULL) AS end_date",
        f"coalesce({next_change_type} = 'historical', true) AS is_final",
    )


def build_versions(timeline: DataFrame, config: ScdConfig) -> DataFrame:
    """Reduce the output of :func:`merge_timeline` to one row per version."""
    return timeline.filter("is_final").selectExpr(
        config.surrogate_key,
        config.natural_key,
        *config.attributes,
        "start_date",
        "end_date",
        "end_date IS NULL AS is_current",
    )


def _timeline_window_sql(config: ScdConfig) -> str:
    return f"PARTITION BY {config.natural_key} ORDER BY snapshot_date NULLS FIRST"
