"""Change detection between full snapshots of a table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from starmart.functions.dates import date_array


def diff_snapshots(
    rows: DataFrame, key: str, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``changed`` between consecutive, ascending ``snapshot_dates``.

    The result has the later ``snapshot_date``, ``key``, ``change_type`` and, for a changed row, the names of
    the ``changed_columns``. All snapshots are compared in one window per key instead of one join per pair.
    """
    value_columns = [
        name for name in rows.columns if name not in (key, "snapshot_date")
    ]
    dates_sql = date_array(snapshot_dates)
    window_sql = f"OVER (PARTITION BY {key} ORDER BY snapshot_no)"
    diff_exprs = (
        f"IF({name} <=> lag({name}) {window_sql}, NULL, '{name}')"
        for name in value_columns
    )

    numbered = rows.distinct().selectExpr(
        "*", f"int(array_position({dates_sql}, snapshot_date)) AS snapshot_no"
    )
    compared = numbered.selectExpr(
        key,
        "snapshot_no",
        f"lag(snapshot_no) {window_sql} <=> snapshot_no - 1 AS was_there",
        f"lead(snapshot_no) {window_sql} <=> snapshot_no + 1 AS stays",
        f"concat_ws(',', {', '.join(diff_exprs)}) AS differing",
    )
    events = compared.selectExpr(
        key,
        """stack(2,
            snapshot_no, CASE WHEN NOT was_there THEN 'added' WHEN differing <> '' THEN 'changed' END,
            snapshot_no + 1, CASE WHEN NOT stays THEN 'removed' END) AS (event_no, change_type)""",
        "differing",
    )
    return events.filter(
        f"change_type IS NOT NULL AND event_no BETWEEN 2 AND {len(snapshot_dates)}"
    ).selectExpr(
        f"element_at({dates_sql}, event_no) AS snapshot_date",
        key,
        "change_type",
        "IF(change_type = 'changed', differing, NULL) AS changed_columns",
    )
