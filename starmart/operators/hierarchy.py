"""Rollups over parent-child hierarchies of any depth, including those with cycles.

The algorithm is pointer doubling. After iteration k, each node holds its ancestor 2^k levels up and the sums
over its descendants fewer than 2^k levels down. A hierarchy of depth d therefore takes about log2(d) iterations,
each over one row per node; the transitive closure, which is quadratic for a long chain, is never materialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starmart.operators.joins import lookup
from starmart.operators.relational import union_all
from starmart.session import observe_metrics, write_and_reread


def roll_up(
    nodes: DataFrame, node_col: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Find each node's root and depth, and sum ``measures`` over the node and its descendants.

    ``nodes`` must be unique on ``node_col``; a node whose ``parent_col`` is null or unknown is a root. The result
    has ``node_col``, its ``measures``, ``top_id`` and ``depth`` (both null if the parent chain enters a cycle), and
    ``total_<measure>`` over the node and all of its descendants, each counted once.
    """
    total_columns = [f"total_{name}" for name in measures]
    parent_lookup = nodes.selectExpr(
        f"{node_col} AS {parent_col}", f"{node_col} AS ancestor"
    )
    state, metrics = _checkpoint_with_metrics(
        nodes.join(parent_lookup, parent_col, "left").selectExpr(
            f"{node_col} AS node",
            "ancestor",
            f"coalesce(ancestor, {node_col}) AS top_id",
            "bigint(ancestor IS NOT NULL) AS depth",
            f"{node_col} AS lowest",
            *measures,
            *(f"{name} AS total_{name}" for name in measures),
        ),
        climbing="count(ancestor)",
    )

    # A chain that enters a cycle never reaches a root. The set of nodes still referenced as an ancestor shrinks
    # until only cycle members remain, and the minimum id seen converges once each cycle has been fully traversed.
    converged = False
    while metrics["climbing"] and not converged:
        previous_reached = metrics.get("reached")
        state, metrics = _checkpoint_with_metrics(
            _pointer_jump(state, measures, total_columns),
            climbing="count(ancestor)",
            reached="count_if(is_reached)",
            lowered="count_if(is_lowered AND ancestor IS NOT NULL)",
        )
        converged = metrics["reached"] == previous_reached and not metrics["lowered"]

    if converged:
        state = _resolve_cycles(state, measures)
    return state.selectExpr(
        f"node AS {node_col}",
        *measures,
        "IF(ancestor IS NULL, top_id, NULL) AS top_id",
        "int(IF(ancestor IS NULL, depth, NULL)) AS depth",
        *total_columns,
    )


def _checkpoint_with_metrics(
    state: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict[str, int]]:
    observed, observation = observe_metrics(state, **metric_exprs)
    return write_and_reread(observed), observation.get


def _pointer_jump(
    state: DataFrame, measures: Sequence[str], total_columns: Sequence[str]
) -> DataFrame:
    """Advance each node's pointer to its ancestor's ancestor, and add the totals of the nodes that pointed to it."""
    descendant_totals = (
        state.filter("ancestor IS NOT NULL")
        .groupBy(col("ancestor").alias("node"))
        .agg(
            expr("true AS has_below"),
            *(expr(f"sum({name}) AS below_{name}") for name in total_columns),
        )
    )
    ancestor_state = state.selectExpr(
        "node AS ancestor",
        *(
            f"{name} AS next_{name}"
            for name in ("ancestor", "top_id", "depth", "lowest")
        ),
    )
    # Nodes that have reached their root bypass the join, where their null ancestor would be a hot key.
    advanced = state.filter("ancestor IS NOT NULL").join(
        ancestor_state, "ancestor", "left"
    )
    joined = union_all([advanced, state.filter("ancestor IS NULL")]).join(
        descendant_totals, "node", "left"
    )
    return joined.selectExpr(
        "node",
        "next_ancestor AS ancestor",
        "coalesce(next_top_id, top_id) AS top_id",
        "depth + coalesce(next_depth, 0) AS depth",
        "least(lowest, next_lowest) AS lowest",
        "next_lowest < lowest AS is_lowered",
        "next_lowest AS loop_id",
        "has_below IS NOT NULL AS is_reached",
        *measures,
        *(f"{name} + coalesce(below_{name}, 0) AS {name}" for name in total_columns),
    )


def _resolve_cycles(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace the overcounted totals of cycle members with the sum over all nodes in or leading into their cycle."""
    cycle_totals = (
        state.filter("ancestor IS NOT NULL")
        .groupBy("loop_id")
        .agg(*(F.sum(name).alias(f"loop_{name}") for name in measures))
    )
    cycle_members = lookup(state.filter("is_reached"), cycle_totals, ["loop_id"])
    corrected = cycle_members.withColumns(
        {f"total_{name}": col(f"loop_{name}") for name in measures}
    )
    return state.filter("NOT is_reached").unionByName(corrected.select(*state.columns))
