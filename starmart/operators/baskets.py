"""Exact co-occurrence counts for item pairs that meet a minimum support.

Pair generation is quadratic in basket size, so this is a set-similarity join with prefix filtering
(Chaudhuri, Ganti and Kaushik, ICDE 2006) rather than a self-join:

- Items in fewer than ``min_support`` baskets are dropped, since none of their pairs can qualify.
- Each item is pruned from the top ``min_support - 1`` of its large baskets by size. A qualifying pair is still
  found in the smallest basket that it shares, and the pruned baskets are then probed for the candidate pairs.
- The remaining items of a large basket are split into blocks, and the block pairs are distributed across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, expr

from starmart.operators.joins import lookup
from starmart.operators.relational import top_n_per_group, union_all
from starmart.session import checkpoint, checkpoint_and_measure, run_concurrently

BLOCK_SIZE = 64
PAIRS_PER_TASK = 10_000_000


def frequent_pairs(
    rows: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the item pairs ``a < b`` that co-occur in at least ``min_support`` baskets of ``(basket, item)`` rows.

    The result has ``together``, ``support_a``, ``support_b`` and ``lift``. Input rows are deduplicated. A basket
    is large if it has more than ``block_size`` items; this affects performance but never the result.
    """
    entries = checkpoint(rows.select("basket", "item").distinct())
    supports, (basket_sizes, basket_metrics) = run_concurrently(
        rows.sparkSession,
        lambda: checkpoint(
            entries.groupBy("item").count().filter(col("count") >= min_support)
        ),
        lambda: checkpoint_and_measure(
            entries.groupBy("basket").agg(expr("count(*) AS size")), baskets="count(*)"
        ),
    )
    frequent = entries.join(supports, "item", "left_semi")
    large_sizes = basket_sizes.filter(col("size") > block_size)
    small_entries = lookup(frequent, large_sizes, ["basket"], "left_anti")
    large_entries, large_metrics = checkpoint_and_measure(
        frequent.join(large_sizes, "basket"), pairs="coalesce(sum(size / 2), 0)"
    )
    num_tasks = max(
        math.ceil(large_metrics["pairs"] / PAIRS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    largest_per_item = top_n_per_group(
        large_entries, ["item"], [desc("size"), "basket"], min_support - 1
    )
    pruned = checkpoint(
        largest_per_item.groupBy("item").agg(collect_list("basket").alias("baskets"))
    )
    retained = large_entries.join(
        pruned.selectExpr("item", "explode(baskets) AS basket"),
        ["basket", "item"],
        "left_anti",
    )

    occurrences = union_all(
        [
            _generate_small_basket_pairs(small_entries),
            _generate_blocked_pairs(retained, block_size, num_tasks),
        ]
    )
    candidates = occurrences.groupBy("a", "b").agg(count("*").alias("together"))
    pairs = _add_pruned_basket_counts(
        candidates, pruned, large_entries, min_support
    ).filter(col("together") >= min_support)
    return (
        pairs.join(supports.toDF("a", "support_a"), "a")
        .join(supports.toDF("b", "support_b"), "b")
        .selectExpr(
            "a",
            "b",
            "together",
            "support_a",
            "support_b",
            f"double(together) * {basket_metrics['baskets']} / (double(support_a) * support_b) AS lift",
        )
    )


def _generate_small_basket_pairs(entries: DataFrame) -> DataFrame:
    baskets = entries.groupBy("basket").agg(collect_list("item").alias("items"))
    return (
        baskets.selectExpr("explode(items) AS a", "items")
        .selectExpr("a", "explode(items) AS b")
        .filter("a < b")
    )


def _generate_blocked_pairs(
    entries: DataFrame, block_size: int, num_tasks: int
) -> DataFrame:
    block_counts = entries.groupBy("basket").agg(
        expr(f"ceil(count(*) / {block_size}) AS blocks")
    )
    with_block_counts = lookup(entries, block_counts, ["basket"], "inner")
    blocks = with_block_counts.groupBy(
        "basket", "blocks", expr("pmod(xxhash64(item), blocks) AS block")
    ).agg(collect_list("item").alias("items"))
    left_blocks = blocks.selectExpr(
        "basket",
        "items AS lefts",
        "block AS i",
        "explode(sequence(block, blocks - 1)) AS j",
    )
    right_blocks = blocks.selectExpr("basket", "items AS rights", "block AS j")
    return (
        left_blocks.join(right_blocks, ["basket", "j"])
        # Blocks are small in bytes but expensive to explode, so the partition count is based on the number of pairs.
        .repartition(num_tasks, "basket", "i", "j")
        .selectExpr("i = j AS same_block", "explode(lefts) AS x", "rights")
        .selectExpr("same_block", "x", "explode(rights) AS y")
        .filter("NOT same_block OR x < y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
    )


def _add_pruned_basket_counts(
    candidates: DataFrame, pruned: DataFrame, large_entries: DataFrame, min_support: int
) -> DataFrame:
    """Add the shared baskets pruned for either item to the counts. Drop pairs that cannot reach ``min_support``."""
    annotated = (
        candidates.join(pruned.toDF("a", "out_a"), "a", "left")
        .join(pruned.toDF("b", "out_b"), "b", "left")
        .withColumn(
            "at_most",
            expr(
                "least(coalesce(array_size(out_a), 0), coalesce(array_size(out_b), 0))"
            ),
        )
    )
    viable_pairs = checkpoint(annotated.filter(f"together + at_most >= {min_support}"))
    pairs_to_probe = viable_pairs.filter("at_most > 0")
    probes = union_all(
        [
            pairs_to_probe.selectExpr(
                "a", "b", "b AS item", "explode(out_a) AS basket"
            ),
            pairs_to_probe.selectExpr(
                "a", "b", "a AS item", "explode(array_except(out_b, out_a)) AS basket"
            ),
        ]
    )
    matches = probes.join(large_entries, ["basket", "item"], "left_semi").selectExpr(
        "a", "b", "1L AS together"
    )
    counts = viable_pairs.select("a", "b", "together").unionByName(matches)
    return counts.groupBy("a", "b").agg(F.sum("together").alias("together"))
