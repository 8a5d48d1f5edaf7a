"""Test the key, hierarchy and basket operators against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc_nulls_last, spark_partition_id

from starmart.operators.baskets import frequent_pairs
from starmart.operators.hierarchy import roll_up
from starmart.operators.keys import assign_sequential_keys, number_in_order
from starmart.reports.retail import sort_customers_by_age
from starmart.session import checkpoint
from tests.support import assert_same_rows, make_df, collect_sorted_rows, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("partitions", [1, 7])
def test_ordered_keys_match_global_row_number(
    spark: SparkSession, partitions: int
) -> None:
    values = [(None if n < 5 else min(n, 60), n) for n in range(300)]
    df = make_df(spark, "hot INT, id INT", values).repartition(partitions)
    with settings(spark, NO_COALESCE_SETTINGS):
        keyed_df = number_in_order(
            df, "key", [desc_nulls_last("hot"), "id"], after=2**40
        )
    ordered = sorted(values, key=lambda row: (-(row[0] or 0), row[1]))
    assert collect_sorted_rows(keyed_df, "key", "hot", "id") == [
        (key, *row) for key, row in enumerate(ordered, 2**40 + 1)
    ]


def test_ordered_keys_spread_skewed_leading_column_across_partitions(
    spark: SparkSession,
) -> None:
    df = spark.range(300, numPartitions=3).selectExpr("least(id, 60) AS hot", "id")
    with settings(spark, NO_COALESCE_SETTINGS):
        keyed_df = number_in_order(df, "key", ["hot", "id"])
    assert (
        keyed_df.filter("hot = 60").select(spark_partition_id()).distinct().count() > 4
    )


def test_keys_stay_contiguous_with_empty_partitions_in_union(
    spark: SparkSession,
) -> None:
    base_df = checkpoint(spark.range(100, numPartitions=10))
    keyed_df = assign_sequential_keys(
        base_df.filter("id BETWEEN 25 AND 34 OR id = 71"), "key", after=5
    )
    union_df = base_df.selectExpr("id", "0L AS key").union(keyed_df)
    assert collect_sorted_rows(union_df.filter("key > 0 AND id > 25")) == list(
        zip([*range(26, 35), 71], range(7, 17))
    )


def test_file_name_order_matches_global_sort_order(
    spark: SparkSession, awkward_dir: str, tmp_path: Path
) -> None:
    with settings(spark, NO_COALESCE_SETTINGS):
        count = sort_customers_by_age(
            spark, awkward_dir, folder=str(tmp_path / "sorted")
        ).count()
    files = sorted((tmp_path / "sorted").glob("*.parquet"))
    assert len(files) > 1
    assert [
        n for file in files for n in pq.read_table(file)["sort_position"].to_pylist()
    ] == list(range(1, count + 1))


def walk_hierarchy(parents: dict[int, int | None]) -> list[tuple]:
    totals, root_and_depth = Counter(), {}
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        totals.update(dict.fromkeys(path, node))
        root_and_depth[node] = (
            (None, None) if parents[path[-1]] in parents else (path[-1], len(path) - 1)
        )
    return [(node, *root_and_depth[node], totals[node]) for node in parents]


def generate_random_parents(seed: int) -> dict[int, int | None]:
    rng = Random(seed)
    return {node: rng.choice([None, *range(-60, 62)]) for node in range(-60, 60)}


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param({1: None, 2: 99}, id="only tops"),
        pytest.param({1: 1, 2: 3, 3: 2}, id="only loops"),
        pytest.param({n: n + 1 for n in range(300)}, id="long chain"),
        pytest.param({n: (n + 7) % 37 for n in range(37)} | {50: 3}, id="long loop"),
        pytest.param(
            {n: max(n - 1, 0) for n in range(70)}, id="long tail on a short loop"
        ),
        pytest.param(
            {n: n + 1 for n in range(20)} | {20: 18, 30: None, 31: 30},
            id="lowest id in the tail",
        ),
        *(
            pytest.param(generate_random_parents(seed), id=f"random {seed}")
            for seed in range(2)
        ),
    ],
)
def test_roll_up_matches_brute_force_traversal(
    spark: SparkSession, parents: dict[int, int | None]
) -> None:
    nodes_df = make_df(spark, "id BIGINT, boss BIGINT", parents.items()).withColumn(
        "weight", col("id")
    )
    result_df = roll_up(nodes_df, "id", "boss", ["weight"])
    assert_same_rows(
        result_df.select("id", "top_id", "depth", "total_weight").collect(),
        walk_hierarchy(parents),
    )


@pytest.mark.parametrize(
    ("min_support", "block_size"), [(1, 5), (2, 1), (3, 4), (3, 64), (5, 6)]
)
def test_frequent_pairs_match_brute_force_counts(
    spark: SparkSession, min_support: int, block_size: int
) -> None:
    rng = Random(block_size)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [1, 2, 3, 4, 5, 6] * 5 + [12, 12, 20, 20, 35]
    ]
    supports = Counter(item for basket in baskets for item in basket)
    expected = [
        (
            a,
            b,
            count,
            supports[a],
            supports[b],
            count * len(baskets) / (supports[a] * supports[b]),
        )
        for (a, b), count in Counter(
            pair for basket in baskets for pair in combinations(basket, 2)
        ).items()
        if count >= min_support
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = make_df(spark, "basket BIGINT, item BIGINT", basket_items + basket_items[::3])
    assert expected
    assert_same_rows(frequent_pairs(df, min_support, block_size).collect(), expected)


def test_frequent_pairs_avoid_pair_explosion_for_two_large_baskets(
    spark: SparkSession,
) -> None:
    large_df = spark.range(200_000).selectExpr(
        "explode(array(1L, 2L)) AS basket", "id AS item"
    )
    small_df = spark.range(200_000).selectExpr(
        "IF(id < 2, 3, id + 10) AS basket", "id AS item"
    )
    assert collect_sorted_rows(
        frequent_pairs(large_df.union(small_df), 3), "a", "b", "together"
    ) == [(0, 1, 3)]
