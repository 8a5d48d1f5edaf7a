"""Test the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from starmart.maintenance.derived_tables import order_recency
from starmart.maintenance.retail_desk import apply_updates
from starmart.operators.hierarchy import roll_up
from starmart.operators.joins import join_as_of, lookup, count_rows_per_hash_slot
from starmart.operators.scd import ScdConfig, classify_changes
from starmart.plans import landing, staging
from starmart.plans.facts import SEEN_LINES, find_new_rejects, filter_unseen_rejects
from starmart.plans.second_source import star_from_shared_tables
from starmart.registry import Query, find_queries
from starmart.reports import customers
from starmart.reports.orders import orders_with_customer_as_of
from starmart.session import checkpoint
from starmart.sources.snapshots import Sources
from starmart.storage.warehouse import Warehouse
from tests.support import (
    get_executed_plan,
    collect_sorted_rows,
    settings,
    write_sources,
)


@pytest.fixture
def nothing_is_small(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and lower AQE thresholds to simulate large inputs, without forcing skew joins."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, overrides):
        yield


def between_aggregations(rows: DataFrame) -> DataFrame:
    return (
        lookup(rows, rows.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("noise"), F.max("count"))
    )


def as_of(rows: DataFrame) -> DataFrame:
    keys_df = rows.select("key").distinct()
    versions_df = checkpoint(
        keys_df.selectExpr(
            "key", "DATE '2020-01-01' AS start_date", "date(NULL) AS end_date"
        )
    )
    return join_as_of(rows, versions_df, "key", "DATE '2021-01-01'", ["start_date"])


def order_totals(rows: DataFrame) -> DataFrame:
    measure_exprs = ("1.0BD AS unit_price", "1S AS quantity", "0F AS discount")
    order_exprs = (
        "'C' AS customer_id",
        "1 AS employee_id",
        "1 AS ship_via",
        "localtimestamp() AS order_date",
    )
    lines_df = rows.selectExpr("key AS order_id", "noise AS product_id", *measure_exprs)
    sales_df = staging.build_valid_sales(
        rows.selectExpr("key AS order_id", *order_exprs), lines_df
    )
    return sales_df.groupBy("order_number").agg(F.max("product_id"))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("query", [between_aggregations, as_of, order_totals])
def test_hot_key_triggers_skew_join(
    spark: SparkSession, query: Callable[[DataFrame], DataFrame]
) -> None:
    df = spark.range(9000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS noise"
    )
    assert "skew=true" in get_executed_plan(query(df))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(("first_order", "shuffles"), [(0, 3), (None, 4)])
def test_order_lines_are_shuffled_once_unless_order_id_is_null(
    spark: SparkSession, first_order: int | None, shuffles: int
) -> None:
    ids_df = spark.range(400).selectExpr(
        f"nullif(id % 200, {0 if first_order is None else -1}) AS order_id"
    )
    orders_df = ids_df.selectExpr(
        "*",
        "'C' customer_id",
        "1 employee_id",
        "1 ship_via",
        "DATE '2024-01-01' order_date",
    )
    price_expr = "CAST(IF(order_id = 1, 999999999999999.9999, 1.2345) AS DECIMAL(19,4)) AS unit_price"
    priced_df = staging.build_priced_lines(
        orders_df,
        ids_df.selectExpr(
            "*", "7 product_id", price_expr, "1S quantity", "0F discount"
        ),
    )
    assert get_executed_plan(priced_df).count("Exchange ") == shuffles
    assert collect_sorted_rows(
        priced_df, "order_number", "source_price", "has_order"
    ) == [
        (n, Decimal("999999999999999.9999" if n == 1 else "1.2345"), True)
        for n in (first_order, *range(1, 200))
    ]


@pytest.mark.parametrize("size", [3000, 300_000])
def test_fixed_size_hash_histogram_detects_hot_and_null_keys(
    spark: SparkSession, size: int
) -> None:
    df = spark.range(size).selectExpr("IF(id % 3 = 0, 0, nullif(id, 1)) AS key")
    counts = dict(count_rows_per_hash_slot(df, "key", 64).collect())
    assert (len(counts), counts[None], sum(counts.values())) == (65, 1, size)
    assert size / 3 <= max(counts.values()) < size * 0.36


@pytest.fixture(scope="module")
def hot_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write skewed sources where one customer, one product and one country each account for a third of the rows."""
    ids = range(3000)
    snapshot = {"snapshot_date": date(2024, 1, 1)}

    def skew_key(key: int) -> int:
        return key if key % 3 else 0

    base_order = snapshot | {
        "employee_id": 1,
        "ship_via": 1,
        "order_date": datetime(2023, 1, 1),
    }
    foreign_keys = {"supplier_id": 1, "category_id": 1}
    return write_sources(
        tmp_path_factory.mktemp("hot"),
        src_customers=[
            snapshot
            | {
                "customer_id": str(n),
                "company_name": "Core",
                "country": str(skew_key(n)),
            }
            for n in ids
        ],
        src_suppliers=[snapshot | {"supplier_id": n, "country": str(n)} for n in ids],
        src_products=[
            snapshot | {"product_id": n, "product_name": "Saw"} | foreign_keys
            for n in ids
        ],
        src_categories=[snapshot | {"category_id": 1, "category_name": "Tools"}],
        src_orders=[
            base_order | {"order_id": n**5, "customer_id": str(skew_key(n))}
            for n in ids
        ],
        src_order_details=[
            snapshot | {"order_id": n**5, "product_id": skew_key(n)} for n in ids
        ],
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "query",
    [
        customers.customers_left_join_orders,
        customers.customers_full_join_orders,
        customers.customers_with_local_suppliers,
        orders_with_customer_as_of,
        pytest.param(
            lambda spark, source_dir: order_recency(Sources(spark, source_dir)),
            id="order_recency",
        ),
    ],
)
def test_queries_use_skew_join_for_hot_keys(
    spark: SparkSession, hot_dir: str, query: Query
) -> None:
    assert "skew=true" in get_executed_plan(query(spark, hot_dir))


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "name",
    [
        "check_foreign_keys",
        "customers_full_join_orders",
        "customers_with_local_suppliers",
        "diff_order_snapshots",
        "orders_with_customer_as_of",
        "staff_directory",
    ],
)
def test_no_forced_broadcast_cross_join_global_window_or_python_udf(
    spark: SparkSession, awkward_dir: str, name: str
) -> None:
    plan = get_executed_plan(find_queries()[name](spark, awkward_dir))
    assert not re.search(r"Broadcast|CartesianProduct|Python|Pandas", plan)
    assert not re.search(r"windowspecdefinition\([^,]* (ASC|DESC)", plan)


@pytest.mark.usefixtures("nothing_is_small")
def test_null_join_keys_are_spread_across_partitions(spark: SparkSession) -> None:
    df = spark.range(9000).selectExpr("IF(id < 8000, NULL, id) AS key", "id AS noise")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_counts = (
            as_of(df)
            .groupBy(spark_partition_id())
            .agg(count("*"), count("start_date"))
            .collect()
        )
    assert max(row_count for _, row_count, _ in partition_counts) < 1500
    assert sum(match_count for _, _, match_count in partition_counts) == 1000


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("kind", ["int", "bigint", "string"])
def test_as_of_join_uses_single_join_key_and_never_matches_nulls(
    spark: SparkSession, kind: str
) -> None:
    df = spark.range(4).selectExpr(
        f"{kind}(IF(id < 2, NULL, id)) AS key", "id AS noise"
    )
    # The dimension keys deliberately collide with the hashes used to salt the null join keys.
    members_df = df.selectExpr(
        f"coalesce(key, {kind}(hash(key, noise))) AS key", "noise AS version"
    )
    versions_df = members_df.selectExpr(
        "*", "DATE '2020-01-01' AS start_date", "date(NULL) AS end_date"
    )
    joined_df = join_as_of(df, versions_df, "key", "DATE '2021-01-01'", ["version"])
    assert joined_df.columns == ["key", "noise", "version"]
    assert collect_sorted_rows(joined_df, "noise", "int(key)", "version") == [
        (0, None, None),
        (1, None, None),
        (2, 2, 2),
        (3, 3, 3),
    ]
    assert re.search(
        r"Join\S* \[key#\w+\], \[_member#\w+\]", get_executed_plan(joined_df)
    )


def test_scd_attributes_are_shuffled_once(spark: SparkSession) -> None:
    attribute_exprs = (
        "IF(id < 2, NULL, 'Rome') AS city",
        "IF(id < 3, 'Core', NULL) AS name",
    )
    snapshots_df = spark.range(4).selectExpr(
        "id DIV 4 AS member",
        "DATE '2024-01-01' + int(id) AS snapshot_date",
        *attribute_exprs,
    )
    classified_df = classify_changes(
        snapshots_df,
        ScdConfig("key", "member", versioned=("city",), overwritten=("name",)),
    )
    change_types = [
        change_type
        for _, change_type in collect_sorted_rows(
            classified_df, "snapshot_date", "change_type"
        )
    ]
    assert change_types == ["new", "unchanged", "historical", "changing"]
    assert "struct(" not in get_executed_plan(classified_df).split("Exchange ")[1]


@pytest.mark.usefixtures("nothing_is_small")
def test_bucketed_fact_keys_are_not_shuffled(warehouse: Warehouse) -> None:
    lines_df = warehouse.spark.range(300).selectExpr(
        "id AS order_number", "id % 7 AS product_id", "'late' AS reason"
    )
    for start in (0, 100):
        with warehouse.run("load") as run:
            run.append(
                SEEN_LINES,
                lines_df.where(col("order_number").between(start, start + 99)),
            )
    with warehouse.start("load").bucketed(SEEN_LINES) as seen_df:
        rejects_df = filter_unseen_rejects(lines_df, seen_df)
        plan = get_executed_plan(rejects_df)
        assert collect_sorted_rows(rejects_df, "order_number") == [
            (order_number,) for order_number in range(200, 300)
        ]
    assert "Bucketed: true" in plan
    assert not re.search(r"Exchange \w+\(seen_", plan)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("filter_words", [1, 1 << 18])
def test_seen_lines_are_filtered_out_before_shuffle(
    warehouse: Warehouse, monkeypatch: pytest.MonkeyPatch, filter_words: int
) -> None:
    monkeypatch.setattr("starmart.operators.joins._FILTER_WORDS", filter_words)
    columns = (
        "nullif(id, 299) AS order_number",
        "id % 7 AS product_id",
        "id AS units",
        "'late' AS reason",
    )
    lines_df = warehouse.spark.range(300).selectExpr(*columns)
    with warehouse.run("load") as run:
        run.append(SEEN_LINES, lines_df.where("order_number < 200"))
    rejects_df = find_new_rejects(
        warehouse.start("load"), checkpoint(lines_df.union(lines_df))
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*BroadcastHashJoin .*_word#",
        get_executed_plan(rejects_df),
    )
    assert collect_sorted_rows(rejects_df, "units") == sorted(
        [(units,) for units in range(200, 300)] * 2
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_shared_table_star_aggregates_before_joining_labels(
    spark: SparkSession, awkward_dir: str
) -> None:
    plan = get_executed_plan(star_from_shared_tables(spark, awkward_dir))
    pre_aggregation_plan = plan[
        plan.rindex("partial_sum(order_qty") : plan.index(
            "FileScan parquet [l_orderkey"
        )
    ]
    assert pre_aggregation_plan.count("SortMergeJoin") == 2


def test_scans_prune_columns_and_push_down_snapshot_filter(
    spark: SparkSession, awkward_dir: str
) -> None:
    sources = Sources(spark, awkward_dir)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        features_plan = get_executed_plan(
            find_queries()["amount_features"](spark, awkward_dir)
        )
        products_plan = get_executed_plan(
            landing.PRODUCTS.snapshot(sources, sources.last_date("src_products"))
        )
    assert (
        "ReadSchema: struct<order_id:bigint,freight:decimal(19,4),snapshot_date:date>"
        in features_plan
    )
    assert "EqualTo(snapshot_date," in features_plan
    assert products_plan.count("EqualTo(snapshot_date,") == 3


def test_latest_call_per_customer_is_selected_before_shuffle(
    spark: SparkSession, awkward_dir: str
) -> None:
    sources = Sources(spark, awkward_dir)
    customers_df = sources.table("retail_customers").selectExpr(
        "*", "bigint(NULL) AS call_id"
    )
    plan = get_executed_plan(
        apply_updates(customers_df, sources.table("procedure_calls"))
    )
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_roll_up_scales_to_very_deep_hierarchy(spark: SparkSession) -> None:
    chain_df = spark.range(100_000).selectExpr("id", "id - 1 AS boss", "1L AS people")
    root_and_leaf_df = roll_up(chain_df, "id", "boss", ["people"]).where(
        "id IN (0, 99999)"
    )
    assert collect_sorted_rows(
        root_and_leaf_df, "id", "top_id", "depth", "total_people"
    ) == [(0, 0, 0, 100_000), (99_999, 0, 99_999, 1)]
