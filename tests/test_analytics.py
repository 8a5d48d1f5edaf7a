"""Tests that compare approximate aggregates with exact results, and models with simple baselines."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row, SparkSession

from starmart.analytics.estimates import (
    amount_percentiles,
    approx_active_customers,
    approx_order_value_percentiles,
)
from starmart.analytics.late_shipments import predict_late_shipments
from starmart.analytics.products import linear_forecast
from starmart.analytics.segments import assign_segments, fit_segments, segment_customers
from starmart.storage.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    collect_sorted_rows,
    run_spec,
    write_sources,
)

PROFILE_COLUMNS = (
    "customer_id STRING, recency_days INT, order_count BIGINT, net_amount DECIMAL(38,2)"
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request: pytest.FixtureRequest, data_dir: Path, awkward_dir: str) -> str:
    return str(data_dir / "sf0.01") if request.param == "sample" else awkward_dir


def test_approx_active_customers_is_close_to_exact_count(
    spark: SparkSession, folder: str
) -> None:
    exact = sort_rows(run_spec("exact_active_customers", folder)[1])
    estimated = collect_sorted_rows(approx_active_customers(spark, folder))
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.03, abs=1
    )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark: SparkSession, folder: str
) -> None:
    values_by_group = {
        (year, shipper_id): values
        for year, shipper_id, values in run_spec("sorted_order_values", folder)[1]
    }
    estimates = approx_order_value_percentiles(spark, folder).collect()
    assert len(estimates) == len(values_by_group)
    for row in estimates:
        values = values_by_group[row.year, row.shipper_id]
        assert row.order_count == len(values)
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in values
            tolerance = 0.005 * len(values) + 1
            assert (
                bisect_left(values, value) + 1 - tolerance
                <= quantile * len(values)
                <= bisect_right(values, value) + tolerance
            )


@pytest.mark.parametrize(
    ("base", "count"), [("1009999999999998.99", 1), ("100000000000000000000.01", 1000)]
)
def test_percentiles_handle_amounts_beyond_double_precision(
    spark: SparkSession, base: str, count: int
) -> None:
    values = [Decimal(base) + Decimal(cents) / 100 for cents in range(count)]
    df = make_df(
        spark, "year INT, value DECIMAL(38,2)", [(2024, value) for value in values]
    )
    _, _, *percentiles = amount_percentiles(
        df, ["year"], {"p50": 0.5, "p99": 0.99}
    ).first()
    ranks = [values.index(value) + 1 for value in percentiles]
    assert ranks == pytest.approx([0.5 * count, 0.99 * count], abs=1 + count / 200)


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def test_segments_are_no_worse_than_amount_quintiles(
    spark: SparkSession, folder: str
) -> None:
    rows = segment_customers(spark, folder).collect()
    assert_same_rows(
        (row[:-1] for row in rows), run_spec("customer_profiles", folder)[1]
    )
    check_segments(rows)


def test_segments_are_no_worse_than_already_optimal_quintiles(
    warehouse: Warehouse,
) -> None:
    rows = [
        (f"{n:04}", 0, 1, Decimal(f"{np.exp(3 + 6 * n / 1000):.2f}"))
        for n in range(1000)
    ]
    profiles_df = make_df(warehouse.spark, PROFILE_COLUMNS, rows)
    with warehouse.run("fit") as run:
        fit_segments(run, profiles_df)
    check_segments(assign_segments(warehouse, profiles_df).collect())


def check_segments(customers: list[Row]) -> None:
    rows = sorted(customers, key=lambda row: (row.net_amount, row.customer_id))
    points = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(min=0))
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0) > 0, points.std(axis=0), 1
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segments).mean() >= 0.98
    assert within_cluster_sum_of_squares(
        points, segments
    ) <= within_cluster_sum_of_squares(points, np.arange(len(rows)) * 5 // len(rows))


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_few_distinct_profiles_get_one_segment_each_and_new_customers_are_assigned(
    warehouse: Warehouse, distinct: int
) -> None:
    amounts = [Decimal(0)] * 40 + [
        Decimal(1000) + Decimal(n) / 100 for n in range(distinct - 1)
    ]
    profiles_df = make_df(
        warehouse.spark,
        PROFILE_COLUMNS,
        [(str(n), 3, 1, amount) for n, amount in enumerate(amounts)],
    )
    with warehouse.run("fit") as run:
        fit_segments(run, profiles_df)
    assert set(
        collect_sorted_rows(assign_segments(warehouse, profiles_df), "segment")
    ) == {(n,) for n in range(distinct)}
    new_customer_df = make_df(
        warehouse.spark, PROFILE_COLUMNS, [("new", 9, 2, Decimal(5000))]
    )
    assert collect_sorted_rows(
        assign_segments(warehouse.reopened(), new_customer_df), "segment"
    ) == [(distinct - 1,)]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_late_shipment_model_beats_days_allowed_baseline_on_holdout(
    spark: SparkSession, data_dir: Path, scale: str
) -> None:
    columns, rows = run_spec("newest_orders", data_dir / scale)
    predictions = (
        predict_late_shipments(spark, str(data_dir / scale))
        .where("is_late IS NOT NULL")
        .toPandas()
    )
    orders = predictions.merge(pd.DataFrame(rows, columns=columns), on="order_id")
    days_allowed = (
        orders.required_date.dt.normalize() - orders.order_date.dt.normalize()
    ).dt.days
    assert area_under_curve(orders.late_probability, orders.is_late) > area_under_curve(
        -days_allowed, orders.is_late
    )


def test_late_shipment_model_is_no_worse_than_baseline_with_long_lead_times_and_many_countries(
    spark: SparkSession, tmp_path: Path
) -> None:
    rng = np.random.default_rng(1)
    days_allowed = rng.integers(100, 160, 4000).tolist()
    days_to_ship = rng.integers(115, 145, 4000).tolist()
    order_dates = [datetime(2024, 1, 1) + timedelta(n % 360) for n in range(4000)]
    orders = [
        {
            "order_id": n,
            "order_date": day,
            "ship_country": f"land {n % 1500}",
            "snapshot_date": date(2025, 12, 31),
        }
        | {
            "required_date": day + timedelta(days_allowed[n]),
            "shipped_date": day + timedelta(days_to_ship[n]),
        }
        for n, day in enumerate(order_dates)
    ]
    predictions = predict_late_shipments(
        spark, write_sources(tmp_path, src_orders=orders)
    ).toPandas()
    baseline_auc = area_under_curve(
        -predictions.order_id.map(days_allowed.__getitem__), predictions.is_late
    )
    assert (
        area_under_curve(predictions.late_probability, predictions.is_late)
        >= baseline_auc
        > 0.9
    )


@pytest.mark.parametrize("past_delays", [[], [1, 2], [20, 30], [1, 30, None]])
def test_new_orders_are_scored_without_label_leakage(
    spark: SparkSession, tmp_path: Path, past_delays: list
) -> None:
    def make_order(
        order_id: int, order_date: datetime | None, delay: int | None
    ) -> dict:
        return {
            "order_id": order_id,
            "order_date": order_date,
            "required_date": order_date and order_date + timedelta(14),
            "shipped_date": delay and order_date + timedelta(delay),
            "snapshot_date": date(2024, 12, 31),
        }

    past_orders = [
        make_order(100 + n, datetime(2024, 6, 30, 23), delay)
        for n, delay in enumerate(past_delays)
    ]
    new_orders = [
        make_order(n, datetime(2024, 7, 1), delay)
        for n, delay in enumerate([14, 15, None])
    ]
    source_dir = write_sources(
        tmp_path, src_orders=[*past_orders, *new_orders, make_order(9, None, None)]
    )
    predictions = collect_sorted_rows(predict_late_shipments(spark, source_dir))
    assert [row[:2] for row in predictions] == [(0, False), (1, True), (2, None)]
    (probability,) = {row[2] for row in predictions}
    assert 0 <= probability <= 1


def test_forecast_is_flat_with_one_month_of_history(spark: SparkSession) -> None:
    schema_ddl = "product_id BIGINT, order_date TIMESTAMP_NTZ, amount DECIMAL(15,2)"
    forecast_df = linear_forecast(
        make_df(spark, schema_ddl, [(1, datetime(2024, 11, 5), Decimal(8))]),
        months_ahead=2,
    )
    assert collect_sorted_rows(forecast_df) == [
        (1, date(2024, 12, 1), 0, 8),
        (1, date(2025, 1, 1), 0, 8),
    ]
