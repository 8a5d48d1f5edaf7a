"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, expr, lit

from starmart.functions.money import total
from starmart.operators.keys import number_in_order
from starmart.plans.staging import read_latest_sales
from starmart.session import checkpoint_and_measure
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table
from starmart.storage.warehouse import Run, Warehouse

NUM_SEGMENTS = 5

# K-means has converged when at most this fraction of customers would be reassigned to another segment.
MAX_REASSIGNED_FRACTION = 0.01

Centroid = tuple[float, ...]

# All three features are long-tailed, so they are log-transformed.
RFM_FEATURES = (
    "log1p(recency_days)",
    "log1p(order_count)",
    "log1p(greatest(double(net_amount), 0))",
)
_CENTROID_SQL = (
    f"array({', '.join(f'avg(point[{axis}])' for axis in range(len(RFM_FEATURES)))})"
)

# One row per segment. Each array has one element per feature; the scaling parameters are the same in every row.
SEGMENT_MODEL = Table(
    "models",
    "customer_segments",
    "segment INT, centre ARRAY<DOUBLE>, means ARRAY<DOUBLE>, deviations ARRAY<DOUBLE>",
)


def customer_profiles(sales: DataFrame) -> DataFrame:
    """Return each customer's recency in days (relative to the latest sale overall), order count and net amount."""
    profiles, metrics = checkpoint_and_measure(
        sales.groupBy("customer_id").agg(
            expr("max(unix_date(to_date(order_date))) AS last_day"),
            count_distinct("order_number").alias("order_count"),
            total("amount", scale=2).alias("net_amount"),
        ),
        today="coalesce(max(last_day), 0)",
    )
    recency = (metrics["today"] - col("last_day")).alias("recency_days")
    return profiles.select("customer_id", recency, "order_count", "net_amount")


def fit_segments(
    run: Run, profiles: DataFrame, num_segments: int = NUM_SEGMENTS
) -> None:
    """Standardise the profiles, cluster them with k-means and persist the scaling parameters and centroids.

    Centroids are initialised to the means of equal-sized buckets by amount. No iteration increases the within-cluster
    variance, so the result is at least as compact as those buckets. There is no iteration limit: the fit runs until at
    most ``MAX_REASSIGNED_FRACTION`` of the customers would change segment.
    """
    count, means, stddevs = profiles.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({feature})' for feature in RFM_FEATURES)})",
        f"array({', '.join(f'IF(min({feature}) < max({feature}), stddev_pop({feature}), 0)' for feature in RFM_FEATURES)})",
    ).first()
    if not count:
        run.truncate(SEGMENT_MODEL)
        return
    standardised = profiles.select(
        "net_amount",
        "customer_id",
        _standardise_features(means, stddevs).alias("point"),
    )
    points = number_in_order(standardised, "rank", ["net_amount", "customer_id"])
    bucket_ends = accumulate(
        count // num_segments + (bucket < count % num_segments)
        for bucket in range(num_segments)
    )
    buckets = points.groupBy(
        sum((col("rank") > end).cast("int") for end in bucket_ends)
    ).agg(expr(f"{_CENTROID_SQL} AS mean"))
    centroids = _run_kmeans(
        points,
        _sort_centroids_by_amount(bucket.mean for bucket in buckets.collect()),
        num_segments,
        count * MAX_REASSIGNED_FRACTION,
    )
    model_rows = [
        {"segment": segment, "centre": centroid, "means": means, "deviations": stddevs}
        for segment, centroid in enumerate(centroids)
    ]
    run.count(
        run.replace(
            SEGMENT_MODEL,
            profiles.sparkSession.createDataFrame(pa.Table.from_pylist(model_rows)),
        )
    )


def assign_segments(warehouse: Warehouse, profiles: DataFrame) -> DataFrame:
    """Add the ``segment`` of the nearest stored centroid. Segments are numbered in ascending order of spend."""
    model_rows = warehouse.read(SEGMENT_MODEL).collect()
    if not model_rows:
        return profiles.withColumn("segment", lit(None).cast("int"))
    standardised = profiles.withColumn(
        "point", _standardise_features(model_rows[0].means, model_rows[0].deviations)
    )
    nearest_sql = _nearest_centroid_sql([row.centre for row in sorted(model_rows)])
    return standardised.selectExpr(
        *profiles.columns, f"{nearest_sql}.segment AS segment"
    )


def segment_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit five segments on the latest sales, persist the model and assign every customer to a segment."""
    warehouse = Warehouse.scratch(spark)
    profiles = customer_profiles(read_latest_sales(Sources(spark, source_dir)))
    with warehouse.run("fit_customer_segments") as run:
        fit_segments(run, profiles)
    return assign_segments(warehouse, profiles)


def _standardise_features(means: list[float], stddevs: list[float]) -> Column:
    feature_stats = zip(RFM_FEATURES, means, stddevs, strict=True)
    return array(
        *(
            (expr(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in feature_stats
        )
    )


def _run_kmeans(
    points: DataFrame,
    centroids: list[Centroid],
    num_segments: int,
    max_reassigned: float,
) -> list[Centroid]:
    """Run Lloyd's algorithm, one aggregation per iteration, seeding missing clusters from the farthest outlier."""
    prev_centroids = None
    while True:
        assigned = points.selectExpr(
            "point",
            f"inline(array({_nearest_centroid_sql(centroids)}))",
            f"{_nearest_centroid_sql(prev_centroids or centroids)}.segment AS before",
        )
        cluster_stats = assigned.groupBy("segment").agg(
            expr(f"{_CENTROID_SQL} AS mean"),
            expr("count_if(segment <> before) AS moved"),
            expr(
                "IF(min(point) < max(point), max(struct(distance, point)), NULL) AS farthest"
            ),
        )
        clusters = sorted(cluster_stats.collect())
        if (
            prev_centroids
            and sum(cluster.moved for cluster in clusters) <= max_reassigned
        ):
            return prev_centroids
        means = [tuple(cluster.mean) for cluster in clusters]
        outliers = [
            cluster.farthest
            for cluster in clusters
            if cluster.farthest and len(clusters) < num_segments
        ]
        next_centroids = _sort_centroids_by_amount(
            [*means, max(outliers).point] if outliers else means
        )
        # Reassignments can only be counted if segment IDs are stable between iterations.
        prev_centroids = (
            centroids
            if next_centroids == means and len(means) == len(centroids)
            else None
        )
        centroids = next_centroids


def _sort_centroids_by_amount(centroids: Iterable[Sequence[float]]) -> list[Centroid]:
    return sorted(set(map(tuple, centroids)), key=lambda centroid: centroid[::-1])


def _nearest_centroid_sql(centroids: Sequence[Sequence[float]]) -> str:
    """Build SQL for the squared ``distance`` from ``point`` to the nearest centroid and that centroid's ``segment``."""
    distances = (
        " + ".join(
            f"pow(point[{axis}] - {coord!r}D, 2)" for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    candidates = (
        f"struct({distance} AS distance, {segment} AS segment)"
        for segment, distance in enumerate(distances)
    )
    return f"array_min(array({', '.join(candidates)}))"
