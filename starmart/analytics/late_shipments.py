"""Predict which orders will ship after their required date.

The model is a logistic regression on lead time and on smoothed target encodings of the order's shipper, destination
and season. The encodings are stored in a table, so they scale to any number of shippers and countries. They are used
only if they clearly outperform the lead-time-only baseline on a holdout set of past orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    lit,
    log,
    log1p,
    signum,
    to_date,
    when,
)

from starmart.functions.dates import date_literal
from starmart.operators.joins import lookup
from starmart.session import checkpoint, checkpoint_and_measure, run_concurrently
from starmart.sources.snapshots import Sources
from starmart.storage.table import Table
from starmart.storage.warehouse import Run, Warehouse

# Features available when an order is placed. asinh acts as a log transform that is also defined for zero and negative
# lead times: it is strictly increasing, but each extra day has less effect.
LEAD_TIME_SQL = "asinh(datediff(to_date(required_date), to_date(order_date)))"
CATEGORICAL_FEATURES = {
    "shipper": "string(ship_via)",
    "destination": "ship_country",
    "season": "string(month(order_date))",
}
FEATURES = ("time_allowed", *(f"{name}_effect" for name in CATEGORICAL_FEATURES))

# Pseudo-count that shrinks each category's late rate towards the overall rate.
SMOOTHING = 20
MAX_ITERATIONS = 1000

# A value's effect is its log-odds of being late minus the overall log-odds. Weights are in FEATURES order.
LATE_EFFECTS = Table(
    "models",
    "late_effects",
    "category STRING NOT NULL, value STRING, effect DOUBLE NOT NULL",
)
LATE_WEIGHTS = Table(
    "models",
    "late_weights",
    "intercept DOUBLE NOT NULL, weights ARRAY<DOUBLE> NOT NULL",
)


def add_late_label(orders: DataFrame) -> DataFrame:
    """Return features and the ``is_late`` label (null until shipped) for orders with an order and a required date."""
    return orders.filter(
        "order_date IS NOT NULL AND required_date IS NOT NULL"
    ).selectExpr(
        "order_id",
        "order_date",
        "shipped_date > required_date AS is_late",
        f"{LEAD_TIME_SQL} AS time_allowed",
        *(
            f"{expression} AS {name}"
            for name, expression in CATEGORICAL_FEATURES.items()
        ),
    )


def fit_late_model(run: Run, history: DataFrame) -> None:
    """Fit the model on the labelled orders and persist it.

    75% of the orders are used for training; the rest are held out to choose between the full model and the
    lead-time-only baseline. Identical examples are collapsed into one weighted row, so the optimiser only iterates
    over distinct rows.
    """
    labelled = history.filter("is_late IS NOT NULL").withColumn(
        "held_out", expr("pmod(xxhash64(order_id), 4) = 0")
    )
    grouped = labelled.groupBy(
        "time_allowed",
        *CATEGORICAL_FEATURES,
        "held_out",
        expr("double(is_late) AS label"),
    )
    cases, counts = checkpoint_and_measure(
        grouped.agg(expr("double(count(*)) AS weight")),
        late="coalesce(sum(IF(held_out, 0, weight * label)), 0)",
        timely="coalesce(sum(IF(held_out, 0, weight * (1 - label))), 0)",
        rarer_held="least(sum(IF(held_out, weight * label, 0)), sum(IF(held_out, weight * (1 - label), 0)))",
    )
    late_rate = (counts["late"] + 0.5) / (counts["late"] + counts["timely"] + 1)
    run.replace(
        LATE_EFFECTS, _fit_target_encoding(cases.filter("NOT held_out"), late_rate)
    )

    # The fallback model assumes only that a shorter lead time means a higher risk.
    model = [0.0, -1.0]
    if counts["late"] and counts["timely"]:
        cases = checkpoint(_apply_target_encoding(cases, run.written(LATE_EFFECTS)))
        fit_tasks = (
            partial(_fit_logistic_regression, cases.filter("NOT held_out"), features)
            for features in (FEATURES[:1], FEATURES)
        )
        baseline_model, full_model = run_concurrently(history.sparkSession, *fit_tasks)
        model = baseline_model if baseline_model[1] < -1e-3 else model
        if counts["rarer_held"]:
            auc_gain = _area_under_curve(
                cases.filter("held_out"), full_model
            ) - _area_under_curve(cases.filter("held_out"), model)
            # The threshold is an upper bound on the standard error of the AUC.
            model = (
                full_model if auc_gain > 0.5 / counts["rarer_held"] ** 0.5 else model
            )
    weights_df = history.sparkSession.range(1).select(
        lit(model[0]).alias("intercept"), lit(model[1:]).alias("weights")
    )
    run.count(run.replace(LATE_WEIGHTS, weights_df))


def score_orders(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Add ``late_probability`` from the stored model to the result of :func:`add_late_label`."""
    intercept, weights = warehouse.read(LATE_WEIGHTS).first()
    logit = _log_odds([intercept, *weights])
    # Dampen extreme logits logarithmically so that different orders do not saturate to the same probability.
    damped_logit = when(
        F.abs(logit) > 10, signum(logit) * (10 + log1p(F.abs(logit) - 10))
    ).otherwise(logit)
    encoded = _apply_target_encoding(orders, warehouse.read(LATE_EFFECTS))
    return encoded.select(
        *orders.columns, (1 / (1 + exp(-damped_logit))).alias("late_probability")
    )


def predict_late_shipments(
    spark: SparkSession, source_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on the orders before ``cutoff``, persist the model and score the remaining orders."""
    columns = (
        "order_id",
        "order_date",
        "required_date",
        "shipped_date",
        "ship_via",
        "ship_country",
    )
    orders = add_late_label(Sources(spark, source_dir).newest("src_orders", *columns))
    is_before_cutoff = to_date("order_date") < date_literal(cutoff)
    warehouse = Warehouse.scratch(spark)
    with warehouse.run("fit_late_shipments") as run:
        fit_late_model(run, orders.filter(is_before_cutoff))
    return score_orders(warehouse, orders.filter(~is_before_cutoff)).select(
        "order_id", "is_late", "late_probability"
    )


def _fit_target_encoding(cases: DataFrame, late_rate: float) -> DataFrame:
    grouped = cases.unpivot(
        ["label", "weight"], list(CATEGORICAL_FEATURES), "category", "value"
    ).groupBy("category", "value")
    smoothed_late = expr("sum(weight * label)") / late_rate + SMOOTHING
    smoothed_on_time = expr("sum(weight * (1 - label))") / (1 - late_rate) + SMOOTHING
    return grouped.agg(log(smoothed_late / smoothed_on_time).alias("effect"))


def _apply_target_encoding(orders: DataFrame, effects: DataFrame) -> DataFrame:
    """Add an effect column for each categorical feature. Values not seen in training are encoded as 0."""
    for name in CATEGORICAL_FEATURES:
        feature_effects = effects.filter(col("category") == name).selectExpr(
            f"value AS {name}", f"effect AS {name}_effect"
        )
        orders = lookup(orders, feature_effects, [name])
    return orders.fillna(0.0, FEATURES[1:])


def _fit_logistic_regression(cases: DataFrame, features: Sequence[str]) -> list[float]:
    """Fit a weighted logistic regression and return the intercept followed by one coefficient per feature."""
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=MAX_ITERATIONS, tol=1e-4
    )
    model = estimator.fit(
        cases.withColumn("features", array_to_vector(array(*features)))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError("The late-shipment model did not converge.")
    return [model.intercept, *map(float, model.coefficients.toArray())]


def _log_odds(model: Sequence[float]) -> Column:
    return sum(
        (col(name) * weight for name, weight in zip(FEATURES, model[1:])), lit(model[0])
    )


def _area_under_curve(cases: DataFrame, model: Sequence[float]) -> float:
    evaluator = BinaryClassificationEvaluator(weightCol="weight", numBins=0)
    return evaluator.evaluate(cases.withColumn("rawPrediction", _log_odds(model)))
