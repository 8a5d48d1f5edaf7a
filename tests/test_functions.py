"""Tests for column expressions on edge cases where Spark's defaults differ from the warehouse's requirements."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product
from math import isfinite

import numpy as np
import pytest
from pyspark.sql import SparkSession

from starmart.functions import dates, text
from starmart.functions.money import round_to_four_decimals, net_amount
from tests.support import make_df, collect_sorted_rows, settings


def compute_exact_amount(
    price: Decimal, quantity: int, discount: float
) -> Decimal | None:
    if not isfinite(discount) or abs(discount) >= 1e13:
        return None
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        amount = (
            price * quantity * (1 - Decimal(discount).quantize(Decimal("0.0001")))
        ).quantize(Decimal("0.01"))
    return amount if abs(amount) < 10**13 else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_net_amount_is_exact_and_rounds_once(spark: SparkSession, ansi: str) -> None:
    # Catches double rounding: 0.0101 × 0.4950 is 0.0049995, which becomes 0.01 only if it is rounded twice.
    prices = map(
        Decimal, ["20", "0.0101", "-19.995", "0.0001", "0", "9999999999999.9949"]
    )
    discounts = [
        0,
        0.1,
        0.505,
        0.03125,
        -0.03125,
        0.00005,
        1,
        0.9999,
        3e9,
        -9e12,
        2e13,
        3e38,
        np.nan,
        -np.inf,
    ]
    cases = list(
        product(
            prices,
            [1, 5, -32768, 32767],
            (float(np.float32(value)) for value in discounts),
        )
    )
    order_lines_df = make_df(
        spark, "price DECIMAL(19,4), quantity SMALLINT, discount FLOAT", cases
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        amounts_df = order_lines_df.withColumn(
            "rate", round_to_four_decimals("discount")
        ).select(net_amount("price", "quantity", "rate"))
        assert [amount for (amount,) in amounts_df.collect()] == [
            compute_exact_amount(*case) for case in cases
        ]


@pytest.mark.parametrize(
    ("build", "cases"),
    [
        (
            lambda: text.equals_any("s", "León"),
            {"LEÓN  ": True, " León": False, "Leon": False, "León\t": False},
        ),
        (lambda: text.equals_any("s", "a ", ""), {"A": True, "  ": True, None: None}),
        (
            lambda: text.like_ignore_case("s", "_el%"),
            {"İELa": True, "🌿el": True, "\nel": True, "el": False, "bél": False},
        ),
        (
            lambda: text.like_ignore_case("s", "%r"),
            {"OMAR": True, "Omar ": False, "Omar\n": False},
        ),
        (
            lambda: text.position_ignore_case("s", "er"),
            {"🌿İER": 3, "ér": 0, "": 0, None: None},
        ),
        (
            lambda: text.replace_ignore_case("s", "ab", "$1"),
            {"xABab🌿": "x$1$1🌿", "áb": "áb"},
        ),
        (
            lambda: text.unpadded_length("s"),
            {"SQL ": 3, " 🌿\t": 3, "  ": 0, None: None},
        ),
        (lambda: text.concat_text("s", "s"), {"a": "aa", None: ""}),
        (
            lambda: dates.month_name("s"),
            {"2024-01-31": "January", "2024-12-01": "December", None: None},
        ),
        (
            lambda: dates.weekday_name("s"),
            {"2024-01-01": "Monday", "2024-01-07": "Sunday", None: None},
        ),
        (lambda: dates.date_key("s"), {"1997-07-04": 19970704, "0001-01-01": 10101}),
    ],
)
def test_expression_returns_expected_values(
    spark: SparkSession, build, cases: dict
) -> None:
    df = make_df(spark, "s STRING", [(value,) for value in cases]).repartition(1)
    assert dict(collect_sorted_rows(df.select("s", build()))) == cases
