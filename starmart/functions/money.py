"""Exact decimal arithmetic for sales amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit


def round_to_four_decimals(column: str) -> Column:
    """Round a 4-byte float half away from zero to decimal(17,4), returning null if it is non-finite or overflows.

    Scaling a float by 10000 is exact in double precision, so this rounds only once and avoids the intermediate string
    conversion of a plain cast.
    """
    scaled = f"try_cast(double({column}) * 10000 + signum({column}) / 2 AS BIGINT)"
    return expr(f"try_cast({scaled} * 0.0001 AS DECIMAL(17,4))")


def net_amount(price: str, quantity: str, discount: str) -> Column:
    """Return ``price * quantity * (1 - discount)`` rounded to the cent, or null if it overflows decimal(15,2).

    ``price`` has scale 4, ``quantity`` is a smallint and ``discount`` a decimal(17,4). Spark reduces the scale of a
    product whose precision exceeds 38 digits, which would cause double rounding. A result that fits cannot have two
    very large factors, so the small one is cast to a lower precision to keep the product exact.
    """
    gross = f"try_cast({price} AS DECIMAL(17,4)) * {quantity}"
    default_sql = f"{gross} * try_cast(1 - {discount} AS DECIMAL(14,4))"
    large_discount_sql = f"try_cast({gross} AS DECIMAL(19,4)) * (1 - {discount})"
    return expr(
        f"try_cast(coalesce({default_sql}, {large_discount_sql}) AS DECIMAL(15,2))"
    )


def extended_amount(price: str, quantity: str, discount: str) -> Column:
    """Return the exact ``price * quantity * (1 - discount)`` for a price and a discount in [0, 1], both of scale 2."""
    return expr(
        f"CAST({quantity} * {price} * (1 - CAST({discount} AS DECIMAL(3,2))) AS DECIMAL(19,4))"
    )


def total(amount: Column | str, scale: int = 4) -> Column:
    """Return the exact sum of ``amount`` as decimal(38, ``scale``), or 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(f"decimal(38,{scale})")
