"""Exact decimal percentages and small numeric helpers."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide, try_mod, when


def to_ticks(price: Column) -> Column:
    """Convert a price to integer 0.0001 ticks, which add and compare much faster than decimals."""
    return (price * 10_000).cast("bigint")


def mean_price(total_ticks: Column, count: Column) -> Column:
    """Average up to 90 prices to eight places, rounding half away from zero; null if count is 0."""
    scaled_mean = when(count > 0, call_function("div", total_ticks * 100_000, count))
    return (scaled_mean * Decimal("0.000000001")).cast("decimal(16,8)")


def price_percent(change: Column, base: Column) -> Column:
    """Return a change as a percentage of a price, rounded half away from zero to four places.

    The result is null if the base is zero.
    """
    return try_divide(change * 100, base).cast("decimal(22,4)")


def reading_percent(change: Column, base: Column) -> Column:
    """Compute ``price_percent`` for 18-digit readings, preserving the sign of the base.

    Division at this precision loses scale and would round twice. Subtracting the remainder first
    makes the quotient exact at seven decimal places, so only the final cast rounds.
    """
    remainder = try_mod(change, base * lit(Decimal("0.0000001")))
    return (try_divide(change - remainder, base) * 100).cast("decimal(28,4)")


def relative_change(new: Column, old: Column) -> Column:
    """Return ``new / old - 1`` as a double, subtracting decimals first to preserve precision."""
    return (new - old).cast("double") / old.cast("double")


def deterministic_mean(value: Column) -> Column:
    """Average small doubles to six places, summing as integers to be independent of row order."""
    return try_divide(F.sum((value * 1e6).cast("bigint")), F.count(value)) / 1e6


def clip(value: Column, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
