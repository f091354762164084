"""Detect stock splits in unadjusted bars and back-adjust the preceding bars."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    product,
    struct,
    try_divide,
    when,
)

from marketmart.analytics.returns import symbol_window
from marketmart.datasets import STOCKS
from marketmart.operators.series import preceding_window
from marketmart.schemas import BAR_PRICES

# New shares per old share in common splits; their reciprocals are the reverse splits.
SPLIT_RATIOS = (1.5, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100)
# Log-space tolerances: overnight jump vs. split ratio, and sustained level shift vs. jump.
PRICE_JUMP_TOLERANCE = 0.06
SHIFT_TOLERANCE = 0.2
# After a longer trading gap, a jump may be a real market move.
MAX_GAP_DAYS = 10
VOLUME_BARS = 10


def with_split_ratio(prices: DataFrame) -> DataFrame:
    """Add ``split_ratio`` (new shares per old) on the first bar after a split, null elsewhere.

    The overnight price jump must be close to a common ratio, and the median of three closes must
    shift by a similar amount, which rules out bad ticks. The smallest ratio and any jump after a
    trading gap also require an opposite shift in volume, since real price moves can look the same.
    """
    window = symbol_window()
    log_close = col("log_close")
    log_prices = prices.withColumns(
        {
            "log_close": log("close_price"),
            "log_open": coalesce(log("open_price"), log("close_price")),
            "log_volume": log("volume"),
        }
    )
    closes_before = [lag(log_close, n).over(window) for n in (1, 2, 3)]
    closes_after = [log_close, *(lead(log_close, n).over(window) for n in (1, 2))]
    median_before = _median_of_three(closes_before, lag("log_open").over(window))
    volume_before = avg("log_volume").over(window.rowsBetween(-VOLUME_BARS, -1))
    volume_after = avg("log_volume").over(window.rowsBetween(0, VOLUME_BARS - 1))
    signals = log_prices.select(
        *prices.columns,
        (closes_before[0] - col("log_open")).alias("jump"),
        (median_before - _median_of_three(closes_after, col("log_open"))).alias(
            "shift"
        ),
        (volume_after - volume_before).alias("volume_shift"),
        datediff("trade_date", lag("trade_date").over(window)).alias("pause"),
    )

    jump = col("jump")
    ratio_distances = [
        struct(
            F.abs(F.abs(jump) - math.log(ratio)).alias("miss"),
            lit(float(ratio)).alias("ratio"),
        )
        for ratio in SPLIT_RATIOS
    ]
    is_large_jump = F.abs(jump) > math.log(SPLIT_RATIOS[0]) - PRICE_JUMP_TOLERANCE
    ratio = col("nearest.ratio")
    is_unambiguous = (ratio > SPLIT_RATIOS[0]) & (col("pause") <= MAX_GAP_DAYS)
    is_split = (
        (col("nearest.miss") <= PRICE_JUMP_TOLERANCE)
        & (F.abs(col("shift") - jump) <= SHIFT_TOLERANCE)
        & (is_unambiguous | (try_divide("volume_shift", jump) >= 0.5))
    )
    split_ratio = when(is_split, when(jump > 0, ratio).otherwise(1 / ratio))
    matched = signals.withColumn(
        "nearest", when(is_large_jump, least(*ratio_distances))
    )
    return matched.select(*prices.columns, split_ratio.alias("split_ratio"))


def adjust_for_splits(prices: DataFrame) -> DataFrame:
    """Back-adjust each bar, dividing prices and multiplying volume by all later split ratios."""
    descending_window = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    cumulative_ratio = product("split_ratio").over(preceding_window(descending_window))
    factor = col("adjustment_factor")
    return (
        with_split_ratio(prices)
        .withColumn("adjustment_factor", coalesce(cumulative_ratio, lit(1.0)))
        .select(
            *STOCKS.key,
            "close_price",
            "split_ratio",
            factor,
            *((col(price) / factor).alias(f"adjusted_{price}") for price in BAR_PRICES),
            (col("volume") * factor).alias("adjusted_volume"),
        )
    )


def _median_of_three(values: list[Column], fallback: Column) -> Column:
    a, b, c = (coalesce(value, fallback) for value in values)
    return greatest(least(a, b), least(greatest(a, b), c))
