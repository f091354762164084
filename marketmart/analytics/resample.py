"""Resampling and forward filling of daily bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
)

from marketmart.analytics.returns import symbol_window
from marketmart.functions.dates import is_weekend
from marketmart.models.calendar import FIRST_DAY, LAST_DAY

GRAINS = ("week", "month", "quarter")


def resample_bars(bars: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Aggregate daily bars to each calendar grain, ignoring null prices and volumes."""
    trade_date = col("trade_date")
    periods = [
        struct(
            lit(grain).alias("grain"), trunc(trade_date, grain).alias("period_start")
        )
        for grain in grains
    ]

    def date_if_not_null(price_col: str) -> Column:
        return when(col(price_col).isNotNull(), trade_date)

    # Repartition by symbol first so each bar is shuffled once rather than once per grain.
    return (
        bars.repartition("symbol")
        .select("*", inline(array(*periods)))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            max_by("close_price", date_if_not_null("close_price")).alias("close_price"),
            F.sum(col("volume").cast("decimal(28,0)")).alias("volume"),
            count("*").cast("int").alias("n_bars"),
        )
    )


def forward_fill_closes(prices: DataFrame) -> DataFrame:
    """Forward-fill closes over every trading day from a symbol's first bar to its last.

    Each bar is exploded into the dates up to the next bar, which avoids a calendar join.
    """
    trade_date = col("trade_date")
    fill_end_date = coalesce(
        date_sub(lead(trade_date).over(symbol_window()), 1), trade_date
    )
    fill_ranges = prices.select(
        "symbol",
        "close_price",
        trade_date.alias("source_date"),
        unix_date(greatest(trade_date, lit(FIRST_DAY))).alias("first"),
        unix_date(least(fill_end_date, lit(LAST_DAY))).alias("last"),
    )
    return (
        fill_ranges.filter(col("first") <= col("last"))
        .withColumn("day_number", explode(sequence("first", "last")))
        .withColumn("trade_date", date_from_unix_date("day_number"))
        .filter(~is_weekend(trade_date))
        .select("symbol", trade_date, "close_price", "source_date")
        .withColumn("is_filled", col("source_date") < trade_date)
    )
