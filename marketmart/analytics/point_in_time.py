"""Macro values by trading day. Each lookup has daily grain and is broadcast-joined to the bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, last, struct, when

from marketmart.datasets import STOCKS
from marketmart.operators.daily import global_date_window, join_by_day, values_as_of
from marketmart.operators.series import unbounded_window
from marketmart.schemas import LOAD_METADATA


def with_available_date(econ_indicators: DataFrame) -> DataFrame:
    """Drop incomplete raw observations and add ``known_day``, the date each became available."""
    non_null = econ_indicators.dropna(subset=["series_id", "date", "value"])
    return non_null.withColumn(
        "known_day", greatest("date", col("loaded_at").cast("date"))
    )


def get_point_in_time_values(
    econ_indicators: DataFrame, series_ids: Sequence[str], days: DataFrame
) -> DataFrame:
    """Return each series' latest value as known on each ``trade_date``, including revisions.

    The result has one column per series, named with the lowercase series id.
    """
    observations = with_available_date(
        econ_indicators.filter(col("series_id").isin(*series_ids))
    )
    observation = struct("date", *LOAD_METADATA, "value")
    column_names = {series: series.lower() for series in series_ids}
    daily_updates = observations.groupBy(col("known_day").alias("trade_date")).agg(
        *(
            F.max(when(col("series_id") == series, observation)).alias(name)
            for series, name in column_names.items()
        )
    )
    latest_values = [
        F.max(name).over(global_date_window("trade_date"))["value"].alias(name)
        for name in column_names.values()
    ]
    return values_as_of(
        days, daily_updates.select("trade_date", *latest_values), "trade_date"
    )


def get_latest_reading_asof(readings: DataFrame, days: DataFrame) -> DataFrame:
    """Return a single series' latest reading as of each ``trade_date``, ignoring load time."""
    changes = readings.select(
        col("observation_date").alias("trade_date"), "observation_value"
    )
    return values_as_of(days, changes, "trade_date")


def adjust_closes_for_inflation(
    prices: DataFrame, price_index: DataFrame, days: DataFrame
) -> DataFrame:
    """Adjust closes for inflation, using the price index's latest positive reading as the base."""
    levels = get_latest_reading_asof(
        price_index.filter(col("observation_value") > 0), days
    )
    full_window = unbounded_window(global_date_window("trade_date"))
    level = col("observation_value")
    inflation_factor = last(level).over(full_window).cast("double") / level.cast(
        "double"
    )
    return join_by_day(
        prices, levels.withColumn("uplift", inflation_factor), "trade_date", "left"
    ).select(
        *STOCKS.key,
        "close_price",
        level.alias("price_level"),
        (col("close_price") * col("uplift")).alias("real_close"),
    )
