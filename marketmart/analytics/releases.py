"""Event study of sector returns relative to the market after macroeconomic releases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from marketmart.analytics.point_in_time import get_point_in_time_values
from marketmart.datasets import BENCHMARK_SYMBOL
from marketmart.models.companies import with_company_as_of
from marketmart.models.staging import bars, filter_positive_close
from marketmart.operators.daily import global_date_window, values_as_of
from marketmart.operators.runs import number_runs
from marketmart.operators.series import entity_window, preceding_window
from marketmart.runtime import broadcast_if_small, materialize

WINDOW_BARS = 5


def detect_releases(econ_indicators: DataFrame, series_ids: Sequence[str]) -> DataFrame:
    """Find the load dates that advanced a series' latest observation date, excluding the first.

    ``reading_change`` is the point-in-time value on that date minus the one on the previous day.
    """
    readings = econ_indicators.filter(col("series_id").isin(*series_ids))
    loads = (
        readings.dropna(subset=["date", "value"])
        .groupBy("series_id", col("loaded_at").cast("date").alias("release_date"))
        .agg(F.max("date").alias("newest"))
        .withColumn(
            "had",
            F.max("newest").over(
                preceding_window(entity_window("series_id", "release_date"))
            ),
        )
    )
    as_of_date = explode(array("release_date", date_sub("release_date", 1)))
    lookup_dates = materialize(
        loads.filter("newest > had").withColumn("trade_date", as_of_date)
    )
    series_id = col("series_id")
    is_release_date = col("trade_date") == col("release_date")
    value = coalesce(
        *(when(series_id == name, col(name.lower())) for name in series_ids)
    )
    change = F.max(when(is_release_date, value)) - F.max(when(~is_release_date, value))
    as_of_readings = lookup_dates.join(
        get_point_in_time_values(readings, series_ids, lookup_dates), "trade_date"
    )
    return as_of_readings.groupBy("series_id", "release_date").agg(
        change.alias("reading_change")
    )


def compute_sector_reactions(
    releases: DataFrame, stock_prices: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute the median excess return over the benchmark per release and sector.

    An event window starts at the benchmark's last bar before the release and ends five bars later.
    A symbol needs a bar at both endpoints and is assigned to its sector as of the start. Only raw
    rows on endpoint dates are staged, and a window shared by several releases is computed once.
    """
    is_benchmark = col("symbol") == BENCHMARK_SYMBOL
    benchmark = filter_positive_close(bars(stock_prices.filter(is_benchmark)))
    windows = materialize(_with_event_windows(materialize(releases), benchmark))
    endpoints = windows.select(
        "start", "market", explode(array("start", "end")).alias("trade_date")
    )
    endpoints = broadcast_if_small(materialize(endpoints.distinct()))
    endpoint_prices = stock_prices.filter(~is_benchmark).join(
        endpoints, expr("date = trade_date"), "semi"
    )
    close = col("close_price").cast("double")
    price_ratio = max_by(close, "trade_date") / min_by(close, "trade_date")
    returns = (
        filter_positive_close(bars(endpoint_prices))
        .join(endpoints, "trade_date")
        .groupBy("symbol", "start")
        .agg(when(count("*") == 2, price_ratio - F.max("market")).alias("excess"))
        .withColumn("trade_date", col("start"))
    )
    sector_returns = with_company_as_of(returns, history).select(
        "start", "sector", "symbol", "excess"
    )
    medians = _compute_exact_medians(
        materialize(sector_returns.dropna()), ["start", "sector"]
    )
    return medians.join(broadcast_if_small(windows), "start").select(
        "series_id",
        "release_date",
        "sector",
        "reading_change",
        "n_symbols",
        "median_excess_return",
    )


def _with_event_windows(releases: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add each release's ``start``, ``end`` and ``market`` (the benchmark's end/start ratio)."""
    trade_date = col("trade_date")
    close = col("close_price").cast("double")
    date_window = global_date_window("trade_date")
    end_date, end_close = (
        lead(column, WINDOW_BARS).over(date_window) for column in (trade_date, close)
    )
    event_window = struct(
        trade_date.alias("start"),
        end_date.alias("end"),
        (end_close / close).alias("market"),
    )
    pre_release_dates = releases.withColumn("trade_date", date_sub("release_date", 1))
    as_of_windows = values_as_of(
        pre_release_dates,
        benchmark.select(trade_date, event_window.alias("window")),
        "trade_date",
    )
    windows = pre_release_dates.join(as_of_windows, "trade_date").select(
        *releases.columns, "window.*"
    )
    return windows.dropna(subset="end")


def _compute_exact_medians(returns: DataFrame, group_cols: list[str]) -> DataFrame:
    """Compute exact medians by rank, so a large sector need not fit in one aggregation buffer."""
    order_cols = ["excess", "symbol"]
    group_sizes = materialize(
        returns.groupBy(*group_cols).agg(count("*").alias("n_symbols"))
    )
    ranked = number_runs(returns, group_cols, order_cols, order_cols).join(
        broadcast_if_small(group_sizes), group_cols
    )
    median_rows = ranked.filter("2 * run_no BETWEEN n_symbols AND n_symbols + 2")
    return median_rows.groupBy(*group_cols, "n_symbols").agg(
        avg("excess").alias("median_excess_return")
    )
