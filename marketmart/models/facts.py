"""Price and macro fact tables: staged rows with per-entity time series metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit

from marketmart.datasets import ECON, STOCKS, Dataset
from marketmart.functions.numbers import (
    mean_price,
    price_percent,
    reading_percent,
    to_ticks,
)
from marketmart.models.staging import stage
from marketmart.operators.series import entity_window, cumulative_window
from marketmart.operators.spread import spread

AVERAGE_LENGTHS = (5, 20)


def daily_change() -> Column:
    """Return the close price minus the open price."""
    return col("close_price") - col("open_price")


def daily_return_pct() -> Column:
    """Compute the intraday return as a percentage of the open, or null if the open is zero."""
    return price_percent(daily_change(), col("open_price"))


def price_change_from_prev() -> Column:
    """Return the change in close price from the symbol's previous bar."""
    return col("close_price") - lag("close_price").over(entity_window(*STOCKS.key))


def with_moving_totals(bars: DataFrame, *window_sizes: int) -> DataFrame:
    """Add ``ticks_<n>`` and ``closes_<n>``: the sum and count of the last ``n`` bars' closes.

    Each is a difference of running totals, which avoids a sliding frame's ``n`` additions per row.
    Window sizes are in bars, not days.
    """
    window = entity_window(*STOCKS.key)
    close = col("close_price")
    running_totals = {
        "ticks": F.sum(coalesce(to_ticks(close), lit(0))).over(
            cumulative_window(window)
        ),
        "closes": count(close).over(cumulative_window(window)),
    }
    moving_totals = {
        f"{name}_{n}": col(name) - lag(name, n, 0).over(window)
        for name in running_totals
        for n in window_sizes
    }
    return (
        bars.withColumns(running_totals)
        .withColumns(moving_totals)
        .drop(*running_totals)
    )


def with_price_metrics(staged: DataFrame) -> DataFrame:
    """Add the daily change and return, the change from the previous close, and moving averages."""
    changes_df = staged.withColumns(
        {
            "daily_change": daily_change(),
            "daily_return_pct": daily_return_pct(),
            "price_change_from_prev": price_change_from_prev(),
        }
    )
    metrics_df = with_moving_totals(changes_df, *AVERAGE_LENGTHS)
    for n in AVERAGE_LENGTHS:
        total_cols = [f"ticks_{n}", f"closes_{n}"]
        average = mean_price(*map(col, total_cols))
        metrics_df = metrics_df.withColumn(f"moving_avg_{n}d", average).drop(
            *total_cols
        )
    return metrics_df


def with_econ_metrics(staged: DataFrame) -> DataFrame:
    """Add the series' previous value, regardless of its age, and the change from it."""
    previous = col("prev_value")
    return (
        staged.withColumn(
            "prev_value", lag("observation_value").over(entity_window(*ECON.key))
        )
        .withColumn("change_from_prev", col("observation_value") - previous)
        .withColumn(
            "pct_change_from_prev", reading_percent(col("change_from_prev"), previous)
        )
    )


def with_metrics(staged: DataFrame, dataset: Dataset) -> DataFrame:
    """Add or recompute the derived columns of a dataset's fact; other columns pass through."""
    return (
        with_price_metrics(staged) if dataset is STOCKS else with_econ_metrics(staged)
    )


def full_fact(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Build a dataset's fact table from all of its raw rows."""
    staged = spread(stage(raw, dataset), dataset.entity)
    return with_metrics(staged, dataset).select(*dataset.fact_schema)
