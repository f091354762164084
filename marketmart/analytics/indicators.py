"""Technical indicators computed from each symbol's closing prices."""

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    try_divide,
    unix_date,
    when,
)

from marketmart.analytics.returns import symbol_window
from marketmart.datasets import STOCKS
from marketmart.functions.numbers import price_percent
from marketmart.models.facts import with_moving_totals
from marketmart.operators.series import preceding_window, map_series, cumulative_window
from marketmart.operators.spread import spread


def compute_ma_crossovers(
    prices: DataFrame, short: int = 5, long: int = 20, horizon: int = 20
) -> DataFrame:
    """Return moving average crossovers with the forward return over ``horizon`` bars.

    The averages are compared as cross-multiplied sums to avoid rounding error.
    """
    window = symbol_window()
    close = col("close_price")
    direction = col("direction")
    with_metrics = with_moving_totals(prices, short, long).withColumns(
        {
            "lead": col(f"ticks_{short}") * long - col(f"ticks_{long}") * short,
            "later_close": lead(close, horizon).over(window),
        }
    )
    return (
        with_metrics.where((col(f"closes_{long}") == long) & (col("lead") != 0))
        .withColumn("direction", when(col("lead") > 0, "up").otherwise("down"))
        .withColumn("crosses", direction != lag(direction).over(window))
        .where("crosses")
        .select(
            *STOCKS.key,
            direction,
            close,
            price_percent(col("later_close") - close, close).alias(
                "forward_return_pct"
            ),
        )
    )


def compute_52_week_range(prices: DataFrame, lookback_days: int = 363) -> DataFrame:
    """Compute the trailing 52-week closing high and low, and flag new highs and lows.

    A sliding window frame would rescan a year of bars for every row. Instead, dates are split into
    blocks of ``lookback_days`` days (van Herk, 1992). Each lookback then covers a prefix of the
    bar's own block and a suffix of the previous one, so running minima and maxima are enough.
    """
    close = col("close_price")
    block = col("block")
    offset = col("offset")
    epoch_day = unix_date("trade_date")
    with_blocks = spread(prices, "symbol").select(
        *STOCKS.key,
        close,
        floor(epoch_day / lookback_days).alias("block"),
        pmod(epoch_day, lit(lookback_days)).alias("offset"),
    )
    prefix_window = preceding_window(
        Window.partitionBy("symbol", block).orderBy(offset)
    )
    highs = [F.max(close).over(prefix_window)]
    lows = [F.min(close).over(prefix_window)]
    # Pair even blocks, then odd blocks, with their predecessors. Ordered by descending offset, a
    # cumulative window covers exactly the previous block's days that are within the lookback.
    for parity in (0, 1):
        is_later_block = pmod(block, lit(2)) == parity
        pair_window = Window.partitionBy(
            "symbol", when(is_later_block, block).otherwise(block + 1)
        )
        suffix_window = cumulative_window(pair_window.orderBy(offset.desc(), block))
        highs.append(
            when(
                is_later_block, F.max(when(~is_later_block, close)).over(suffix_window)
            )
        )
        lows.append(
            when(
                is_later_block, F.min(when(~is_later_block, close)).over(suffix_window)
            )
        )
    prior_high = col("high_before")
    prior_low = col("low_before")
    extremes = with_blocks.withColumns(
        {"high_before": greatest(*highs), "low_before": least(*lows)}
    )
    return extremes.select(
        *STOCKS.key,
        close,
        greatest(close, prior_high).alias("high_52w"),
        least(close, prior_low).alias("low_52w"),
        (prior_high.isNotNull() & (close > prior_high)).alias("is_new_high"),
        (prior_low.isNotNull() & (close < prior_low)).alias("is_new_low"),
    )


def compute_macd(prices: DataFrame) -> DataFrame:
    """Compute the 12- and 26-bar EMAs, the MACD line and its 9-bar signal line."""
    closes = prices.select(
        *STOCKS.key, col("close_price").cast("double").alias("close")
    )
    columns = ["ema_12", "ema_26", "macd", "macd_signal"]
    return map_series(closes, *STOCKS.key, _compute_macd_columns, columns)


def compute_rsi(prices: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index once ``period`` price changes are available."""
    price_change = col("close_price") - lag("close_price").over(symbol_window())
    bars = spread(prices, "symbol")
    changes = bars.select(
        *STOCKS.key, price_change.cast("double").alias("move")
    ).dropna(subset="move")
    columns = ["gain", "loss"]
    smoothed = map_series(
        changes, *STOCKS.key, partial(_smooth_gains_and_losses, period=period), columns
    )
    gain, loss = col("gain"), col("loss")
    rsi = try_divide(gain, gain + loss) * 100
    return smoothed.dropna(subset="gain").select(*STOCKS.key, rsi.alias("rsi"))


def _ema(values: pd.Series, series_no: pd.Series, alpha: float) -> pd.Series:
    return values.groupby(series_no).ewm(alpha=alpha, adjust=False).mean().droplevel(0)


def _compute_macd_columns(
    bars: pd.DataFrame, series_no: pd.Series
) -> dict[str, pd.Series]:
    fast = _ema(bars["close"], series_no, 2 / (12 + 1))
    slow = _ema(bars["close"], series_no, 2 / (26 + 1))
    signal = _ema(fast - slow, series_no, 2 / (9 + 1))
    return {"ema_12": fast, "ema_26": slow, "macd": fast - slow, "macd_signal": signal}


def _smooth_gains_and_losses(
    bars: pd.DataFrame, series_no: pd.Series, period: int
) -> dict[str, pd.Series]:
    row_number = series_no.groupby(series_no).cumcount() + 1

    def apply_wilder_smoothing(values: pd.Series) -> pd.Series:
        initial_sma = (values.groupby(series_no).cumsum() / period).where(
            row_number == period
        )
        return _ema(
            values.where(row_number > period, initial_sma), series_no, 1 / period
        )

    price_change = bars["move"]
    gains = price_change.clip(lower=0)
    losses = (-price_change).clip(lower=0)
    return {
        "gain": apply_wilder_smoothing(gains),
        "loss": apply_wilder_smoothing(losses),
    }
