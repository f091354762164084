"""Price bar audits: invalid values, bad ticks and missing trading days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from marketmart.datasets import STOCKS
from marketmart.functions.dates import (
    is_weekend,
    date_from_weekday_number,
    weekday_number,
)
from marketmart.models.calendar import FIRST_DAY, LAST_DAY
from marketmart.models.facts import price_change_from_prev
from marketmart.models.staging import filter_non_null_keys
from marketmart.operators.daily import global_date_window
from marketmart.operators.series import entity_window, cumulative_window
from marketmart.schemas import BAR_PRICES


def find_rule_violations(bars: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule. Comparisons with null are not violations."""
    high = col("high_price")
    low = col("low_price")
    open_close_cols = ("open_price", "close_price")
    rules = {
        "missing_value": greatest(*(isnull(name) for name in STOCKS.values)),
        "non_positive_price": least(*BAR_PRICES) <= 0,
        "high_below_low": high < low,
        "outside_range": (greatest(*open_close_cols) > high)
        | (least(*open_close_cols) < low),
        "negative_volume": col("volume") < 0,
        "weekend": is_weekend(col("trade_date")),
    }
    violated_rules = array_compact(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    )
    invalid_bars = bars.filter(greatest(*rules.values()))
    return invalid_bars.select(*STOCKS.key, explode(violated_rules).alias("rule_name"))


def find_price_spikes(
    priced_bars: DataFrame, window_radius: int = 5, factor: int = 2
) -> DataFrame:
    """Find closes that differ from the centered rolling median by a ratio above ``factor``."""
    close = col("close_price")
    closes = col("closes")
    median = col("median_close")
    centered_window = entity_window(*STOCKS.key).rowsBetween(
        -window_radius, window_radius
    )
    n_closes = size(closes)
    middle_sum = get(closes, ((n_closes - 1) / 2).cast("int")) + get(
        closes, (n_closes / 2).cast("int")
    )
    return (
        priced_bars.withColumn("closes", collect_list(close).over(centered_window))
        .filter(array_max(closes) > array_min(closes) * factor)
        .withColumn("closes", sort_array(closes))
        .select(
            *STOCKS.key,
            close,
            (middle_sum / 2).cast("decimal(13,5)").alias("median_close"),
            n_closes.alias("n_neighbourhood"),
        )
        .filter((close > median * factor) | (close * factor < median))
    )


def trading_day_gaps(stock_prices: DataFrame) -> DataFrame:
    """Return the ranges of missing trading days between each symbol's consecutive bars."""
    day_number = col("number")
    prev_day_number = col("before")
    return (
        _distinct_symbol_weekdays(stock_prices)
        .withColumn("before", lag(day_number).over(entity_window("symbol", "number")))
        .filter(day_number - prev_day_number > 1)
        .select(
            "symbol",
            date_from_weekday_number(prev_day_number + 1).alias("gap_start"),
            date_from_weekday_number(day_number - 1).alias("gap_end"),
            (day_number - prev_day_number - 1).alias("n_days"),
        )
    )


def find_stale_closes(priced_bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` bars with the same close, which suggest a stale feed."""
    symbol_window = entity_window(*STOCKS.key)
    trade_date = col("trade_date")
    return (
        priced_bars.withColumn("moved", price_change_from_prev() != 0)
        .withColumn("run_no", count_if("moved").over(cumulative_window(symbol_window)))
        .groupBy("symbol", "run_no", "close_price")
        .agg(
            F.min(trade_date).alias("first_date"),
            F.max(trade_date).alias("last_date"),
            count("*").alias("n_bars"),
        )
        .filter(col("n_bars") >= min_bars)
        .drop("run_no")
    )


def infer_closed_weekdays(
    stock_prices: DataFrame, threshold_divisor: int = 5
) -> DataFrame:
    """Find weekdays on which less than ``1 / threshold_divisor`` of listed symbols have a bar.

    A symbol counts as listed from its first weekday with a bar to its last. A running sum of
    listing and delisting events avoids generating a row per symbol and missing day.
    """
    day_number = col("number")
    n_listed = col("n_listed")
    symbol_days = _distinct_symbol_weekdays(stock_prices)
    listing_ranges = symbol_days.groupBy("symbol").agg(
        F.min(day_number).alias("first"), F.max(day_number).alias("last")
    )
    events = listing_ranges.selectExpr(
        "stack(2, first, 1, last + 1, -1) AS (number, listings)"
    ).unionByName(
        symbol_days.select(day_number, lit(1).alias("bars")), allowMissingColumns=True
    )
    date_window = global_date_window("number")
    return (
        events.groupBy(day_number)
        .agg(F.sum("listings").alias("listings"), count("bars").alias("n_bars"))
        .withColumn("n_listed", F.sum("listings").over(date_window))
        .withColumn("until", lead(day_number).over(date_window) - 1)
        .withColumn("each", explode(sequence(day_number, "until")))
        .withColumn(
            "n_trading", when(col("each") == day_number, col("n_bars")).otherwise(0)
        )
        .filter(col("n_trading") * threshold_divisor < n_listed)
        .select(
            date_from_weekday_number(col("each")).alias("date_day"),
            n_listed,
            "n_trading",
        )
    )


def find_orphan_bars(stock_prices: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize bars not covered by any company version, with each symbol's first valid date."""
    trade_date = col("date")
    listed_on = col("listed_on")
    listings = history.groupBy("symbol").agg(
        F.min("valid_from").cast("date").alias("listed_on")
    )
    return (
        filter_non_null_keys(stock_prices, STOCKS)
        .select("symbol", trade_date)
        .distinct()
        .join(listings, "symbol", "left")
        .filter(listed_on.isNull() | (trade_date < listed_on))
        .groupBy("symbol", listed_on)
        .agg(
            count("*").alias("n_bars"),
            F.min(trade_date).alias("first_date"),
            F.max(trade_date).alias("last_date"),
        )
    )


def _distinct_symbol_weekdays(stock_prices: DataFrame) -> DataFrame:
    trade_date = col("date")
    is_trading_day = trade_date.between(FIRST_DAY, LAST_DAY) & ~is_weekend(trade_date)
    weekday_bars = stock_prices.filter(col("symbol").isNotNull() & is_trading_day)
    return weekday_bars.select(
        "symbol", weekday_number(trade_date).alias("number")
    ).distinct()
