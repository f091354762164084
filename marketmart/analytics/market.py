"""Cross-sectional market reports. The number of symbols per day or month is unbounded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    row_number,
    trunc,
    when,
)

from marketmart.functions.dates import month_number
from marketmart.functions.numbers import relative_change, to_ticks
from marketmart.models.facts import (
    daily_return_pct,
    price_change_from_prev,
    with_moving_totals,
)
from marketmart.operators.daily import global_date_window, join_by_day
from marketmart.operators.runs import number_runs
from marketmart.runtime import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def get_top_movers(prices: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's top ``n`` gainers and losers. Each task keeps only its local top ``n``."""
    return_pct = col("daily_return_pct")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(return_pct).desc(), "symbol"
    )
    return (
        prices.filter(col("open_price") > 0)
        .withColumn("daily_return_pct", daily_return_pct())
        .filter(return_pct != 0)
        .withColumn("side", when(return_pct > 0, "gainer").otherwise("loser"))
        .withColumn("mover_rank", row_number().over(rank_window))
        .select("trade_date", "side", "mover_rank", "symbol", return_pct)
        .filter(col("mover_rank") <= n)
    )


def compute_breadth(prices: DataFrame, n_bars: int = 20) -> DataFrame:
    """Count daily advancers, decliners and symbols above their moving average.

    The result also includes the cumulative advance-decline line.
    """
    close = col("close_price")
    price_change = col("move")
    has_full_window = col(f"closes_{n_bars}") == n_bars
    is_above_average = to_ticks(close) * n_bars > col(f"ticks_{n_bars}")
    daily_counts = (
        with_moving_totals(prices, n_bars)
        .withColumns(
            {
                "move": price_change_from_prev(),
                "above": has_full_window & is_above_average,
            }
        )
        .groupBy("trade_date")
        .agg(
            count("*").alias("n_symbols"),
            count_if(price_change > 0).alias("n_advancing"),
            count_if(price_change < 0).alias("n_declining"),
            count_if(price_change == 0).alias("n_unchanged"),
            count_if("above").alias("n_above_average"),
        )
    )
    net_advances = col("n_advancing") - col("n_declining")
    return daily_counts.withColumn(
        "advance_decline_line",
        F.sum(net_advances).over(global_date_window("trade_date")),
    )


def build_momentum_portfolios(prices: DataFrame) -> DataFrame:
    """Compute mean monthly returns by decile of 12-1 momentum (past year, skipping last month)."""
    month = col("month_start")
    monthly_closes = (
        prices.repartition("symbol")
        .groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(max_by("close_price", "trade_date").alias("close"))
        .withColumn("month_no", month_number(month))
    )

    def lag_close(n_months: int) -> Column:
        month_window = Window.partitionBy("symbol").orderBy("month_no")
        return F.max("close").over(month_window.rangeBetween(-n_months, -n_months))

    # Price ratio to eight decimal places, scaled first so rounding in the division can't alter it.
    score = (lag_close(2) * 10_000 / lag_close(13)).cast("decimal(22,4)")
    monthly_return = relative_change(col("close"), lag_close(1))
    constituents = materialize(
        monthly_closes.select(
            month, "symbol", score.alias("score"), monthly_return.alias("earned")
        ).dropna()
    )
    ranked = number_runs(constituents, ["month_start"], ["score", "symbol"], ["symbol"])
    decile = expr("10 * (run_no - 1) div count + 1").cast("int").alias("decile")
    return (
        join_by_day(ranked, constituents.groupBy(month).count(), "month_start")
        .groupBy(month, decile)
        .agg(count("*").alias("n_symbols"), avg("earned").alias("mean_return"))
    )


def compute_return_quantiles(
    bars: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Estimate monthly percentiles of intraday returns, with relative rank error at most 1e-4."""
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_quantiles = (
        bars.withColumn("change", daily_return_pct())
        .groupBy(trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("change").alias("n_returns"),
            percentile_approx("change", probabilities, 10_000).alias("quantiles"),
        )
        .filter(col("n_returns") > 0)
    )
    percentile_entries = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    exploded = monthly_quantiles.select(
        "*", percentile_entries.alias("percentile_no", "return_pct")
    )
    return exploded.select("month_start", "percentile_no", "n_returns", "return_pct")
