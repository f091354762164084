"""Risk measures per symbol."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    covar_pop,
    lag,
    least,
    row_number,
    stddev_samp,
    struct,
    var_pop,
    when,
    year,
)

from marketmart.analytics.returns import symbol_window, with_returns
from marketmart.datasets import STOCKS
from marketmart.functions.numbers import price_percent, relative_change
from marketmart.operators.daily import join_by_day
from marketmart.operators.series import (
    trailing_window,
    cumulative_window,
    unbounded_window,
)

TRADING_DAYS_PER_YEAR = 252
# Relative differences at or below this threshold are treated as floating-point noise.
RELATIVE_TOLERANCE = 1e-12


def compute_rolling_volatility(prices: DataFrame, n_returns: int = 20) -> DataFrame:
    """Compute the annualised standard deviation of the trailing ``n_returns`` log returns."""
    rolling_stddev = stddev_samp("log_return").over(
        trailing_window(symbol_window(), n_returns)
    )
    volatility = with_returns(prices).select(
        *STOCKS.key,
        row_number().over(symbol_window()).alias("bar_no"),
        (rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR)).alias("volatility"),
    )
    return volatility.filter(col("bar_no") > n_returns).drop("bar_no")


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    close = col("close_price")
    trade_date = col("trade_date")
    peak = col("peak")
    drawdown = struct(
        price_percent(close - peak, peak).alias("change"),
        trade_date.alias("trough"),
        peak,
    )
    with_max_drawdown = (
        prices.withColumn("peak", F.max(close).over(cumulative_window(symbol_window())))
        .select(
            *STOCKS.key,
            close,
            F.min(drawdown).over(Window.partitionBy("symbol")).alias("worst"),
        )
        .select(*STOCKS.key, close, "worst.*")
    )
    trough_date = col("trough")
    has_drawdown = col("change") < 0
    return with_max_drawdown.groupBy("symbol").agg(
        (-F.min("change")).cast("decimal(7,4)").alias("max_drawdown_pct"),
        F.min(when(has_drawdown & (close == peak), trade_date)).alias("peak_date"),
        F.min(when(has_drawdown, trough_date)).alias("trough_date"),
        F.min(
            when(
                has_drawdown & (trade_date > trough_date) & (close >= peak), trade_date
            )
        ).alias("recovery_date"),
    )


def compute_tail_risk(prices: DataFrame, n_quantiles: int = 20) -> DataFrame:
    """Compute historical value at risk and expected shortfall per symbol and year."""
    returns = with_returns(prices).dropna(subset="previous_close")
    simple_return = col("simple_return")
    n_returns = col("n_returns")
    year_window = Window.partitionBy("symbol", "trade_year").orderBy(simple_return)
    ranked = (
        returns.withColumn("trade_year", year("trade_date"))
        .withColumn(
            "n_returns", count("*").over(unbounded_window(year_window)).cast("int")
        )
        .withColumn("place", row_number().over(year_window))
    )
    tail = ranked.filter(
        (n_returns >= n_quantiles) & (col("place") <= ceil(n_returns / n_quantiles))
    )
    return tail.groupBy("symbol", "trade_year", "n_returns").agg(
        (0 - F.max(simple_return)).alias("value_at_risk"),
        (0 - least(avg(simple_return), F.max(simple_return))).alias(
            "expected_shortfall"
        ),
    )


def compute_rolling_beta(
    prices: DataFrame, benchmark: DataFrame, n_returns: int = 60
) -> DataFrame:
    """Compute each symbol's rolling beta against the benchmark over their common dates."""
    paired_returns = join_by_day(
        prices, _select_market_closes(benchmark), "trade_date"
    ).select(
        *STOCKS.key,
        _period_return("close_price").alias("own"),
        _period_return("market_close").alias("market"),
        row_number().over(symbol_window()).alias("bar_no"),
    )
    # Over a sliding frame, four plain sums cost a tenth of what regr_slope does.
    x = col("market")
    y = col("own")
    window = trailing_window(symbol_window(), n_returns)
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y}
    sums = paired_returns.withColumns(
        {name: F.sum(term).over(window) for name, term in terms.items()}
    )
    ss_xx = col("xx") - col("x") * col("x") / n_returns
    ss_xy = col("xy") - col("x") * col("y") / n_returns
    beta = when(ss_xx > RELATIVE_TOLERANCE * col("xx"), ss_xy / ss_xx)
    return sums.filter(col("bar_no") > n_returns).select(
        *STOCKS.key, beta.alias("beta")
    )


def compute_factor_exposures(
    prices: DataFrame, benchmark: DataFrame, spread: DataFrame, min_periods: int = 60
) -> DataFrame:
    """Estimate each symbol's OLS exposures to market returns and yield spread changes.

    With two factors the normal equations have a closed form in the covariances, so the fit is
    a single aggregation. Coefficients are null if the factors are constant or collinear.
    """
    spread_levels = spread.select(
        col("observation_date").alias("trade_date"), "observation_value"
    )
    factors = _select_market_closes(benchmark).join(spread_levels, "trade_date")
    spread_change = col("observation_value") - lag("observation_value").over(
        symbol_window()
    )
    observations = join_by_day(prices, factors, "trade_date").select(
        "symbol",
        _period_return("close_price").alias("own"),
        _period_return("market_close").alias("market"),
        spread_change.cast("double").alias("spread"),
    )
    var_market = var_pop("market")
    var_spread = var_pop("spread")
    cov_factors = covar_pop("market", "spread")
    cov_market = covar_pop("own", "market")
    cov_spread = covar_pop("own", "spread")
    determinant = var_market * var_spread - cov_factors * cov_factors
    divisor = when(
        determinant > RELATIVE_TOLERANCE * var_market * var_spread, determinant
    )
    market_beta = (cov_market * var_spread - cov_spread * cov_factors) / divisor
    spread_beta = (cov_spread * var_market - cov_market * cov_factors) / divisor
    intercept = avg("own") - market_beta * avg("market") - spread_beta * avg("spread")
    return (
        observations.dropna(subset="own")
        .groupBy("symbol")
        .agg(
            count("*").cast("int").alias("n_steps"),
            intercept.alias("intercept"),
            market_beta.alias("market_beta"),
            spread_beta.alias("spread_beta"),
        )
        .filter(col("n_steps") >= min_periods)
    )


def _select_market_closes(benchmark: DataFrame) -> DataFrame:
    return benchmark.select("trade_date", col("close_price").alias("market_close"))


def _period_return(close_col: str) -> Column:
    return relative_change(col(close_col), lag(close_col).over(symbol_window()))
