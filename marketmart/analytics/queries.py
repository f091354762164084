"""Entry points that run each report against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmart import datasets
from marketmart.analytics import (
    indicators,
    lookalikes,
    macro,
    market,
    peers,
    point_in_time,
    releases,
    resample,
    risk,
    sectors,
    splits,
    trend,
)
from marketmart.models.companies import (
    company_history,
    current_companies,
    with_company_as_of,
)
from marketmart.models.staging import (
    bars,
    filter_positive_close,
    read_bars,
    read_priced_bars,
    read_readings,
)
from marketmart.operators.daily import join_by_day
from marketmart.schemas import COMPANY_ATTRIBUTES
from marketmart.sources.inputs import read_input

CLOSE_COLUMNS = ["symbol", "trade_date", "close_price"]


def period_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's daily bars to weekly, monthly and quarterly bars."""
    return resample.resample_bars(read_bars(spark, data_dir, volume=True))


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for every trading day in each symbol's date range, forward-filling gaps."""
    return resample.forward_fill_closes(read_priced_bars(spark, data_dir))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stock splits and return split-adjusted bars."""
    return splits.adjust_for_splits(read_priced_bars(spark, data_dir, volume=True))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers of the 5- and 20-bar moving averages, with their forward returns."""
    return indicators.compute_ma_crossovers(read_priced_bars(spark, data_dir))


def high_low_52_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's 52-week closing high and low, and flag new highs and lows."""
    return indicators.compute_52_week_range(read_priced_bars(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EMAs, MACD and signal line over each symbol's full history."""
    return indicators.compute_macd(read_priced_bars(spark, data_dir))


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index with Wilder's smoothing."""
    return indicators.compute_rsi(read_priced_bars(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's annualised 20-bar rolling volatility."""
    return risk.compute_rolling_volatility(read_priced_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return risk.compute_max_drawdowns(read_priced_bars(spark, data_dir))


def historical_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day 95% value at risk and expected shortfall per symbol and year."""
    return risk.compute_tail_risk(read_priced_bars(spark, data_dir))


def rolling_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta to the benchmark over a rolling window of 60 returns."""
    return risk.compute_rolling_beta(
        read_priced_bars(spark, data_dir), _read_benchmark(spark, data_dir)
    )


def macro_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's exposure to the market and to changes in the yield spread."""
    return risk.compute_factor_exposures(
        read_priced_bars(spark, data_dir),
        _read_benchmark(spark, data_dir),
        read_readings(spark, data_dir, datasets.YIELD_SPREAD_SERIES),
    )


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers by intraday return."""
    return market.get_top_movers(read_priced_bars(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily advancers, decliners and symbols above their 20-bar moving average."""
    return market.compute_breadth(read_priced_bars(spark, data_dir))


def momentum_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean return per month and momentum decile."""
    return market.build_momentum_portfolios(read_priced_bars(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of intraday returns across the market."""
    return market.compute_return_quantiles(read_bars(spark, data_dir))


def prices_with_company_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the company version that was valid on its trade date."""
    joined = with_company_as_of(
        read_bars(spark, data_dir), _read_company_history(spark, data_dir)
    )
    return joined.select(*CLOSE_COLUMNS, "valid_from", *COMPANY_ATTRIBUTES)


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily equal-weighted index per sector, using point-in-time membership."""
    prices = read_priced_bars(spark, data_dir)
    return sectors.build_equal_weighted_index(
        prices, _read_company_history(spark, data_dir)
    )


def traded_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traded value by quarter, sector and industry, with subtotals."""
    prices = read_priced_bars(spark, data_dir, volume=True)
    return sectors.rollup_traded_value(prices, _read_company_history(spark, data_dir))


def tier_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies that moved between market-cap tiers each year."""
    return sectors.count_tier_migrations(_read_company_history(spark, data_dir))


def sector_returns_by_spread_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sector's intraday returns by yield spread regime (inverted or normal)."""
    spread = read_readings(spark, data_dir, datasets.YIELD_SPREAD_SERIES)
    daily_spread = point_in_time.get_latest_reading_asof(
        spread, _read_trade_dates(spark, data_dir)
    )
    history = _read_company_history(spark, data_dir)
    return sectors.aggregate_returns_by_regime(
        read_bars(spark, data_dir), history, daily_spread
    )


def industry_peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five most correlated peers within its industry."""
    return peers.find_closest_peers(
        read_priced_bars(spark, data_dir), _read_current_companies(spark, data_dir)
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of highly correlated symbols within each industry."""
    return peers.find_correlated_groups(
        read_priced_bars(spark, data_dir), _read_current_companies(spark, data_dir)
    )


def approx_lookalike_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with nearly identical returns, such as a company's share classes."""
    return lookalikes.find_similar_pairs(read_priced_bars(spark, data_dir))


def prices_with_macro_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar to the six headline macro values as known on its trade date."""
    macro_values = point_in_time.get_point_in_time_values(
        read_input(spark, data_dir, "econ_indicators"),
        datasets.HEADLINE_SERIES,
        _read_trade_dates(spark, data_dir),
    )
    joined = join_by_day(read_bars(spark, data_dir), macro_values, "trade_date", "left")
    return joined.select(
        *CLOSE_COLUMNS, *(series.lower() for series in datasets.HEADLINE_SERIES)
    )


def inflation_adjusted_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closes for inflation, using the latest CPI reading as the base."""
    return point_in_time.adjust_closes_for_inflation(
        read_priced_bars(spark, data_dir),
        read_readings(spark, data_dir, datasets.PRICE_LEVEL_SERIES),
        _read_trade_dates(spark, data_dir),
    )


def macro_release_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-relative sector returns over the five trading days from a headline release."""
    scheduled_series = [
        series
        for series in datasets.HEADLINE_SERIES
        if series != datasets.YIELD_SPREAD_SERIES
    ]
    release_events = releases.detect_releases(
        read_input(spark, data_dir, "econ_indicators"), scheduled_series
    )
    prices = read_input(spark, data_dir, "stock_prices").drop("volume")
    return releases.compute_sector_reactions(
        release_events, prices, _read_company_history(spark, data_dir)
    )


def econ_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revision history of every macro observation."""
    return macro.build_vintages(read_input(spark, data_dir, "econ_indicators"))


def econ_revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the revisions to each series' initial releases."""
    return macro.compute_revision_bias(read_input(spark, data_dir, "econ_indicators"))


def econ_release_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate next release dates to distinguish low-frequency series from stalled ones."""
    return macro.estimate_release_calendar(
        read_input(spark, data_dir, "econ_indicators")
    )


def econ_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample series of any frequency into one gap-free monthly panel."""
    return macro.build_monthly_panel(read_readings(spark, data_dir))


def econ_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's year-over-year change."""
    return macro.compute_year_over_year(read_readings(spark, data_dir))


def negative_value_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of negative readings in each series, such as yield curve inversions."""
    return macro.find_negative_streaks(read_readings(spark, data_dir))


def econ_leading_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead correlations between each series' monthly changes and unemployment changes."""
    unemployment = read_readings(spark, data_dir, datasets.UNEMPLOYMENT_SERIES)
    return macro.compute_lead_correlations(read_readings(spark, data_dir), unemployment)


def econ_trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into a smooth quarterly trend and a business cycle component."""
    return trend.decompose_trend_cycle(read_readings(spark, data_dir))


def _read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_input(spark, data_dir, "stock_prices").drop("volume")
    return filter_positive_close(
        bars(raw.filter(col("symbol") == datasets.BENCHMARK_SYMBOL))
    )


def _read_trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stock_prices").select(
        col("date").alias("trade_date")
    )


def _read_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_history(read_input(spark, data_dir, "company_lists"))


def _read_current_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_companies(read_input(spark, data_dir, "company_lists"))
