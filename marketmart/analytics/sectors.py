"""Reports by company attribute, using the attributes in effect on each bar's trade date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    grouping_id,
    lag,
    lit,
    product,
    row_number,
    trunc,
    when,
    year,
)

from marketmart.analytics.returns import with_returns
from marketmart.models.companies import with_company_as_of
from marketmart.models.facts import daily_return_pct
from marketmart.operators.daily import join_by_day
from marketmart.operators.series import entity_window, cumulative_window


def build_equal_weighted_index(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Compound each sector's mean daily return into an index with a base of 100."""
    returns = with_company_as_of(
        with_returns(prices).dropna(subset="previous_close"), history
    )
    sector_returns = (
        returns.filter(col("sector").isNotNull())
        .groupBy("sector", "trade_date")
        .agg(count("*").alias("n_symbols"), avg("simple_return").alias("mean_return"))
    )
    growth = product(1 + col("mean_return")).over(
        cumulative_window(entity_window("sector", "trade_date"))
    )
    return sector_returns.withColumn("index_level", 100 * growth)


def rollup_traded_value(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate traded value by quarter, sector and industry, with subtotals and a grand total."""
    rollup_cols = ["quarter_start", "sector", "industry"]
    traded_value = col("close_price") * greatest("volume", lit(0))
    # Pre-aggregate by symbol, because a rollup replicates each input row once per level.
    per_symbol = (
        with_company_as_of(prices, history)
        .withColumn("quarter_start", trunc("trade_date", "quarter"))
        .groupBy(*rollup_cols, "symbol")
        .agg(count("*").alias("n_bars"), F.sum(traded_value).alias("traded_value"))
    )
    totals = per_symbol.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("group_level"),
        F.sum("n_bars").alias("n_bars"),
        count_distinct("symbol").alias("n_symbols"),
        F.sum("traded_value").alias("traded_value"),
    )
    return totals.select(
        "group_level", *rollup_cols, "n_bars", "n_symbols", "traded_value"
    )


def count_tier_migrations(history: DataFrame) -> DataFrame:
    """Count migrations and distinct companies per year for each pair of market-cap tiers."""
    version_window = Window.partitionBy("symbol").orderBy("valid_from")
    transitions = history.select(
        "symbol",
        year("valid_from").alias("move_year"),
        lag("market_cap_tier").over(version_window).alias("from_tier"),
        col("market_cap_tier").alias("to_tier"),
        row_number().over(version_window).alias("version_no"),
    )
    is_same_tier = col("from_tier").eqNullSafe(col("to_tier"))
    migrations = transitions.filter((col("version_no") > 1) & ~is_same_tier)
    return migrations.groupBy("move_year", "from_tier", "to_tier").agg(
        count("*").alias("n_moves"), count_distinct("symbol").alias("n_symbols")
    )


def aggregate_returns_by_regime(
    bars: DataFrame, history: DataFrame, daily_spread: DataFrame
) -> DataFrame:
    """Aggregate intraday returns by sector and yield spread regime (inverted, normal, unknown)."""
    spread = col("observation_value")
    return_pct = col("daily_return_pct")
    regime = (
        when(spread < 0, "inverted").when(spread >= 0, "normal").otherwise("unknown")
    )
    valid_bars = bars.filter((col("open_price") != 0) & col("close_price").isNotNull())
    return (
        join_by_day(
            with_company_as_of(valid_bars, history), daily_spread, "trade_date", "left"
        )
        .withColumn("daily_return_pct", daily_return_pct())
        .groupBy("sector", regime.alias("regime"))
        .agg(
            count("*").alias("n_bars"),
            count_if(return_pct > 0).alias("n_up"),
            avg(return_pct).alias("mean_return_pct"),
        )
    )
