"""Daily nowcast of the current quarter's output, using pooled bridge equations.

Whenever output is published or revised (a *release*), output growth is regressed on the quarterly
change of each higher-frequency series, using the values known on that day. Until the next release,
each series' latest observation gives one estimate of growth since the last published quarter, and
the estimates are weighted by goodness of fit. All inputs are point-in-time, with no look-ahead.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    collect_set,
    date_add,
    date_sub,
    exp,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    log,
    max_by,
    months_between,
    regr_avgx,
    regr_count,
    regr_r2,
    regr_slope,
    sequence,
    size,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from marketmart.analytics.point_in_time import with_available_date
from marketmart.functions.numbers import clip
from marketmart.learning.store import report_metrics
from marketmart.operators.daily import global_date_window
from marketmart.operators.rows import dedup_latest
from marketmart.operators.series import entity_window, cumulative_window
from marketmart.runtime import broadcast_if_small, materialize
from marketmart.schemas import LOAD_METADATA
from marketmart.sources.warehouse import Warehouse

MODEL = "output_nowcast"
MIN_QUARTERS = 8
DAYS_PER_QUARTER = 365.25 / 4
# Implied growth surprises are clipped to this limit, as larger ones indicate bad data.
MAX_SURPRISE = 0.25
BRIDGE_SCHEMA = {
    "release": "date",
    "series_id": "string",
    "slope": "double",
    "weight": "double",
    "usual_change": "double",
    "base_level": "double",
    "base_day": "double",
}


def compute_nowcast(
    warehouse: Warehouse, econ_indicators: DataFrame, target: str
) -> DataFrame:
    """Nowcast the quarterly ``target`` for each day from its first release to the last load."""
    last_load_date = lit(
        econ_indicators.agg(F.max("loaded_at").cast("date")).first()[0]
    ).cast("date")
    vintages = materialize(_build_vintages(econ_indicators, last_load_date))
    is_target = col("series_id") == target
    target_vintages = vintages.filter(is_target & (col("value") > 0))
    release_dates = sorted(
        day for (day,) in target_vintages.select("known_day").distinct().collect()
    )
    releases = lit(release_dates).cast("array<date>")

    log_target = target_vintages.withColumn(
        "value", log("value").cast("decimal(18,15)")
    )
    growth = materialize(
        _compute_quarterly_means(
            _build_quarterly_snapshots(log_target, releases), releases
        )
    )
    baselines = growth.groupBy("release").agg(
        F.max("quarter").alias("base_quarter"),
        exp(max_by("level", "quarter")).alias("base_value"),
        coalesce(avg("change"), lit(0.0)).alias("usual_growth"),
    )
    release_periods = materialize(
        _with_end_date(
            baselines, "release", global_date_window("release"), last_load_date
        )
    )
    date_spine = release_periods.withColumn(
        "as_of_date", explode(sequence("release", "until"))
    )

    indicators = vintages.filter(~is_target)
    bridges = warehouse.table(f"models/{MODEL}", BRIDGE_SCHEMA)
    usable_snapshots = _filter_usable_series(
        _build_quarterly_snapshots(indicators, releases)
    )
    bridges.replace(
        _fit_bridges(_compute_quarterly_means(usable_snapshots, releases), growth)
    )
    predictors = indicators.join(
        bridges.read().select("series_id").distinct(), "series_id", "semi"
    )
    updates = _compute_estimate_updates(
        _get_latest_readings(predictors, last_load_date),
        releases,
        release_periods,
        bridges.read(),
    )

    def running_sum(name: str) -> Column:
        return F.sum(name).over(
            cumulative_window(entity_window("release", "as_of_date"))
        )

    pooled_surprise = try_divide(running_sum("weighted_news"), running_sum("weight"))
    quarter = trunc("as_of_date", "quarter")
    quarters_elapsed = months_between(quarter, "base_quarter") / 3
    trend = col("base_value") * exp(col("usual_growth") * quarters_elapsed)
    estimates = materialize(
        date_spine.join(updates, "as_of_date", "left").select(
            "as_of_date",
            quarter.alias("quarter_start"),
            "base_quarter",
            coalesce(running_sum("n_series"), lit(0)).alias("n_series"),
            trend.alias("trend_value"),
            (trend * exp(coalesce(pooled_surprise, lit(0.0)))).alias("nowcast_value"),
        )
    )
    report_metrics(warehouse, MODEL, _compute_errors(estimates, target_vintages))
    return estimates


def _build_vintages(econ_indicators: DataFrame, last_load_date: Column) -> DataFrame:
    """Return every vintage of each observation, valid from ``known_day`` until ``replaced_on``.

    Observations dated after the last load are excluded as not yet available.
    """
    key = ["series_id", "date"]
    available = with_available_date(econ_indicators).filter(
        col("known_day") <= last_load_date
    )
    window = Window.partitionBy(*key).orderBy("known_day")
    return (
        dedup_latest(available, [*key, "known_day"], list(LOAD_METADATA))
        .withColumn("is_news", ~col("value").eqNullSafe(lag("value").over(window)))
        .filter("is_news")
        .select(
            *key,
            "value",
            "known_day",
            lead("known_day").over(window).alias("replaced_on"),
        )
    )


def _count_releases_before(releases: Column, day: Column) -> Column:
    return size(F.filter(releases, lambda release: release < day))


def _build_quarterly_snapshots(vintages: DataFrame, releases: Column) -> DataFrame:
    """Return each series' quarterly sums, valid from release index ``first`` through ``last``.

    A vintage is added to the exact running sums once and subtracted once, however many releases
    it spans.
    """
    events = vintages.selectExpr(
        "*", "stack(2, known_day, 1, replaced_on, -1) AS (day, sign)"
    )
    key = ["series_id", "quarter"]
    sign = col("sign")
    deltas = {
        "total": when(sign > 0, col("value")).otherwise(-col("value")),
        "day_total": sign * unix_date("date"),
        "n_readings": sign,
    }
    window = Window.partitionBy(*key).orderBy("first")
    return (
        events.dropna(subset="day")
        .withColumn("quarter", trunc("date", "quarter"))
        .groupBy(*key, _count_releases_before(releases, col("day")).alias("first"))
        .agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
        .repartition("series_id")
        .withColumns(
            {name: F.sum(name).over(cumulative_window(window)) for name in deltas}
        )
        .withColumn("last", coalesce(lead("first").over(window), size(releases)) - 1)
        .filter("n_readings > 0 AND first <= last")
    )


def _filter_usable_series(snapshots: DataFrame) -> DataFrame:
    """Drop series with too little history or too low a frequency to fit at any release."""
    series_window = Window.partitionBy("series_id")
    has_enough_history = size(collect_set("quarter").over(series_window)) > MIN_QUARTERS
    is_high_frequency = F.max("n_readings").over(series_window) >= 2
    return snapshots.withColumn(
        "usable", has_enough_history & is_high_frequency
    ).filter("usable")


def _compute_quarterly_means(snapshots: DataFrame, releases: Column) -> DataFrame:
    """Compute each series' quarterly means and quarter-over-quarter changes as of each release."""
    window = Window.partitionBy("series_id", "release").orderBy("quarter")
    is_consecutive = add_months(lag("quarter").over(window), 3) == col("quarter")
    means = snapshots.select(
        "series_id",
        "quarter",
        "n_readings",
        (col("total").cast("double") / col("n_readings")).alias("level"),
        (col("day_total") / col("n_readings")).alias("mean_day"),
        explode(_slice_inclusive(releases, col("first"), col("last"))).alias("release"),
    )
    change = when(is_consecutive, col("level") - lag("level").over(window))
    return means.withColumn("change", change)


def _slice_inclusive(releases: Column, first: Column, last: Column) -> Column:
    return F.slice(releases, first + 1, last - first + 1)


def _fit_bridges(quarterly_means: DataFrame, growth: DataFrame) -> DataFrame:
    published_growth = broadcast_if_small(
        growth.selectExpr("release", "quarter", "change AS growth")
    )
    n_quarters = regr_count("growth", "change")
    r_squared = regr_r2("growth", "change")
    # Weight by the squared F statistic so a few strong predictors outweigh many spurious fits.
    weight = (r_squared / greatest(1 - r_squared, lit(1e-3)) * (n_quarters - 2)) ** 2
    is_usable = (n_quarters >= MIN_QUARTERS) & (avg("n_readings") >= 2)
    return (
        quarterly_means.join(published_growth, ["release", "quarter"])
        .groupBy("series_id", "release")
        .agg(
            when(is_usable, regr_slope("growth", "change")).alias("slope"),
            weight.alias("weight"),
            regr_avgx("growth", "change").alias("usual_change"),
            max_by("level", "quarter").alias("base_level"),
            F.max("mean_day").alias("base_day"),
        )
        .dropna(subset=["slope", "weight"])
    )


def _get_latest_readings(vintages: DataFrame, last_load_date: Column) -> DataFrame:
    """Return each series' latest reading, valid from ``known_day`` through ``newest_until``."""
    window = entity_window("series_id", "known_day")
    latest_readings = (
        vintages.groupBy("series_id", "known_day")
        .agg(F.max(struct("date", "known_day", "value")).alias("arrived"))
        .withColumn("newest", F.max("arrived").over(cumulative_window(window)))
    )
    return _with_end_date(
        latest_readings, "known_day", window, last_load_date
    ).selectExpr(
        "series_id", "known_day", "until AS newest_until", "newest.date", "newest.value"
    )


def _compute_estimate_updates(
    readings: DataFrame,
    releases: Column,
    release_periods: DataFrame,
    bridges: DataFrame,
) -> DataFrame:
    """Compute daily deltas to the pooled estimate, which resets at each release.

    A reading after the base quarter implies a growth surprise relative to trend. This is constant
    until the next reading or release, so a series needs one row per change rather than per day.
    """
    first_idx = _count_releases_before(releases, date_add("known_day", 1)) - 1
    last_idx = _count_releases_before(releases, date_add("newest_until", 1)) - 1
    active_releases = _slice_inclusive(releases, greatest(first_idx, lit(0)), last_idx)
    quarters_elapsed = (unix_date("date") - col("base_day")) / DAYS_PER_QUARTER
    surprise = col("value") - col("base_level") - col("usual_change") * quarters_elapsed
    prev_implied = lag("implied").over(
        Window.partitionBy("series_id", "release").orderBy("known_day")
    )
    return (
        readings.withColumn("release", explode(active_releases))
        .join(broadcast_if_small(release_periods), "release")
        .filter(col("date") >= add_months("base_quarter", 3))
        .join(bridges, ["series_id", "release"])
        .withColumn("implied", clip(col("slope") * surprise, MAX_SURPRISE))
        .withColumn("before", prev_implied)
        .groupBy(greatest("known_day", "release").alias("as_of_date"))
        .agg(
            expr("count_if(before IS NULL) AS n_series"),
            expr("sum(weight) FILTER (WHERE before IS NULL) AS weight"),
            expr("sum(weight * (implied - coalesce(before, 0))) AS weighted_news"),
        )
    )


def _with_end_date(
    df: DataFrame, start_col: str, window: WindowSpec, last_load_date: Column
) -> DataFrame:
    end_date = coalesce(date_sub(lead(start_col).over(window), 1), last_load_date)
    return df.withColumn("until", end_date)


def _compute_errors(
    estimates: DataFrame, target_vintages: DataFrame
) -> dict[str, float | None]:
    """Compute mean absolute relative errors of the nowcast and trend against the final vintage."""
    actuals = target_vintages.filter(isnull("replaced_on")).selectExpr(
        "date AS quarter_start", "value"
    )
    errors = estimates.join(actuals, "quarter_start").selectExpr(
        "avg(abs(nowcast_value / value - 1)) AS nowcast_error",
        "avg(abs(trend_value / value - 1)) AS trend_error",
    )
    return errors.first().asDict()
