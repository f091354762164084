"""Detect anomalous bars using per-symbol robust z-scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    lag,
    last,
    least,
    lit,
    log,
    log1p,
    size,
    sort_array,
    sqrt,
    when,
)

from marketmart.analytics.returns import symbol_window
from marketmart.datasets import STOCKS
from marketmart.operators.series import preceding_window
from marketmart.runtime import materialize
from marketmart.schemas import BAR_PRICES
from marketmart.sources.warehouse import Warehouse

MODEL_NAME = "normal_bars"
# Prior spread of each feature, based on a typical symbol. It dominates for symbols with little
# history and prevents an infinite score when a constant price first moves.
PRIOR_SCALES = {"return": 0.02, "gap": 0.01, "range": 0.01, "volume": 0.4}
PRIOR_BARS = 10
VOLUME_BARS = 20
FAR_NEARER = 4
IMPOSSIBLE_SCORE = 1000.0
# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
BASELINE_SCHEMA = {"symbol": "string"} | {
    f"{name}_{statistic}": "double"
    for name in PRIOR_SCALES
    for statistic in ("median", "spread")
}


def build_bar_features(bars: DataFrame) -> DataFrame:
    """Compute log-scale return, overnight gap, daily range and volume relative to its trailing mean.

    A feature is null if its input prices are missing or non-positive. A bar is ``impossible`` if a
    price is non-positive, its volume is negative or its high is below its low.

    To avoid flagging the recovery from a bad tick, a price that is much closer to the median of the
    last three closes than to the previous close is measured against that median.
    """
    close = col("log_close")
    volume = col("log_volume")
    lag1 = col("last_close")
    lag2 = lag(lag1).over(symbol_window())
    lag3 = coalesce(lag(lag1, 2).over(symbol_window()), lag2)
    median = greatest(least(lag1, lag2), least(greatest(lag1, lag2), lag3))

    def compute_log_return(log_price: Column) -> Column:
        is_reversion = FAR_NEARER * F.abs(log_price - median) < F.abs(log_price - lag1)
        return log_price - when(is_reversion, median).otherwise(lag1)

    violations = [
        least(*BAR_PRICES) <= 0,
        col("volume") < 0,
        expr("high_price < low_price"),
    ]
    log_bars = bars.withColumns(
        {"log_close": log("close_price"), "log_volume": log1p("volume")}
    )
    return log_bars.withColumn(
        "last_close", last(close, True).over(preceding_window(symbol_window()))
    ).select(
        *STOCKS.key,
        compute_log_return(close).alias("return"),
        compute_log_return(log("open_price")).alias("gap"),
        (log("high_price") - log("low_price")).alias("range"),
        (
            volume - avg(volume).over(symbol_window().rowsBetween(-VOLUME_BARS, -1))
        ).alias("volume"),
        greatest(*violations, lit(False)).alias("impossible"),
    )


def score_bars(
    warehouse: Warehouse, bars: DataFrame, threshold: float = 8.0
) -> DataFrame:
    """Fit per-symbol baselines from quartiles, which are robust to outliers, and score every bar.

    ``<feature>_z`` is the robust z-score around the median. ``anomaly_score`` is the Euclidean norm
    of the non-null z-scores, and ``main_cause`` names an anomaly's largest component. A bar flagged
    ``impossible`` scores at least 1,000.
    """
    features = materialize(build_bar_features(bars))
    baseline_table = warehouse.table(f"models/{MODEL_NAME}", BASELINE_SCHEMA)
    baseline_table.replace(_fit_baselines(features))

    z_scores = {
        f"{name}_z": (col(name) - col(f"{name}_median")) / col(f"{name}_spread")
        for name in PRIOR_SCALES
    }
    magnitudes = {name: coalesce(F.abs(f"{name}_z"), lit(0.0)) for name in PRIOR_SCALES}
    magnitudes["impossible"] = col("impossible").cast("int") * IMPOSSIBLE_SCORE
    max_magnitude = greatest(*magnitudes.values())
    cause = coalesce(
        *(when(z == max_magnitude, name) for name, z in magnitudes.items())
    )
    return (
        features.join(baseline_table.read(), "symbol")
        .withColumns(z_scores)
        .withColumn("anomaly_score", sqrt(sum(z * z for z in magnitudes.values())))
        .withColumn("is_anomaly", col("anomaly_score") > threshold)
        .withColumn("main_cause", when(col("is_anomaly"), cause))
        .select(*STOCKS.key, *z_scores, "anomaly_score", "is_anomaly", "main_cause")
    )


def _fit_baselines(features: DataFrame) -> DataFrame:
    def quantile(name: str, q: float) -> Column:
        return get(name, (size(name) * q).cast("int"))

    estimates = {}
    for name, prior_scale in PRIOR_SCALES.items():
        scale = (quantile(name, 0.75) - quantile(name, 0.25)) / NORMAL_IQR
        n = size(name)
        estimates[f"{name}_median"] = quantile(name, 0.5)
        estimates[f"{name}_spread"] = (scale * n + prior_scale * PRIOR_BARS) / (
            n + PRIOR_BARS
        )
    sorted_values = [
        sort_array(collect_list(name)).alias(name) for name in PRIOR_SCALES
    ]
    return features.groupBy("symbol").agg(*sorted_values).withColumns(estimates)
