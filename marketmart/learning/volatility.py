"""HAR-style volatility forecasts from averages over several lookback windows (Corsi, 2009)."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lead,
    lit,
    log,
    row_number,
    stddev_samp,
)

from marketmart.analytics.returns import RETURN_CLIP_LIMIT, symbol_window, with_returns
from marketmart.datasets import STOCKS
from marketmart.functions.numbers import clip
from marketmart.learning.linear import fit_and_store, linear_score
from marketmart.learning.store import report_metrics
from marketmart.operators.series import trailing_window, cumulative_window
from marketmart.runtime import materialize
from marketmart.sources.warehouse import Warehouse

MODEL = "volatility_forecast"
HORIZON = 20
FEATURES = ("move_month", "move_ever", "range_week", "range_month", "range_ever")
# Avoids log(0) when a constant price has zero volatility.
FLOOR = 1e-3


def build_volatility_features(priced: DataFrame) -> DataFrame:
    """Compute trailing volatility, forward realized volatility and backward-looking features.

    Only bars with a full horizon on both sides are kept. Features are logs of mean absolute returns
    and mean daily ranges, which are more robust to splits and bad ticks than a standard deviation.
    """
    window = symbol_window()
    abs_return = F.abs("clipped_return")
    log_range = clip(F.abs(log("high_price") - log("low_price")), RETURN_CLIP_LIMIT)
    frames = {
        "week": trailing_window(window, 5),
        "month": trailing_window(window, HORIZON),
        "ever": cumulative_window(window),
    }

    def build_feature(name: str) -> Column:
        measure, lookback = name.split("_")
        return log(avg(measure).over(frames[lookback]) + FLOOR).alias(name)

    return (
        with_returns(priced)
        .dropna(subset="previous_close")
        .withColumns({"move": abs_return, "range": coalesce(log_range, abs_return)})
        .select(
            *STOCKS.key,
            *map(build_feature, FEATURES),
            row_number().over(window).alias("n_returns"),
            stddev_samp("log_return").over(frames["month"]).alias("trailing_vol"),
            lead("trade_date", HORIZON).over(window).alias("outcome_date"),
        )
        .withColumn("realized_vol", lead("trailing_vol", HORIZON).over(window))
        .filter((col("n_returns") >= HORIZON) & col("outcome_date").isNotNull())
    )


def forecast_volatility(
    warehouse: Warehouse, priced: DataFrame, first_scored: date
) -> DataFrame:
    """Train on outcomes before ``first_scored`` and forecast from that date onward.

    The model is fitted in log space, so it forecasts the median, which minimises absolute error.
    """
    features = materialize(build_volatility_features(priced))
    training = features.filter(col("outcome_date") < first_scored).withColumn(
        "label", log(col("realized_vol") + FLOOR)
    )
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    weights = fit_and_store(warehouse, MODEL, estimator, training, FEATURES)

    forecast = exp(linear_score(weights, untrained=col("move_ever"))) - FLOOR
    scored = features.filter(col("trade_date") >= first_scored).select(
        *STOCKS.key,
        "trailing_vol",
        "realized_vol",
        greatest(forecast, lit(0.0)).alias("forecast_vol"),
    )
    errors = scored.selectExpr(
        "avg(abs(forecast_vol - realized_vol)) AS forecast_error",
        "avg(abs(trailing_vol - realized_vol)) AS trailing_error",
    )
    report_metrics(warehouse, MODEL, errors.first().asDict())
    return scored
