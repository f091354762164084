"""Forecast macro series one step ahead with per-series autoregression on first differences."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    pandas_udf,
    size,
    sort_array,
    struct,
)

from marketmart.analytics.macro import series_window
from marketmart.datasets import ECON
from marketmart.learning.store import report_metrics
from marketmart.runtime import materialize
from marketmart.sources.warehouse import Warehouse

MODEL = "econ_next_reading"
MIN_READINGS = 36
# The two most recent lags, plus the annual seasonal lags for quarterly and monthly data.
LAGS = (1, 2, 4, 12)
# Candidate term sets for per-series model selection; 0 denotes the drift term.
CANDIDATE_MODELS = [
    drift + recent + seasonal
    for drift in ((), (0,))
    for recent in ((), (1,), (1, 2))
    for seasonal in ((), (4,), (12,))
]


def fit_autoregression(histories: Sequence[np.ndarray]) -> np.ndarray:
    """Return each series' drift and ``LAGS`` weights from the candidate with the lowest BIC.

    The empty candidate is the naive no-change forecast, so terms are added only if they lower BIC.
    """
    terms = (0, *LAGS)
    lengths = np.array([len(diffs) for diffs in histories])
    diffs, series_idx = np.concatenate(histories), np.repeat(
        np.arange(len(lengths)), lengths
    )
    scale = np.bincount(series_idx, np.abs(diffs)) / lengths
    scale[scale == 0] = 1
    scaled = diffs / scale[series_idx]
    train_idx = np.flatnonzero(
        series_idx[max(LAGS) :] == series_idx[: -max(LAGS)]
    ) + max(LAGS)
    columns = [
        np.ones(len(train_idx)),
        *(scaled[train_idx - lag] for lag in LAGS),
        scaled[train_idx],
    ]
    series_idx = series_idx[train_idx]
    gram = np.array(
        [[np.bincount(series_idx, a * b) for a in columns] for b in columns]
    ).T
    xtx = gram[:, None, :-1, :-1]
    xty = gram[:, None, :-1, -1:]
    n = gram[:, :1, 0]
    # Solve all candidates in one batch, masking each candidate's excluded terms to zero.
    masks = np.array(
        [[[term in candidate] for term in terms] for candidate in CANDIDATE_MODELS]
    )
    weights = np.linalg.solve(
        xtx * masks * masks.mT + 0.1 * np.eye(len(terms)), masks * xty
    )
    explained = (weights.mT @ (2 * xty - xtx @ weights))[..., 0, 0]
    mse = np.maximum(gram[:, -1:, -1] - explained, 0) / n
    best_idx = np.argmin(
        n * np.log(mse + 1e-12) + masks.sum(axis=(1, 2)) * np.log(n), axis=1
    )
    best_weights = weights[np.arange(len(best_idx)), best_idx, :, 0]
    best_weights[:, 0] *= scale
    return best_weights


def forecast_readings(
    warehouse: Warehouse, observations: DataFrame, first_scored: date
) -> DataFrame:
    """Fit each series on its observations before ``first_scored`` and forecast the rest."""
    observation_date = col("observation_date")
    value = col("observation_value")
    features = materialize(
        observations.withColumn("prev_value", F.lag(value).over(series_window()))
        .dropna(subset="prev_value")
        .withColumn("change", (value - col("prev_value")).cast("double"))
        .withColumns(
            {f"lag_{n}": F.lag("change", n).over(series_window()) for n in LAGS}
        )
    )

    @pandas_udf("array<double>")
    def fit_weights(histories: pd.Series) -> pd.Series:
        return pd.Series(list(fit_autoregression(histories.tolist())))

    model_table = warehouse.table(
        f"models/{MODEL}", {"series_id": "string", "weights": "array<double>"}
    )
    model_table.replace(
        features.where(observation_date < first_scored)
        .groupBy("series_id")
        .agg(
            sort_array(collect_list(struct(observation_date, "change")))[
                "change"
            ].alias("changes")
        )
        .where(size("changes") + 1 >= MIN_READINGS)
        .withColumn("weights", fit_weights("changes"))
    )

    weights = col("weights")
    predicted_change = weights[0] + sum(
        weights[i] * col(f"lag_{n}") for i, n in enumerate(LAGS, 1)
    )
    forecasts = (
        features.where(observation_date >= first_scored)
        .join(model_table.read(), "series_id")
        .withColumn("forecast_value", col("prev_value") + predicted_change)
        .select(*ECON.key, value, "prev_value", "forecast_value")
    )
    report_metrics(warehouse, MODEL, {"mean_error_ratio": mean_error_ratio(forecasts)})
    return forecasts


def mean_error_ratio(forecasts: DataFrame) -> float | None:
    """Average the per-series ratios of model MAE to naive forecast MAE, capping each at 2."""
    errors = forecasts.groupBy("series_id").agg(
        expr("sum(abs(forecast_value - observation_value))").alias("model"),
        expr("sum(abs(prev_value - observation_value))").alias("no_change"),
    )
    return (
        errors.where("no_change > 0")
        .selectExpr("avg(least(model / no_change, 2))")
        .first()[0]
    )
