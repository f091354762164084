"""Detect calm and stressed market regimes with a two-state hidden Markov model (Hamilton, 1989).

Spark aggregates all bars into a few features per trading day. The model is fitted on the driver,
as the size of that table is bounded by the number of days.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, when

from marketmart.analytics.point_in_time import get_point_in_time_values
from marketmart.analytics.returns import with_returns
from marketmart.datasets import UNEMPLOYMENT_SERIES, YIELD_SPREAD_SERIES
from marketmart.functions.dates import is_weekend
from marketmart.learning.store import store_parameters
from marketmart.operators.daily import global_date_window
from marketmart.runtime import materialize
from marketmart.sources.warehouse import Warehouse

MODEL_NAME = "market_regimes"
REGIMES = ("calm", "stressed")
# Feature weights in the daily log-likelihood. The first three all reflect the day's market return,
# so their weights sum to one; at full weight, a single large move would look like a regime change.
# The stressed state is the one with the higher mean for the first feature.
FEATURES = {
    "turbulence": 0.1,
    "market_return": 0.8,
    "advancing_share": 0.1,
    "spread_change": 0.5,
    "jobless_change": 0.5,
}
PARAMETER_SCHEMA = {
    "regime": "string",
    "persistence": "double",
    "feature": "string",
    "mean": "double",
    "deviation": "double",
}
LABELLED_DAY_SCHEMA = {
    "trade_date": "date",
    "n_returns": "bigint",
    **dict.fromkeys(FEATURES, "double"),
    "regime": "string",
    "stress_probability": "double",
}
MAX_PASSES = 10_000
# The fit has converged when no day's stress probability changes by more than this.
TOLERANCE = 1e-6
# Minimum state variance as a fraction of the feature's overall variance. Prevents a state from
# collapsing onto a constant value.
VARIANCE_FLOOR = 0.25


@dataclass(frozen=True)
class RegimeFit:
    """Per-state feature means and standard deviations, transition matrix and daily posteriors."""

    means: np.ndarray
    deviations: np.ndarray
    transitions: np.ndarray
    chances: np.ndarray


def build_regime_features(priced: DataFrame, econ_indicators: DataFrame) -> DataFrame:
    """Build market return, breadth and point-in-time macro features for each weekday with bars."""
    clipped_return = col("clipped_return")
    daily_stats = materialize(
        with_returns(priced)
        .filter(~is_weekend(col("trade_date")))
        .groupBy("trade_date")
        .agg(
            count(clipped_return).alias("n_returns"),
            avg(F.abs(clipped_return)).alias("turbulence"),
            avg(clipped_return).alias("market_return"),
            avg((clipped_return > 0).cast("int")).alias("advancing_share"),
        )
    )
    macro_values = get_point_in_time_values(
        econ_indicators, [YIELD_SPREAD_SERIES, UNEMPLOYMENT_SERIES], daily_stats
    )
    spread_change, jobless_change = (
        (col(name) - lag(name).over(global_date_window("trade_date"))).cast("double")
        for name in (YIELD_SPREAD_SERIES.lower(), UNEMPLOYMENT_SERIES.lower())
    )
    # Between monthly releases, treat the unemployment change as missing rather than zero.
    macro_changes = {
        "spread_change": spread_change,
        "jobless_change": when(jobless_change != 0, jobless_change),
    }
    features = daily_stats.join(macro_values, "trade_date").withColumns(macro_changes)
    return features.select("trade_date", "n_returns", *FEATURES)


def label_regimes(
    warehouse: Warehouse, priced: DataFrame, econ_indicators: DataFrame
) -> DataFrame:
    """Return each trading day's features, regime and stress probability.

    Probabilities are smoothed over the full history, so they are not point-in-time.
    """
    rows = sorted(build_regime_features(priced, econ_indicators).collect())
    labelled, parameters = [], []
    if rows:
        n_returns = np.array([row.n_returns for row in rows])
        # Downweight days with few bars, such as holidays, which are unrepresentative of the market.
        day_weights = np.minimum(n_returns / max(np.median(n_returns) / 2, 1), 1)
        weights = np.outer(day_weights, list(FEATURES.values()))
        fit = fit_regimes(np.array([row[2:] for row in rows], dtype=float), weights)
        stress_probs = fit.chances[:, 1].tolist()
        labelled = [
            (*row, REGIMES[prob > 0.5], prob) for row, prob in zip(rows, stress_probs)
        ]
        parameters = [
            (
                regime,
                fit.transitions[s, s],
                feature,
                fit.means[s, f],
                fit.deviations[s, f],
            )
            for s, regime in enumerate(REGIMES)
            for f, feature in enumerate(FEATURES)
        ]
    store_parameters(warehouse, MODEL_NAME, parameters, PARAMETER_SCHEMA)
    return store_parameters(
        warehouse, f"{MODEL_NAME}_by_day", labelled, LABELLED_DAY_SCHEMA
    )


def fit_regimes(features: np.ndarray, weights: np.ndarray) -> RegimeFit:
    """Fit a two-state Gaussian HMM by expectation-maximisation. NaN marks a missing value."""
    masked_weights = np.isfinite(features) * weights
    values = np.nan_to_num(features)

    def compute_moments(posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        state_weights = posteriors[:, :, None] * masked_weights[:, None, :] + 1e-12
        means = np.average(
            np.broadcast_to(values[:, None], state_weights.shape), 0, state_weights
        )
        return means, np.average((values[:, None] - means) ** 2, 0, state_weights)

    overall_mean, overall_variance = compute_moments(np.ones((len(values), 1)))
    posteriors = np.eye(2)[(values[:, 0] > overall_mean[0, 0]).astype(int)]
    transitions = np.array([[0.95, 0.05], [0.05, 0.95]])
    for _ in range(MAX_PASSES):
        means, variances = compute_moments(posteriors)
        variances = np.maximum(variances, VARIANCE_FLOOR * overall_variance + 1e-18)
        deviance = (values[:, None] - means) ** 2 / variances + np.log(variances)
        log_likelihood = -0.5 * (deviance * masked_weights[:, None]).sum(axis=2)
        likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        prev_posteriors, (posteriors, transitions) = posteriors, _forward_backward(
            likelihood, transitions
        )
        if np.abs(posteriors - prev_posteriors).max() <= TOLERANCE:
            break
    else:
        raise RuntimeError(f"the regimes did not converge in {MAX_PASSES} passes")
    order = np.argsort(means[:, 0], kind="stable")
    transitions = transitions[np.ix_(order, order)]
    return RegimeFit(
        means[order], np.sqrt(variances[order]), transitions, posteriors[:, order]
    )


def _forward_backward(
    likelihood: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return daily state posteriors and the transition matrix re-estimated with a sticky prior."""
    forward = likelihood.copy()
    backward = np.ones_like(likelihood)
    for day in range(1, len(likelihood)):
        forward[day] = _normalise(forward[day - 1] @ transitions * likelihood[day])
        backward[-day - 1] = _normalise(
            transitions @ (likelihood[-day] * backward[-day])
        )
    joint_probs = (
        forward[:-1, :, None] * transitions * (likelihood * backward)[1:, None, :]
    )
    counts = (joint_probs / joint_probs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return _normalise(forward * backward), _normalise(counts + 1 + 20 * np.eye(2))


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
