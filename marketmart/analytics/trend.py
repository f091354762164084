"""Trend-cycle decomposition of macroeconomic series (Hodrick and Prescott, 1997)."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trunc

from marketmart.operators.series import map_series
from marketmart.operators.spread import spread

QUARTERLY_SMOOTHING = 1600.0


def decompose_trend_cycle(
    readings: DataFrame, smoothing: float = QUARTERLY_SMOOTHING
) -> DataFrame:
    """Decompose each series' quarterly means into trend and cyclical components."""
    quarters = (
        spread(readings, "series_id")
        .groupBy(
            "series_id", trunc("observation_date", "quarter").alias("quarter_start")
        )
        .agg(
            (F.sum("observation_value").cast("double") / count("*")).alias("mean_value")
        )
    )
    hp_filter = partial(_apply_hp_filter, smoothing=smoothing)
    output_cols = ["mean_value", "trend", "cycle_value"]
    return map_series(quarters, "series_id", "quarter_start", hp_filter, output_cols)


def _apply_hp_filter(
    quarters: pd.DataFrame, series_no: pd.Series, smoothing: float
) -> dict[str, np.ndarray]:
    """Apply the HP filter, batching equal-length series since they share a coefficient matrix."""
    means = quarters["mean_value"].to_numpy()
    lengths = series_no.groupby(series_no).transform("size").to_numpy()
    cycle = np.zeros(len(means))
    for length in np.unique(lengths[lengths >= 3]):
        mask = lengths == length
        cycle[mask] = _solve_cycles(
            means[mask].reshape(-1, length).T, smoothing
        ).T.ravel()
    return {"mean_value": means, "trend": means - cycle, "cycle_value": cycle}


def _solve_cycles(series_matrix: np.ndarray, smoothing: float) -> np.ndarray:
    """Compute each column's cyclical component as ``D' (D D' + I / smoothing)^-1 D y``.

    ``D`` is the second-difference operator, so large series levels cause no loss of precision.
    """
    second_diffs = np.diff(series_matrix, 2, axis=0)
    n = len(second_diffs)
    diagonals = {-2: 1, -1: -4, 0: 6 + 1 / smoothing, 1: -4, 2: 1}
    coefficients = sum(
        weight * np.eye(n, k=offset) for offset, weight in diagonals.items()
    )
    return np.diff(
        np.pad(np.linalg.solve(coefficients, second_diffs), ((2, 2), (0, 0))), 2, axis=0
    )
