"""Extract the leading common factors of all symbols' returns using subspace iteration.

The iteration runs over the date dimension, which is bounded by the calendar, rather than over
symbols (Halko, Martinsson and Tropp, 2011). Each iteration multiplies a tall-and-skinny basis by
the return matrix and its transpose; the matrix itself stays distributed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    explode,
    expr,
    lit,
    posexplode,
    size,
    when,
)

from marketmart.analytics.returns import to_dense_matrix, build_return_vectors
from marketmart.learning.store import store_parameters
from marketmart.runtime import create_local_df, materialize
from marketmart.sources.warehouse import Warehouse

MODEL = "daily_factor_returns"
MIN_RETURNS = 60
SUBSPACE_DIM = 48
MAX_PASSES = 1000
# Convergence threshold for the relative increase in the sum of the leading eigenvalues.
TOLERANCE = 3e-4
FACTOR_RETURN_SCHEMA = {
    "trade_date": "date",
    "factor_no": "int",
    "factor_return": "double",
}
LOADING_SCHEMA = {"symbol": "string", "factor_no": "int", "loading": "double"}


def fit_factor_loadings(
    warehouse: Warehouse, priced_bars: DataFrame, n_factors: int = 3
) -> DataFrame:
    """Return orthonormal loadings, leading factor first, and store the daily factor returns."""
    has_min_history = size("days") >= MIN_RETURNS
    vectors = materialize(
        build_return_vectors(priced_bars, "clipped_return").where(has_min_history)
    )
    days = np.sort(
        [day for (day,) in vectors.select(explode("days")).distinct().collect()]
    )
    if not len(days):
        store_parameters(warehouse, MODEL, [], FACTOR_RETURN_SCHEMA)
        return create_local_df(warehouse.spark, [], LOADING_SCHEMA)

    weights, factor_returns = _compute_principal_components(vectors, days, n_factors)
    rows = [
        (day, factor_no, value)
        for day, values in zip(
            days.astype("datetime64[D]").tolist(), factor_returns.tolist()
        )
        for factor_no, value in enumerate(values, 1)
    ]
    store_parameters(warehouse, MODEL, rows, FACTOR_RETURN_SCHEMA)

    project = partial(_project, days=days, weights=weights)
    loadings = vectors.mapInPandas(project, "symbol string, loadings array<double>")
    if weights.shape[1] < n_factors:
        loadings = _pad_factors(loadings, weights.shape[1], n_factors)
    exploded = loadings.select(
        "symbol", posexplode("loadings").alias("position", "loading")
    )
    return exploded.select(
        "symbol", (col("position") + 1).alias("factor_no"), "loading"
    )


def _compute_principal_components(
    vectors: DataFrame, days: np.ndarray, n_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return day-by-factor matrices of projection weights (for loadings) and factor returns."""
    product = np.random.default_rng(0).standard_normal((len(days), SUBSPACE_DIM))
    eigenvalue_sum = 0.0
    for _ in range(MAX_PASSES):
        basis, _ = np.linalg.qr(product)
        product = _multiply_by_gram_matrix(vectors, days, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        previous_sum = eigenvalue_sum
        eigenvalue_sum = eigenvalues[-n_factors:].sum()
        if eigenvalue_sum - previous_sum <= TOLERANCE * eigenvalue_sum:
            break
    else:
        raise RuntimeError(f"the factors did not converge in {MAX_PASSES} passes")
    top_indices = np.flatnonzero(eigenvalues > 1e-8 * eigenvalues[-1])[-n_factors:]
    scaled = eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])
    order = np.argsort(-((product @ scaled) ** 2).sum(axis=0))
    return basis @ scaled[:, order], product @ scaled[:, order]


def _multiply_by_gram_matrix(
    vectors: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    def multiply_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(basis)
        for batch in batches:
            batch_days, returns = to_dense_matrix(batch)
            day_indices = np.searchsorted(days, batch_days)
            total[day_indices] += returns.T @ (returns @ basis[day_indices])
        yield pd.DataFrame({"day": days, "entries": list(total)})

    partials = vectors.mapInPandas(multiply_partition, "day int, entries array<double>")
    sums = partials.groupBy("day").agg(
        *(expr(f"sum(entries[{n}])") for n in range(basis.shape[1]))
    )
    return np.array(sorted(sums.collect()))[:, 1:]


def _project(
    batches: Iterator[pd.DataFrame], days: np.ndarray, weights: np.ndarray
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch_days, returns = to_dense_matrix(batch)
        loadings = returns @ weights[np.searchsorted(days, batch_days)]
        yield batch[["symbol"]].assign(loadings=list(loadings))


def _pad_factors(loadings: DataFrame, rank: int, n_factors: int) -> DataFrame:
    """Pad the loadings of rank-deficient returns with sparse unit vectors from the null space."""
    support_rows = loadings.orderBy("symbol").take(n_factors)
    submatrix = np.array([row.loadings for row in support_rows]).reshape(
        len(support_rows), rank
    )
    null_basis = np.linalg.svd(submatrix)[0][:, rank:]
    padding = array_repeat(lit(0.0), null_basis.shape[1])
    for row, values in zip(support_rows, null_basis.tolist()):
        padding = when(col("symbol") == row.symbol, lit(values)).otherwise(padding)
    return loadings.withColumn("loadings", concat("loadings", padding))
