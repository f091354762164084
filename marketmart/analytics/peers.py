"""Return correlations between symbols in the same industry."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, size

from marketmart.analytics.returns import to_dense_matrix, build_return_vectors
from marketmart.operators.components import connected_components
from marketmart.operators.tiles import TILE_SIZE, TileFunction, compare_in_tiles
from marketmart.runtime import materialize

MIN_COMMON_DAYS = 60
# Correlations equal to this many decimal places are ties, regardless of which tile computed them.
TIE_DECIMAL_PLACES = 12


def find_closest_peers(
    prices: DataFrame,
    companies: DataFrame,
    n_peers: int = 5,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find each symbol's most correlated industry peers. Tiles emit only their local top peers."""
    schema = (
        "symbol string, peer string, industry string, n_days int, correlation double"
    )
    vectors = build_return_vectors(prices, "simple_return")
    candidates = _compare_within_industries(
        vectors,
        companies,
        partial(_find_top_peers_in_tile, n=n_peers),
        schema,
        tile_size,
    )
    rounded_correlation = F.round("correlation", TIE_DECIMAL_PLACES)
    rank_window = Window.partitionBy("symbol").orderBy(
        rounded_correlation.desc(), "peer"
    )
    return candidates.select(
        "symbol",
        row_number().over(rank_window).alias("peer_rank"),
        *candidates.columns[1:]
    ).where(col("peer_rank") <= n_peers)


def find_correlated_groups(
    prices: DataFrame,
    companies: DataFrame,
    threshold: float = 0.6,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find connected components of peers linked by a correlation of at least ``threshold``.

    Each tile resolves its local components and emits at most one edge per symbol, regardless of
    graph density.
    """
    vectors = materialize(build_return_vectors(prices, "simple_return"))
    find_edges = partial(_find_spanning_edges, threshold=threshold)
    edges = _compare_within_industries(
        vectors, companies, find_edges, "node string, root string", tile_size
    )
    components = connected_components(edges).toDF("symbol", "group_id")
    group_sizes = materialize(
        components.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    )
    return (
        vectors.select("symbol")
        .join(components, "symbol", "left")
        .withColumn("group_id", coalesce("group_id", "symbol"))
        .join(group_sizes, "group_id", "left")
        .select(
            "symbol", "group_id", coalesce("group_size", lit(1)).alias("group_size")
        )
    )


def _compare_within_industries(
    vectors: DataFrame,
    companies: DataFrame,
    tile_func: TileFunction,
    schema: str,
    tile_size: int,
) -> DataFrame:
    members = companies.where(col("industry").isNotNull())
    eligible = vectors.where(size("days") >= MIN_COMMON_DAYS)
    return compare_in_tiles(
        members, eligible, "industry", "symbol", tile_func, schema, tile_size
    )


def correlate(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute Pearson correlations and common-day counts between the rows of ``x`` and ``y``.

    NaN inputs are missing returns. The result is NaN if a pair has too few common days or either
    series is constant.
    """
    has_x, has_y = (np.isfinite(values).astype(float) for values in (x, y))
    x0, y0 = _centre_rows(x), _centre_rows(y)
    n_days = has_x @ has_y.T
    sum_x, sum_y = x0 @ has_y.T, has_x @ y0.T
    sum_sq_x = x0**2 @ has_y.T
    sum_sq_y = has_x @ (y0**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        scatter_x = sum_sq_x - sum_x**2 / n_days
        scatter_y = sum_sq_y - sum_y**2 / n_days
        result = (x0 @ y0.T - sum_x * sum_y / n_days) / np.sqrt(scatter_x * scatter_y)
    eligible = (n_days >= MIN_COMMON_DAYS) & (sum_sq_x > 0) & (sum_sq_y > 0)
    result[~eligible] = np.nan
    # Catastrophic cancellation can still occur if a row is nearly constant on the common days only.
    unstable = (scatter_x < 1e-4 * sum_sq_x) | (scatter_y < 1e-4 * sum_sq_y)
    for i, j in np.argwhere(eligible & unstable):
        common_mask = np.isfinite(x[i] + y[j])
        a, b = x[i, common_mask], y[j, common_mask]
        has_variance = all(
            np.ptp(values) > 1e-14 * np.abs(values).max() for values in (a, b)
        )
        result[i, j] = np.corrcoef(a, b)[0, 1] if has_variance else np.nan
    return np.clip(result, -1, 1), n_days.astype(np.int32)


def _centre_rows(returns: np.ndarray) -> np.ndarray:
    """Subtract each row's mean, setting missing values and constant rows to zero."""
    masked = np.ma.masked_invalid(returns)
    has_variance = masked.ptp(axis=1) > 1e-14 * abs(masked).max(axis=1)
    return (
        (masked - masked.mean(axis=1, keepdims=True)) * has_variance[:, None]
    ).filled(0)


def _correlate_tiles(rows: pd.DataFrame, left: np.ndarray, right: np.ndarray) -> tuple:
    _, returns = to_dense_matrix(rows, missing=np.nan)
    correlation, n_days = correlate(returns[left], returns[right])
    if left is right:
        np.fill_diagonal(correlation, np.nan)
    return correlation, n_days


def _find_top_peers_in_tile(
    rows: pd.DataFrame, left: np.ndarray, right: np.ndarray, n: int
) -> pd.DataFrame:
    symbols = rows["symbol"].to_numpy()

    def select_top_peers(
        correlation, n_days, symbol_indices, peer_indices
    ) -> pd.DataFrame:
        i, j = np.nonzero(
            _top_n_mask(np.nan_to_num(correlation.round(TIE_DECIMAL_PLACES), nan=-2), n)
        )
        pairs = {"symbol": symbols[symbol_indices[i]], "peer": symbols[peer_indices[j]]}
        return pd.DataFrame(
            pairs | {"n_days": n_days[i, j], "correlation": correlation[i, j]}
        )

    correlation, n_days = _correlate_tiles(rows, left, right)
    top_peers = [select_top_peers(correlation, n_days, left, right)]
    if left is not right:
        top_peers.append(select_top_peers(correlation.T, n_days.T, right, left))
    return pd.concat(top_peers).dropna().assign(industry=rows["industry"][0])


def _top_n_mask(values: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of each row's ``n`` largest values without sorting. Ties go to the leftmost."""
    if values.shape[1] <= n:
        return np.ones(values.shape, bool)
    cutoff = np.partition(values, -n, axis=1)[:, [-n]]
    above, tied = values > cutoff, values == cutoff
    return above | (
        tied & (tied.cumsum(axis=1) <= n - above.sum(axis=1, keepdims=True))
    )


def _find_spanning_edges(
    rows: pd.DataFrame, left: np.ndarray, right: np.ndarray, threshold: float
) -> pd.DataFrame:
    i, j = np.nonzero(_correlate_tiles(rows, left, right)[0] >= threshold)
    endpoints = (left[i], right[j])
    roots = np.arange(len(rows))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        min_roots = np.minimum(roots[endpoints[0]], roots[endpoints[1]])
        for nodes in endpoints:
            np.minimum.at(roots, nodes, min_roots)
        roots = roots[roots]
    symbols = rows["symbol"].to_numpy()
    is_non_root = roots != np.arange(len(rows))
    return pd.DataFrame(
        {"node": symbols[is_non_root], "root": symbols[roots[is_non_root]]}
    )
