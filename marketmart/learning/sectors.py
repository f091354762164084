"""Infer each symbol's sector from the correlation of its daily returns with sector returns."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    pmod,
    regr_slope,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
)

from marketmart.analytics.returns import with_returns
from marketmart.datasets import STOCKS
from marketmart.functions.numbers import clip, deterministic_mean
from marketmart.learning.store import report_metrics
from marketmart.operators.daily import join_by_day
from marketmart.runtime import materialize
from marketmart.sources.warehouse import Warehouse

MODEL_NAME = "company_sector"
MIN_RETURNS = 60
# Approximate number of daily values per block. A task pairs a symbol block with a sector block.
BLOCK_CELLS = 500_000
PROFILE_SCHEMA = {
    "sector": "string",
    "trade_date": "date",
    "total": "bigint",
    "n_symbols": "bigint",
}


def infer_sectors(
    warehouse: Warehouse, priced: DataFrame, companies: DataFrame
) -> DataFrame:
    """Assign each symbol the sector whose profile is most correlated with its residual returns.

    A profile is the daily sum of its members' residual returns. A symbol's own returns are
    subtracted before the comparison, so every prediction is leave-one-out. Returns are quantised
    to integers, which makes that subtraction exact.
    """
    labels = companies.select("symbol", col("sector").alias("known_sector"))
    returns = materialize(
        _compute_market_neutral_returns(priced).join(labels, "symbol", "left")
    )
    profiles = warehouse.table(f"models/{MODEL_NAME}", PROFILE_SCHEMA)
    profiles.replace(
        returns.dropna(subset="known_sector")
        .groupBy(col("known_sector").alias("sector"), "trade_date")
        .agg(F.sum("move").alias("total"), count("*").alias("n_symbols"))
    )

    closest = _find_closest_sectors(returns, profiles.read())
    symbols = materialize(
        returns.select(*labels.columns).distinct().join(closest, "symbol", "left")
    )
    predicted = coalesce("closest", _leave_one_out_mode(symbols)).alias(
        "predicted_sector"
    )
    result = symbols.select(*labels.columns, predicted)
    accuracy = result.selectExpr(
        "avg(CAST(known_sector = predicted_sector AS int))"
    ).first()[0]
    report_metrics(warehouse, MODEL_NAME, {"accuracy": accuracy})
    return result


def _find_closest_sectors(returns: DataFrame, profiles: DataFrame) -> DataFrame:
    """Match symbols to sectors by block matrix multiplication, avoiding a bar-level join."""
    n_symbol_blocks = max(1, math.ceil(returns.count() / BLOCK_CELLS))
    n_sector_blocks = max(1, math.ceil(profiles.count() / BLOCK_CELLS))

    def build_tiles(
        df: DataFrame, key_cols: list[str], n_blocks: int, n_replicas: int
    ) -> DataFrame:
        cells = df.withColumn("trade_date", unix_date("trade_date"))
        arrays = [
            collect_list(name).alias(name)
            for name in cells.columns
            if name not in key_cols
        ]
        vectors = cells.groupBy(*key_cols).agg(*arrays)
        block_id = pmod(F.hash(key_cols[0]), n_blocks).alias("own")
        return vectors.select(
            "*", block_id, expr(f"explode(sequence(0, {n_replicas - 1})) AS other")
        )

    symbols = build_tiles(
        returns, ["symbol", "known_sector"], n_symbol_blocks, n_sector_blocks
    )
    sectors = build_tiles(profiles, ["sector"], n_sector_blocks, n_symbol_blocks)
    cogrouped = symbols.groupBy("own", "other").cogroup(sectors.groupBy("other", "own"))
    candidates = cogrouped.applyInPandas(
        _find_best_sector_in_tile, "symbol string, sector string, fit double"
    )
    return candidates.groupBy("symbol").agg(
        F.max(struct("fit", "sector"))["sector"].alias("closest")
    )


def _find_best_sector_in_tile(
    symbols: pd.DataFrame, sectors: pd.DataFrame
) -> pd.DataFrame:
    """Return each symbol's highest-scoring sector in the tile.

    A sector is a candidate only if it contains another symbol with an overlapping trading day.
    """
    best = pd.DataFrame({"symbol": symbols["symbol"], "sector": None, "fit": -np.inf})
    if symbols.empty:
        return best
    days, col_idx = np.unique(
        np.concatenate(symbols["trade_date"].tolist()), return_inverse=True
    )
    row_idx = np.repeat(np.arange(len(symbols)), symbols["trade_date"].map(len))
    returns, traded_mask = np.zeros((2, len(symbols), len(days)), np.int64)
    returns[row_idx, col_idx], traded_mask[row_idx, col_idx] = (
        np.concatenate(symbols["move"].tolist()),
        1,
    )
    for profile in sectors.sort_values("sector").itertuples():
        _, day_idx, profile_idx = np.intersect1d(
            days, profile.trade_date, return_indices=True
        )
        total, n_symbols = np.zeros((2, len(days)), np.int64)
        total[day_idx], n_symbols[day_idx] = (
            profile.total[profile_idx],
            profile.n_symbols[profile_idx],
        )
        scores = _compute_similarity_scores(returns, traded_mask, total, n_symbols)
        is_member = (symbols["known_sector"] == profile.sector).to_numpy()
        scores[is_member] = _compute_similarity_scores(
            returns[is_member],
            traded_mask[is_member],
            total - returns[is_member],
            n_symbols - 1,
        )
        is_best = scores >= best["fit"].to_numpy()
        best.loc[is_best, "sector"], best.loc[is_best, "fit"] = (
            profile.sector,
            scores[is_best],
        )
    return best.dropna(subset="sector")


def _compute_similarity_scores(
    returns: np.ndarray, traded_mask: np.ndarray, total: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Score each row against the summed returns of ``n`` peers; NaN if no days overlap."""
    peer_returns = (total / np.sqrt(np.maximum(n, 1))).astype(np.int64) * (n > 0)
    norm = np.sqrt(np.einsum("...d,...d", traded_mask, peer_returns**2))
    scores = np.einsum("...d,...d", returns, peer_returns) / np.maximum(norm, 1)
    return np.select([norm > 0, traded_mask @ (n > 0) > 0], [scores, -np.inf], np.nan)


def _compute_market_neutral_returns(priced: DataFrame) -> DataFrame:
    """Compute beta-adjusted residual returns, in thousandths of their standard deviation."""
    returns = materialize(
        with_returns(priced)
        .dropna(subset="previous_close")
        .select(*STOCKS.key, "clipped_return")
    )
    symbol_return = col("clipped_return")
    market_return = col("market")
    window = Window.partitionBy("symbol")
    daily_market = returns.groupBy("trade_date").agg(
        deterministic_mean(symbol_return).alias("market")
    )
    beta = coalesce(regr_slope(symbol_return, market_return).over(window), lit(0.0))
    standardised = try_divide("residual", stddev_pop("residual").over(window))
    quantised = coalesce((clip(standardised, 4.0) * 1000).cast("bigint"), lit(0))
    return (
        join_by_day(returns, daily_market, "trade_date")
        .withColumns(
            {
                "residual": symbol_return - beta * market_return,
                "n_returns": count("*").over(window),
            }
        )
        .where(col("n_returns") >= MIN_RETURNS)
        .select(*STOCKS.key, quantised.alias("move"))
    )


def _leave_one_out_mode(symbols: DataFrame) -> Column:
    """Return the most common sector among the other symbols.

    This is the fallback for a symbol that shares no trading day with a labelled one.
    """
    sector_counts = (
        symbols.dropna(subset="known_sector").groupBy("known_sector").count()
    )
    candidates = [struct(lit(0.5).alias("n"), lit(None).cast("string").alias("sector"))]
    for sector, size in sector_counts.orderBy(desc("count"), desc("known_sector")).take(
        2
    ):
        n_others = size - col("known_sector").eqNullSafe(sector).cast("double")
        candidates.append(struct(n_others.alias("n"), lit(sector).alias("sector")))
    return array_max(array(*candidates))["sector"]
