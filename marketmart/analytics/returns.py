"""Close-to-close returns as columns, vectors and matrices for reports and models."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import col, collect_list, count_if, lag, log, unix_date, when

from marketmart.datasets import STOCKS
from marketmart.functions.numbers import clip, relative_change
from marketmart.operators.series import entity_window

# Larger moves are mostly splits and bad ticks, which would dominate any sum of squares.
RETURN_CLIP_LIMIT = 0.2


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return entity_window(*STOCKS.key)


def with_returns(prices: DataFrame) -> DataFrame:
    """Add ``simple_return``, ``clipped_return`` and ``log_return``, null on the first bar."""
    close = col("close_price")
    previous_close = col("previous_close")
    return (
        prices.withColumn("previous_close", lag(close).over(symbol_window()))
        .withColumn("simple_return", relative_change(close, previous_close))
        .withColumn("clipped_return", clip(col("simple_return"), RETURN_CLIP_LIMIT))
        .withColumn(
            "log_return", log(close.cast("double") / previous_close.cast("double"))
        )
    )


def build_return_vectors(prices: DataFrame, return_col: str) -> DataFrame:
    """Collect aligned, possibly empty ``days`` and ``returns`` arrays into one row per symbol."""
    epoch_day = when(col("previous_close").isNotNull(), unix_date("trade_date"))
    per_symbol = with_returns(prices).groupBy("symbol")
    return per_symbol.agg(
        collect_list(epoch_day).alias("days"),
        collect_list(return_col).alias("returns"),
        count_if(col(return_col) != 0).alias("n_moves"),
    )


def to_dense_matrix(
    vectors: pd.DataFrame, missing: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a task's return vectors to sorted days and a dense matrix with one row per symbol."""
    days, col_indices = np.unique(
        np.concatenate(vectors["days"].tolist()), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(vectors)), vectors["days"].map(len))
    matrix = np.full((len(vectors), len(days)), missing)
    matrix[row_indices, col_indices] = np.concatenate(vectors["returns"].tolist())
    return days, matrix
