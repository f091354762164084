"""Exact pairwise comparisons within groups of any size, using tiled matrix multiplication.

Each group is hash-partitioned into tiles, and each tile pair is compared in one task. A task holds
at most two tiles regardless of group size. Candidate pairs are never materialized as rows: a task
emits only the results it selects.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marketmart.runtime import broadcast_if_small, materialize

TILE_SIZE = 1024

TileFunction = Callable[[pd.DataFrame, np.ndarray, np.ndarray], pd.DataFrame]


def compare_in_tiles(
    members: DataFrame,
    vectors: DataFrame,
    group_col: str,
    member_col: str,
    compare_fn: TileFunction,
    schema: str,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Call ``compare_fn(pdf, left, right)`` for every pair of tiles in each group.

    ``members`` maps members to groups and ``vectors`` holds one row of data per member.
    ``pdf`` contains the rows of both tiles, sorted by ``member_col``. ``left`` and ``right`` are
    each tile's row indices in it, and are the same object when a tile is compared with itself.
    """
    members = materialize(members.select(group_col, member_col))
    tile_counts = members.groupBy(group_col).agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    large_groups = broadcast_if_small(
        materialize(tile_counts.where(col("n_tiles") > 1))
    )
    tile_pair_rows = (
        members.join(large_groups, group_col, "left")
        .fillna(1, "n_tiles")
        .join(vectors, member_col)
        .withColumn("tile", pmod(xxhash64(member_col), "n_tiles"))
        .withColumn("other", explode(sequence(lit(0), col("n_tiles") - 1)))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
    )

    def compare_tile_pair(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        pdf = pdf.sort_values(member_col, ignore_index=True)
        left = np.flatnonzero(pdf["tile"] == low)
        return compare_fn(
            pdf, left, left if low == high else np.flatnonzero(pdf["tile"] == high)
        )

    return tile_pair_rows.groupBy(group_col, "low", "high").applyInPandas(
        compare_tile_pair, schema
    )
