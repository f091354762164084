"""Deduplication, null-safe join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, struct


def dedup_latest(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Per key, the row greatest by ``rank`` and then by its other columns, nulls lowest.

    This is an aggregate, so each input task ships one candidate per key however many copies
    there are, and input order never matters.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *other_cols)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(*df.columns)


def latest_n_per_key(df: DataFrame, key: str, date_col: str, n: int) -> DataFrame:
    """Return the latest ``n`` rows per key, numbered from 1 in ``recency``.

    Spark applies the limit within each input task before it shuffles.
    """
    recency = row_number().over(Window.partitionBy(key).orderBy(desc(date_col)))
    return df.withColumn("recency", recency).filter(col("recency") <= n)


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other``, using null-safe equality."""
    return _null_safe_join(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key does not exist in ``other``, using null-safe equality."""
    return _null_safe_join(df, other, keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def _null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*(col(key).alias(f"other_{key}") for key in keys))
    return df.join(
        other_keys, [col(key).eqNullSafe(col(f"other_{key}")) for key in keys], how
    )
