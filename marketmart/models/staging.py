"""Staging models that deduplicate overlapping loads to one row per entity and day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    lead,
    least,
    lit,
    struct,
)

from marketmart.datasets import ECON, STOCKS, Dataset
from marketmart.operators.rows import dedup_latest, semi_join, anti_join
from marketmart.operators.spread import spread
from marketmart.runtime import fits_broadcast, materialize
from marketmart.schemas import LOAD_METADATA
from marketmart.sources.inputs import read_input

CROWDED_ENTITY_ROWS = 50_000
# Use larger partitions for tasks that write one file per period, to avoid small files.
WRITING_TASK_SCALE = 8


def rename_staging_columns(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Rename the raw date and value columns to the names used by the models."""
    column_mapping = dict(zip(dataset.raw_values, dataset.values))
    return raw.withColumnsRenamed({"date": dataset.day} | column_mapping)


def stage(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep the most recently loaded row per entity and day, treating null as a valid key value.

    Ties are broken deterministically by the latest extract, then by the greatest values.
    """
    return dedup_latest(
        rename_staging_columns(raw, dataset), dataset.key, list(LOAD_METADATA)
    )


def stage_partitioned_by_entity(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Deduplicate like ``stage``, in a single shuffle that per-entity windows can reuse.

    Rows are pre-sorted so duplicates compress well in the shuffle. Only skewed entities are
    deduplicated beforehand. Materialize ``raw`` first, as it is read more than once.
    """
    df = rename_staging_columns(raw.select(*dataset.raw_schema), dataset)
    entity = dataset.entity
    counts = materialize(df.groupBy(entity).count())
    skewed_keys = materialize(
        counts.filter(col("count") > CROWDED_ENTITY_ROWS).select(entity)
    )
    if not fits_broadcast(skewed_keys):
        return stage(df, dataset)
    if not skewed_keys.isEmpty():
        deduped_df = stage(semi_join(df, broadcast(skewed_keys), [entity]), dataset)
        df = anti_join(df, broadcast(skewed_keys), [entity]).unionByName(deduped_df)
    n_rows = counts.agg(F.sum(least("count", lit(CROWDED_ENTITY_ROWS)))).first()[0] or 0
    sorted_df = df.sortWithinPartitions(*dataset.key)
    partitioned_df = spread(sorted_df, entity, n_rows=n_rows, scale=WRITING_TASK_SCALE)
    order = asc_nulls_last(dataset.day), *LOAD_METADATA, *dataset.values
    day = struct(dataset.day)
    superseded = day.eqNullSafe(
        lead(day).over(Window.partitionBy(entity).orderBy(*order))
    )
    return (
        partitioned_df.withColumn("superseded", superseded)
        .filter("NOT superseded")
        .drop("superseded")
    )


def stage_matching(
    raw: DataFrame,
    dataset: Dataset,
    entities: DataFrame,
    match: Column,
    how: str = "left_semi",
) -> DataFrame:
    """Stage the keys selected by a semi or anti join with the materialized ``entities``.

    If ``entities`` is small, it is broadcast to filter the scan. Otherwise the join shuffles by
    entity, so rows are deduplicated first to avoid skew from hot keys.
    """
    if fits_broadcast(entities):
        renamed = rename_staging_columns(raw, dataset)
        return stage(renamed.join(broadcast(entities), match, how), dataset)
    return stage(raw, dataset).join(entities, match, how)


def staging_view_sql(dataset: Dataset, source: str) -> str:
    """Return the SQL for a view equivalent to ``stage`` over the raw table ``source``."""
    rank_cols = ", ".join([*LOAD_METADATA, *dataset.raw_values])
    values = ", ".join(
        f"latest.{a} AS {b}" for a, b in zip(dataset.raw_values, dataset.values)
    )
    return f"""
        SELECT {dataset.entity}, date AS {dataset.day}, {values}, latest.loaded_at AS loaded_at
        FROM (
            SELECT {dataset.entity}, date, max(struct({rank_cols})) AS latest
            FROM {source}
            GROUP BY {dataset.entity}, date
        )
    """


def filter_non_null_keys(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep raw rows with a non-null entity and date."""
    return raw.filter(col(dataset.entity).isNotNull() & col("date").isNotNull())


def bars(stock_prices: DataFrame) -> DataFrame:
    """Return staged bars with a non-null symbol and date."""
    return stage(filter_non_null_keys(stock_prices, STOCKS), STOCKS).drop(
        *LOAD_METADATA
    )


def filter_positive_close(staged_bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close, without falling back to earlier loads of invalid bars."""
    return staged_bars.filter(col("close_price") > 0)


def readings(econ_indicators: DataFrame) -> DataFrame:
    """Return staged observations with a non-null series, date and value."""
    staged = stage(filter_non_null_keys(econ_indicators, ECON), ECON)
    return staged.filter(col("observation_value").isNotNull()).select(
        *ECON.key, *ECON.values
    )


def read_bars(spark: SparkSession, data_dir: str, volume: bool = False) -> DataFrame:
    """Read and stage bars from a data directory.

    Volume is only the final tiebreaker, so it can be pruned, but the optimizer can't infer that.
    """
    raw = read_input(spark, data_dir, "stock_prices")
    return bars(raw if volume else raw.drop("volume"))


def read_priced_bars(
    spark: SparkSession, data_dir: str, volume: bool = False
) -> DataFrame:
    return filter_positive_close(read_bars(spark, data_dir, volume))


def read_readings(
    spark: SparkSession, data_dir: str, series_id: str | None = None
) -> DataFrame:
    """Read and stage observations from a data directory, optionally filtered to one series."""
    raw = read_input(spark, data_dir, "econ_indicators")
    return readings(
        raw if series_id is None else raw.filter(col("series_id") == series_id)
    )
