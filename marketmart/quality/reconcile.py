"""Reconcile two copies of the same data that are expected to match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from marketmart.datasets import STOCKS, Dataset
from marketmart.operators.rows import dedup_latest


def find_fact_drift(
    rebuilt_fact: DataFrame, incremental_fact: DataFrame, dataset: Dataset
) -> DataFrame:
    """Find rows of a full build that are missing or different in the incremental fact table."""
    joined = _join_column_groups(
        rebuilt_fact,
        incremental_fact,
        dataset.key,
        values=dataset.values,
        metrics=dataset.metrics,
    )
    drift_type = (
        when(col("other_values").isNull(), "missing")
        .when(struct(*dataset.values) != col("other_values"), "stale_value")
        .when(struct(*dataset.metrics) != col("other_metrics"), "wrong_metric")
    )
    return joined.filter(drift_type.isNotNull()).select(
        col(dataset.entity).alias("entity_id"),
        col(dataset.day).alias("record_date"),
        drift_type.alias("problem"),
    )


def reconcile_landed_with_loaded(
    landed_rows: DataFrame, loaded_bars: DataFrame
) -> DataFrame:
    """Count each symbol's landed bars that match, differ from or are missing from the loaded bars."""
    landed_bars = landed_rows.withColumnRenamed("date", "trade_date")
    latest_landed = dedup_latest(
        landed_bars.select(*STOCKS.key, "extract_date", *STOCKS.values),
        STOCKS.key,
        ["extract_date"],
    )
    loaded_values = col("other_values")
    is_match = struct(*STOCKS.values).eqNullSafe(loaded_values)
    return (
        _join_column_groups(
            latest_landed, loaded_bars, STOCKS.key, values=STOCKS.values
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("n_landed"),
            count_if(is_match).alias("n_matching"),
            count_if(loaded_values.isNotNull() & ~is_match).alias("n_differing"),
            count_if(loaded_values.isNull()).alias("n_unloaded"),
            F.min(when(~is_match, col("trade_date"))).alias("first_problem_date"),
        )
    )


def _join_column_groups(
    left: DataFrame,
    right: DataFrame,
    join_keys: list[str],
    **column_groups: Sequence[str],
) -> DataFrame:
    """Left join on null-safe keys, adding ``right``'s column groups as ``other_<group>`` structs."""
    right_structs = right.select(
        *(col(key).alias(f"other_{key}") for key in join_keys),
        *(
            struct(*columns).alias(f"other_{name}")
            for name, columns in column_groups.items()
        ),
    )
    return left.join(
        right_structs,
        [col(key).eqNullSafe(col(f"other_{key}")) for key in join_keys],
        "left",
    )
