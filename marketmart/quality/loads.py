"""Audits of data loaded into the raw tables. Each audit reduces rows before shuffling."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    lower,
    regexp_replace,
    struct,
    upper,
    when,
)

from marketmart.datasets import STOCKS, Dataset
from marketmart.functions.numbers import price_percent
from marketmart.models.staging import filter_non_null_keys
from marketmart.operators.daily import global_date_window
from marketmart.operators.rows import union_all
from marketmart.operators.series import unbounded_window
from marketmart.schemas import BAR_PRICES, LOAD_METADATA

# Matches Unicode whitespace, control characters such as tabs, and invisible format characters.
PADDING_PATTERN = r"[\p{Z}\p{Cc}\p{Cf}]+"


def daily_load_counts(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count rows, distinct keys and first-seen keys per load date."""
    key_cols = [dataset.entity, "date"]
    daily_key_counts = raw.groupBy(
        *key_cols, col("loaded_at").cast("date").alias("load_date")
    ).count()
    is_new = col("load_date") == F.min("load_date").over(Window.partitionBy(*key_cols))
    return (
        daily_key_counts.withColumn("is_new", is_new)
        .groupBy("load_date")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_keys"),
            count_if("is_new").alias("n_new_keys"),
        )
    )


def repeated_keys(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Find duplicate keys. ``n_variants > 1`` means conflicting values, not exact duplicates."""
    variants = filter_non_null_keys(raw, dataset).groupBy(
        dataset.entity, "date", *dataset.raw_values
    )
    return (
        variants.count()
        .groupBy(
            col(dataset.entity).alias("entity_id"), col("date").alias("record_date")
        )
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_variants"))
        .filter(col("n_rows") > 1)
    )


def find_untracked_entities(
    raw: DataFrame, dataset: Dataset, tracked: DataFrame
) -> DataFrame:
    """Find untracked entities and count the raw and fact rows each contributes."""
    entity_col = col(dataset.entity)
    grouped_by_key = raw.filter(entity_col.isNotNull()).groupBy(
        entity_col.alias("entity_id"), "date"
    )
    return (
        grouped_by_key.agg(
            count("*").alias("copies"), F.min("loaded_at").alias("loaded_at")
        )
        .groupBy("entity_id")
        .agg(
            count("*").alias("fact_rows"),
            F.sum("copies").alias("raw_rows"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
        .join(tracked.filter(col("dataset") == dataset.name), "entity_id", "left_anti")
    )


def compute_freshness(
    raw_tables: Mapping[Dataset, DataFrame], tracked: DataFrame
) -> DataFrame:
    """Compute how many days each tracked entity lags behind its table's high-water mark."""
    latest_dates = union_all(
        raw.groupBy(col(dataset.entity).alias("entity_id")).agg(
            lit(dataset.name).alias("dataset"),
            F.max("date").alias("last_date"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        for dataset, raw in raw_tables.items()
    )
    high_water_marks = [
        when(col("dataset") == dataset.name, raw.agg(F.max("date")).scalar())
        for dataset, raw in raw_tables.items()
    ]
    return (
        tracked.select("dataset", "entity_id")
        .join(latest_dates, ["dataset", "entity_id"], "left")
        .withColumn("high_water_mark", coalesce(*high_water_marks))
        .withColumn("days_behind", datediff("high_water_mark", "last_date"))
    )


def find_restated_closes(stock_prices: DataFrame) -> DataFrame:
    """Find bars whose close price differs between the first and latest load."""
    load_struct = struct(*LOAD_METADATA, *BAR_PRICES)
    first_close = col("first.close_price")
    final_close = col("final.close_price")
    return (
        filter_non_null_keys(stock_prices, STOCKS)
        .groupBy("symbol", col("date").alias("trade_date"))
        .agg(F.min(load_struct).alias("first"), F.max(load_struct).alias("final"))
        .filter(~first_close.eqNullSafe(final_close))
        .select(
            *STOCKS.key,
            first_close.alias("first_close"),
            final_close.alias("final_close"),
            col("first.loaded_at").alias("first_loaded_at"),
            col("final.loaded_at").alias("final_loaded_at"),
            price_percent(final_close - first_close, first_close).alias("change_pct"),
        )
    )


def arrival_delays(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count keys by days from record date to first load, with the cumulative share loaded."""
    first_load_date = F.min("loaded_at").cast("date")
    grouped_by_key = filter_non_null_keys(raw, dataset).groupBy(dataset.entity, "date")
    delays = grouped_by_key.agg(datediff(first_load_date, "date").alias("days_late"))
    counts = delays.groupBy("days_late").agg(count("*").alias("n_keys"))
    delay_window = global_date_window("days_late")
    total = F.sum("n_keys")
    return counts.withColumn(
        "share_arrived",
        total.over(delay_window) / total.over(unbounded_window(delay_window)),
    )


def suggest_tracked_matches(
    untracked: DataFrame, dataset: Dataset, tracked: DataFrame
) -> DataFrame:
    """Match untracked entity IDs to tracked IDs, ignoring case and padding."""
    trimmed_id = regexp_replace(
        "entity_id", f"^{PADDING_PATTERN}|{PADDING_PATTERN}$", ""
    )
    normalized_id = upper(lower(trimmed_id)).alias("tidy")
    tracked_ids = tracked.filter(col("dataset") == dataset.name)
    tracked_ids = tracked_ids.select(
        normalized_id, col("entity_id").alias("tracked_id")
    )
    matched = untracked.select("*", normalized_id).join(tracked_ids, "tidy")
    return matched.select("entity_id", "tracked_id", "fact_rows")
