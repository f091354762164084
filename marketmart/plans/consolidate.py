"""Consolidate a raw zone's overlapping daily documents into one document per entity."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    substring_index,
    xxhash64,
)

from marketmart.datasets import DATASETS, STOCKS, Dataset
from marketmart.ingest.documents import INVALID_STATUSES, flatten, render_document
from marketmart.operators.rows import dedup_latest, union_all
from marketmart.plans.load import INVALID_FILE_SCHEMA
from marketmart.runtime import materialize, run_concurrently
from marketmart.schemas import INPUTS
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Warehouse

ENTITY_KEY = ["dataset", "entity_id"]


class ConsolidationMismatch(RuntimeError):
    """The consolidated documents do not match the deduplicated entries and were not published."""


def consolidated_zone(warehouse: Warehouse) -> Table:
    """Return the latest verified consolidation, in the input format of ``reload_raw_table``."""
    return warehouse.table("raw/consolidated", INPUTS["raw_objects"])


def unconsolidated_files_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quarantine/unconsolidated_files", INVALID_FILE_SCHEMA)


def consolidate(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Publish one document per entity with each date's latest extract; return a summary of each.

    The source is not modified, and its invalid files are recorded in a quarantine table. The draft
    is read back and reconciled with the deduplicated entries before publishing, so an interrupted
    or failed run leaves the previous consolidation in place.
    """
    spark = warehouse.spark
    zone = consolidated_zone(warehouse)
    status = col("status")
    parsed = run_concurrently(
        spark, *(partial(materialize, flatten(documents, d)) for d in DATASETS)
    )
    statuses = union_all(df.select("object_key", "status") for df in parsed)
    invalid_files = statuses.filter(status.isin(*INVALID_STATUSES)).withColumn(
        "reason", status
    )
    unconsolidated_files_table(warehouse).replace(invalid_files)

    entries = [df.filter(status == "ok") for df in parsed]
    deduped = run_concurrently(
        spark, *(partial(_get_latest_entries, *pair) for pair in zip(entries, DATASETS))
    )
    sources = materialize(union_all(map(_summarize_sources, entries, DATASETS)))
    draft = zone.write_draft(
        union_all(map(_build_document_bodies, deduped, DATASETS)).join(
            sources, ENTITY_KEY
        )
    )

    draft_documents = zone.read_pieces([draft])
    actual = materialize(
        union_all(_summarize_entries(flatten(draft_documents, d), d) for d in DATASETS)
    )
    expected = union_all(map(_summarize_entries, deduped, DATASETS))
    if (
        not actual.union(expected)
        .groupBy(*actual.columns)
        .count()
        .filter("count != 2")
        .isEmpty()
    ):
        raise ConsolidationMismatch(f"{zone.path}/{draft}")
    zone.publish(draft)
    return sources.join(actual, ENTITY_KEY).drop(
        "object_key", "modified_at", "checksum"
    )


def _group_by_entity(df: DataFrame, dataset: Dataset):
    entity = col(dataset.entity).alias("entity_id")
    return df.groupBy(lit(dataset.name).alias("dataset"), entity)


def _get_latest_entries(entries: DataFrame, dataset: Dataset) -> DataFrame:
    key_cols = [dataset.entity, "date"]
    versions = entries.select(*key_cols, "extract_date", *dataset.raw_values)
    return materialize(dedup_latest(versions, key_cols, ["extract_date"]))


def _summarize_sources(entries: DataFrame, dataset: Dataset) -> DataFrame:
    """Summarize each entity's source files and build its object key from the latest extract date."""
    run_folder = coalesce(F.max("extract_date").cast("string"), lit("undated"))
    file_name = F.min(substring_index("object_key", "/", -1))
    return _group_by_entity(entries, dataset).agg(
        count_distinct("object_key").alias("n_source_files"),
        count("*").alias("n_source_rows"),
        concat_ws("/", lit(f"raw/{dataset.name}"), run_folder, file_name).alias(
            "object_key"
        ),
        F.max("modified_at").alias("modified_at"),
    )


def _build_document_bodies(kept: DataFrame, dataset: Dataset) -> DataFrame:
    """Render one document per entity. Its size is bounded by one entry per calendar day."""
    entries = sort_array(collect_list(struct("date", *dataset.raw_values)), asc=False)
    grouped = _group_by_entity(kept, dataset).agg(entries.alias("entries"))
    return grouped.select(
        *ENTITY_KEY, render_document(col("entries"), dataset).alias("body")
    )


def _summarize_entries(entries: DataFrame, dataset: Dataset) -> DataFrame:
    value_col = "close_price" if dataset is STOCKS else "value"
    return _group_by_entity(entries, dataset).agg(
        count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(value_col).cast("decimal(38,4)").alias("total"),
        F.sum(xxhash64("date", *dataset.raw_values).cast("decimal(20,0)")).alias(
            "checksum"
        ),
    )
