"""Compact a raw table while preserving its correction history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from marketmart.datasets import Dataset
from marketmart.operators.runs import number_runs
from marketmart.schemas import LOAD_METADATA, TIMESTAMP, to_ddl
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Warehouse


class RowCountMismatch(RuntimeError):
    """The compacted draft failed row count reconciliation with its source and was not published."""


def fold_repeated_loads(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Collapse consecutive loads with identical values for a key into one row per version.

    Each version keeps its latest load metadata, so compaction does not change the staging output.
    """
    key_cols = [dataset.entity, "date"]
    numbered = number_runs(
        raw, key_cols, [*LOAD_METADATA, *dataset.raw_values], dataset.raw_values
    )
    versions = numbered.groupBy(*key_cols, "run_no").agg(
        F.max(struct(*dataset.raw_values, *LOAD_METADATA)).alias("last_load"),
        F.min("loaded_at").alias("first_loaded_at"),
        count("*").alias("n_copies"),
    )
    version_no = col("run_no").cast("int").alias("version_no")
    return versions.select(
        *key_cols, version_no, "last_load.*", "first_loaded_at", "n_copies"
    )


def compact_raw_table(warehouse: Warehouse, raw: DataFrame, dataset: Dataset) -> Table:
    """Publish a compacted copy of a raw table after reconciling ``n_copies`` with its row count."""
    schema = (
        {dataset.entity: "string", "date": "date", "version_no": "int"}
        | dataset.raw_schema
        | {"first_loaded_at": TIMESTAMP, "n_copies": "bigint"}
    )
    table = warehouse.table(f"staging/{dataset.raw_table}_compact", schema)
    folder = table.draft_folder()
    fold_repeated_loads(raw, dataset).write.parquet(f"{table.path}/{folder}")
    draft = warehouse.spark.read.schema(to_ddl(schema)).parquet(
        f"{table.path}/{folder}"
    )
    n_copies = draft.agg(F.sum("n_copies")).first()[0] or 0
    n_rows = raw.count()
    if n_copies != n_rows:
        raise RowCountMismatch(
            f"{n_copies} copies stand for {n_rows} rows of {dataset.raw_table}"
        )
    table.publish(folder)
    return table
