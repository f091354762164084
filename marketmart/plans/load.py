"""Reload the typed raw tables from documents, and the company table from its seed file."""

import logging
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from marketmart.datasets import Dataset
from marketmart.functions.dates import timestamp_literal
from marketmart.ingest.documents import INVALID_STATUSES, flatten
from marketmart.ingest.seed import parse_seed
from marketmart.runtime import default_setting, run_concurrently
from marketmart.sources.raw_zone import scan_seed_lines
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INVALID_FILE_SCHEMA = {"object_key": "string", "reason": "string"}
# Maximum concurrent partition writers per task. Beyond this, the task sorts its remaining rows.
MAX_OPEN_FOLDERS = 16


class InvalidDocuments(ValueError):
    """A strict load found invalid files. They were quarantined and the table is unchanged."""


@dataclass(frozen=True)
class LoadReport:
    n_rows: int
    n_invalid_files: int


def invalid_files_table(warehouse: Warehouse, dataset: Dataset) -> Table:
    return warehouse.table(f"quarantine/{dataset.name}_files", INVALID_FILE_SCHEMA)


def malformed_lines_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quarantine/seed_lines", {"line_text": "string"})


def reload_raw_table(
    warehouse: Warehouse,
    dataset: Dataset,
    documents: DataFrame,
    loaded_at: datetime | None = None,
    strict: bool = False,
    run_date: date | None = None,
) -> LoadReport:
    """Overwrite a raw table with the entries of all valid documents, using one load timestamp.

    The documents are parsed once into a draft partitioned by status. Invalid files are
    quarantined before the valid partition is published. With ``strict``, any invalid file fails
    the load before publishing.

    If ``run_date`` is given, only that run's documents are parsed and only its rows are replaced.
    """
    spark = warehouse.spark
    table = warehouse.raw_table(dataset)
    table.create()
    folder = table.draft_folder()
    path = f"{table.path}/{folder}"
    partitions = None
    if run_date:
        partitions = [table.partitioning.of_day(run_date)]
        prefix = f"raw/{dataset.name}/{run_date}/"
        documents = documents.filter(col("object_key").startswith(prefix))
    parsed = flatten(documents.select("object_key", "body"), dataset)
    timestamped = parsed.withColumn(
        "loaded_at", timestamp_literal(loaded_at or datetime.now())
    )
    is_valid = col("status") == "ok"
    is_invalid = col("status").isin(*INVALID_STATUSES)
    output_df = timestamped.withColumn(
        "period", when(is_valid, table.partitioning.of_rows())
    )
    with default_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FOLDERS)
    ):
        output_df.write.partitionBy("status", "period").parquet(path)

    draft = spark.read.schema(
        "object_key string, status string, period string"
    ).parquet(path)
    counts, _ = run_concurrently(
        spark,
        draft.agg(count_if(is_valid), count_if(is_invalid)).first,
        lambda: invalid_files_table(warehouse, dataset).replace(
            draft.filter(is_invalid).withColumnRenamed("status", "reason")
        ),
    )
    report = LoadReport(*counts)
    if strict and report.n_invalid_files:
        raise InvalidDocuments(
            f"{report.n_invalid_files} {dataset.name} files are invalid"
        )
    table.publish(f"{folder}/status=ok", table.folders(partitions))
    log.info("loaded %s: %s", dataset.raw_table, report)
    return report


def import_raw_table(warehouse: Warehouse, dataset: Dataset, raw: DataFrame) -> None:
    """Overwrite a raw table with externally loaded rows, which belong to no run partition."""
    unpartitioned_table = replace(warehouse.raw_table(dataset), partitioning=None)
    unpartitioned_table.replace(raw.withColumn("object_key", lit(None)))


def load_seed(warehouse: Warehouse, seed_path: str) -> None:
    """Overwrite the company table from the seed file and quarantine malformed lines."""
    companies, malformed = parse_seed(scan_seed_lines(warehouse.spark, seed_path))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.companies.replace(companies),
        lambda: malformed_lines_table(warehouse).replace(malformed),
    )
