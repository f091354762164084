"""Readers for raw feed documents and the company seed.

Both are stored either as individual files written by users and pollers, or packed into Parquet
rows. Use Parquet for a large raw zone: listing billions of small files costs more than parsing.
"""

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader

from marketmart.runtime import create_local_df, scratch_path
from marketmart.schemas import INPUTS, to_ddl
from marketmart.sources import files
from marketmart.sources.inputs import stream_reader

SKIPPED_FILE_SCHEMA = INPUTS["raw_objects"] | {"modified_at": "timestamp"}
SKIPPED_CHARS_IN_MEMORY = 32 * 2**20


def scan_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Read all documents under ``root`` as ``object_key``, ``body`` and ``modified_at``.

    A root named ``*.parquet`` holds packed documents. Any other root holds individual files at
    ``raw/<dataset>/<run date>/<entity>.json``, which are all read regardless of name or size.
    A missing root raises an error; an empty one does not.
    """
    if _is_packed(root):
        return spark.read.schema(to_ddl(INPUTS["raw_objects"])).parquet(root)
    if not files.exists(spark, root):
        raise FileNotFoundError(root)
    if not files.exists(spark, f"{root}/raw"):
        return create_local_df(spark, [], INPUTS["raw_objects"])
    documents_df = _read_document_files(
        spark.read, files.qualify_path(spark, f"{root}/raw")
    )
    return documents_df.union(read_skipped_documents(spark, root))


def stream_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    """Stream the individual files under ``root``. Each is read once, so overwrites are missed.

    The stream omits empty and hidden files; the job must load them with ``read_skipped_documents``.
    """
    return _read_document_files(
        stream_reader(spark), files.qualify_path(spark, f"{root}/raw")
    )


def read_skipped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read the files that Spark skips: empty files and those named ``_*`` or ``.*``.

    They are copied to scratch space in batches.
    """
    path = scratch_path(spark, "skipped")
    skipped_files = _find_skipped_files(spark, files.qualify_path(spark, f"{root}/raw"))
    while batch := _next_batch(skipped_files):
        create_local_df(spark, batch, SKIPPED_FILE_SCHEMA).write.parquet(
            path, mode="append"
        )
    skipped_df = spark.read.schema(to_ddl(SKIPPED_FILE_SCHEMA)).parquet(path)
    return skipped_df.withColumn(
        "modified_at", col("modified_at").cast("timestamp_ntz")
    )


def scan_seed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of the company seed as ``line_text`` from CSV or Parquet files."""
    reader = spark.read.schema("line_text string")
    return reader.parquet(path) if _is_packed(path) else reader.text(path)


def _read_document_files(
    reader: DataFrameReader | DataStreamReader, directory: str
) -> DataFrame:
    df = reader.schema("body string").text(
        directory, wholetext=True, recursiveFileLookup=True
    )
    # File paths are percent-encoded, and a literal plus must not be decoded as a space.
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return df.select(
        concat(lit("raw"), substr(path, lit(len(directory) + 1))).alias("object_key"),
        "body",
        col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
    )


def _next_batch(skipped_files: Iterator[tuple]) -> list[tuple]:
    batch, n_chars = [], 0
    for key, body, modified_at in skipped_files:
        batch.append((key, body, modified_at))
        if (n_chars := n_chars + len(key) + len(body)) >= SKIPPED_CHARS_IN_MEMORY:
            break
    return batch


def _find_skipped_files(spark: SparkSession, zone: str) -> Iterator[tuple]:
    """Yield empty and hidden files, skipping directories in which Spark listed every entry."""
    listing_df = spark.read.load(zone, format="binaryFile", recursiveFileLookup=True)
    n_listed = dict(
        listing_df.groupBy(regexp_replace("path", "/[^/]*$", "")).count().collect()
    )
    pending_dirs = [(zone, False)]
    while pending_dirs:
        directory, parent_hidden = pending_dirs.pop()
        for entry in files.entries(
            spark, directory, unless_count=n_listed.get(directory)
        ):
            path = f"{directory}/{entry.name}"
            hidden = parent_hidden or _is_hidden(entry.name)
            if entry.is_folder:
                pending_dirs.append((path, hidden))
            elif hidden or entry.n_bytes == 0:
                modified_at = datetime.fromtimestamp(entry.modified_ms / 1000, UTC)
                yield "raw" + path.removeprefix(zone), files.read_text(
                    spark, path
                ), modified_at


def _is_hidden(name: str) -> bool:
    """Return whether Spark excludes a file or directory with this name when listing data files."""
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")


def _is_packed(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
