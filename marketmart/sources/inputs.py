"""Readers for input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from marketmart.schemas import INPUTS, to_ddl
from marketmart.sources import files

# Limits the micro-batch size when a stream starts with a large backlog.
BYTES_PER_BATCH = 64 * 2**30
# By default, streams skip files over a week older than the newest one, e.g. a moved-in backfill.
MAX_FILE_AGE = "365000d"


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUTS[name])).parquet(input_path(data_dir, name))


def stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age."""
    return spark.readStream.option("maxFileAge", MAX_FILE_AGE)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, processing each file once."""
    reader = stream_reader(spark).schema(to_ddl(INPUTS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    path = input_path(data_dir, name)
    if files.is_file(spark, path):
        # The streaming file source only accepts a single file if its path is a glob pattern.
        path = input_path(data_dir, f"{{{name}}}")
    return reader.parquet(path)
