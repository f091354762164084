"""Batched writes and parallel reads over JDBC."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, lit, when

from marketmart.schemas import Schema, to_ddl

SETTINGS_PREFIX = "spark.marketmart.jdbc."
BATCH_ROWS = 500


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: the URL, options such as credentials, and a connection limit."""

    url: str
    options: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 4

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database in ``spark.marketmart.jdbc.url``, ``.user``, ``.password`` and so on."""
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        connections = int(options.pop("connections", cls.connections))
        return cls(options.pop("url"), options, connections)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return an in-process Derby database for testing in local mode. It opens no port."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"a cluster needs a shared database: set {SETTINGS_PREFIX}url"
            )
        # Derby would otherwise leave a log file in the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.Writer.nullWriter"
        )
        return cls("jdbc:derby:memory:marketmart;create=true")


def write_jdbc(
    df: DataFrame,
    database: Database,
    table: str,
    batch_size: int = BATCH_ROWS,
    column_types: Schema | None = None,
) -> None:
    """Overwrite a table, preserving its column types if it already exists.

    A missing table is created with ``column_types``, using default types for the other columns.
    """
    options = {
        "batchsize": batch_size,
        "truncate": True,
        "numPartitions": database.connections,
    }
    split_dfs = [df]
    if column_types:
        options["createTableColumnTypes"] = to_ddl(column_types)
        if database.url.startswith("jdbc:derby:"):
            split_dfs = [df.limit(0), *_without_null_texts(df, column_types)]
    for index, split_df in enumerate(split_dfs):
        mode = "append" if index else "overwrite"
        split_df.write.options(**options).jdbc(
            database.url, table, mode, database.options
        )


def read_jdbc(
    spark: SparkSession,
    database: Database,
    table: str,
    date_col: str,
    date_range: tuple[date | None, date | None],
) -> DataFrame:
    """Read an entire table in parallel, splitting ``date_range`` into one partition per connection.

    ``date_col`` may be a date or timestamp column.
    """
    reader = spark.read.options(preferTimestampNTZ=True, fetchsize=10_000)
    df = reader.jdbc(database.url, table, properties=database.options)
    (start, end), n_partitions = date_range, database.connections
    if start == end or n_partitions == 1:
        return df
    bounds = [start + (end - start) * i // n_partitions for i in range(1, n_partitions)]
    bounds, column = [lit(b).cast(df.schema[date_col].dataType) for b in bounds], col(
        date_col
    )
    inner_predicates = [
        (column >= lower) & (column < upper) for lower, upper in pairwise(bounds)
    ]
    predicates = [
        column.isNull() | (column < bounds[0]),
        *inner_predicates,
        column >= bounds[-1],
    ]
    return reduce(lambda left, right: left.union(right), map(df.where, predicates))


def _without_null_texts(df: DataFrame, column_types: Schema) -> Iterator[DataFrame]:
    """Split rows by which declared string columns are null, dropping those columns from each split.

    Spark binds null strings as CLOB, which Derby rejects for VARCHAR. Omitted columns become null.
    """
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name in column_types
    ]
    null_pattern = concat_ws(",", *(when(isnull(name), name) for name in string_cols))
    for (null_cols,) in df.select(null_pattern).distinct().collect():
        yield df.filter(null_pattern == null_cols).drop(
            *filter(None, null_cols.split(","))
        )
