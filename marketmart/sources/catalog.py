"""Register warehouse tables and views in the Spark catalog so they can be queried with SQL."""

import uuid

from pyspark.sql import SparkSession

from marketmart.schemas import to_ddl
from marketmart.sources.tables import Table


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_quote_literal(location)}")


def register_table(table: Table, name: str) -> None:
    """Register the current table version under a qualified name without copying or deleting data.

    Each data directory becomes a partition of a new external table, and ``name`` is a view that
    switches to it atomically. Partitioned tables expose a ``period`` column for partition pruning.
    """
    spark, (schema, _, table_name) = table.spark, name.rpartition(".")
    old_tables = spark.sql(
        f"SHOW TABLES IN {schema} LIKE '{table_name}__pieces_*'"
    ).collect()
    external_table = f"{name}__pieces_{uuid.uuid4().hex[:8]}"
    spark.sql(
        f"CREATE TABLE {external_table} ({to_ddl(table.schema)}, period string, piece int) USING parquet "
        f"PARTITIONED BY (period, piece) LOCATION {_quote_literal(f'{table.path}/catalog')}"
    )
    partition_specs = [
        f"PARTITION (period = {_quote_literal(period)}, piece = {index}) "
        f"LOCATION {_quote_literal(f'{table.path}/{data_dir}')}"
        for period, data_dirs in table.version().folders.items()
        for index, data_dir in enumerate(data_dirs)
    ]
    if partition_specs:
        spark.sql(f"ALTER TABLE {external_table} ADD {' '.join(partition_specs)}")
    excluded_columns = "piece" if table.partitioning else "period, piece"
    create_view(
        spark, name, f"SELECT * EXCEPT ({excluded_columns}) FROM {external_table}"
    )
    for old_table in old_tables:
        spark.sql(f"DROP TABLE {schema}.{old_table.tableName}")


def create_view(
    spark: SparkSession, name: str, query: str, temporary: bool = False
) -> None:
    """Create or replace a view from SQL text, so its sources are resolved on every read."""
    spark.sql(
        f"CREATE OR REPLACE {'TEMPORARY ' if temporary else ''}VIEW {name} AS {query}"
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
