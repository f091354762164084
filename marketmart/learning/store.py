"""Persist small models and their evaluation metrics as queryable tables."""

import logging

from pyspark.sql import DataFrame

from marketmart.runtime import create_local_df
from marketmart.schemas import Schema
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def store_parameters(
    warehouse: Warehouse, model_name: str, rows: list[tuple], schema: Schema
) -> DataFrame:
    """Overwrite a model's parameter table and return the stored rows."""
    table = warehouse.table(f"models/{model_name}", schema)
    table.replace(create_local_df(warehouse.spark, rows, schema))
    return table.read()


def get_metrics_table(warehouse: Warehouse, model_name: str) -> Table:
    return warehouse.table(
        f"models/{model_name}_quality", {"measure": "string", "value": "double"}
    )


def report_metrics(
    warehouse: Warehouse, model_name: str, metrics: dict[str, float | None]
) -> None:
    """Log and store a model's evaluation metrics on held-out data."""
    log.info("held-out quality of %s: %s", model_name, metrics)
    rows = [
        (name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    table = get_metrics_table(warehouse, model_name)
    table.replace(create_local_df(warehouse.spark, rows, table.schema))
