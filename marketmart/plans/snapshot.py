"""Maintain the SCD Type 2 company history table."""

from datetime import datetime

from pyspark.sql import DataFrame

from marketmart.functions.dates import timestamp_literal
from marketmart.models.companies import scd2_snapshot
from marketmart.runtime import run_concurrently
from marketmart.schemas import INPUTS
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Warehouse


def rejected_rows_table(warehouse: Warehouse) -> Table:
    schema = INPUTS["company_lists"] | {"reason": "string"}
    return warehouse.table("quarantine/company_rows", schema)


def apply_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Merge snapshots into the company history table, creating it on the first call.

    A backlog of snapshots is applied chronologically in one pass. The history table is the only
    state, so rerunning the same call resumes an interrupted run. Rejected rows are quarantined.
    """
    history = warehouse.company_history
    quarantine = rejected_rows_table(warehouse)
    merged, rejected = scd2_snapshot(history.read(), snapshots)
    run_concurrently(
        warehouse.spark,
        lambda: history.replace(merged),
        lambda: quarantine.replace(quarantine.read().unionByName(rejected).distinct()),
    )


def snapshot_seed(warehouse: Warehouse, clock: datetime) -> None:
    """Take a snapshot of the loaded company table."""
    companies = warehouse.companies.read()
    apply_snapshots(
        warehouse, companies.withColumn("snapshot_at", timestamp_literal(clock))
    )
