"""Full refresh job and the pipeline stages it shares with the daily run."""

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from marketmart.datasets import DATASETS, Dataset
from marketmart.models.calendar import dim_time
from marketmart.models.companies import company_dimension
from marketmart.models.staging import staging_view_sql
from marketmart.operators.rows import union_all
from marketmart.plans.facts import build_fact
from marketmart.plans.load import load_seed, reload_raw_table
from marketmart.plans.snapshot import snapshot_seed
from marketmart.quality.checks import (
    CHECKS,
    Check,
    CheckRunResult,
    control_total,
    run_checks,
    validate_check_definitions,
)
from marketmart.runtime import run_concurrently
from marketmart.sources import catalog, files
from marketmart.sources.raw_zone import scan_raw_zone
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Warehouse

FactWriter = Callable[[Table, DataFrame, Dataset], None]

MODEL_DATES = {
    **{model: d.day for d in DATASETS for model in (d.staging_model, d.fact_model)},
    "dim_company": "valid_from",
    "dim_time": "date_day",
}


def refresh(
    warehouse: Warehouse,
    raw_root: str,
    seed_path: str,
    tracked: DataFrame,
    clock: datetime,
    checks: Sequence[Check] = CHECKS,
) -> CheckRunResult:
    """Load the raw zone and seed, snapshot the seed, rebuild all models and run quality checks.

    Tables remain published if a check fails; the failure is reported in the result.
    """
    validate_checks(warehouse, checks)
    spark = warehouse.spark
    documents = scan_raw_zone(spark, raw_root)

    def load_and_snapshot_seed() -> None:
        load_seed(warehouse, seed_path)
        snapshot_seed(warehouse, clock)

    load_tasks = [
        partial(reload_raw_table, warehouse, d, documents, clock) for d in DATASETS
    ]
    run_concurrently(spark, *load_tasks, load_and_snapshot_seed)
    build_models(warehouse, build_fact)
    return check_models(warehouse, tracked, clock.date(), checks)


def build_models(warehouse: Warehouse, write_fact: FactWriter) -> None:
    """Write the fact and dimension tables, then publish all relations to the catalog."""
    spark = warehouse.spark
    fact_tasks = [
        partial(
            write_fact,
            warehouse.fact(dataset),
            warehouse.raw_table(dataset).read(),
            dataset,
        )
        for dataset in DATASETS
    ]
    run_concurrently(
        spark,
        *fact_tasks,
        lambda: warehouse.dim_company.replace(
            company_dimension(warehouse.company_history.read())
        ),
        lambda: warehouse.dim_time.replace(dim_time(spark)),
    )
    publish(warehouse)


def publish(warehouse: Warehouse) -> None:
    """Register the stored tables in the catalog and create staging views over the raw tables."""
    spark = warehouse.spark
    for schema_name in ("staging", "analytics"):
        # Dropping a schema deletes its location, so keep that separate from the table data.
        location = f"{warehouse.root}/catalog/{schema_name}"
        catalog.create_schema(spark, warehouse.schema_prefix + schema_name, location)
    named_tables = [
        (table, warehouse.catalog_name(table)) for table in _stored_relations(warehouse)
    ]
    run_concurrently(
        spark,
        *(partial(catalog.register_table, table, name) for table, name in named_tables),
    )
    for dataset in DATASETS:
        view_sql = staging_view_sql(
            dataset, warehouse.catalog_name(warehouse.raw_table(dataset))
        )
        catalog.create_view(spark, _view_name(warehouse, dataset), view_sql)


def attach(spark: SparkSession, location: str, schema_prefix: str = "") -> Warehouse:
    """Register an existing warehouse in this session's catalog without reading or copying data."""
    warehouse = Warehouse(spark, files.qualify_path(spark, location), schema_prefix)
    if not any(table.exists() for table in _stored_relations(warehouse)):
        raise FileNotFoundError(f"there is no warehouse at {location}")
    publish(warehouse)
    return warehouse


def relations(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the stored tables and published staging views, keyed by name."""
    tables = {table.name: table.read() for table in _stored_relations(warehouse)}
    views = {
        d.staging_model: warehouse.spark.table(_view_name(warehouse, d))
        for d in DATASETS
    }
    return tables | views


def validate_checks(warehouse: Warehouse, checks: Sequence[Check]) -> None:
    """Validate check definitions against the model schemas so a misconfigured run fails fast."""
    view_columns = {d.staging_model: [*d.key, *d.values, "loaded_at"] for d in DATASETS}
    validate_check_definitions(
        checks,
        {table.name: table.schema for table in _stored_relations(warehouse)}
        | view_columns,
    )


def check_models(
    warehouse: Warehouse,
    tracked: DataFrame,
    run_date: date,
    checks: Sequence[Check] = CHECKS,
) -> CheckRunResult:
    return run_checks(
        warehouse, relations(warehouse), tracked, run_date, checks, totals=True
    )


def compute_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Compute each model's monthly row count and control total, reading through the catalog."""
    return union_all(
        warehouse.spark.table(f"{warehouse.schema_prefix}analytics.{name}")
        .groupBy(
            lit(name).alias("table_name"), trunc(date_col, "month").alias("month_start")
        )
        .agg(count("*").alias("n_rows"), control_total(name))
        for name, date_col in MODEL_DATES.items()
    )


def summarize_relations(warehouse: Warehouse, report: DataFrame) -> DataFrame:
    """Return the row count, control total and check failure count of each published relation.

    Relations whose row count and control total are already in ``report`` are not rescanned.
    """
    reported_stats = report.selectExpr(
        "model_name AS table_name", "n_rows", "control_total"
    )
    reported_stats = reported_stats.dropna().distinct()
    reported_tables = {name for (name, _, _) in reported_stats.collect()}
    stats = [
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            control_total(name),
        )
        for name, df in relations(warehouse).items()
        if name not in reported_tables
    ]
    stats = union_all([reported_stats, *stats]).withColumn("failures", lit(0))
    failures = report.select(col("model_name").alias("table_name"), "failures")
    combined = stats.unionByName(failures, allowMissingColumns=True)
    totals = [
        F.sum(name).alias(name) for name in ("n_rows", "control_total", "failures")
    ]
    return combined.groupBy("table_name").agg(*totals)


def _stored_relations(warehouse: Warehouse) -> list[Table]:
    return [
        *map(warehouse.raw_table, DATASETS),
        *map(warehouse.fact, DATASETS),
        warehouse.companies,
        warehouse.company_history,
        warehouse.dim_company,
        warehouse.dim_time,
    ]


def _view_name(warehouse: Warehouse, dataset: Dataset) -> str:
    return f"{warehouse.schema_prefix}analytics.{dataset.staging_model}"
