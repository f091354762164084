"""Queries that build each model from a data directory and return its published form."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from marketmart.datasets import DATASETS, ECON, STOCKS, Dataset
from marketmart.ingest.seed import parse_seed
from marketmart.models import calendar, companies, staging
from marketmart.operators.rows import latest_n_per_key
from marketmart.plans.facts import build_fact
from marketmart.sources.catalog import create_view
from marketmart.sources.inputs import read_input
from marketmart.sources.warehouse import Warehouse

FEED_WINDOW = 365


def stg_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded bar per symbol and day via a view on the raw table."""
    return _staging_view(spark, data_dir, STOCKS)


def stg_econ_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently loaded value per series and day via a view on the raw table."""
    return _staging_view(spark, data_dir, ECON)


def fct_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the price fact table: bars, changes, returns and 5- and 20-bar averages."""
    return _stored_fact(spark, data_dir, STOCKS)


def fct_econ_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the macro fact table: observations and changes from the previous value."""
    return _stored_fact(spark, data_dir, ECON)


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the company dimension: every version with its key and validity interval."""
    history = companies.company_history(read_input(spark, data_dir, "company_lists"))
    table = Warehouse.temporary(spark).dim_company
    table.replace(companies.company_dimension(history))
    return table.read()


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar dimension with daily price and macro fact row counts.

    Fact dates outside the calendar appear with null attributes; an inner join would drop them.
    """
    coverage = calendar.dim_time(spark)
    for dataset in DATASETS:
        raw = read_input(spark, data_dir, dataset.raw_table).filter(
            col("date").isNotNull()
        )
        keys = raw.select(dataset.entity, col("date").alias("date_day")).distinct()
        counts = keys.groupBy("date_day").agg(
            count("*").alias(f"n_{dataset.name}_rows")
        )
        coverage = coverage.join(counts, "date_day", "full")
    return coverage.fillna(0, [f"n_{dataset.name}_rows" for dataset in DATASETS])


def detect_company_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next snapshot by comparing the seed with each symbol's current attributes."""
    seed, _ = parse_seed(read_input(spark, data_dir, "company_csv"))
    current = companies.current_companies(read_input(spark, data_dir, "company_lists"))
    return companies.detect_changes(seed, current)


def latest_econ_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 365 readings per series, matching the macro feed's request window."""
    return latest_n_per_key(
        staging.read_readings(spark, data_dir), *ECON.key, FEED_WINDOW
    )


def _staging_view(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    read_input(spark, data_dir, dataset.raw_table).createOrReplaceTempView(
        dataset.raw_table
    )
    query = staging.staging_view_sql(dataset, dataset.raw_table)
    create_view(spark, dataset.staging_model, query, temporary=True)
    return spark.table(dataset.staging_model)


def _stored_fact(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    table = Warehouse.temporary(spark).fact(dataset)
    build_fact(table, read_input(spark, data_dir, dataset.raw_table), dataset)
    return table.read().select(*dataset.fact_schema)
