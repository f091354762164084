"""Entry points that run the batch jobs end to end on a data directory.

Each builds its own temporary warehouse and returns the data it wrote. Jobs that maintain a fact
table first build it from the loads before ``CUTOVER`` and then apply the remaining loads.
"""

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, md5

from marketmart.datasets import DATASETS, ECON, STOCKS, Dataset
from marketmart.functions.dates import timestamp_literal
from marketmart.ingest.documents import extract_valid_rows
from marketmart.models import staging
from marketmart.models.companies import company_dimension, company_history
from marketmart.models.facts import full_fact
from marketmart.operators.key_sets import KeySet
from marketmart.operators.rows import dedup_latest, union_all
from marketmart.plans import extract, facts, refresh
from marketmart.plans.compact import compact_raw_table
from marketmart.plans.consolidate import consolidate
from marketmart.plans.daily import DailyJob
from marketmart.plans.load import import_raw_table, load_seed, reload_raw_table
from marketmart.plans.snapshot import apply_snapshots
from marketmart.runtime import materialize, run_concurrently
from marketmart.schemas import Schema
from marketmart.sources.inputs import input_path, read_input
from marketmart.sources.jdbc import Database
from marketmart.sources.raw_zone import scan_raw_zone
from marketmart.sources.warehouse import Warehouse

CUTOVER = datetime(2026, 5, 1)


def extract_stock_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the price feed's accepted responses; return one row per landed document."""
    return _run_extract(spark, data_dir, STOCKS)


def extract_econ_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the macro feed's accepted responses; return one row per landed document."""
    return _run_extract(spark, data_dir, ECON)


def extract_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracked entities that succeeded, failed or had no response in each run."""
    return extract.summarize_extracts(
        Warehouse.temporary(spark),
        read_input(spark, data_dir, "feed_responses"),
        read_input(spark, data_dir, "tracked_entities"),
    )


def load_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw price table from the raw zone; return one row per bar in a valid document."""
    return _run_load(spark, data_dir, STOCKS)


def load_econ_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw macro table from the raw zone; return one row per observation with a value."""
    return _run_load(spark, data_dir, ECON)


def load_company_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company table from the seed file; return one row per well-formed line."""
    warehouse = Warehouse.temporary(spark)
    load_seed(warehouse, input_path(data_dir, "company_csv"))
    return warehouse.companies.read()


def snapshot_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the company history from the first snapshot, then merge the later snapshots."""
    warehouse = Warehouse.temporary(spark)
    snapshots = read_input(spark, data_dir, "company_lists")
    first_snapshot_at = timestamp_literal(
        snapshots.agg(F.min("snapshot_at")).first()[0] or datetime.min
    )
    apply_snapshots(
        warehouse, snapshots.filter(col("snapshot_at") == first_snapshot_at)
    )
    apply_snapshots(warehouse, snapshots.filter(col("snapshot_at") > first_snapshot_at))
    return warehouse.company_history.read()


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline; return each relation's row count, total and check failures."""
    warehouse = Warehouse.temporary(spark)
    check_result = refresh.refresh(
        warehouse,
        raw_root=input_path(data_dir, "raw_objects"),
        seed_path=input_path(data_dir, "company_csv"),
        tracked=read_input(spark, data_dir, "tracked_entities"),
        clock=datetime.now(),
    )
    return refresh.summarize_relations(warehouse, check_result.report)


def scheduled_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every logged run date; return the warehouse state after each run."""
    job = DailyJob(
        Warehouse.temporary(spark),
        responses=read_input(spark, data_dir, "feed_responses"),
        tracked=read_input(spark, data_dir, "tracked_entities"),
        seed_path=input_path(data_dir, "company_csv"),
        free_superseded=True,
        retry_delay_seconds=1,
    )
    job.catch_up()
    return job.run_log.read().drop("n_failed_entities", "checks_passed")


def attach_published_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema twice, attach it using only its path, and return monthly totals."""
    warehouse = Warehouse.temporary(spark)
    _publish_inputs(
        warehouse, data_dir, lambda ts_col: col(ts_col) < timestamp_literal(CUTOVER)
    )
    _publish_inputs(warehouse, data_dir, lambda _: lit(True))
    warehouse.free_superseded()
    attached_prefix = f"{warehouse.schema_prefix}attached_"
    return refresh.compute_monthly_totals(
        refresh.attach(spark, warehouse.root, attached_prefix)
    )


def consolidate_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the raw zone into one loadable document per entity; return a row for each."""
    documents = scan_raw_zone(spark, input_path(data_dir, "raw_objects"))
    return consolidate(Warehouse.temporary(spark), documents)


def incremental_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the price fact table using a table-wide high-water mark."""
    return _run_incremental(spark, data_dir, STOCKS, facts.advance_fact)


def incremental_econ_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the macro fact table using a table-wide high-water mark."""
    return _run_incremental(spark, data_dir, ECON, facts.advance_fact)


def per_symbol_incremental_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the price fact table using a high-water mark per symbol."""
    return _run_incremental(spark, data_dir, STOCKS, facts.advance_per_entity)


def per_series_incremental_econ(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the macro fact table using a high-water mark per series."""
    return _run_incremental(spark, data_dir, ECON, facts.advance_per_entity)


def upsert_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected bars; return the price fact rows with their merge action."""
    raw = staging.filter_non_null_keys(
        read_input(spark, data_dir, "stock_prices"), STOCKS
    )
    before_cutover = col("loaded_at") < timestamp_literal(CUTOVER)
    table = Warehouse.temporary(spark).fact(STOCKS)
    facts.build_fact(table, raw.filter(before_cutover), STOCKS)
    is_changed = col("run_no") > table.version().number
    changes = facts.merge_into_fact(
        table, staging.bars(raw.filter(~before_cutover)), STOCKS
    )
    inserted_keys = KeySet.of(changes.filter(col("change") == "inserted"), STOCKS.key)
    merged = table.read()
    rows_by_action = {
        "unchanged": merged.filter(~is_changed),
        "inserted": inserted_keys.inside(merged.filter(is_changed)),
        "updated": inserted_keys.outside(merged.filter(is_changed)),
    }
    return union_all(
        df.select(*STOCKS.fact_schema, lit(action).alias("merge_action"))
        for action, df in rows_by_action.items()
    )


def upsert_econ_from_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed documents; return the macro fact rows with each value's merge action."""
    table = Warehouse.temporary(spark).fact(ECON)
    facts.overwrite_fact(table, staging.read_readings(spark, data_dir), ECON)
    landed = extract_valid_rows(
        scan_raw_zone(spark, input_path(data_dir, "raw_objects")), ECON
    )
    incoming = staging.rename_staging_columns(
        landed.drop("object_key", "modified_at"), ECON
    )
    changes = facts.merge_into_fact(
        table, dedup_latest(incoming, ECON.key, ["extract_date"]), ECON
    )
    actions = changes.filter(col("change") != "repaired").select(*ECON.key, "change")
    merge_action = coalesce("change", lit("kept")).alias("merge_action")
    return (
        table.read()
        .join(actions, ECON.key, "left")
        .select(*ECON.fact_schema, merge_action)
    )


def backfill_price_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 3, 1),
    last: date = date(2026, 4, 30),
) -> DataFrame:
    """Return the price fact table after backfilling a date range from all loads."""
    raw = read_input(spark, data_dir, "stock_prices")
    table = Warehouse.temporary(spark).fact(STOCKS)
    facts.build_fact(
        table, raw.filter(col("loaded_at") < timestamp_literal(CUTOVER)), STOCKS
    )
    facts.backfill_fact(table, raw, STOCKS, first, last)
    is_rebuilt = col("run_no") == table.version().number
    return table.read().select(*STOCKS.fact_schema, is_rebuilt.alias("rebuilt"))


def compact_raw_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw price table with consecutive loads of unchanged bars deduplicated."""
    raw = read_input(spark, data_dir, "stock_prices")
    return compact_raw_table(Warehouse.temporary(spark), raw, STOCKS).read()


def compact_raw_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw macro table with consecutive loads of unchanged values deduplicated."""
    raw = read_input(spark, data_dir, "econ_indicators")
    return compact_raw_table(Warehouse.temporary(spark), raw, ECON).read()


def _publish_inputs(
    warehouse: Warehouse, data_dir: str, row_filter: Callable[[str], Column]
) -> None:
    """Rebuild all models from input rows whose timestamp column satisfies ``row_filter``."""

    def read_filtered(name: str, ts_col: str = "loaded_at") -> DataFrame:
        return read_input(warehouse.spark, data_dir, name).filter(row_filter(ts_col))

    history = company_history(read_filtered("company_lists", "snapshot_at"))
    import_tasks = [
        partial(import_raw_table, warehouse, d, read_filtered(d.raw_table))
        for d in DATASETS
    ]
    run_concurrently(
        warehouse.spark,
        *import_tasks,
        partial(warehouse.company_history.replace, history),
    )
    refresh.build_models(warehouse, facts.build_fact)


def _run_extract(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    dataset_filter = col("dataset") == dataset.name
    responses = read_input(spark, data_dir, "feed_responses").filter(dataset_filter)
    tracked = read_input(spark, data_dir, "tracked_entities")
    extract.extract_feed(
        warehouse, dataset, responses, tracked, extract.get_run_dates(responses)
    )
    documents = warehouse.raw_zone(dataset).read()
    return documents.select(
        "object_key",
        "extract_date",
        col("entity_id").alias(dataset.entity),
        "response_id",
        "fetched_at",
        md5("body").alias("payload_md5"),
    )


def _run_load(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    reload_raw_table(
        warehouse, dataset, scan_raw_zone(spark, input_path(data_dir, "raw_objects"))
    )
    raw = warehouse.raw_table(dataset).read()
    return raw.select(
        "object_key", dataset.entity, "date", *dataset.raw_values, "extract_date"
    )


def _run_incremental(
    spark: SparkSession, data_dir: str, dataset: Dataset, advance: refresh.FactWriter
) -> DataFrame:
    raw = read_input(spark, data_dir, dataset.raw_table)
    table = Warehouse.temporary(spark).fact(dataset)
    advance(table, raw.filter(col("loaded_at") < timestamp_literal(CUTOVER)), dataset)
    advance(table, raw, dataset)
    return table.read()
