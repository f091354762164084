"""Entry points for running data quality checks and audits on a data directory."""

import json
from collections.abc import Callable, Sequence
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketmart.datasets import DATASETS, STOCKS, Dataset
from marketmart.functions.dates import timestamp_literal
from marketmart.ingest.documents import extract_valid_rows
from marketmart.models import staging
from marketmart.models.calendar import dim_time
from marketmart.models.companies import company_dimension, company_history
from marketmart.models.facts import full_fact
from marketmart.operators.rows import union_all
from marketmart.plans.facts import rows_after_high_water_mark
from marketmart.plans.queries import CUTOVER
from marketmart.quality import bars, checks, loads, reconcile, sketches
from marketmart.sources.inputs import input_path, read_input
from marketmart.sources.raw_zone import scan_raw_zone
from marketmart.sources.warehouse import Warehouse

MART_CHECKS = resources.files(__package__) / "mart_checks.json"


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 18 default staging, fact and dimension checks and return the persisted report."""
    tracked = read_input(spark, data_dir, "tracked_entities")
    report = _build_check_report(spark, data_dir, tracked, checks.CHECKS)
    return report.select(
        "model_name", "column_name", "check_name", "failures", "passed"
    )


def run_declared_checks(
    spark: SparkSession, data_dir: str, declared: Sequence[checks.Check] | None = None
) -> DataFrame:
    """Run the declared checks (default: ``mart_checks.json``) and return the persisted report."""
    if declared is None:
        declared = checks.parse_checks(
            json.loads(MART_CHECKS.read_text(encoding="utf-8"))
        )
    needs_tracked = any(check.universe for check in declared)
    tracked = read_input(spark, data_dir, "tracked_entities") if needs_tracked else None
    return _build_check_report(spark, data_dir, tracked, declared).drop(
        "column_name", "control_total"
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging and fact rows that fail not_null checks."""

    def find_violations(raw: DataFrame, dataset: Dataset) -> DataFrame:
        # A fact table has the rows and checked columns of its staging model, so one scan covers both.
        models = (dataset.staging_model, dataset.fact_model)
        null_checks = [
            c for c in checks.CHECKS if c.kind == checks.NOT_NULL and c.model in models
        ]
        return checks.check_not_null(full_fact(raw, dataset), null_checks).select(
            "model_name",
            "column_name",
            col(dataset.entity).alias("entity_id"),
            col(dataset.day).alias("record_date"),
        )

    return _audit_raw_tables(spark, data_dir, find_violations).drop("dataset")


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the raw tables."""
    return _audit_raw_tables(spark, data_dir, loads.repeated_keys)


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return untracked symbols and series that appear in the fact tables."""
    tracked = read_input(spark, data_dir, "tracked_entities")
    return _audit_raw_tables(
        spark,
        data_dir,
        lambda raw, dataset: loads.find_untracked_entities(raw, dataset, tracked),
    )


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct keys and first-seen keys per dataset and load date."""
    return _audit_raw_tables(spark, data_dir, loads.daily_load_counts)


def entity_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each tracked entity lags behind its table's latest date."""
    raw_tables = {
        dataset: read_input(spark, data_dir, dataset.raw_table) for dataset in DATASETS
    }
    return loads.compute_freshness(
        raw_tables, read_input(spark, data_dir, "tracked_entities")
    )


def incremental_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a full build with an incremental run from the table-wide high-water mark at ``CUTOVER``."""

    def find_drift(raw: DataFrame, dataset: Dataset) -> DataFrame:
        pre_cutover = raw.filter(col("loaded_at") < timestamp_literal(CUTOVER))
        high_water_mark = pre_cutover.agg(F.max("date")).first()[0]
        incremental_fact = rebuilt_fact = full_fact(raw, dataset)
        if high_water_mark is not None:
            new_rows = rows_after_high_water_mark(raw, dataset, high_water_mark)
            incremental_fact = full_fact(pre_cutover, dataset).unionByName(new_rows)
        return reconcile.find_fact_drift(rebuilt_fact, incremental_fact, dataset)

    return _audit_raw_tables(spark, data_dir, find_drift)


def reconcile_raw_zone_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw zone bars against already loaded bars, per symbol."""
    landed = extract_valid_rows(
        scan_raw_zone(spark, input_path(data_dir, "raw_objects")), STOCKS
    )
    loaded = staging.read_bars(spark, data_dir, volume=True)
    return reconcile.reconcile_landed_with_loaded(landed, loaded)


def bar_sanity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid staged bars and the rules they violate."""
    return bars.find_rule_violations(staging.read_bars(spark, data_dir, volume=True))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's ranges of missing trading days, for planning refetches."""
    return bars.trading_day_gaps(read_input(spark, data_dir, "stock_prices"))


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose close price changed between the first and latest load."""
    return loads.find_restated_closes(read_input(spark, data_dir, "stock_prices"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely bad ticks: closes above twice or below half the centered rolling median."""
    return bars.find_price_spikes(staging.read_priced_bars(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of five or more consecutive bars in which a symbol's close is unchanged."""
    return bars.find_stale_closes(staging.read_priced_bars(spark, data_dir))


def inferred_market_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dates marked as trading days in the calendar on which few or no symbols traded."""
    return bars.infer_closed_weekdays(read_input(spark, data_dir, "stock_prices"))


def bars_without_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per symbol, the bars an inner join to the company dimension would drop."""
    history = company_history(read_input(spark, data_dir, "company_lists"))
    return bars.find_orphan_bars(read_input(spark, data_dir, "stock_prices"), history)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's arrival delay distribution, for sizing lookbacks and backfills."""
    return _audit_raw_tables(spark, data_dir, loads.arrival_delays)


def spoiled_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return untracked IDs that differ from a tracked ID only in case or padding."""
    tracked = read_input(spark, data_dir, "tracked_entities")

    def find_malformed_ids(raw: DataFrame, dataset: Dataset) -> DataFrame:
        untracked = loads.find_untracked_entities(raw, dataset, tracked)
        return loads.suggest_tracked_matches(untracked, dataset, tracked)

    return _audit_raw_tables(spark, data_dir, find_malformed_ids)


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bar counts per load month and cumulatively, using persisted sketches."""
    raw = read_input(spark, data_dir, "stock_prices")
    sketch_table = sketches.store_monthly_sketches(Warehouse.temporary(spark), raw)
    return sketches.compute_coverage_growth(sketch_table.read())


def approx_raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and approximate distinct counts for every column of both raw tables."""

    def profile_table(raw: DataFrame, dataset: Dataset) -> DataFrame:
        return sketches.profile_columns(raw).select(
            lit(dataset.raw_table).alias("table_name"), "*"
        )

    return _audit_raw_tables(spark, data_dir, profile_table).drop("dataset")


def _build_check_report(
    spark: SparkSession,
    data_dir: str,
    tracked: DataFrame | None,
    wanted: Sequence[checks.Check],
) -> DataFrame:
    history = company_history(read_input(spark, data_dir, "company_lists"))
    models = {"dim_company": company_dimension(history), "dim_time": dim_time(spark)}
    for dataset in DATASETS:
        raw = read_input(spark, data_dir, dataset.raw_table)
        models[dataset.staging_model] = staging.stage(raw, dataset)
        models[dataset.fact_model] = full_fact(raw, dataset)
    warehouse = Warehouse.temporary(spark)
    return checks.run_checks(warehouse, models, tracked, date.today(), wanted).report


def _audit_raw_tables(
    spark: SparkSession, data_dir: str, audit: Callable[[DataFrame, Dataset], DataFrame]
) -> DataFrame:
    results = {
        d.name: audit(read_input(spark, data_dir, d.raw_table), d) for d in DATASETS
    }
    return union_all(
        df.select(lit(name).alias("dataset"), "*") for name, df in results.items()
    )
