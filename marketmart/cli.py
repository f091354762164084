"""Run the warehouse's jobs and queries. The exit status is 1 when a run reports failure."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

from marketmart.datasets import DATASETS
from marketmart.plans import facts, refresh
from marketmart.plans.consolidate import consolidate, consolidated_zone
from marketmart.plans.daily import DailyJob
from marketmart.plans.export import MART_TYPES, export_marts, export_raw_table
from marketmart.plans.extract import extract_feed
from marketmart.plans.load import load_seed, reload_raw_table
from marketmart.plans.snapshot import snapshot_seed
from marketmart.quality import checks
from marketmart.registry import QUERIES
from marketmart.runtime import build_session
from marketmart.sources import files
from marketmart.sources.inputs import input_path, read_input
from marketmart.sources.jdbc import BATCH_ROWS, SETTINGS_PREFIX, Database
from marketmart.sources.raw_zone import scan_raw_zone
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming.prices import stage_loose_price_files
from marketmart.streaming.queries import STREAMS

Options = argparse.Namespace
DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}
FACT_WRITERS = {
    "advance": facts.advance_fact,
    "per-entity": facts.advance_per_entity,
    "merge": facts.merge_pending_extracts,
    "rebuild": facts.build_fact,
}


def run_daily(warehouse: Warehouse, options: Options) -> bool:
    """Run the extract, load, snapshot, fact update and data quality steps for one run date."""
    job = DailyJob(
        warehouse,
        responses=read_input(warehouse.spark, options.data, "feed_responses"),
        tracked=read_input(warehouse.spark, options.data, "tracked_entities"),
        seed_path=options.seed or input_path(options.data, "company_csv"),
        write_fact=FACT_WRITERS[options.facts],
        load_new_only=options.new_only,
        checks=options.checks,
        free_superseded=options.free_superseded,
    )
    return job.catch_up() if options.catch_up else job.run(options.run_date)


def run_refresh(warehouse: Warehouse, options: Options) -> bool:
    """Rebuild and validate the whole warehouse from a raw zone and a seed."""
    result = refresh.refresh(
        warehouse,
        raw_root=options.raw_root or input_path(options.data, "raw_objects"),
        seed_path=options.seed or input_path(options.data, "company_csv"),
        tracked=read_input(warehouse.spark, options.data, "tracked_entities"),
        clock=options.clock,
        checks=options.checks,
    )
    return result.ok


def run_extract(warehouse: Warehouse, options: Options) -> bool:
    """Validate one feed's responses for a run date and land them in the raw zone."""
    responses = read_input(warehouse.spark, options.data, "feed_responses")
    tracked_entities = read_input(warehouse.spark, options.data, "tracked_entities")
    dataset = DATASETS_BY_NAME[options.dataset]
    return extract_feed(
        warehouse, dataset, responses, tracked_entities, [options.run_date]
    ).ok


def run_load(warehouse: Warehouse, options: Options) -> bool:
    """Reload a raw table from the warehouse's raw or consolidated zone, or an external raw zone."""
    dataset = DATASETS_BY_NAME[options.dataset]
    if options.raw_root:
        documents = scan_raw_zone(warehouse.spark, options.raw_root)
    elif options.consolidated:
        if not consolidated_zone(warehouse).exists():
            raise SystemExit("this warehouse has no consolidated zone")
        documents = consolidated_zone(warehouse).read()
    else:
        documents = warehouse.raw_zone(dataset).read()
    reload_raw_table(warehouse, dataset, documents, options.clock, options.strict)
    refresh.publish(warehouse)
    return True


def run_consolidate(warehouse: Warehouse, options: Options) -> bool:
    """Consolidate a raw zone into one document per entity, stored in the warehouse."""
    consolidate(warehouse, scan_raw_zone(warehouse.spark, options.raw_root))
    return True


def run_attach(warehouse: Warehouse, options: Options) -> bool:
    """Register an existing warehouse's tables in the session catalog and optionally query them."""
    refresh.attach(warehouse.spark, warehouse.root, warehouse.schema_prefix)
    if options.sql:
        warehouse.spark.sql(options.sql).show(truncate=False)
    return True


def run_snapshot(warehouse: Warehouse, options: Options) -> bool:
    """Load the company seed and merge it into the company history."""
    load_seed(warehouse, options.seed)
    snapshot_seed(warehouse, options.clock)
    refresh.publish(warehouse)
    return True


def run_build(warehouse: Warehouse, options: Options) -> bool:
    """Update the fact and dimension tables from the raw tables and the company history."""
    refresh.build_models(warehouse, FACT_WRITERS[options.facts])
    return True


def run_check(warehouse: Warehouse, options: Options) -> bool:
    """Run all data quality checks on the stored models."""
    refresh.publish(warehouse)
    tracked_entities = read_input(warehouse.spark, options.data, "tracked_entities")
    return refresh.check_models(
        warehouse, tracked_entities, options.run_date, options.checks
    ).ok


def run_backfill(warehouse: Warehouse, options: Options) -> bool:
    """Backfill a date range of a fact table from its raw table."""
    dataset = DATASETS_BY_NAME[options.dataset]
    raw = warehouse.raw_table(dataset).read()
    facts.backfill_fact(
        warehouse.fact(dataset), raw, dataset, options.first, options.last
    )
    refresh.publish(warehouse)
    return True


def run_export(warehouse: Warehouse, options: Options) -> bool:
    """Export a raw table to the SQL database configured in the Spark session."""
    dataset = DATASETS_BY_NAME[options.dataset]
    raw = warehouse.raw_table(dataset).read().select(*dataset.raw_schema)
    column_types = options.types.get(dataset.raw_table)
    export_raw_table(
        raw, dataset, _database(warehouse), options.batch_rows, column_types
    )
    return True


def run_export_marts(warehouse: Warehouse, options: Options) -> bool:
    """Export both facts and the company dimension via JDBC; fail if a row doesn't fit its types."""
    marts = {
        d.fact_model: warehouse.fact(d).read().select(*d.fact_schema) for d in DATASETS
    }
    marts["dim_company"] = warehouse.dim_company.read()
    export_summary = export_marts(
        warehouse, marts, _database(warehouse), options.types, options.batch_rows
    )
    return export_summary.filter("n_rejected > 0").isEmpty()


def run_stream(warehouse: Warehouse, options: Options) -> bool:
    """Run a stream until it has caught up, or indefinitely if a trigger interval is set."""
    job = STREAMS[options.stream].connect(warehouse, options.data)
    job.start(options.interval).awaitTermination()
    return True


def run_stream_zone(warehouse: Warehouse, options: Options) -> bool:
    """Stream a raw zone's individual JSON price files into staged bars."""
    stage_loose_price_files(warehouse, options.zone).start(
        options.interval
    ).awaitTermination()
    return True


def _database(warehouse: Warehouse) -> Database:
    database = Database.from_settings(warehouse.spark)
    if database is None:
        raise SystemExit(f"set {SETTINGS_PREFIX}url")
    return database


def json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def checks_file(path: str) -> list[checks.Check]:
    return checks.parse_checks(json_file(path))


# Maps each command to its handler and arguments, excluding the shared warehouse options.
JOBS = {
    "daily": (
        run_daily,
        "--data --seed --run-date --catch-up --new-only --facts --checks --free-superseded",
    ),
    "refresh": (run_refresh, "--data --raw-root --seed --clock --checks"),
    "extract": (run_extract, "dataset --data --run-date"),
    "load": (run_load, "dataset --raw-root --consolidated --clock --strict"),
    "consolidate": (run_consolidate, "raw_root"),
    "snapshot": (run_snapshot, "seed --clock"),
    "build": (run_build, "--facts"),
    "check": (run_check, "--data --run-date --checks"),
    "attach": (run_attach, "--sql"),
    "backfill": (run_backfill, "dataset first last"),
    "export": (run_export, "dataset --batch-rows --types"),
    "export-marts": (run_export_marts, "--batch-rows --types"),
    "stream": (run_stream, "stream --data --interval"),
    "stream-zone": (run_stream_zone, "zone --interval"),
}


def build_parser() -> argparse.ArgumentParser:
    parse_date = date.fromisoformat
    argument_specs = {
        "dataset": dict(choices=DATASETS_BY_NAME),
        "stream": dict(choices=STREAMS),
        "seed": dict(help="company CSV file or folder"),
        "raw_root": dict(help="raw zone, as loose JSON files or packed Parquet"),
        "zone": dict(help="raw zone of loose JSON files"),
        "first": dict(type=parse_date, help="first date of the range"),
        "last": dict(type=parse_date, help="last date of the range"),
        "--warehouse": dict(required=True, help="root folder of the warehouse"),
        "--schema-prefix": dict(
            default="", help="put before the catalog's schema names"
        ),
        "--data": dict(required=True, help="folder of the input tables"),
        "--raw-root": dict(help="raw zone, as loose JSON files or packed Parquet"),
        "--seed": dict(
            help="company CSV file or folder (default: company_csv in --data)"
        ),
        "--run-date": dict(
            type=parse_date, default=date.today(), help="default: today"
        ),
        "--clock": dict(
            type=datetime.fromisoformat, default=datetime.now(), help="default: now"
        ),
        "--catch-up": dict(
            action="store_true", help="do every run since the last finished one"
        ),
        "--new-only": dict(
            action="store_true", help="load only the run's own documents"
        ),
        "--facts": dict(
            choices=FACT_WRITERS, default="advance", help="how to update the facts"
        ),
        "--checks": dict(
            type=checks_file, default=checks.CHECKS, help="JSON file of checks by id"
        ),
        "--free-superseded": dict(
            action="store_true", help="delete this call's replaced writes"
        ),
        "--consolidated": dict(action="store_true", help="load the consolidated zone"),
        "--sql": dict(help="a statement whose result to show"),
        "--types": dict(
            type=json_file, default=MART_TYPES, help="JSON file of types by table"
        ),
        "--strict": dict(action="store_true", help="fail if any file is invalid"),
        "--batch-rows": dict(type=int, default=BATCH_ROWS, help="rows per insert"),
        "--interval": dict(help="time between micro-batches, such as '1 minute'"),
    }
    parser = argparse.ArgumentParser("marketmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the queries.")
    query_parser = subparsers.add_parser(
        "query", help="Show or save the result of a query."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("--data", **argument_specs["--data"])
    query_parser.add_argument(
        "--output", help="new folder to save the result in, as Parquet"
    )
    for name, (job, job_arguments) in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in (*job_arguments.split(), "--warehouse", "--schema-prefix"):
            job_parser.add_argument(argument, **argument_specs[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig()
    logging.getLogger("marketmart").setLevel(logging.INFO)
    spark = build_session()
    if options.command == "query":
        result = QUERIES[options.name](spark, options.data)
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show(truncate=False)
        return 0

    job, _ = JOBS[options.command]
    warehouse = Warehouse(
        spark, files.qualify_path(spark, options.warehouse), options.schema_prefix
    )
    return 0 if job(warehouse, options) else 1
