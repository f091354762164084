"""End-to-end tests for the daily job, full refresh and export."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest

from marketmart.cli import main
from marketmart.datasets import DATASETS, STOCKS
from marketmart.ingest.seed import HEADER
from marketmart.models.facts import full_fact
from marketmart.plans import daily, refresh
from marketmart.plans.facts import merge_pending_extracts
from marketmart.quality.checks import Check, reports_table
from marketmart.runtime import materialize
from marketmart.sources.inputs import input_path, read_input
from marketmart.sources.jdbc import Database
from marketmart.sources.tables import Table
from tests.support import (
    assert_same_rows,
    make_econ_document,
    run_reference_sql,
    make_input_df,
    make_price_document,
    collect_sorted_rows,
    write_inputs,
)

TRACKED_ENTITIES = [("A", "stocks", "Tech"), ("S", "econ", "Spread")]
PRICE_DOCUMENT = make_price_document({"2026-07-07": "10", "2026-07-08": "20"})
ECON_DOCUMENT = make_econ_document([("2026-07-07", "1.5")])


def make_daily_job(warehouse, data_dir, **job_options):
    return daily.DailyJob(
        warehouse,
        read_input(warehouse.spark, data_dir, "feed_responses"),
        read_input(warehouse.spark, data_dir, "tracked_entities"),
        input_path(data_dir, "company_csv"),
        retry_delay_seconds=0,
        **job_options,
    )


@pytest.fixture
def clean_dir(tmp_path):
    responses = [
        (1, "stocks", "2026-07-08", "A", PRICE_DOCUMENT, 200, "2026-07-08 18:00"),
        (2, "econ", "2026-07-08", "S", ECON_DOCUMENT, 200, "2026-07-08 18:00"),
    ]
    return write_inputs(
        tmp_path / "clean",
        feed_responses=responses,
        tracked_entities=TRACKED_ENTITIES,
        company_csv=[(1, "A,Name,Tech,Chips,Mid")],
    )


def test_catch_up_recovers_from_interrupted_commits(warehouse, odd_dir, monkeypatch):
    original_point_to = Table._point_to
    failure_points = {("stock_prices", 1), ("fct_econ_readings", 2), ("runs", 3)}

    def commit_or_interrupt(table, version):
        commit_key = (table.name, version.number)
        if commit_key in failure_points:
            failure_points.remove(commit_key)
            raise InterruptedError
        original_point_to(table, version)

    monkeypatch.setattr(Table, "_point_to", commit_or_interrupt)
    job = make_daily_job(warehouse, odd_dir, retries=0)
    while failure_points:
        with pytest.raises(InterruptedError):
            job.catch_up()
    assert not job.catch_up()
    expected = run_reference_sql("scheduled_daily_runs", odd_dir)
    assert_same_rows(job.run_log.read().select(expected.column_names), expected)
    checks_per_run = reports_table(warehouse).read().groupBy("run_date").count()
    assert collect_sorted_rows(checks_per_run, "count") == [(18,)] * 3


@pytest.mark.parametrize("new_only", [False, True])
def test_incremental_fact_merges_match_full_rebuild(warehouse, odd_dir, new_only):
    job_options = {"load_new_only": new_only, "free_superseded": True}
    job = make_daily_job(
        warehouse, odd_dir, write_fact=merge_pending_extracts, **job_options
    )
    job.catch_up()
    row_count_columns = ["run_date", "dataset", "raw_rows"]
    expected = run_reference_sql("scheduled_daily_runs", odd_dir).select(
        row_count_columns
    )
    assert_same_rows(job.run_log.read().select(row_count_columns), expected)
    for dataset in DATASETS:
        rebuilt_df = full_fact(warehouse.raw_table(dataset).read(), dataset)
        published_df = warehouse.spark.table(f"analytics.{dataset.fact_model}")
        assert_same_rows(published_df.drop("run_no", "period"), rebuilt_df)
        assert warehouse.raw_table(dataset).unused_folders() == []


def test_late_response_for_completed_run_is_merged_into_fact(
    spark, warehouse, clean_dir
):
    job = make_daily_job(
        warehouse, clean_dir, write_fact=merge_pending_extracts, load_new_only=True
    )
    job.catch_up()
    body = make_price_document({"2026-07-06": "6", "2026-07-07": "99"})
    late_rows = [(3, "stocks", "2026-07-07", "A", body, 200, "2026-07-10 09:00")]
    job = replace(
        job,
        responses=job.responses.union(
            make_input_df(spark, "feed_responses", late_rows)
        ),
    )
    job.catch_up()
    fact_rows = collect_sorted_rows(
        warehouse.fact(STOCKS).read(), "close_price", "moving_avg_5d"
    )
    assert fact_rows == [(6, 6), (10, 8), (20, 12)]
    version_before_rerun = job.run_log.version()
    assert job.catch_up() and job.run_log.version() == version_before_rerun


def test_run_rejects_check_on_unknown_column_before_extract(warehouse, clean_dir):
    job = make_daily_job(
        warehouse, clean_dir, checks=[Check("dim_company", "colour", "not_null")]
    )
    with pytest.raises(ValueError, match="unknown column"):
        job.run(date(2026, 7, 8))
    assert not warehouse.raw_zone(STOCKS).exists()


@pytest.mark.parametrize("n_failures", [2, 3])
def test_failed_stage_is_retried_up_to_twice(
    warehouse, clean_dir, monkeypatch, n_failures
):
    original_load_seed, calls = daily.load_seed, []

    def flaky_load_seed(*args):
        calls.append(args)
        if len(calls) <= n_failures:
            raise ConnectionError
        original_load_seed(*args)

    monkeypatch.setattr(daily, "load_seed", flaky_load_seed)
    job = make_daily_job(warehouse, clean_dir)
    if n_failures == 2:
        assert job.run(date(2026, 7, 8))
    else:
        with pytest.raises(ConnectionError):
            job.run(date(2026, 7, 8))
    assert len(calls) == 3


def test_refresh_from_json_files_is_idempotent_and_publishes_despite_failed_checks(
    spark, warehouse, tmp_path
):
    for name, body in {
        "stocks/2026-07-08/A": PRICE_DOCUMENT,
        "econ/2026-07-08/S": ECON_DOCUMENT,
    }.items():
        path = tmp_path / "zone" / "raw" / f"{name}.json"
        path.parent.mkdir(parents=True)
        path.write_text(body)
    (tmp_path / "seed.csv").write_text(f"{HEADER}\nA,Name,Tech,Chips,Mid\n")

    def run_refresh(tracked_entities, day):
        tracked_df = make_input_df(spark, "tracked_entities", tracked_entities)
        paths = f"{tmp_path}/zone", f"{tmp_path}/seed.csv"
        result = refresh.refresh(warehouse, *paths, tracked_df, datetime(2026, 7, day))
        return result, collect_sorted_rows(
            refresh.summarize_relations(warehouse, result.report).drop("failures")
        )

    first_result, first_summary = run_refresh(TRACKED_ENTITIES, 8)
    second_result, second_summary = run_refresh(TRACKED_ENTITIES[1:], 9)
    assert first_result.ok and second_result.failed == [
        "fct_daily_prices.symbol.accepted_values"
    ]
    assert second_summary == first_summary
    published_df = spark.sql("SELECT moving_avg_5d FROM analytics.fct_daily_prices")
    assert collect_sorted_rows(published_df) == [(10,), (15,)]


def test_database_reads_spark_conf_and_omits_password_from_repr(spark):
    session = spark.newSession()
    assert Database.from_settings(session) is None
    # The JDBC URL and password are dummy values for this test.
    jdbc_conf = {
        "url": "jdbc:example://host/db",
        "password": "made-up",
        "connections": "16",
    }
    for name, value in jdbc_conf.items():
        session.conf.set(f"spark.marketmart.jdbc.{name}", value)
    database = Database.from_settings(session)
    assert database == Database(jdbc_conf["url"], {"password": "made-up"}, 16)
    assert "made-up" not in repr(database)


def test_cli_runs_pipeline_steps_individually(spark, clean_dir, tmp_path):
    common_args = ["--warehouse", str(tmp_path / "mart"), "--schema-prefix", "cli_"]
    extract_args = [
        "extract",
        "stocks",
        "--data",
        clean_dir,
        *common_args,
        "--run-date",
    ]
    assert main([*extract_args, "2026-07-08"]) == 0
    assert main([*extract_args, "2026-07-09"]) == 1
    assert main(["load", "stocks", "--strict", *common_args]) == 0
    assert main(["backfill", "stocks", "2026-07-08", "2026-07-31", *common_args]) == 0
    assert collect_sorted_rows(
        spark.table("cli_analytics.fct_daily_prices"), "moving_avg_5d"
    ) == [(15,)]
    assert main(["snapshot", input_path(clean_dir, "company_csv"), *common_args]) == 0
    assert main(["build", "--facts", "rebuild", *common_args]) == 0
    assert collect_sorted_rows(spark.table("cli_analytics.dim_company"), "symbol") == [
        ("A",)
    ]
    assert main(["check", "--data", clean_dir, *common_args]) == 0
    assert main(["stream", "feed_health", "--data", clean_dir, *common_args]) == 0

    sector_check = {
        "model": "dim_company",
        "column": "sector",
        "kind": "accepted_values",
    }
    (tmp_path / "checks.json").write_text(
        json.dumps({"only_fuel": sector_check | {"values": ["Fuel"]}})
    )
    assert (
        main(
            [
                "check",
                "--data",
                clean_dir,
                "--checks",
                f"{tmp_path}/checks.json",
                *common_args,
            ]
        )
        == 1
    )
    assert main(["attach", *common_args[:2], "--schema-prefix", "later_"]) == 0
    assert spark.table("later_analytics.stg_stock_prices").count() == 2
    with pytest.raises(FileNotFoundError):
        main(["attach", "--warehouse", clean_dir])


def test_cli_consolidates_loads_and_exports(spark, tmp_path):
    raw_objects = [
        (f"raw/stocks/2026-07-0{day}/A.json", PRICE_DOCUMENT, "2026-07-09")
        for day in (8, 9)
    ]
    raw_path = input_path(
        write_inputs(tmp_path / "data", raw_objects=raw_objects), "raw_objects"
    )
    common_args = ["--warehouse", str(tmp_path / "mart"), "--schema-prefix", "folded_"]
    assert main(["consolidate", raw_path, *common_args]) == 0
    assert main(["load", "stocks", "--consolidated", *common_args]) == 0
    assert collect_sorted_rows(
        spark.table("folded_staging.stock_prices"), "close_price"
    ) == [(10,), (20,)]
    assert main(["build", *common_args]) == 0
    (tmp_path / "types.json").write_text(
        '{"fct_daily_prices": {"volume": "DECIMAL(2,0)"}}'
    )
    url = Database.embedded(spark).url.replace("marketmart", "folded")
    spark.conf.set("spark.marketmart.jdbc.url", url)
    try:
        assert main(["export-marts", *common_args]) == 0
        assert (
            main(["export-marts", "--types", f"{tmp_path}/types.json", *common_args])
            == 1
        )
    finally:
        spark.conf.unset("spark.marketmart.jdbc.url")


def test_cli_lists_queries_and_writes_query_results(spark, clean_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "fct_daily_prices" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "classify_feed_responses",
                "--data",
                clean_dir,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert (
        collect_sorted_rows(spark.read.parquet(output_path), "status") == [("ok",)] * 2
    )
