"""Tests for physical plan properties that results on small datasets would not reveal."""

import re
from datetime import date

import pytest

from marketmart.datasets import STOCKS
from marketmart.models.facts import full_fact
from marketmart.plans.facts import rows_after_high_water_mark
from marketmart.registry import QUERIES
from marketmart.sources.inputs import read_input

READ_ONLY_AREAS = ("ingest", "quality", "analytics")
REPORTS = [
    name for name, q in QUERIES.items() if q.__module__.split(".")[1] in READ_ONLY_AREAS
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_and_row_wise_python_udfs(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_price_fact_deduplicates_map_side_before_its_two_shuffles(
    spark, sample_data, plan_of, size
):
    plan = plan_of(
        full_fact(read_input(spark, str(sample_data / size), "stock_prices"), STOCKS)
    )
    assert plan.count("Exchange") == 2
    assert plan.rindex("Exchange") < plan.index("partial_max")


def test_incremental_run_pushes_down_lookback_filter(spark, odd_dir, plan_of):
    incremental_df = rows_after_high_water_mark(
        read_input(spark, odd_dir, "stock_prices"), STOCKS, date(2026, 5, 1)
    )
    assert "GreaterThanOrEqual(date,2026-04-01)" in plan_of(incremental_df, "formatted")


def test_benchmark_filter_is_pushed_down(spark, odd_dir, plan_of, monkeypatch):
    monkeypatch.setattr("marketmart.operators.daily.materialize", lambda df: df)
    plan = plan_of(QUERIES["rolling_beta"](spark, odd_dir), "formatted")
    assert "EqualTo(symbol,MKT_ALL)" in plan


@pytest.mark.parametrize("name", ["prices_with_macro_asof", "econ_leading_indicators"])
def test_oversized_lookup_has_no_broadcast_hint(
    spark, odd_dir, plan_of, monkeypatch, name
):
    monkeypatch.setattr("marketmart.runtime.BROADCAST_LIMIT_BYTES", -1)
    assert "strategy=broadcast" not in plan_of(
        QUERIES[name](spark, odd_dir), "extended"
    )


def test_missing_trading_days_prunes_scan_to_two_columns(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["missing_trading_days"](spark, odd_dir), "formatted")
    assert "ReadSchema: struct<symbol:string,date:date>" in plan


def test_documents_are_validated_in_one_scan_without_a_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["validate_raw_zone"](spark, odd_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_filter_on_validation_result_does_not_reparse_payloads(spark, odd_dir, plan_of):
    assert (
        plan_of(QUERIES["feed_outage_streaks"](spark, odd_dir)).count("from_json") == 1
    )


def test_flattening_responses_does_not_shuffle_payloads(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["flatten_stock_json"](spark, odd_dir), "formatted")
    [shuffle_input] = re.findall(r"\) Exchange\nInput .*", plan)
    assert "response_id" in shuffle_input and not re.search(
        "payload|body", shuffle_input
    )
