"""Test merges with the code paths for large fact tables and large deltas forced on."""

from datetime import date, timedelta

import pytest

from marketmart.datasets import STOCKS
from marketmart.operators import key_sets
from marketmart.operators.rows import latest_n_per_key, semi_join, anti_join
from marketmart.plans import facts, tails
from marketmart.registry import QUERIES
from marketmart.runtime import create_local_df
from marketmart.sources.inputs import read_input
from marketmart.sources.warehouse import Warehouse
from tests.support import assert_same_rows, run_reference_sql, get_write_plans


@pytest.fixture(autouse=True)
def large(monkeypatch):
    monkeypatch.setattr("marketmart.sources.tables.BULK_BYTES", 0)
    monkeypatch.setattr(key_sets, "fits_broadcast", lambda _: False)
    monkeypatch.setattr(tails, "fits_broadcast", lambda df: "start" in df.columns)


def test_packed_key_set_matches_semi_and_anti_joins(spark):
    days = [None, *(date(1969, 9, 1) + timedelta(n) for n in range(300))]
    keys = [(symbol, day) for symbol in ("A", "B", None) for day in days]
    df = create_local_df(spark, keys * 2, {"symbol": "string", "trade_date": "date"})
    keys_df = create_local_df(spark, keys[::3] * 2, dict(df.dtypes))
    key_set = key_sets.KeySet.of(keys_df, STOCKS.key)
    assert key_set.members.count() <= 18
    assert_same_rows(key_set.inside(df), semi_join(df, keys_df, STOCKS.key))
    assert_same_rows(key_set.outside(df), anti_join(df, keys_df, STOCKS.key))


def test_tails_computed_by_month_match_latest_rows_per_entity(
    spark, warehouse, odd_dir
):
    table = warehouse.fact(STOCKS)
    facts.build_fact(table, read_input(spark, odd_dir, "stock_prices"), STOCKS)
    n_rows = STOCKS.context_rows + tails.RECENT_ROWS
    latest_df = latest_n_per_key(
        table.read().dropna(subset=STOCKS.key), *STOCKS.key, n_rows
    )
    assert_same_rows(tails.read_tails(table, STOCKS), latest_df.drop("recency"))


def test_bulk_merge_rewrites_and_labels_fact_without_shuffle(
    spark, warehouse, odd_dir, monkeypatch, capsys
):
    monkeypatch.setattr(Warehouse, "temporary", lambda _: warehouse)
    merged_df = QUERIES["upsert_daily_prices"](spark, odd_dir)
    _, rewrite_plan = get_write_plans(spark, f"{warehouse.fact(STOCKS).path}/data")
    merged_df.explain()
    assert "hashpartitioning" not in rewrite_plan + capsys.readouterr().out
    assert_same_rows(merged_df, run_reference_sql("upsert_daily_prices", odd_dir))
