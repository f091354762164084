from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from marketmart.datasets import ECON, STOCKS
from marketmart.models import staging
from marketmart.models.facts import full_fact
from marketmart.plans import facts
from marketmart.registry import QUERIES
from marketmart.sources.inputs import read_input
from marketmart.sources.tables import Table
from tests.support import (
    assert_same_rows,
    make_bar,
    run_reference_sql,
    make_input_df,
    make_observation,
    collect_sorted_rows,
    weekdays,
)

DAYS = weekdays("2026-01-05", 90)
LATER_LOADED_AT = "2026-06-01 18:00"


def make_rising_bars(symbol, days=DAYS):
    return [make_bar(symbol, day, close) for close, day in enumerate(days, 1)]


def test_price_metrics_match_hand_computed_values(spark):
    prices = [(100, 101), (101, 103), (0, 102), (128, 129), (128, 127), (127, 127)]
    rows = [
        make_bar("A", day, close, open=open_price)
        for day, (open_price, close) in zip(DAYS, prices)
    ]
    fact_df = full_fact(
        make_input_df(spark, "stock_prices", rows + make_rising_bars("B")), STOCKS
    )
    daily_metrics = collect_sorted_rows(
        fact_df.filter("symbol = 'A'"), "trade_date", *STOCKS.metrics
    )
    assert [row[1:] for row in daily_metrics] == [
        (1, 1, None, 101, 101),
        (2, 1.9802, 2, 102, 102),
        (102, None, -1, 102, 102),
        (1, 0.7813, 27, 108.75, 108.75),
        (-1, -0.7813, -2, 112.4, 112.4),
        (0, 0, 0, 117.6, 114.83333333),
    ]
    full_windows_df = fact_df.filter("close_price = 21")
    assert collect_sorted_rows(full_windows_df, "moving_avg_5d", "moving_avg_20d") == [
        (19, 11.5)
    ]


def test_macro_pct_change_uses_signed_divisor(spark):
    rows = [
        make_observation("S", day, value)
        for day, value in zip(DAYS, [-0.2, -0.1, 0, 0.1])
    ]
    fact_df = full_fact(make_input_df(spark, "econ_indicators", rows), ECON)
    percentages = [
        row[1]
        for row in collect_sorted_rows(
            fact_df, "observation_date", "pct_change_from_prev"
        )
    ]
    assert percentages == [None, -50, -100, None]


def test_high_precision_pct_change_just_below_midpoint_rounds_down(spark):
    base = Decimal("20000000000000.0001")
    rows = [
        make_observation("S", DAYS[0], base),
        make_observation("S", DAYS[1], base + 10_000_000),
    ]
    fact_df = full_fact(make_input_df(spark, "econ_indicators", rows), ECON)
    assert collect_sorted_rows(fact_df, "pct_change_from_prev") == [(None,), (0,)]


def test_staging_view_reflects_source_changes(spark, empty_dir):
    assert QUERIES["stg_stock_prices"](spark, empty_dir).isEmpty()
    duplicates = [make_bar("A", DAYS[0], 2), make_bar("A", DAYS[0], 1, LATER_LOADED_AT)]
    make_input_df(spark, "stock_prices", duplicates).createOrReplaceTempView(
        "stock_prices"
    )
    assert collect_sorted_rows(spark.table("stg_stock_prices"), "close_price") == [(1,)]


@pytest.mark.parametrize(
    "advance, added",
    [
        (facts.advance_fact, [("DAILY", 0.1), ("QUARTERLY", None)]),
        (facts.advance_per_entity, [("DAILY", 0.1), ("NEW", None), ("QUARTERLY", 300)]),
    ],
)
def test_incremental_strategies_append_expected_rows_idempotently(
    spark, warehouse, advance, added
):
    initial_rows = [
        make_observation("DAILY", "2026-03-06", 0.1),
        make_observation("QUARTERLY", "2026-01-01", 300),
    ]
    later_rows = [
        make_observation("DAILY", "2026-03-09", 0.2, LATER_LOADED_AT),
        make_observation("QUARTERLY", "2026-01-01", 301, LATER_LOADED_AT),
        make_observation("QUARTERLY", "2026-04-01", 303, LATER_LOADED_AT),
        make_observation("NEW", "2026-02-01", 14, LATER_LOADED_AT),
    ]
    table = warehouse.fact(ECON)
    table.create()
    advance(table, make_input_df(spark, "econ_indicators", initial_rows), ECON)
    initial_files = set(table.read().inputFiles())
    for _ in range(2):
        advance(
            table,
            make_input_df(spark, "econ_indicators", initial_rows + later_rows),
            ECON,
        )
        assert (
            collect_sorted_rows(
                table.read().filter("run_no > 1"), "series_id", "prev_value"
            )
            == added
        )
    assert initial_files < set(table.read().inputFiles())


def test_merging_correction_recomputes_only_affected_rows(spark, warehouse):
    table = warehouse.fact(STOCKS)
    correction = make_bar("A", DAYS[45], 1000, LATER_LOADED_AT)
    facts.build_fact(
        table,
        make_input_df(
            spark, "stock_prices", make_rising_bars("A") + make_rising_bars("B")
        ),
        STOCKS,
    )
    unaffected_folders = table.folders(["2026-01", "2026-02", "2026-05"])
    delta_df = staging.bars(make_input_df(spark, "stock_prices", [correction]))

    changes_df = facts.merge_into_fact(table, delta_df, STOCKS)
    assert collect_sorted_rows(changes_df.groupBy("change").count()) == [
        ("repaired", 19),
        ("revised", 1),
    ]
    assert table.folders(["2026-01", "2026-02", "2026-05"]) == unaffected_folders
    all_raw_df = make_input_df(
        spark,
        "stock_prices",
        make_rising_bars("A") + make_rising_bars("B") + [correction],
    )
    assert_same_rows(table.read().drop("run_no"), full_fact(all_raw_df, STOCKS))

    merged_version = table.version()
    assert facts.merge_into_fact(table, delta_df, STOCKS).isEmpty()
    assert table.version() == merged_version


@pytest.mark.parametrize(
    "job",
    [
        facts.advance_fact,
        facts.advance_per_entity,
        lambda table, raw_df, dataset: facts.merge_into_fact(
            table, staging.bars(raw_df), dataset
        ),
        lambda table, raw_df, dataset: facts.backfill_fact(
            table, raw_df, dataset, DAYS[30], DAYS[-1]
        ),
    ],
    ids=["advance", "advance_per_entity", "merge", "backfill"],
)
def test_job_interrupted_before_publish_can_be_retried(
    spark, warehouse, monkeypatch, job
):
    def interrupt(*_):
        raise InterruptedError

    table = warehouse.fact(STOCKS)
    raw_df = make_input_df(spark, "stock_prices", make_rising_bars("A"))
    facts.build_fact(
        table,
        make_input_df(spark, "stock_prices", make_rising_bars("A", DAYS[:50])),
        STOCKS,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "_point_to", interrupt)
        job(table, raw_df, STOCKS)
    assert table.read().count() == 50
    for _ in range(2):
        job(table, raw_df, STOCKS)
        assert_same_rows(table.read().drop("run_no"), full_fact(raw_df, STOCKS))


@pytest.mark.parametrize(
    "name",
    ["per_symbol_incremental_prices", "upsert_daily_prices", "backfill_price_range"],
)
def test_results_match_reference_when_entities_exceed_broadcast_limit(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr("marketmart.runtime.BROADCAST_LIMIT_BYTES", -1)
    assert_same_rows(QUERIES[name](spark, odd_dir), run_reference_sql(name, odd_dir))


@pytest.mark.parametrize(
    "job",
    [
        facts.advance_per_entity,
        lambda table, raw_df, dataset: facts.merge_into_fact(
            table, staging.bars(raw_df), dataset
        ),
    ],
    ids=["advance_per_entity", "merge"],
)
def test_daily_delta_does_not_read_or_rewrite_history(spark, warehouse, job):
    table = warehouse.fact(STOCKS)
    history = make_rising_bars("A", DAYS[:88]) + make_rising_bars("THIN", DAYS[:40:10])
    first_delta = [make_bar("A", DAYS[88], 7)]
    second_delta = [make_bar(symbol, DAYS[89], 10) for symbol in ("A", "THIN", "NEW")]
    facts.build_fact(table, make_input_df(spark, "stock_prices", history), STOCKS)
    job(table, make_input_df(spark, "stock_prices", first_delta), STOCKS)

    original_files = {
        path: path.read_bytes() for path in Path(table.path, "data").rglob("*.parquet")
    }
    for path in original_files:
        path.write_text("corrupted on purpose, so that reading it fails")
    job(table, make_input_df(spark, "stock_prices", second_delta), STOCKS)
    for path, content in original_files.items():
        path.write_bytes(content)
    assert table.unused_folders() == []
    all_raw_df = make_input_df(
        spark, "stock_prices", history + first_delta + second_delta
    )
    assert_same_rows(table.read().drop("run_no"), full_fact(all_raw_df, STOCKS))


def test_merge_recomputes_row_with_null_date(spark, warehouse):
    table = warehouse.fact(STOCKS)
    existing_rows = [make_bar("A", DAYS[0], 1), make_bar("A", None, 5)]
    facts.build_fact(table, make_input_df(spark, "stock_prices", existing_rows), STOCKS)
    delta_df = staging.bars(
        make_input_df(spark, "stock_prices", [make_bar("A", DAYS[1], 3)])
    )
    facts.merge_into_fact(table, delta_df, STOCKS)
    assert collect_sorted_rows(table.read(), "close_price", "moving_avg_5d") == [
        (1, 1),
        (3, 2),
        (5, 3),
    ]


def test_every_pending_extract_is_merged(spark, warehouse):
    def make_extract(extract_date, values):
        loaded_at = f"{extract_date or '2026-01-01'} 18:00"
        return [
            make_observation("S", DAYS[n], value, loaded_at, extract_date)
            for n, value in values.items()
        ]

    initial_rows = make_extract("2026-06-01", {0: 1, 1: 2})
    backlog = make_extract("2026-06-02", {1: 3, 2: 4}) + make_extract(
        "2026-06-03", {4: 6}
    )
    backlog += make_extract(None, {3: 5})
    states = [
        (initial_rows, [1, 2]),
        (initial_rows + backlog, [1, 3, 4, 5, 6]),
        (make_extract("2026-06-01", {0: 9, 1: 9}) + backlog, [9, 3, 4, 5, 6]),
        (backlog, [3, 4, 5, 6]),
    ]
    table = warehouse.fact(ECON)
    for rows, expected in states:
        facts.merge_pending_extracts(
            table, make_input_df(spark, "econ_indicators", rows), ECON
        )
        actual = collect_sorted_rows(
            table.read(), "observation_date", "observation_value", "prev_value"
        )
        assert [row[1:] for row in actual] == list(zip(expected, [None, *expected]))


def test_backfill_rejects_reversed_date_range(spark, warehouse, odd_dir):
    raw_df = read_input(spark, odd_dir, "stock_prices")
    with pytest.raises(ValueError):
        facts.backfill_fact(
            warehouse.fact(STOCKS), raw_df, STOCKS, date(2026, 2, 1), date(2026, 1, 1)
        )
