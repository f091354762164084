from datetime import date

import pytest

from marketmart.quality import checks, sketches
from marketmart.registry import QUERIES
from marketmart.runtime import create_local_df
from marketmart.sources.inputs import read_input
from tests.support import (
    make_bar,
    connect_duckdb,
    make_input_df,
    make_observation,
    collect_sorted_rows,
    write_inputs,
)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.mark.parametrize(
    "values, failures",
    [
        (["A", "A", "A", "B", "Z", "Z", None, None], [1, 2, 2]),
        (["A", "B"], [0, 0, 0]),
        ([], [0, 0, 0]),
    ],
)
def test_failure_counts_per_check_kind(spark, values, failures):
    model_df = create_local_df(spark, [(value,) for value in values], {"id": "string"})
    tracked_df = make_input_df(
        spark, "tracked_entities", [("A", "a", ""), ("B", "a", ""), ("Z", "z", "")]
    )
    kinds = [checks.ACCEPTED_VALUES, checks.NOT_NULL, checks.UNIQUE]
    report_df = checks.evaluate(
        {"m": model_df}, tracked_df, [checks.Check("m", "id", k, "a") for k in kinds]
    )
    expected = [(kind, n, n == 0) for kind, n in zip(kinds, failures)]
    assert (
        collect_sorted_rows(report_df, "check_name", "failures", "passed") == expected
    )


def test_configured_checks_count_failing_rows_and_values(spark):
    rows = [("A", 1)] * 3 + [("A", None)] * 2 + [("B", 2), (None, 3)]
    models = {
        "m": create_local_df(spark, rows, {"id": "string", "n": "int"}),
        "known": create_local_df(spark, [("B",), ("B",), (None,)], {"id": "string"}),
    }
    base_check = {"model": "m", "kind": "accepted_values"}
    config = {
        "grain": {"model": "m", "column": ["id", "n"], "kind": "unique"},
        "listed": base_check | {"column": "n", "values": [1]},
        "related": base_check | {"column": "id", "among": "known.id"},
    }
    report_df = checks.evaluate(models, None, checks.parse_checks(config))
    assert collect_sorted_rows(
        report_df, "check_id", "n_rows", "failing_rows", "failures"
    ) == [("grain", 7, 3, 1), ("listed", 7, 2, 2), ("related", 7, 5, 1)]


@pytest.mark.parametrize(
    "check, complaint",
    [
        (checks.Check("other", "id", "unique"), "unknown model"),
        (checks.Check("m", "other", "unique"), "unknown column"),
        (checks.Check("m", "id", "other"), "unknown kind"),
        (checks.Check("m", "id", "accepted_values", among="m.other"), "unknown column"),
        (checks.Check("m", "id", "accepted_values"), "give one of"),
    ],
)
def test_rejects_invalid_check_definition(check, complaint):
    with pytest.raises(ValueError, match=complaint):
        checks.validate_check_definitions([check], {"m": ["id"]})


def test_normalizes_case_and_whitespace_in_source_and_tracked_ids(spark, tmp_path):
    malformed_ids = ["\tBrk.b", "BRK.B", "Brk.b\xa0", "brk.b\n", "pad"]
    prices = [
        make_bar(symbol, "2026-01-05", 1)
        for symbol in [*malformed_ids, "Brk.b", "Br k.b"]
    ]
    tracked = [("Brk.b", "stocks", ""), ("PAD ", "stocks", "")]
    data_dir = write_inputs(tmp_path, stock_prices=prices, tracked_entities=tracked)
    actual = collect_sorted_rows(
        QUERIES["spoiled_identifiers"](spark, data_dir), "entity_id", "tracked_id"
    )
    assert actual == list(zip(malformed_ids, ["Brk.b"] * 4 + ["PAD "]))


def test_release_calendar_distinguishes_low_frequency_from_stalled_series(
    spark, tmp_path
):
    readings = [
        make_observation("ONCE", "2026-03-01", 1, "2026-03-02 18:00"),
        make_observation("SLOW", "2024-01-01", 1, "2025-06-02 18:00"),
        make_observation("SLOW", "2023-01-01", 1, "2025-06-02 18:00"),
        make_observation("STALLED", "2026-01-01", 1, "2026-01-02 18:00"),
        make_observation("STALLED", "2026-01-02", 1, "2026-01-02 18:00"),
    ]
    data_dir = write_inputs(tmp_path, econ_indicators=readings)
    calendar_df = QUERIES["econ_release_calendar"](spark, data_dir)
    assert collect_sorted_rows(
        calendar_df, "series_id", "next_release_due", "days_overdue", "is_stalled"
    ) == [
        ("ONCE", None, None, None),
        ("SLOW", "2026-06-02", 0, False),
        ("STALLED", "2026-01-05", 56, True),
    ]


def test_distinct_bar_estimates_are_within_tolerance(spark, warehouse, data_dir):
    connection = connect_duckdb(data_dir)

    def get_exact_counts(start_month, end_month):
        return connection.execute(
            """
            SELECT count(*), count(DISTINCT (symbol, date)) FROM stock_prices
            WHERE symbol IS NOT NULL AND date IS NOT NULL
                AND date_trunc('month', loaded_at) BETWEEN ? AND ?
            """,
            [start_month, end_month],
        ).fetchone()

    monthly_counts = QUERIES["approx_distinct_bars"](spark, data_dir).collect()
    assert (
        sum(month.n_rows for month in monthly_counts)
        == get_exact_counts(date.min, date.max)[0]
    )
    for month, n_rows, n_bars, n_cumulative in monthly_counts:
        assert (n_rows, approx_count(n_bars)) == get_exact_counts(month, month)
        assert n_cumulative == approx_count(get_exact_counts(date.min, month)[1])

    sketch_table = sketches.store_monthly_sketches(
        warehouse, read_input(spark, data_dir, "stock_prices")
    )
    date_range = date(2025, 11, 1), date(2026, 5, 1)
    assert sketches.estimate_distinct_bars(
        sketch_table.read(), *date_range
    ) == approx_count(get_exact_counts(*date_range)[1])


def test_profile_has_exact_row_counts_and_approximate_distinct_counts(spark, data_dir):
    connection = connect_duckdb(data_dir)
    profile_rows = QUERIES["approx_raw_table_profile"](spark, data_dir).collect()
    assert len(profile_rows) == 14
    for table, column, n_rows, n_nulls, n_distinct in profile_rows:
        expected = connection.execute(
            f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        ).fetchone()
        assert (n_rows, n_nulls, n_distinct) == (
            *expected[:2],
            approx_count(expected[2]),
        )
