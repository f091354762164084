import hashlib

from pyspark.sql.functions import col

from marketmart.functions.dates import timestamp_literal
from marketmart.models.companies import company_dimension
from marketmart.plans.snapshot import apply_snapshots, rejected_rows_table
from marketmart.sources.inputs import read_input
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    make_input_df,
    collect_sorted_rows,
)

JANUARY, FEBRUARY, MARCH = (f"2026-0{month}-01 00:00:00" for month in (1, 2, 3))


def apply_sector_snapshot(warehouse, snapshot_at, *symbol_sectors):
    rows = [
        (symbol, "Name", sector, None, "Mid", snapshot_at)
        for symbol, sector in symbol_sectors
    ]
    apply_snapshots(warehouse, make_input_df(warehouse.spark, "company_lists", rows))


def read_history_rows(warehouse):
    return collect_sorted_rows(
        warehouse.company_history.read(), "symbol", "valid_from", "valid_to", "sector"
    )


def read_rejected_rows(warehouse):
    return collect_sorted_rows(
        rejected_rows_table(warehouse).read(), "symbol", "sector", "reason"
    )


def test_changes_create_scd2_versions_and_missing_symbols_stay_current(warehouse):
    apply_sector_snapshot(
        warehouse, JANUARY, ("A", "Tech"), ("B", "Energy"), ("C", None)
    )
    apply_sector_snapshot(warehouse, FEBRUARY, ("A", "Media"), ("C", None))
    apply_sector_snapshot(warehouse, MARCH, ("A", "Tech"), ("C", "Health"))
    assert read_history_rows(warehouse) == [
        ("A", JANUARY, FEBRUARY, "Tech"),
        ("A", FEBRUARY, MARCH, "Media"),
        ("A", MARCH, None, "Tech"),
        ("B", JANUARY, None, "Energy"),
        ("C", JANUARY, MARCH, None),
        ("C", MARCH, None, "Health"),
    ]
    dimension_df = company_dimension(warehouse.company_history.read()).filter(
        "symbol = 'B'"
    )
    surrogate_key = hashlib.md5(f"B-{JANUARY}".encode()).hexdigest()
    assert collect_sorted_rows(dimension_df, "company_key", "is_current") == [
        (surrogate_key, True)
    ]


def test_applying_snapshots_is_idempotent(warehouse):
    for _ in range(2):
        apply_sector_snapshot(
            warehouse,
            JANUARY,
            ("A", "Tech"),
            ("B", "One"),
            ("B", "Other"),
            (None, "Tech"),
        )
        apply_sector_snapshot(warehouse, FEBRUARY, ("A", "Media"), ("A", "Media"))
        assert read_history_rows(warehouse) == [
            ("A", JANUARY, FEBRUARY, "Tech"),
            ("A", FEBRUARY, None, "Media"),
        ]
        assert read_rejected_rows(warehouse) == [
            (None, "Tech", "no_symbol"),
            ("B", "One", "conflict"),
            ("B", "Other", "conflict"),
        ]


def test_rejects_changes_not_later_than_current_version(warehouse):
    apply_sector_snapshot(warehouse, FEBRUARY, ("A", "Tech"))
    apply_sector_snapshot(warehouse, FEBRUARY, ("A", "Media"))
    apply_sector_snapshot(warehouse, JANUARY, ("A", "Retail"), ("NEW", "Retail"))
    assert read_history_rows(warehouse) == [
        ("A", FEBRUARY, None, "Tech"),
        ("NEW", JANUARY, None, "Retail"),
    ]
    assert read_rejected_rows(warehouse) == [
        ("A", "Media", "not_later"),
        ("A", "Retail", "not_later"),
    ]


def test_incremental_snapshots_match_single_batch(spark, warehouse, odd_dir):
    snapshots_df = read_input(spark, odd_dir, "company_lists")
    for (snapshot_at,) in sorted(
        snapshots_df.select("snapshot_at").distinct().collect()
    ):
        apply_snapshots(
            warehouse,
            snapshots_df.filter(col("snapshot_at") == timestamp_literal(snapshot_at)),
        )
    assert_same_rows(
        warehouse.company_history.read(),
        run_reference_sql("snapshot_companies", odd_dir),
    )
