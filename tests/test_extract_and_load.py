"""Test extraction and loading. All responses and documents, valid or malformed, are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from marketmart.datasets import STOCKS
from marketmart.ingest.seed import HEADER
from marketmart.plans import consolidate, load
from marketmart.plans.extract import ExtractReport, extract_feed, outcomes_table
from marketmart.sources import raw_zone
from tests.support import (
    make_input_df,
    get_write_plans,
    make_price_document,
    collect_sorted_rows,
)

RUN_DATE = date(2026, 7, 8)
RUN_TIMESTAMP = datetime(2026, 7, 8, 18)
VALID_DOCUMENT = make_price_document({"2026-07-07": "1", "2026-07-08": "2"})


@pytest.fixture
def extract(spark, warehouse):
    tracked_df = make_input_df(
        spark, "tracked_entities", [(symbol, "stocks", "") for symbol in "ABC"]
    )

    def run_extract(responses, run_date=RUN_DATE, run_dates=(RUN_DATE,)):
        rows = [
            (n, "stocks", run_date, symbol, body, 200, RUN_TIMESTAMP)
            for n, symbol, body in responses
        ]
        responses_df = make_input_df(spark, "feed_responses", rows)
        return extract_feed(warehouse, STOCKS, responses_df, tracked_df, run_dates)

    return run_extract


def read_landed_rows(warehouse):
    return collect_sorted_rows(
        warehouse.raw_zone(STOCKS).read(), "entity_id", "response_id"
    )


def make_raw_objects_df(spark, **bodies):
    rows = [
        (f"raw/stocks/{RUN_DATE}/{symbol}.json", body, RUN_TIMESTAMP)
        for symbol, body in bodies.items()
    ]
    return make_input_df(spark, "raw_objects", rows)


def test_successful_responses_are_landed_when_run_fails(warehouse, extract):
    report = extract(
        [
            (1, "A", VALID_DOCUMENT),
            (2, "B", "<html>"),
            (3, "B", '{"Note": "Wait"}'),
            (4, "X", VALID_DOCUMENT),
        ]
    )
    assert report == ExtractReport(n_succeeded=1, n_failed=2) and not report.ok
    assert collect_sorted_rows(
        warehouse.raw_zone(STOCKS).read(), "object_key", "body"
    ) == [("raw/stocks/2026-07-08/A.json", VALID_DOCUMENT)]
    outcomes_df = outcomes_table(warehouse, STOCKS).read()
    assert collect_sorted_rows(
        outcomes_df, "entity_id", "outcome", "last_status", "last_error"
    ) == [
        ("A", "succeeded", None, None),
        ("B", "failed", "rate_limited", "Wait"),
        ("C", "unanswered", None, None),
    ]


def test_rerun_overwrites_only_keys_with_newer_successful_responses(warehouse, extract):
    assert extract(
        [(5, "A", VALID_DOCUMENT), (6, "B", VALID_DOCUMENT), (7, "C", VALID_DOCUMENT)]
    ).ok
    extract([(8, "A", "{}"), (9, "B", "<html>"), (1, "C", "{}")])
    assert read_landed_rows(warehouse) == [("A", 8), ("B", 6), ("C", 7)]
    assert outcomes_table(warehouse, STOCKS).read().count() == 3


def test_run_date_defaults_to_today(warehouse, extract):
    extract([(1, "A", VALID_DOCUMENT)], run_date=date(2000, 1, 1), run_dates=None)
    extract([(2, "B", VALID_DOCUMENT)], run_date=date.today(), run_dates=None)
    assert read_landed_rows(warehouse) == [("B", 2)]


def test_reload_overwrites_table_sets_loaded_at_and_quarantines_invalid_files(
    spark, warehouse
):
    load.reload_raw_table(
        warehouse, STOCKS, make_raw_objects_df(spark, OLD=VALID_DOCUMENT)
    )
    report = load.reload_raw_table(
        warehouse,
        STOCKS,
        make_raw_objects_df(spark, A=VALID_DOCUMENT, B="{", C="{}"),
        RUN_TIMESTAMP,
    )
    assert report == load.LoadReport(n_rows=2, n_invalid_files=1)
    loaded_df = warehouse.raw_table(STOCKS).read()
    assert (
        collect_sorted_rows(loaded_df, "symbol", "loaded_at")
        == [("A", str(RUN_TIMESTAMP))] * 2
    )
    assert collect_sorted_rows(load.invalid_files_table(warehouse, STOCKS).read()) == [
        ("raw/stocks/2026-07-08/B.json", "invalid_json")
    ]


def test_reload_without_valid_files_empties_table(spark, warehouse):
    load.reload_raw_table(
        warehouse, STOCKS, make_raw_objects_df(spark, OLD=VALID_DOCUMENT)
    )
    report = load.reload_raw_table(warehouse, STOCKS, make_raw_objects_df(spark, A="{"))
    assert report == load.LoadReport(n_rows=0, n_invalid_files=1)
    assert warehouse.raw_table(STOCKS).read().isEmpty()


def test_reload_for_run_date_overwrites_only_that_date(spark, warehouse):
    def make_zone_df(symbol):
        rows = [
            (f"raw/stocks/2026-07-0{day}/{symbol}.json", VALID_DOCUMENT, RUN_TIMESTAMP)
            for day in (7, 8)
        ]
        return make_input_df(spark, "raw_objects", rows)

    load.reload_raw_table(warehouse, STOCKS, make_zone_df("OLD"))
    for _ in range(2):
        load.reload_raw_table(warehouse, STOCKS, make_zone_df("NEW"), run_date=RUN_DATE)
    counts_df = (
        warehouse.raw_table(STOCKS).read().groupBy("extract_date", "symbol").count()
    )
    assert collect_sorted_rows(counts_df) == [
        ("2026-07-07", "OLD", 2),
        ("2026-07-08", "NEW", 2),
    ]


def test_failed_strict_load_preserves_existing_table(spark, warehouse):
    load.reload_raw_table(
        warehouse, STOCKS, make_raw_objects_df(spark, OLD=VALID_DOCUMENT), strict=True
    )
    partly_invalid_df = make_raw_objects_df(
        spark, A=VALID_DOCUMENT, B=make_price_document({"2026-07-08": "n/a"})
    )
    with pytest.raises(load.InvalidDocuments):
        load.reload_raw_table(warehouse, STOCKS, partly_invalid_df, strict=True)
    assert (
        collect_sorted_rows(warehouse.raw_table(STOCKS).read(), "symbol")
        == [("OLD",)] * 2
    )
    quarantine_df = load.invalid_files_table(warehouse, STOCKS).read()
    assert collect_sorted_rows(quarantine_df, "reason") == [("invalid_entry",)]


def test_seed_loads_from_csv_directory(warehouse, tmp_path):
    seed_dir = tmp_path / "seed"
    seed_dir.mkdir()
    (seed_dir / "unix.csv").write_text(f'{HEADER}\nA,"A, Inc.",S,I,Mid\nshort,line\n')
    (seed_dir / "windows.csv").write_bytes(
        f"\ufeff{HEADER}\r\nB,Bé,S,,Large\r\n".encode()
    )
    for _ in range(2):
        load.load_seed(warehouse, str(seed_dir))
    assert collect_sorted_rows(warehouse.companies.read()) == [
        ("A", "A, Inc.", "S", "I", "Mid"),
        ("B", "Bé", "S", None, "Large"),
    ]
    assert collect_sorted_rows(load.malformed_lines_table(warehouse).read()) == [
        ("short,line",)
    ]


def test_hidden_files_are_loaded_and_empty_file_is_invalid(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_zone, "SKIPPED_CHARS_IN_MEMORY", 2 * len(VALID_DOCUMENT))
    names = [
        f"{RUN_DATE}/A",
        f"{RUN_DATE}/.INX",
        f"{RUN_DATE}/_B",
        f"{RUN_DATE}/_X=1",
        "_manual/C",
        "2026-07-07/D",
    ]
    for name, body in (
        dict.fromkeys(names, VALID_DOCUMENT) | {f"{RUN_DATE}/EMPTY": ""}
    ).items():
        path = tmp_path / "zone" / "raw" / "stocks" / f"{name}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
    zone_df = raw_zone.scan_raw_zone(spark, str(tmp_path / "zone"))
    with pytest.raises(load.InvalidDocuments):
        load.reload_raw_table(warehouse, STOCKS, zone_df, strict=True)
    load.reload_raw_table(warehouse, STOCKS, zone_df)
    counts_df = warehouse.raw_table(STOCKS).read().groupBy("symbol").count()
    assert collect_sorted_rows(counts_df) == [
        (symbol, 2) for symbol in (".INX", "A", "C", "D", "_B", "_X=1")
    ]
    assert collect_sorted_rows(load.invalid_files_table(warehouse, STOCKS).read()) == [
        ("raw/stocks/2026-07-08/EMPTY.json", "invalid_json")
    ]


def test_consolidated_zone_is_published_only_after_verification(
    spark, warehouse, monkeypatch
):
    older_document = make_price_document({"2026-07-06": "0.00005", "2026-07-07": "9"})
    zone_df = make_raw_objects_df(spark, A=VALID_DOCUMENT, B="{").union(
        make_input_df(
            spark,
            "raw_objects",
            [("raw/stocks/2026-07-07/A.json.json", older_document, RUN_TIMESTAMP)],
        )
    )
    summary = ("stocks", "A", 2, 4, 3, "2026-07-06", "2026-07-08", 3.0001)
    assert collect_sorted_rows(consolidate.consolidate(warehouse, zone_df)) == [summary]
    assert collect_sorted_rows(
        consolidate.unconsolidated_files_table(warehouse).read()
    ) == [("raw/stocks/2026-07-08/B.json", "invalid_json")]
    consolidated = consolidate.consolidated_zone(warehouse)
    assert collect_sorted_rows(consolidate.consolidate(warehouse, consolidated.read()))[
        0
    ][2:] == (1, 3, *summary[4:])

    verified_version = consolidated.version()
    monkeypatch.setattr(consolidate, "render_document", lambda *_: lit(VALID_DOCUMENT))
    with pytest.raises(consolidate.ConsolidationMismatch):
        consolidate.consolidate(warehouse, zone_df)
    assert consolidated.version() == verified_version


def test_load_writes_entries_without_sort_or_shuffle(spark, warehouse):
    rows = [
        (f"raw/stocks/2026-07-0{day}/A.json", VALID_DOCUMENT, RUN_TIMESTAMP)
        for day in (8, 6, 7)
    ]
    assert (
        load.reload_raw_table(
            warehouse, STOCKS, make_input_df(spark, "raw_objects", rows)
        ).n_rows
        == 6
    )
    [write_plan] = [
        plan for plan in get_write_plans(spark, warehouse.root) if "Generate" in plan
    ]
    assert "Sort" not in write_plan and "Exchange" not in write_plan
