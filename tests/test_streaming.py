"""Streaming output must match batch output regardless of batching, arrival order or restarts."""

import os
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketmart.streaming import feeds, prices
from marketmart.streaming.queries import STREAMS
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    run_reference_sql,
    make_price_document,
    collect_sorted_rows,
)


def write_backfill_file(data_dir, table_name, file_index, rows):
    """Write a Parquet file with an mtime a year before the previous one to simulate a backfill."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"part-{file_index}.parquet"
    )
    backdate(table_dir / f"part-{file_index}.parquet", years=file_index)


def backdate(path, years):
    os.utime(path, (time.time() - years * 365 * 86400,) * 2)


def with_failure_before_commit(job):
    """Return a copy of the job that fails after merging a batch but before Spark commits it."""

    def merge_and_fail(batch_df, offset):
        job.merge_batch(batch_df, offset)
        raise InterruptedError

    return replace(job, merge_batch=merge_and_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_after_reordering_replay_and_restarts(
    warehouse, odd_dir, tmp_path, name
):
    stream_spec = STREAMS[name]
    tables = generate_edge_case_tables()
    for lookup_table in stream_spec.looks_up:
        write_backfill_file(tmp_path, lookup_table, 0, tables[lookup_table])
    rows = tables[stream_spec.follows]

    def create_job():
        return stream_spec.connect(warehouse, str(tmp_path), files_per_batch=1)

    write_backfill_file(tmp_path, stream_spec.follows, 0, rows[0::3])
    create_job().drain()
    write_backfill_file(tmp_path, stream_spec.follows, 1, rows[1::3])
    write_backfill_file(tmp_path, stream_spec.follows, 2, rows[2::3])
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        with_failure_before_commit(create_job()).drain()
    assert_same_rows(create_job().drain(), run_reference_sql(f"stream_{name}", odd_dir))

    if name == "daily_prices":
        null_key_rows = [row for row in rows if None in row[:2]]
        assert prices.null_key_bars_table(warehouse).read().count() == len(
            null_key_rows
        )
    if name == "land_responses":
        n_accepted = sum(
            run_reference_sql("stream_land_responses", odd_dir)[
                "n_accepted"
            ].to_pylist()
        )
        quarantined_df = feeds.quarantined_responses_table(warehouse).read()
        assert quarantined_df.count() == len(set(rows)) - n_accepted
        assert {("untracked",), ("invalid_json",)} <= set(
            collect_sorted_rows(quarantined_df, "reason")
        )


def test_late_response_merges_two_sessions_across_midnight(warehouse, tmp_path):
    def make_response(response_id, fetched_at, http_status):
        return (response_id, "econ", "2026-07-08", "S", "{}", http_status, fetched_at)

    initial_responses = [
        make_response(1, "2026-07-08 23:55", 503),
        make_response(2, "2026-07-09 00:15", 200),
    ]
    write_backfill_file(tmp_path, "feed_responses", 0, initial_responses)
    job = STREAMS["retry_sessions"].connect(warehouse, str(tmp_path))
    assert job.drain().count() == 2
    write_backfill_file(
        tmp_path,
        "feed_responses",
        1,
        [make_response(3, "2026-07-09 00:05", 200), initial_responses[1]],
    )
    assert [row[2:] for row in collect_sorted_rows(job.drain())] == [
        ("2026-07-08 23:55:00", "2026-07-09 00:15:00", 3, 1, "2026-07-09 00:05:00")
    ]


def test_rejects_new_checkpoint_for_populated_table(warehouse, tmp_path):
    response = (1, "econ", "2026-07-08", "S", "{}", 200, "2026-07-08 18:00")
    write_backfill_file(tmp_path, "feed_responses", 0, [response])
    job = STREAMS["feed_health"].connect(warehouse, str(tmp_path))
    job.drain()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        replace(job, name="started_afresh").drain()


def test_later_snapshots_do_not_rewrite_closed_versions(warehouse, tmp_path):
    def ingest_snapshot(file_index, snapshot_date, sector):
        write_backfill_file(
            tmp_path,
            "company_lists",
            file_index,
            [("A", "Name", sector, None, None, snapshot_date)],
        )
        return STREAMS["company_history"].connect(warehouse, str(tmp_path)).drain()

    ingest_snapshot(0, "2026-01-01", "Tech")
    history_df = ingest_snapshot(1, "2026-02-01", "Fuel")
    [closed_version_file] = [
        path for path in history_df.inputFiles() if "period=2026-02" in path
    ]
    ingest_snapshot(2, "2026-04-01", "Food")
    history_df = ingest_snapshot(3, "2026-03-01", "Food")
    assert closed_version_file in history_df.inputFiles()
    validity_df = history_df.selectExpr(
        "month(valid_from) AS opened", "month(valid_to) AS ended", "sector"
    )
    assert collect_sorted_rows(validity_df) == [
        (1, 2, "Tech"),
        (2, 3, "Fuel"),
        (3, None, "Food"),
    ]


def test_late_conflicting_snapshot_removes_existing_version(warehouse, tmp_path):
    write_backfill_file(
        tmp_path, "company_lists", 0, [("A", "Name", "Tech", None, None, "2026-01-01")]
    )
    job = STREAMS["company_history"].connect(warehouse, str(tmp_path))
    assert job.drain().count() == 1
    write_backfill_file(
        tmp_path, "company_lists", 1, [("A", "Name", "Fuel", None, None, "2026-01-01")]
    )
    assert job.drain().isEmpty()


@pytest.fixture
def land(tmp_path):
    def write_raw_file(relative_path, body, years_old=1):
        path = tmp_path / "zone" / "raw" / "stocks" / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(body)
        backdate(path, years_old)

    return write_raw_file


def test_raw_files_are_staged_on_arrival(warehouse, land, tmp_path):
    land("2026-07-02/A.json", make_price_document({"2026-07-01": "2"}), years_old=0)
    job = prices.stage_loose_price_files(warehouse, str(tmp_path / "zone"))
    job.drain()
    land(
        "2026-07-01/A.json", make_price_document({"2026-07-01": "9", "2026-06-30": "1"})
    )
    # Deliberately truncated JSON document.
    land("2026-07-01/B.json", '{"Time Series')
    assert collect_sorted_rows(job.drain(), "trade_date", "close_price") == [
        ("2026-06-30", 1),
        ("2026-07-01", 2),
    ]
    assert collect_sorted_rows(prices.invalid_price_files_table(warehouse).read()) == [
        ("raw/stocks/2026-07-01/B.json", "invalid_json")
    ]


def test_hidden_and_empty_files_are_ingested_exactly_once(
    warehouse, land, tmp_path, monkeypatch
):
    land("2026-07-01/.INX.json", make_price_document({"2026-07-01": "2"}))
    job = prices.stage_loose_price_files(warehouse, str(tmp_path / "zone"))
    assert collect_sorted_rows(job.drain(), "symbol", "close_price") == [(".INX", 2)]

    land("2026-07-02/.INX.json", make_price_document({"2026-07-01": "3"}))
    land("2026-07-02/A.json", make_price_document({"2026-07-01": "4"}))
    land("2026-07-02/_B.json", make_price_document({"2026-07-01": "5"}))
    land("2026-07-02/C.json", "")
    assert collect_sorted_rows(job.drain(), "symbol", "close_price") == [
        (".INX", 3),
        ("A", 4),
        ("_B", 5),
    ]
    assert collect_sorted_rows(prices.invalid_price_files_table(warehouse).read()) == [
        ("raw/stocks/2026-07-02/C.json", "invalid_json")
    ]

    monkeypatch.setattr(
        prices, "merge_price_files", lambda *_: pytest.fail("merged again")
    )
    assert job.drain().count() == 3
