"""Tests that the data held per task or Python call stays bounded as the input grows."""

import math
from pathlib import Path

import numpy as np
import pytest

from marketmart.operators import series, spread
from marketmart.registry import QUERIES
from tests.support import assert_same_rows, run_reference_sql, collect_sorted_rows

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def short_calls(spark, monkeypatch):
    """Yield a function that shrinks Arrow batches so that a series spans multiple batches."""

    def enable_small_batches():
        monkeypatch.setattr(series, "ROWS_PER_CALL", 50)
        spark.conf.set(ARROW_BATCH_SIZE_KEY, "7")

    yield enable_small_batches
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


def test_map_series_passes_bounded_batches_of_complete_series(spark, short_calls):
    def compute_sizes(pdf, series_no):
        series_lengths = series_no.groupby(series_no).transform("size").astype(float)
        return {
            "in_call": np.full(len(pdf), float(len(pdf))),
            "in_history": series_lengths,
        }

    short_calls()
    source_df = spark.range(3000).selectExpr(
        "string(id % 100) AS symbol",
        "date_from_unix_date(int(id DIV 100)) AS day",
        "1D AS value",
    )
    sizes_df = series.map_series(
        source_df, "symbol", "day", compute_sizes, ["in_call", "in_history"]
    )
    batch_sizes, series_sizes = zip(
        *collect_sorted_rows(sizes_df, "in_call", "in_history")
    )
    assert max(batch_sizes) < 50 + 7 and series_sizes == (30,) * 3000


@pytest.mark.parametrize(
    "name", ["ema_macd", "relative_strength_index", "econ_trend_cycle"]
)
def test_recurrences_avoid_collect_list_and_are_independent_of_batch_size(
    spark, odd_dir, short_calls, capsys, name
):
    expected = QUERIES[name](spark, odd_dir).toArrow()
    short_calls()
    small_batch_df = QUERIES[name](spark, odd_dir)
    small_batch_df.explain()
    assert "collect_list" not in capsys.readouterr().out
    assert_same_rows(small_batch_df, expected)


@pytest.fixture
def n_tasks(spark, odd_dir, monkeypatch):
    """Lower TASK_BYTES so edge-case prices need more tasks than cores; return the task count."""
    n_bytes = Path(odd_dir, "stock_prices.parquet").stat().st_size
    bytes_per_task = n_bytes // (spark.sparkContext.defaultParallelism + 9)
    monkeypatch.setattr(spread, "TASK_BYTES", bytes_per_task)
    return math.ceil(n_bytes / bytes_per_task)


def test_52_week_range_partition_count_scales_with_input_size(spark, odd_dir, n_tasks):
    ranges_df = QUERIES["high_low_52_week"](spark, odd_dir)
    assert ranges_df.rdd.getNumPartitions() == n_tasks
    assert_same_rows(ranges_df, run_reference_sql("high_low_52_week", odd_dir))


def test_vintages_partition_count_scales_with_row_count(spark, odd_dir, monkeypatch):
    expected = run_reference_sql("econ_vintages", odd_dir)
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(spread, "TASK_ROWS", len(expected) / (2 * n_cores))
    vintages_df = QUERIES["econ_vintages"](spark, odd_dir)
    assert vintages_df.rdd.getNumPartitions() >= 2 * n_cores
    assert_same_rows(vintages_df, expected)
