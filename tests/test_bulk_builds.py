"""Test full builds with the code paths for large fact tables forced on."""

import pyarrow.parquet as pq
import pytest

from marketmart.datasets import DATASETS, STOCKS
from marketmart.models import staging
from marketmart.models.facts import full_fact
from marketmart.plans.facts import build_fact
from marketmart.sources import tables
from marketmart.sources.inputs import read_input
from tests.support import assert_same_rows, get_write_plans


@pytest.mark.parametrize("max_files, regrouped", [(1000, False), (1, True)])
def test_bulk_build_rebalances_only_when_periods_exceed_file_limit(
    spark, warehouse, odd_dir, monkeypatch, max_files, regrouped
):
    monkeypatch.setattr(tables, "BULK_BYTES", 0)
    monkeypatch.setattr(tables, "MAX_FILES_PER_TASK", max_files)
    table = warehouse.fact(STOCKS)
    raw_df = read_input(spark, odd_dir, "stock_prices")
    build_fact(table, raw_df, STOCKS)

    [write_plan] = get_write_plans(spark, table.path)
    assert ("REBALANCE" in write_plan) == regrouped
    assert_same_rows(table.read().drop("run_no"), full_fact(raw_df, STOCKS))
    assert len(table.drafts) == 1
    footer = pq.read_metadata(table.read().inputFiles()[0])
    assert footer.row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize("dataset", DATASETS, ids=lambda dataset: dataset.name)
@pytest.mark.parametrize("crowd, folded_first", [(20, True), (10**6, False)])
def test_bulk_build_shuffles_by_day_only_for_skewed_entities(
    spark, warehouse, odd_dir, monkeypatch, dataset, crowd, folded_first
):
    monkeypatch.setattr(tables, "BULK_BYTES", 0)
    monkeypatch.setattr(staging, "CROWDED_ENTITY_ROWS", crowd)
    table = warehouse.fact(dataset)
    raw_df = read_input(spark, odd_dir, dataset.raw_table)
    raw_df = raw_df.union(raw_df)
    build_fact(table, raw_df, dataset)

    [write_plan] = get_write_plans(spark, table.path)
    day_shuffles = [
        line
        for line in write_plan.splitlines()
        if "hashpart" in line and dataset.day in line
    ]
    assert bool(day_shuffles) == folded_first
    assert_same_rows(table.read().drop("run_no"), full_fact(raw_df, dataset))
