from functools import partial

import pytest

from marketmart.analytics import macro, market
from marketmart.datasets import STOCKS
from marketmart.models.staging import stage
from marketmart.operators.runs import number_runs
from marketmart.plans import compact
from marketmart.registry import QUERIES
from marketmart.sources.inputs import read_input
from tests.support import assert_same_rows, run_reference_sql


@pytest.fixture
def raw(spark, odd_dir):
    return read_input(spark, odd_dir, "stock_prices")


def test_compaction_preserves_staged_bars(warehouse, raw):
    compacted_df = compact.compact_raw_table(warehouse, raw, STOCKS).read()
    assert compacted_df.count() < raw.count()
    assert_same_rows(
        stage(compacted_df.select(*raw.columns), STOCKS), stage(raw, STOCKS)
    )


def test_compaction_is_not_published_on_row_count_mismatch(warehouse, raw, monkeypatch):
    table = compact.compact_raw_table(warehouse, raw, STOCKS)
    published_version = table.version()
    monkeypatch.setattr(
        compact, "fold_repeated_loads", lambda *_: table.read().limit(5)
    )
    with pytest.raises(compact.RowCountMismatch):
        compact.compact_raw_table(warehouse, raw, STOCKS)
    assert table.version() == published_version


@pytest.mark.parametrize(
    "module, name",
    [
        (compact, "compact_raw_prices"),
        (macro, "econ_vintages"),
        (market, "momentum_deciles"),
    ],
)
def test_results_match_reference_when_groups_are_split_into_ranges(
    spark, odd_dir, monkeypatch, module, name
):
    monkeypatch.setattr(module, "number_runs", partial(number_runs, largest_group=2))
    assert_same_rows(QUERIES[name](spark, odd_dir), run_reference_sql(name, odd_dir))
