from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from marketmart.operators.merge import upsert_by_rank, upsert
from marketmart.runtime import create_local_df
from marketmart.sources import catalog, files
from marketmart.sources.tables import MONTH, SourceOffset, Periods
from marketmart.sources.warehouse import Warehouse
from tests.support import collect_sorted_rows

SCHEMA = {"day": "date", "n": "int"}
JANUARY = date(2026, 1, 31)
FEBRUARY = date(2026, 2, 1)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, list(values), SCHEMA)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table("analytics/numbers", SCHEMA, Periods("day", MONTH))
    table.replace(rows((JANUARY, 1), (FEBRUARY, 2), (None, 3)))
    return table


def test_missing_table_reads_as_empty_dataframe_with_schema(warehouse):
    table = warehouse.table("analytics/numbers", SCHEMA)
    assert not table.exists()
    assert table.read().dtypes == list(SCHEMA.items())
    table.create()
    assert table.exists() and table.read().isEmpty()


def test_create_is_noop_for_existing_table(table):
    table.create()
    assert table.read().count() == 3


def test_table_can_be_overwritten_from_its_own_snapshot(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", col("n") * 10))
    assert collect_sorted_rows(table.read(), "n") == [(10,), (20,), (30,)]
    assert collect_sorted_rows(snapshot_df, "n") == [(1,), (2,), (3,)]


def test_failed_write_preserves_existing_data(table):
    failing_df = table.read().withColumn("n", when(col("n") == 2, raise_error("boom")))
    with pytest.raises(Exception, match="boom"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read(), "n") == [(1,), (2,), (3,)]


def test_reads_only_requested_partitions(table):
    assert table.periods() == ["2026-01", "2026-02"]
    assert collect_sorted_rows(
        table.read(table.periods(first=date(2026, 2, 20))), "n"
    ) == [(2,)]


def test_upsert_rewrites_only_affected_partitions_and_matches_null_keys(table, rows):
    january_dirs = table.folders(["2026-01"])
    upsert(table, rows((FEBRUARY, 20), (None, 30)), ["day"])
    assert collect_sorted_rows(table.read(), "n") == [(1,), (20,), (30,)]
    assert table.folders(["2026-01"]) == january_dirs


def test_upsert_by_rank_ignores_lower_ranked_rows(table, rows):
    upsert_by_rank(table, rows((JANUARY, 0), (FEBRUARY, 5)), ["day"], ["n"])
    assert collect_sorted_rows(table.read(), "n") == [(1,), (3,), (5,)]


def test_replayed_micro_batch_is_ignored(table, rows):
    for batch_id in (0, 0, 1, 1):
        table.append(rows((JANUARY, 9)), SourceOffset("one stream", batch_id))
    assert table.read().filter("n = 9").count() == 2
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(rows((JANUARY, 9)), SourceOffset("another stream", 0))


def test_upsert_by_rank_appends_new_keys_and_rewrites_only_dirs_with_updates(
    table, rows
):
    initial_dirs = set(table.folders())
    upsert_by_rank(table, rows((date(2026, 1, 2), 4)), ["day"], ["n"])
    [appended_dir] = set(table.folders()) - initial_dirs
    upsert_by_rank(table, rows((date(2026, 1, 2), 5), (JANUARY, 1)), ["day"], ["n"])
    assert initial_dirs < set(table.folders()) and appended_dir not in table.folders()
    assert collect_sorted_rows(table.read(), "n") == [(1,), (2,), (3,), (5,)]


def test_retention_deletes_only_dirs_superseded_by_same_run(
    spark, warehouse, table, rows
):
    [february_dir] = table.folders(["2026-02"])
    upsert(table, rows((FEBRUARY, 20)), ["day"])
    assert table.unused_folders() == [f"{table.path}/{february_dir}"]

    other_warehouse = Warehouse(spark, warehouse.root)
    other_warehouse.table("analytics/numbers", SCHEMA, table.partitioning).append(
        rows((JANUARY, 4))
    )
    other_warehouse.free_superseded()
    assert len(table.unused_folders()) == 1
    warehouse.free_superseded()
    assert table.unused_folders() == []
    assert collect_sorted_rows(table.read(), "n") == [(1,), (3,), (4,), (20,)]


def test_repeated_appends_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr("marketmart.sources.tables.MAX_PIECES", 3)
    for n in range(2, 11):
        table.append(rows((JANUARY, n)))
        assert table.version().number == n and len(table.folders(["2026-01"])) <= 3
    assert collect_sorted_rows(table.read(["2026-01"]), "n") == [
        (n,) for n in range(1, 11)
    ]


def test_superseded_dirs_are_listed_but_not_deleted(table, rows):
    assert table.unused_folders() == []
    table.replace(rows((JANUARY, 9)))
    (unused_dir,) = table.unused_folders()
    assert Path(unused_dir).is_dir()
    assert not any(unused_dir in path for path in table.read().inputFiles())


def test_rejects_schema_mismatch(warehouse, table):
    with pytest.raises(ValueError, match="other columns"):
        warehouse.table("analytics/numbers", {"n": "string"}).read()


def test_two_writers_cannot_commit_the_same_version(spark, tmp_path):
    files.write_new_text(spark, f"{tmp_path}/1.json", "first")
    with pytest.raises(FileExistsError):
        files.write_new_text(spark, f"{tmp_path}/1.json", "second")
    assert files.read_text(spark, f"{tmp_path}/1.json") == "first"


def test_view_reflects_reregistered_table(spark, table, rows, tmp_path):
    catalog.create_schema(spark, "followed", str(tmp_path / "it's"))
    catalog.register_table(table, "followed.numbers")
    catalog.create_view(
        spark, "followed.total", "SELECT sum(n) AS n FROM followed.numbers"
    )
    assert collect_sorted_rows(spark.table("followed.total")) == [(6,)]
    table.append(rows((FEBRUARY, 4)))
    catalog.register_table(table, "followed.numbers")
    assert collect_sorted_rows(spark.table("followed.total")) == [(10,)]
    assert len(spark.catalog.listTables("followed", "numbers*")) == 2


def test_period_filter_prunes_other_partitions(spark, table, rows, tmp_path):
    table.append(rows((FEBRUARY, 4)))
    for path in Path(table.path, *table.folders(["2026-01"])).glob("*.parquet"):
        path.write_text("corrupted on purpose for this test")
    catalog.create_schema(spark, "pruned", str(tmp_path / "schema"))
    catalog.register_table(table, "pruned.numbers")
    february_df = spark.sql("SELECT n FROM pruned.numbers WHERE period = '2026-02'")
    assert collect_sorted_rows(february_df) == [(2,), (4,)]
