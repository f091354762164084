"""Streaming jobs for raw price documents and loaded price bars."""

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from marketmart import schemas
from marketmart.datasets import STOCKS
from marketmart.ingest.documents import INVALID_STATUSES, flatten
from marketmart.models.facts import daily_change
from marketmart.models.staging import stage, filter_non_null_keys
from marketmart.operators.merge import upsert_by_rank, upsert
from marketmart.operators.rows import dedup_latest, anti_join
from marketmart.plans.facts import merge_into_fact, overwrite_fact
from marketmart.plans.load import INVALID_FILE_SCHEMA
from marketmart.runtime import materialize, run_concurrently
from marketmart.sources.raw_zone import read_skipped_documents, stream_raw_zone
from marketmart.sources.tables import MONTH, SourceOffset, Periods, Table
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming.job import StreamJob

BY_MONTH = Periods("trade_date", MONTH)
FILE_RANK_COLUMNS = {
    "extract_date": "date",
    "modified_at": schemas.TIMESTAMP,
    "object_key": "string",
}
STAGED_BAR_SCHEMA = schemas.BAR_KEY | schemas.BAR_VALUES
ALERT_KEY = schemas.BAR_KEY | {"direction": "string"}


def invalid_price_files_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quarantine/streamed_price_files", INVALID_FILE_SCHEMA)


def null_key_bars_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quarantine/keyless_bars", STOCKS.raw_schema)


def live_bars_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "analytics/live_bars", STAGED_BAR_SCHEMA | FILE_RANK_COLUMNS, BY_MONTH
    )


def merge_price_files(warehouse: Warehouse, documents: DataFrame) -> None:
    """Idempotently upsert bars from the documents and quarantine invalid files."""
    table = live_bars_table(warehouse)
    status = col("status")
    flattened_df = materialize(
        flatten(documents, STOCKS).withColumnRenamed("date", "trade_date")
    )
    valid_df = flattened_df.filter(status == "ok").select(*table.schema)
    latest_df = dedup_latest(valid_df, STOCKS.key, list(FILE_RANK_COLUMNS))
    invalid_df = flattened_df.filter(status.isin(*INVALID_STATUSES)).select(
        "object_key", status.alias("reason")
    )
    run_concurrently(
        warehouse.spark,
        lambda: upsert_by_rank(table, latest_df, STOCKS.key, list(FILE_RANK_COLUMNS)),
        lambda: upsert(
            invalid_price_files_table(warehouse), invalid_df, ["object_key"]
        ),
    )


def stage_price_files(warehouse: Warehouse, documents: DataFrame) -> StreamJob:
    """Incrementally stage bars from incoming documents. The latest extract takes precedence."""

    def merge_batch(batch_df: DataFrame, _: SourceOffset) -> None:
        merge_price_files(warehouse, batch_df)

    def read_result() -> DataFrame:
        return (
            live_bars_table(warehouse).read().select(*STAGED_BAR_SCHEMA, "object_key")
        )

    return StreamJob(
        warehouse, "stage_price_files", documents, merge_batch, read_result
    )


def stage_loose_price_files(warehouse: Warehouse, root: str) -> StreamJob:
    """Incrementally stage bars from individual files under ``root``, regardless of name or size.

    The few files that Spark's streaming source skips are ingested separately and recorded in a
    state table to avoid reprocessing. That table is written last, so a failure between the
    writes only repeats the merge.
    """
    state_table = warehouse.table("staging/swept_price_files", {"object_key": "string"})

    def ingest_skipped_files() -> None:
        skipped_df = read_skipped_documents(warehouse.spark, root)
        new_df = materialize(
            skipped_df.join(state_table.read(), "object_key", "left_anti")
        )
        if not new_df.isEmpty():
            merge_price_files(warehouse, new_df)
            state_table.append(new_df.select("object_key"))

    job = stage_price_files(warehouse, stream_raw_zone(warehouse.spark, root))
    return replace(job, name="stage_loose_price_files", sweep=ingest_skipped_files)


def daily_prices(warehouse: Warehouse, stock_prices: DataFrame) -> StreamJob:
    """Maintain a price fact table that matches a full rebuild as late and corrected bars arrive.

    The table stores each bar's load metadata so an older version cannot overwrite a newer one.
    """
    schema = schemas.FCT_DAILY_PRICES | schemas.LOAD_METADATA
    table = warehouse.table("analytics/live_daily_prices", schema, BY_MONTH)

    def merge_bars(staged_df: DataFrame) -> None:
        if table.periods():
            merge_into_fact(table, staged_df, STOCKS, rank=list(schemas.LOAD_METADATA))
        else:
            overwrite_fact(table, staged_df, STOCKS)

    def merge_batch(batch_df: DataFrame, offset: SourceOffset) -> None:
        null_key_df = batch_df.filter(isnull("symbol") | isnull("date"))
        run_concurrently(
            warehouse.spark,
            lambda: merge_bars(stage(filter_non_null_keys(batch_df, STOCKS), STOCKS)),
            lambda: null_key_bars_table(warehouse).append(null_key_df, offset),
        )

    def read_result() -> DataFrame:
        return table.read().select(*schemas.FCT_DAILY_PRICES)

    return StreamJob(warehouse, "daily_prices", stock_prices, merge_batch, read_result)


def price_alerts(
    warehouse: Warehouse,
    stock_prices: DataFrame,
    tracked: DataFrame,
    threshold: Decimal = Decimal("0.05"),
) -> StreamJob:
    """Log one alert per tracked symbol, day and direction for moves of at least ``threshold``."""
    alerts_table = warehouse.table(
        "audit/price_alerts", ALERT_KEY | {"label": "string"}, BY_MONTH
    )
    tracked_stocks_df = tracked.filter(col("dataset") == STOCKS.name)
    watchlist_df = tracked_stocks_df.select(col("entity_id").alias("symbol"), "label")
    open_price = col("open_price")
    price_moves_df = (
        filter_non_null_keys(stock_prices, STOCKS)
        .filter((open_price > 0) & (col("close_price") > 0))
        .filter(F.abs(daily_change()) >= open_price * threshold)
        .select(
            "symbol",
            col("date").alias("trade_date"),
            when(daily_change() > 0, "up").otherwise("down").alias("direction"),
        )
    )

    def merge_batch(batch_df: DataFrame, _: SourceOffset) -> None:
        alerts_df = materialize(batch_df.distinct().join(watchlist_df, "symbol"))
        periods = alerts_table.periods_of(alerts_df)
        if periods:
            alerts_table.append(
                anti_join(alerts_df, alerts_table.read(periods), list(ALERT_KEY))
            )

    return StreamJob(
        warehouse, "price_alerts", price_moves_df, merge_batch, alerts_table.read
    )
