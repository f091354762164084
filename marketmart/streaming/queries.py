"""Queries that run each streaming job to completion on a data directory, in a temporary warehouse."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketmart.sources.inputs import read_input, stream_input
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming import companies, econ, feeds, prices
from marketmart.streaming.job import StreamJob


@dataclass(frozen=True)
class StreamSpec:
    """A job factory with its streaming source table and static lookup tables."""

    job: Callable[..., StreamJob]
    follows: str
    looks_up: tuple[str, ...] = ()

    def connect(
        self, warehouse: Warehouse, data_dir: str, files_per_batch: int | None = None
    ) -> StreamJob:
        stream = stream_input(warehouse.spark, data_dir, self.follows, files_per_batch)
        lookup_dfs = [
            read_input(warehouse.spark, data_dir, name) for name in self.looks_up
        ]
        return self.job(warehouse, stream, *lookup_dfs)


STREAMS = {
    "land_responses": StreamSpec(
        feeds.land_responses, "feed_responses", ("tracked_entities",)
    ),
    "feed_health": StreamSpec(feeds.feed_health, "feed_responses"),
    "retry_sessions": StreamSpec(feeds.retry_sessions, "feed_responses"),
    "stage_price_files": StreamSpec(prices.stage_price_files, "raw_objects"),
    "daily_prices": StreamSpec(prices.daily_prices, "stock_prices"),
    "price_alerts": StreamSpec(
        prices.price_alerts, "stock_prices", ("tracked_entities",)
    ),
    "latest_econ_readings": StreamSpec(econ.latest_readings, "econ_indicators"),
    "company_history": StreamSpec(companies.live_history, "company_lists"),
}


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land streamed responses and return the latest accepted one per tracked entity and run."""
    return _run_stream_to_completion(spark, data_dir, "land_responses")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return response counts by feed and status in five-minute windows."""
    return _run_stream_to_completion(spark, data_dir, "feed_health")


def stream_retry_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retry sessions per entity, each with the time of its first accepted response."""
    return _run_stream_to_completion(spark, data_dir, "retry_sessions")


def stream_stage_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars staged incrementally from incoming price documents."""
    return _run_stream_to_completion(spark, data_dir, "stage_price_files")


def stream_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price fact table built from a stream with late and corrected bars."""
    return _run_stream_to_completion(spark, data_dir, "daily_prices")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per tracked symbol, day and direction for price moves of at least 5%."""
    return _run_stream_to_completion(spark, data_dir, "price_alerts")


def stream_latest_econ_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each series and its change from the previous reading."""
    return _run_stream_to_completion(spark, data_dir, "latest_econ_readings")


def stream_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SCD Type 2 company history built from snapshot rows that may arrive out of order."""
    return _run_stream_to_completion(spark, data_dir, "company_history")


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, stream: str
) -> DataFrame:
    return STREAMS[stream].connect(Warehouse.temporary(spark), data_dir).drain()
