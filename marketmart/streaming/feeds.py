"""Streaming jobs for feed responses, which are delivered at least once and may be out of order."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, md5, when, window

from marketmart.datasets import DATASETS, Dataset
from marketmart.ingest.replies import (
    OK,
    STATUSES,
    classify_responses,
    restrict_to_universe,
)
from marketmart.operators.merge import upsert
from marketmart.operators.rows import dedup_latest, union_all, anti_join
from marketmart.operators.series import preceding_window, cumulative_window
from marketmart.plans.extract import land_raw_payloads
from marketmart.runtime import materialize, run_concurrently
from marketmart.schemas import RUN_ENTITY, TIMESTAMP
from marketmart.sources.tables import DAY, MONTH, SourceOffset, Periods, Table
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming.job import StreamJob

ENTITY_KEY = ["dataset", "entity_id"]
RESPONSE_SCHEMA = {"response_id": "bigint"} | RUN_ENTITY
SEEN_RESPONSE_SCHEMA = {"response_id": "bigint", "fetched_at": TIMESTAMP}
QUARANTINED_RESPONSE_SCHEMA = RESPONSE_SCHEMA | {
    "http_status": "int",
    "reason": "string",
    "error_text": "string",
}
HEALTH_WINDOW_SCHEMA = {
    "dataset": "string",
    "window_start": TIMESTAMP,
    "n_replies": "bigint",
} | {f"n_{status}": "bigint" for status in STATUSES}
SESSION_SCHEMA = {
    "dataset": "string",
    "entity_id": "string",
    "first_fetched_at": TIMESTAMP,
    "last_fetched_at": TIMESTAMP,
    "n_replies": "bigint",
    "n_rejected": "bigint",
    "first_accepted_at": TIMESTAMP,
}
SESSION_GAP = timedelta(minutes=10)


def quarantined_responses_table(warehouse: Warehouse) -> Table:
    return warehouse.table(
        "quarantine/replies", QUARANTINED_RESPONSE_SCHEMA, Periods("extract_date", DAY)
    )


def land_responses(
    warehouse: Warehouse, responses: DataFrame, tracked: DataFrame
) -> StreamJob:
    """Write the latest accepted response per tracked entity and run to the raw zone.

    Accepted responses are also recorded by ID in an audit table, so redeliveries are counted
    once. All other responses are quarantined with a rejection reason.
    """
    audit_table = warehouse.table(
        "audit/accepted_replies", RESPONSE_SCHEMA, Periods("extract_date", DAY)
    )
    quarantine_table = quarantined_responses_table(warehouse)
    reason = when(col("label").isNull(), "untracked").otherwise(col("status"))
    is_accepted = col("reason") == OK

    def merge_batch(batch_df: DataFrame, _: SourceOffset) -> None:
        classified_df = materialize(classify_responses(batch_df))
        labelled_df = (
            classified_df.drop("payload").distinct().join(tracked, ENTITY_KEY, "left")
        )
        outcomes_df = materialize(labelled_df.withColumn("reason", reason))
        valid_df = classified_df.filter(col("status") == OK)
        run_concurrently(
            warehouse.spark,
            *(partial(land_dataset, valid_df, dataset) for dataset in DATASETS),
            lambda: upsert(
                audit_table, outcomes_df.filter(is_accepted), ["response_id"]
            ),
            lambda: upsert(
                quarantine_table, outcomes_df.filter(~is_accepted), ["response_id"]
            ),
        )

    def land_dataset(valid_df: DataFrame, dataset: Dataset) -> None:
        dataset_df = valid_df.filter(col("dataset") == dataset.name)
        latest_df = dedup_latest(
            dataset_df, list(RUN_ENTITY), ["fetched_at", "response_id"]
        )
        land_raw_payloads(warehouse, dataset, restrict_to_universe(latest_df, tracked))

    def read_result() -> DataFrame:
        landed_df = union_all(
            warehouse.raw_zone(dataset).read().withColumn("dataset", lit(dataset.name))
            for dataset in DATASETS
        )
        join_keys = [*ENTITY_KEY, "extract_date"]
        counts_df = (
            audit_table.read().groupBy(*join_keys).agg(count("*").alias("n_accepted"))
        )
        payload_md5 = md5("body").alias("payload_md5")
        return landed_df.select(
            *join_keys, "response_id", "fetched_at", payload_md5
        ).join(counts_df, join_keys)

    return StreamJob(warehouse, "land_responses", responses, merge_batch, read_result)


def feed_health(warehouse: Warehouse, responses: DataFrame) -> StreamJob:
    """Count responses by feed and status in five-minute windows, with no cutoff for late data."""
    table = warehouse.table(
        "audit/feed_health", HEALTH_WINDOW_SCHEMA, Periods("window_start", MONTH)
    )
    window_start = window("fetched_at", "5 minutes")["start"].alias("window_start")
    count_exprs = {"n_replies": count("*")} | {
        f"n_{status}": count_if(col("status") == status) for status in STATUSES
    }

    def merge_responses(responses_df: DataFrame, offset: SourceOffset) -> None:
        batch_counts_df = responses_df.groupBy("dataset", window_start).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        periods = table.periods_of(batch_counts_df)
        grouped = (
            table.read(periods)
            .unionByName(batch_counts_df)
            .groupBy("dataset", "window_start")
        )
        totals_df = grouped.agg(*(F.sum(name).alias(name) for name in count_exprs))
        table.replace_periods(totals_df, periods, offset)

    return _build_deduplicated_job(
        warehouse, "feed_health", responses, merge_responses, table
    )


def retry_sessions(warehouse: Warehouse, responses: DataFrame) -> StreamJob:
    """Sessionize each entity's requests. A late response may extend or merge stored sessions."""
    table = warehouse.table(
        "audit/retry_sessions", SESSION_SCHEMA, Periods("last_fetched_at", DAY)
    )

    def merge_responses(responses_df: DataFrame, offset: SourceOffset) -> None:
        lookback_date = responses_df.agg(
            (F.min("fetched_at") - SESSION_GAP).cast("date")
        ).first()[0]
        if lookback_date is not None:
            periods = table.periods(first=lookback_date)
            sessions_df = _merge_sessions(
                table.read(periods).unionByName(
                    _aggregate_partial_sessions(responses_df)
                )
            )
            table.replace_periods(sessions_df, periods, offset)

    return _build_deduplicated_job(
        warehouse, "retry_sessions", responses, merge_responses, table
    )


def _build_deduplicated_job(
    warehouse: Warehouse,
    name: str,
    responses: DataFrame,
    merge_responses: Callable[[DataFrame, SourceOffset], None],
    output_table: Table,
) -> StreamJob:
    """Build a job that classifies responses and merges only the first delivery of each.

    Redeliveries have the same ``fetched_at``, so only the batch's date partitions of the state
    table are scanned. ``dropDuplicates`` would keep every ID in state indefinitely and shuffle
    all duplicates of an ID to a single task.
    """
    state_table = warehouse.table(
        f"staging/{name}_replies", SEEN_RESPONSE_SCHEMA, Periods("fetched_at", DAY)
    )

    def merge_batch(batch_df: DataFrame, offset: SourceOffset) -> None:
        distinct_df = materialize(batch_df.distinct())
        new_df = anti_join(
            distinct_df,
            state_table.read(state_table.periods_of(distinct_df)),
            ["response_id"],
        )
        # Write the state table last so a failure between the writes replays responses instead of
        # losing them. The output table detects the replay by its batch offset.
        merge_responses(new_df, offset)
        state_table.append(new_df, offset)

    classified_df = classify_responses(responses).select(
        *SEEN_RESPONSE_SCHEMA, *ENTITY_KEY, "status"
    )
    return StreamJob(warehouse, name, classified_df, merge_batch, output_table.read)


def _aggregate_partial_sessions(classified_df: DataFrame) -> DataFrame:
    """Pre-aggregate each entity's responses in tumbling windows of length ``SESSION_GAP``.

    Responses in the same window always belong to the same session, so even a hot key is reduced
    to one row per window.
    """
    is_accepted = col("status") == OK
    time_window = window("fetched_at", f"{SESSION_GAP.seconds} seconds")
    partial_sessions_df = classified_df.groupBy(*ENTITY_KEY, time_window).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        count("*").alias("n_replies"),
        count_if(~is_accepted).alias("n_rejected"),
        F.min(when(is_accepted, col("fetched_at"))).alias("first_accepted_at"),
    )
    return partial_sessions_df.select(*SESSION_SCHEMA)


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    entity_window = Window.partitionBy(*ENTITY_KEY).orderBy("first_fetched_at")
    previous_end = F.max("last_fetched_at").over(preceding_window(entity_window))
    return (
        sessions_df.withColumn(
            "after_pause", col("first_fetched_at") > previous_end + SESSION_GAP
        )
        .withColumn(
            "session_no", count_if("after_pause").over(cumulative_window(entity_window))
        )
        .groupBy(*ENTITY_KEY, "session_no")
        .agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
            F.sum("n_replies").alias("n_replies"),
            F.sum("n_rejected").alias("n_rejected"),
            F.min("first_accepted_at").alias("first_accepted_at"),
        )
    )
