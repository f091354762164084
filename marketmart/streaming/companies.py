"""Build company history from a stream of snapshots that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from marketmart.functions.dates import timestamp_literal
from marketmart.models.companies import (
    OBSERVATION_KEY,
    merge_observations,
    build_observations,
    build_scd2_versions,
)
from marketmart.operators.merge import replace_rows, upsert
from marketmart.operators.rows import semi_join
from marketmart.runtime import materialize
from marketmart.schemas import COMPANY_ATTRIBUTES, COMPANY_HISTORY, TIMESTAMP, to_ddl
from marketmart.sources.tables import MONTH, UNDATED, SourceOffset, Periods
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming.job import StreamJob

COMPANY_SNAPSHOT_SCHEMA = {
    "symbol": "string",
    "snapshot_at": TIMESTAMP,
    "attributes": f"struct<{to_ddl(COMPANY_ATTRIBUTES)}>",
}


def live_history(warehouse: Warehouse, company_lists: DataFrame) -> StreamJob:
    """Maintain SCD Type 2 history in which late-arriving rows may split, shift or remove versions.

    Versions omit unchanged snapshots, which are needed to apply late rows, so every observation
    is stored. Versions for the symbols in a batch are rebuilt from the batch's earliest snapshot
    onward. The history is partitioned by ``valid_to`` month, so earlier observations and versions
    closed before that point are not read.
    """
    observations = warehouse.table(
        "staging/company_sightings",
        COMPANY_SNAPSHOT_SCHEMA,
        Periods("snapshot_at", MONTH),
    )
    partitioning = Periods("valid_to", MONTH)
    history = warehouse.table(
        "analytics/live_company_history", COMPANY_HISTORY, partitioning
    )

    def merge_batch(batch_df: DataFrame, _: SourceOffset) -> None:
        incoming_df = materialize(build_observations(batch_df))
        cutoff = incoming_df.agg(F.min("snapshot_at")).first()[0]
        if cutoff is None:
            return
        matched_df = semi_join(
            observations.read(observations.periods_of(incoming_df)),
            incoming_df,
            OBSERVATION_KEY,
        )
        upsert(
            observations,
            materialize(merge_observations(matched_df.unionByName(incoming_df))),
            OBSERVATION_KEY,
        )

        history_df = history.read([UNDATED, *history.periods(first=cutoff.date())])
        history_df = history_df.filter(
            isnull("valid_to") | (col("valid_to") >= timestamp_literal(cutoff))
        )
        affected_df = semi_join(history_df, incoming_df, ["symbol"])
        version_starts_df = affected_df.select(
            "symbol", "valid_from", struct(*COMPANY_ATTRIBUTES)
        ).toDF(*COMPANY_SNAPSHOT_SCHEMA)
        recent_df = semi_join(
            observations.read(observations.periods(first=cutoff.date())),
            incoming_df,
            ["symbol"],
        )
        is_recent = col("snapshot_at") >= timestamp_literal(cutoff)
        rebuilt_df = materialize(
            build_scd2_versions(
                version_starts_df.filter(~is_recent).union(recent_df.filter(is_recent))
            )
        )
        stale_df = materialize(affected_df.subtract(rebuilt_df))
        replace_rows(
            history,
            stale_df,
            rebuilt_df.subtract(affected_df),
            ["symbol", "valid_from"],
        )

    return StreamJob(
        warehouse, "live_history", company_lists, merge_batch, history.read
    )
