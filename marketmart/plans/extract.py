"""Land a feed's accepted responses in the raw zone."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, lit

from marketmart.datasets import Dataset
from marketmart.functions.keys import raw_object_key
from marketmart.ingest.replies import (
    classify_responses,
    compute_entity_outcomes,
    build_run_calendar,
    summarize_runs,
)
from marketmart.operators.merge import upsert_by_rank
from marketmart.runtime import materialize, run_concurrently
from marketmart.schemas import RUN_ENTITY
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import BY_RUN_DATE, Warehouse

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = RUN_ENTITY | {
    "outcome": "string",
    "last_status": "string",
    "last_http_status": "int",
    "last_error": "string",
}


@dataclass(frozen=True)
class ExtractReport:
    """Counts of tracked entities whose extract succeeded or failed, summed over the run dates."""

    n_succeeded: int
    n_failed: int

    @property
    def ok(self) -> bool:
        return self.n_failed == 0


def outcomes_table(warehouse: Warehouse, dataset: Dataset) -> Table:
    """Return the audit table of outcomes per tracked entity and run, including error details."""
    return warehouse.table(f"audit/extract_{dataset.name}", OUTCOME_SCHEMA, BY_RUN_DATE)


def get_run_dates(responses: DataFrame) -> list[date]:
    """Return the distinct run dates in a response log, oldest first."""
    return sorted(
        day for (day,) in responses.select("extract_date").distinct().collect()
    )


def land_raw_payloads(
    warehouse: Warehouse, dataset: Dataset, responses: DataFrame
) -> None:
    """Upsert accepted responses into the raw zone, keeping the latest per run date and entity."""
    object_key = raw_object_key(
        lit(dataset.name), col("extract_date"), col("entity_id")
    )
    upsert_by_rank(
        warehouse.raw_zone(dataset),
        responses.withColumns({"object_key": object_key, "body": col("payload")}),
        keys=["extract_date", "entity_id"],
        rank=["fetched_at", "response_id"],
    )


def extract_feed(
    warehouse: Warehouse,
    dataset: Dataset,
    responses: DataFrame,
    tracked: DataFrame,
    run_dates: Sequence[date] | None = None,
) -> ExtractReport:
    """Validate and land a feed's responses for the given run dates (default: today).

    A failed entity does not block the others: successful responses are landed, and the report
    indicates whether the overall run failed. Multiple dates are processed in a single pass.
    """
    run_dates = [date.today()] if run_dates is None else list(run_dates)
    dataset_filter = col("dataset") == dataset.name
    run_responses = responses.filter(
        dataset_filter & col("extract_date").isin(run_dates)
    )
    exploded_dates = explode(lit(run_dates).cast("array<date>"))
    expected = tracked.filter(dataset_filter).withColumn("extract_date", exploded_dates)
    outcomes = compute_entity_outcomes(
        classify_responses(run_responses), expected
    ).drop("n_replies")
    succeeded = col("outcome") == "succeeded"

    tracked_outcomes = materialize(outcomes.filter(col("outcome") != "untracked"))
    accepted = tracked_outcomes.filter(succeeded).select(
        "extract_date", "entity_id", "accepted.*"
    )
    partitions = [BY_RUN_DATE.of_day(day) for day in run_dates]
    counts, *_ = run_concurrently(
        warehouse.spark,
        tracked_outcomes.agg(count_if(succeeded), count_if(~succeeded)).first,
        lambda: land_raw_payloads(warehouse, dataset, accepted),
        lambda: outcomes_table(warehouse, dataset).replace_periods(
            tracked_outcomes, partitions
        ),
    )
    report = ExtractReport(*counts)
    if not report.ok:
        log.warning("the %s extract failed: %s", dataset.name, report)
    return report


def summarize_extracts(
    warehouse: Warehouse, responses: DataFrame, tracked: DataFrame
) -> DataFrame:
    """Write each entity's outcome for every logged run and return outcome counts per run."""
    expected = tracked.join(build_run_calendar(responses), "dataset").withColumn(
        "extract_date", explode("runs")
    )
    table = warehouse.table(
        "audit/run_entities", OUTCOME_SCHEMA | {"n_replies": "bigint"}
    )
    table.replace(compute_entity_outcomes(classify_responses(responses), expected))
    return summarize_runs(table.read())
