"""Classify feed responses and aggregate outcomes by tracked entity and run."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    element_at,
    exists,
    explode,
    lag,
    lit,
    map_keys,
    size,
    sort_array,
    struct,
    when,
)

from marketmart.functions.strict_json import (
    parse_object_members,
    get_string_member,
    evaluate_once,
)
from marketmart.runtime import broadcast_if_small, materialize
from marketmart.schemas import RUN_ENTITY

OK = "ok"
STATUSES = (OK, "http_error", "invalid_json", "api_error", "rate_limited")

# Errors that feeds report inside a well-formed response, in order of precedence. Each tuple is
# (dataset, top-level key whose presence signals the error, status, error message key).
ERROR_SIGNALS = (
    ("stocks", "Error Message", "api_error", "Error Message"),
    ("stocks", "Note", "rate_limited", "Note"),
    ("econ", "error_code", "api_error", "error_message"),
)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``status`` and the feed's ``error_text`` to each response. Supports streaming input."""
    status = when(_http_failed(), "http_error").otherwise(_payload_status())
    error_messages = [
        when(
            (col("dataset") == dataset) & (col("status") == error_status),
            get_string_member(col("payload"), message_key),
        )
        for dataset, _, error_status, message_key in ERROR_SIGNALS
    ]
    # Emit the status through explode so that filters on it don't re-parse the payload.
    classified = responses.withColumn("status", explode(array(status)))
    return classified.withColumn("error_text", coalesce(*error_messages))


def drop_error_responses(responses: DataFrame, dataset_name: str) -> DataFrame:
    """Return a feed's responses that report no error, for callers that parse the payload anyway.

    Only payloads that might contain an error key are parsed here, so malformed JSON can remain.
    """
    error_keys = [
        key for dataset, key, _, _ in ERROR_SIGNALS if dataset == dataset_name
    ]
    may_have_error = exists(
        lit([*error_keys, "\\u"]), lambda marker: col("payload").contains(marker)
    )
    is_error_free = ~_http_failed() & (~may_have_error | (_payload_status() == OK))
    return responses.filter((col("dataset") == dataset_name) & is_error_free)


def _http_failed() -> Column:
    return col("http_status").isNull() | col("http_status").between(400, 599)


def _payload_status() -> Column:
    return evaluate_once(
        map_keys(parse_object_members(col("payload"))), _status_from_keys
    )


def _status_from_keys(keys: Column) -> Column:
    status = when(keys.isNull(), "invalid_json")
    for dataset, key, error_status, _ in ERROR_SIGNALS:
        status = status.when(
            (col("dataset") == dataset) & array_contains(keys, key), error_status
        )
    return status.otherwise(OK)


def restrict_to_universe(df: DataFrame, tracked: DataFrame) -> DataFrame:
    """Keep only the rows whose entity is tracked for their dataset."""
    return df.join(tracked, ["dataset", "entity_id"], "left_semi")


def build_run_calendar(responses: DataFrame) -> DataFrame:
    """Build a lookup table with one row per dataset and its sorted run dates in ``runs``."""
    runs = sort_array(collect_set("extract_date")).alias("runs")
    return broadcast_if_small(materialize(responses.groupBy("dataset").agg(runs)))


def compute_entity_outcomes(classified: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one row per run and entity that has a response or appears in ``expected``.

    ``outcome`` is succeeded, failed, unanswered or untracked. ``accepted`` is the latest successful
    response. Failed entities carry the status, HTTP code and error text of their latest response.
    Expected entities are unioned into the aggregation to avoid a skewed join on hot keys.
    """
    is_ok = col("status") == OK
    order_columns = ["fetched_at", "response_id"]
    failure = struct(*order_columns, "status", "http_status", "error_text")
    combined = classified.unionByName(
        expected.select(*RUN_ENTITY, lit(True).alias("tracked")),
        allowMissingColumns=True,
    )
    entities = combined.groupBy(*RUN_ENTITY).agg(
        F.max("tracked").alias("tracked"),
        F.max(is_ok).alias("succeeded"),
        F.max(when(is_ok, struct(*order_columns, "payload"))).alias("accepted"),
        F.max(when(~is_ok, failure)).alias("failure"),
        count_distinct("response_id").alias("n_replies"),
    )
    succeeded = col("succeeded")
    outcome = (
        when(col("tracked").isNull(), "untracked")
        .when(succeeded.isNull(), "unanswered")
        .when(succeeded, "succeeded")
        .otherwise("failed")
    )
    last_failure = when(~succeeded, col("failure"))
    return entities.select(
        *RUN_ENTITY,
        outcome.alias("outcome"),
        last_failure["status"].alias("last_status"),
        last_failure["http_status"].alias("last_http_status"),
        last_failure["error_text"].alias("last_error"),
        "n_replies",
        "accepted",
    )


def summarize_runs(outcomes: DataFrame) -> DataFrame:
    """Count each run's entities by outcome. A run is ok if every tracked entity succeeded."""
    outcome = col("outcome")
    untracked = outcome == "untracked"
    return (
        outcomes.groupBy("dataset", "extract_date")
        .agg(
            count_if(~untracked).alias("n_tracked"),
            count_if(outcome == "succeeded").alias("n_succeeded"),
            count_if(outcome == "failed").alias("n_failed"),
            count_if(outcome == "unanswered").alias("n_unanswered"),
            F.sum("n_replies").alias("n_replies"),
            F.sum(when(untracked, col("n_replies")).otherwise(0)).alias(
                "n_untracked_replies"
            ),
        )
        .withColumn("run_ok", col("n_succeeded") == col("n_tracked"))
    )


def find_outage_streaks(
    classified: DataFrame, tracked: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return streaks of consecutive runs in which a tracked entity had no successful response.

    Streaks are computed as gaps between successful runs, so missed runs are never enumerated. Each
    tracked entity gets a null-dated sentinel row, ordered after the last run, to close its final gap.
    """
    successful_runs = (
        classified.filter(col("status") == OK).select(*RUN_ENTITY).distinct()
    )
    boundaries = restrict_to_universe(successful_runs, tracked).unionByName(
        tracked.select("dataset", "entity_id"), allowMissingColumns=True
    )
    position = coalesce(array_position("runs", col("extract_date")), size("runs") + 1)
    numbered = boundaries.join(calendar, "dataset").select(
        "dataset", "entity_id", position.cast("int").alias("position")
    )
    entity_window = Window.partitionBy("dataset", "entity_id").orderBy("position")
    first_missed = col("first_missed")
    last_missed = col("last_missed")
    gaps = numbered.withColumns(
        {
            "first_missed": lag("position", 1, 0).over(entity_window) + 1,
            "last_missed": col("position") - 1,
        }
    ).filter(first_missed <= last_missed)
    return gaps.join(calendar, "dataset").select(
        "dataset",
        "entity_id",
        element_at("runs", first_missed).alias("first_run"),
        element_at("runs", last_missed).alias("last_run"),
        (last_missed - first_missed + 1).alias("n_runs"),
        (last_missed == size("runs")).alias("ongoing"),
    )
