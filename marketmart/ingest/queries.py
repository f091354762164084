"""Read-only queries over feed responses and the raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from marketmart.datasets import ECON, STOCKS, Dataset
from marketmart.ingest import documents, replies
from marketmart.sources.inputs import input_path, read_input
from marketmart.sources.raw_zone import scan_raw_zone


def classify_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and feed error message for each distinct response."""
    classified = replies.classify_responses(
        read_input(spark, data_dir, "feed_responses")
    )
    statuses = classified.select(
        "response_id", "dataset", "entity_id", "status", "error_text"
    )
    return statuses.distinct()


def feed_outage_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive runs in which a tracked entity had no successful response."""
    responses = read_input(spark, data_dir, "feed_responses")
    return replies.find_outage_streaks(
        replies.classify_responses(responses),
        read_input(spark, data_dir, "tracked_entities"),
        replies.build_run_calendar(responses),
    )


def validate_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and loadable row count of each raw zone object."""
    return documents.validate_documents(
        scan_raw_zone(spark, input_path(data_dir, "raw_objects"))
    )


def flatten_stock_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract bars from successful price feed responses without landing them."""
    return _extract_response_entries(spark, data_dir, STOCKS)


def flatten_econ_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract observations from successful macro feed responses without landing them."""
    return _extract_response_entries(spark, data_dir, ECON)


def _extract_response_entries(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    responses = read_input(spark, data_dir, "feed_responses")
    non_error_responses = replies.drop_error_responses(responses, dataset.name)
    parsed = non_error_responses.select(
        "response_id",
        col("entity_id").alias(dataset.entity),
        inline(array(documents.parse_document(col("payload"), dataset))),
    )
    deduplicated = parsed.filter(col("status") == "ok").dropDuplicates(["response_id"])
    return deduplicated.select("response_id", dataset.entity, inline("entries"))
