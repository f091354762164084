"""SCD Type 2 history of company attributes.

Snapshot rows are first deduplicated to one *observation* per symbol and snapshot. This limits each
symbol to one row per snapshot run, regardless of duplicates within a snapshot.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    every,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from marketmart.functions.keys import surrogate_key
from marketmart.operators.series import cumulative_window
from marketmart.schemas import COMPANY, COMPANY_ATTRIBUTES, DIM_COMPANY

OBSERVATION_KEY = ["symbol", "snapshot_at"]


def build_observations(df: DataFrame, keys: list[str] = OBSERVATION_KEY) -> DataFrame:
    """Deduplicate by key, dropping null symbols. ``attributes`` is null if duplicates conflict."""
    attributes = struct(*COMPANY_ATTRIBUTES)
    resolved = when(F.min(attributes) == F.max(attributes), F.min(attributes))
    return (
        df.filter(col("symbol").isNotNull())
        .groupBy(*keys)
        .agg(resolved.alias("attributes"))
    )


def merge_observations(partials: DataFrame) -> DataFrame:
    """Merge partial observations of the same snapshots. A conflict in any part is preserved."""
    min_attributes = F.min("attributes")
    is_consistent = every(isnotnull("attributes")) & (
        min_attributes == F.max("attributes")
    )
    return partials.groupBy(*OBSERVATION_KEY).agg(
        when(is_consistent, min_attributes).alias("attributes")
    )


def build_scd2_versions(observations: DataFrame) -> DataFrame:
    """Build SCD2 history in which each change opens a version and closes the previous one.

    A missing symbol does not close its version. Conflicting observations are treated as missing.
    """
    window = Window.partitionBy("symbol").orderBy("snapshot_at")
    attributes = col("attributes")
    return (
        observations.filter(attributes.isNotNull())
        .withColumn("unchanged", attributes.eqNullSafe(lag(attributes).over(window)))
        .filter(~col("unchanged"))
        .select(
            "symbol",
            "attributes.*",
            col("snapshot_at").alias("valid_from"),
            lead("snapshot_at").over(window).alias("valid_to"),
        )
    )


def company_history(company_lists: DataFrame) -> DataFrame:
    """Build the full SCD2 history, equivalent to applying every snapshot in order."""
    return build_scd2_versions(build_observations(company_lists))


def current_companies(company_lists: DataFrame) -> DataFrame:
    """Return each symbol's attributes from its latest non-conflicting observation."""
    observations = build_observations(company_lists).filter(
        col("attributes").isNotNull()
    )
    latest = observations.groupBy("symbol").agg(
        max_by("attributes", "snapshot_at").alias("attributes")
    )
    return latest.select("symbol", "attributes.*")


def scd2_snapshot(
    history: DataFrame, snapshots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge one or more snapshots into an SCD2 history; return the new history and rejected rows.

    A row is rejected with a ``reason`` if it has a null symbol, conflicts with another row for the
    same symbol and snapshot, or would change history at or before the current version's start.
    Old snapshots that match the history are skipped, so replaying a snapshot is idempotent.
    """
    observations = build_observations(snapshots)
    is_stored = col("stored")
    attributes = col("attributes")
    existing = history.select(
        "symbol",
        col("valid_from").alias("snapshot_at"),
        struct(*COMPANY_ATTRIBUTES).alias("attributes"),
        lit(True).alias("stored"),
    )
    incoming = observations.filter(attributes.isNotNull()).withColumn(
        "stored", lit(False)
    )
    symbol_window = Window.partitionBy("symbol")
    current_valid_from = F.max(when(is_stored, col("snapshot_at"))).over(symbol_window)
    as_of_window = cumulative_window(
        symbol_window.orderBy("snapshot_at", is_stored.desc())
    )
    timeline = existing.unionByName(incoming).withColumns(
        {
            "is_later": coalesce(col("snapshot_at") > current_valid_from, lit(True)),
            "valid_then": last(when(is_stored, attributes), True).over(as_of_window),
        }
    )
    late_changes = timeline.filter(
        ~col("is_later") & ~attributes.eqNullSafe(col("valid_then"))
    )
    conflict_keys = observations.filter(attributes.isNull())
    conflicts = snapshots.distinct().join(conflict_keys, OBSERVATION_KEY, "left_semi")
    null_symbol_rows = snapshots.filter(col("symbol").isNull()).distinct()
    rejected = (
        late_changes.select(
            *OBSERVATION_KEY, "attributes.*", lit("not_later").alias("reason")
        )
        .unionByName(conflicts.withColumn("reason", lit("conflict")))
        .unionByName(null_symbol_rows.withColumn("reason", lit("no_symbol")))
    )
    return build_scd2_versions(timeline.filter(is_stored | col("is_later"))), rejected


def company_dimension(history: DataFrame) -> DataFrame:
    """Add a surrogate key and an ``is_current`` flag to each version."""
    return history.withColumns(
        {
            "company_key": surrogate_key(col("symbol"), col("valid_from")),
            "is_current": col("valid_to").isNull(),
        }
    ).select(*DIM_COMPANY)


def detect_changes(source: DataFrame, current: DataFrame) -> DataFrame:
    """Compare ``source`` with the ``current`` versions and return each symbol's change type."""
    incoming = build_observations(source, ["symbol"]).withColumn("listed", lit(True))
    existing = current.select("symbol", struct(*COMPANY_ATTRIBUTES).alias("held"))
    new, old = col("attributes"), col("held")
    change_type = (
        when(col("listed").isNull(), "absent")
        .when(new.isNull(), "conflict")
        .when(old.isNull(), "new")
        .when(new != old, "changed")
        .otherwise("unchanged")
    )
    changed_cols = [
        when(~new[name].eqNullSafe(old[name]), name) for name in COMPANY_ATTRIBUTES
    ]
    return incoming.join(existing, "symbol", "full").select(
        "symbol",
        change_type.alias("change_type"),
        when(change_type == "changed", concat_ws(",", *changed_cols)).alias(
            "changed_columns"
        ),
    )


def with_company_as_of(bars: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each bar to the latest company version effective by its trade date, if any."""
    versions = history.select(*COMPANY, "valid_from", "valid_to").withColumnRenamed(
        "symbol", "listed"
    )
    trade_date = col("trade_date")
    join_condition = (
        (col("symbol") == col("listed"))
        & (col("valid_from").cast("date") <= trade_date)
        & (col("valid_to").isNull() | (trade_date < col("valid_to").cast("date")))
    )
    return bars.join(versions, join_condition, "left").drop("listed", "valid_to")
