"""Write strategies for fact tables. Each is idempotent and safe to interrupt.

==========================  ==============================================================
``build_fact``              performs a full refresh
``advance_fact``            appends past the table's high-water mark; cheap, but lossy
``advance_per_entity``      appends past each entity's high-water mark
``merge_into_fact``         upserts new, late and corrected rows and recomputes metrics
``merge_pending_extracts``  detects and merges changes in a raw table
``backfill_fact``           recomputes a date range
==========================  ==============================================================
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from marketmart.datasets import Dataset
from marketmart.models.facts import full_fact, with_metrics
from marketmart.models.staging import (
    rename_staging_columns,
    stage,
    stage_partitioned_by_entity,
    stage_matching,
    filter_non_null_keys,
)
from marketmart.operators.merge import replace_rows
from marketmart.operators.rows import semi_join, anti_join
from marketmart.operators.series import entity_window, cumulative_window
from marketmart.operators.spread import spread
from marketmart.plans.tails import context_rows, read_tails, update_tails
from marketmart.runtime import create_local_df, materialize, run_concurrently
from marketmart.sources.tables import Table, is_large_input

EXTRACT_SCHEMA = {
    "extract_date": "date",
    "checksum": "decimal(38,0)",
    "first": "date",
    "last": "date",
}


def build_fact(table: Table, raw: DataFrame, dataset: Dataset) -> None:
    """Run a full refresh of the fact table from raw rows."""
    if is_large_input(raw):
        table = table.for_bulk(rename_staging_columns(raw, dataset))
        overwrite_fact(table, stage_partitioned_by_entity(raw, dataset), dataset)
    else:
        overwrite_fact(table, stage(raw, dataset), dataset)


def overwrite_fact(table: Table, staged: DataFrame, dataset: Dataset) -> None:
    """Run a full refresh of the fact table from already staged rows."""
    table.replace(_with_run_number(with_metrics(staged, dataset), table))


def high_water_mark(table: Table, dataset: Dataset) -> date | None:
    """Return the fact table's latest date, scanning only its last partition."""
    partitions = table.periods()
    return (
        table.read(partitions[-1:]).agg(F.max(dataset.day)).first()[0]
        if partitions
        else None
    )


def lookback_filter(raw: DataFrame, dataset: Dataset, watermark: date) -> DataFrame:
    """Filter out raw rows before the incremental lookback window. The predicate is pushed down."""
    return raw.filter(col("date") >= date_sub(lit(watermark), dataset.lookback_days))


def rows_after_high_water_mark(
    raw: DataFrame, dataset: Dataset, watermark: date
) -> DataFrame:
    """Return the fact rows to append in a table-wide incremental run."""
    return full_fact(lookback_filter(raw, dataset, watermark), dataset).filter(
        col(dataset.day) > watermark
    )


def advance_fact(table: Table, raw: DataFrame, dataset: Dataset) -> None:
    """Append rows after the table-wide high-water mark, or run a full refresh if there is none.

    Late rows and corrections are never applied, and metrics use only ``lookback_days`` of history.
    """
    watermark = high_water_mark(table, dataset)
    if watermark is None:
        build_fact(table, raw, dataset)
    else:
        table.append(
            _with_run_number(rows_after_high_water_mark(raw, dataset, watermark), table)
        )


def advance_per_entity(table: Table, raw: DataFrame, dataset: Dataset) -> None:
    """Append rows after each entity's high-water mark, using its stored rows as metric history.

    New and lagging entities lose no rows. Rows with a null entity or date are dropped.
    """
    raw = filter_non_null_keys(raw, dataset)
    entity = col(dataset.entity)
    day = col(dataset.day)
    if not table.periods():
        build_fact(table, raw, dataset)
        return
    tails = read_tails(table, dataset)
    existing = tails.select(*dataset.key, *dataset.values)
    watermarks = materialize(
        existing.groupBy(entity.alias("entity_id")).agg(F.max(day).alias("mark"))
    )
    is_processed = (entity == col("entity_id")) & (day <= col("mark"))
    new_rows = stage_matching(
        raw, dataset, watermarks, is_processed, "left_anti"
    ).select(*existing.columns)
    combined = existing.unionByName(
        new_rows.withColumn("added", lit(True)), allowMissingColumns=True
    )
    inserts = materialize(
        _with_run_number(with_metrics(combined, dataset).filter("added"), table)
    )
    table.append(inserts)
    update_tails(table, dataset, tails, inserts)


def merge_into_fact(
    table: Table, delta: DataFrame, dataset: Dataset, rank: Sequence[str] = ()
) -> DataFrame:
    """Upsert staged rows with non-null keys so that the fact table matches a full refresh.

    A delta row replaces the existing row with the same key. If the table also stores ``rank``
    columns, the delta row must rank higher. Only affected entities are recomputed, from their
    earliest affected date. New rows are appended, and only the parts of the table that contain
    a changed row are rewritten.

    Returns the changed rows, with ``change`` set to inserted, revised (a value changed) or
    repaired (only metrics or rank columns changed).
    """
    tasks = partial(materialize, delta), partial(read_tails, table, dataset)
    delta, tails = run_concurrently(table.spark, *tasks)
    record = struct(*rank, *dataset.values)
    metrics = struct(*dataset.metrics)
    existing = context_rows(table, dataset, tails, delta).select(
        *dataset.key, record.alias("held"), metrics.alias("held_metrics")
    )
    incoming = delta.select(*dataset.key, record.alias("offered"))
    paired = (
        spread(existing.unionByName(incoming, allowMissingColumns=True), dataset.entity)
        .groupBy(*dataset.key)
        .agg(*(F.max(name).alias(name) for name in ("held", "held_metrics", "offered")))
    )
    old_record = col("held")
    new_record = col("offered")
    resolved = (
        greatest(new_record, old_record) if rank else coalesce(new_record, old_record)
    )
    merged = with_metrics(
        paired.withColumn("winner", resolved).select("*", "winner.*"), dataset
    )

    old_values = struct(*(old_record[name].alias(name) for name in dataset.values))
    change_type = (
        when(old_record.isNull(), "inserted")
        .when(struct(*dataset.values) != old_values, "revised")
        .when((record != old_record) | (metrics != col("held_metrics")), "repaired")
    )
    # Rows before an entity's first delta row are lookback only; their own history may be incomplete.
    is_affected = (
        count(new_record).over(cumulative_window(entity_window(*dataset.key))) > 0
    )
    changed_rows = merged.withColumn("change", when(is_affected, change_type)).dropna(
        subset="change"
    )
    changes = materialize(
        _with_run_number(changed_rows, table).select(*table.schema, "change")
    )
    replace_rows(
        table, changes.filter(col("change") != "inserted"), changes, dataset.key
    )
    update_tails(table, dataset, tails, changes)
    return changes


def merge_pending_extracts(table: Table, raw: DataFrame, dataset: Dataset) -> None:
    """Update the fact table to match a full refresh from the raw rows with non-null keys.

    A companion state table stores one checksum per extract; rows with no extract date count as a
    single extract. Extracts added, reloaded or removed since the last merge are applied. If the
    state is missing or stale, the fact table is rebuilt.
    """
    raw = filter_non_null_keys(raw, dataset)
    state_table = table.companion("extracts", EXTRACT_SCHEMA)
    checksum = F.sum(xxhash64(*dataset.raw_schema).cast(EXTRACT_SCHEMA["checksum"]))
    extract_stats = raw.groupBy("extract_date").agg(
        checksum, F.min("date"), F.max("date")
    )
    current = set(extract_stats.toDF(*EXTRACT_SCHEMA).collect())
    if state_table.version().offset != table.offset_now():
        build_fact(table, raw, dataset)
    elif current != (processed := set(state_table.read().collect())):
        _merge_extracts(table, raw, dataset, current - processed, processed - current)
    state_table.replace(
        create_local_df(table.spark, list(current), EXTRACT_SCHEMA), table.offset_now()
    )


def _merge_extracts(
    table: Table, raw: DataFrame, dataset: Dataset, pending: set[Row], removed: set[Row]
) -> None:
    start_date = min(extract.first for extract in pending | removed)
    end_date = max(extract.last for extract in pending | removed)
    # An extract may not hold the latest version of a row, so stage all versions in the date range.
    staged = stage(raw.filter(col("date").between(start_date, end_date)), dataset)
    if not removed:
        is_pending = [
            col("extract_date").eqNullSafe(extract.extract_date) for extract in pending
        ]
        incoming = rename_staging_columns(
            raw.filter(array_max(array(*is_pending))), dataset
        )
        incoming_keys = incoming.select(*dataset.key).distinct()
        merge_into_fact(table, semi_join(staged, incoming_keys, dataset.key), dataset)
        return
    staged = materialize(staged)
    day = col(dataset.day)
    existing = table.read(table.periods(start_date, end_date)).filter(
        day.between(start_date, end_date)
    )
    if anti_join(existing, staged, dataset.key).isEmpty():
        merge_into_fact(table, staged, dataset)
    else:
        backfill_fact(table, raw, dataset, start_date, date.max)


def backfill_fact(
    table: Table, raw: DataFrame, dataset: Dataset, start_date: date, end_date: date
) -> None:
    """Recompute an inclusive date range to match a full refresh, leaving other rows unchanged.

    Older raw rows are staged only for entities with too few rows in the lookback window.
    """
    if start_date > end_date:
        raise ValueError(f"the range {start_date} to {end_date} is empty")
    entity = col(dataset.entity)
    day = col(dataset.day)
    lookback_start = dataset.context_start(start_date)
    recent_staged = materialize(
        stage(raw.filter(col("date").between(lookback_start, end_date)), dataset)
    )
    sparse_entities = materialize(
        recent_staged.groupBy(entity.alias("entity_id"))
        .agg(count_if(day < start_date).alias("n_before"), F.max(day).alias("latest"))
        .filter(
            (col("n_before") < dataset.context_rows) & (col("latest") >= start_date)
        )
        .select("entity_id")
    )
    older_raw = raw.filter(col("date") < lookback_start)
    older_staged = stage_matching(
        older_raw, dataset, sparse_entities, entity.eqNullSafe(col("entity_id"))
    )
    rebuilt = _with_run_number(
        with_metrics(recent_staged.unionByName(older_staged), dataset).filter(
            day >= start_date
        ),
        table,
    )
    partitions = table.periods(start_date, end_date)
    unchanged = table.read(partitions).filter(~day.between(start_date, end_date))
    table.replace_periods(
        unchanged.unionByName(rebuilt.select(*table.schema)), partitions
    )


def _with_run_number(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumn("run_no", lit(table.version().number + 1))
