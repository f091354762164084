"""Cache each entity's latest fact rows (its tail) in a small companion table.

Tails provide high-water marks and lookback rows for incremental runs, even for sparse entities, so
run cost doesn't grow with the fact table's history. The cache records the fact version it reflects.
After a full build, backfill or interrupted run, the next incremental run rebuilds it from the fact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    trunc,
)

from marketmart.datasets import Dataset
from marketmart.operators.rows import latest_n_per_key, anti_join
from marketmart.operators.series import preceding_window
from marketmart.runtime import broadcast_if_small, fits_broadcast, materialize
from marketmart.sources.tables import UNDATED, Table

# Corrections to this many of an entity's latest rows can be recomputed from its tail alone.
RECENT_ROWS = 10


def read_tails(fact: Table, dataset: Dataset) -> DataFrame:
    """Return each entity's latest fact rows, rebuilding the tails table if it is stale."""
    if _tails_table(fact).version().offset != fact.offset_now():
        _write_tails(
            fact, dataset, _filter_to_tail_months(fact.read(fact.periods()), dataset)
        )
    return _tails_table(fact).read()


def update_tails(
    fact: Table, dataset: Dataset, previous_tails: DataFrame, written_rows: DataFrame
) -> None:
    """Upsert newly written fact rows into ``previous_tails`` and save the result."""
    if _tails_table(fact).version().offset != fact.offset_now():
        unchanged = anti_join(
            previous_tails, broadcast_if_small(written_rows), dataset.key
        )
        _write_tails(
            fact, dataset, unchanged.unionByName(written_rows.select(*fact.schema))
        )


def context_rows(
    fact: Table, dataset: Dataset, tails: DataFrame, delta: DataFrame
) -> DataFrame:
    """Return the fact rows needed to recompute each entity from its earliest date in ``delta``.

    The cached tails cover most entities. For the rest, read partitions from shortly before their
    earliest start date. Older partitions are read only for entities that still lack lookback rows.
    """
    start_dates = delta.groupBy(dataset.entity).agg(F.min(dataset.day).alias("start"))
    is_tail_full = col("n_rows") >= _tail_length(dataset)
    cache_misses = materialize(
        _find_entities_lacking_context(tails, start_dates, dataset)
        .filter(is_tail_full)
        .drop("n_rows")
    )
    base_context = _filter_by_entities(tails, delta, dataset).join(
        broadcast_if_small(cache_misses), dataset.entity, "left_anti"
    )
    # A row with a null date sorts last within its entity, so any change can affect its metrics.
    base_context = base_context.unionByName(
        _filter_by_entities(fact.read([UNDATED]), delta, dataset)
    )
    earliest_start = cache_misses.agg(F.min("start")).first()[0]
    if earliest_start is None:
        return base_context

    recent_periods = fact.periods(first=dataset.context_start(earliest_start))
    context = base_context.unionByName(
        _filter_by_entities(fact.read(recent_periods), cache_misses, dataset)
    )
    if older_periods := sorted(set(fact.periods()) - set(recent_periods)):
        sparse_entities = materialize(
            _find_entities_lacking_context(
                fact.read(recent_periods), cache_misses, dataset
            )
        )
        if not sparse_entities.isEmpty():
            context = context.unionByName(
                _filter_by_entities(fact.read(older_periods), sparse_entities, dataset)
            )
    return context


def _filter_to_tail_months(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Filter a large fact table to the months containing each entity's tail before shuffling.

    The months are derived from row counts, which only require reading the key columns.
    """
    if fits_broadcast(df):
        return df
    entity_col = col(dataset.entity)
    date_col = col(dataset.day)
    monthly_counts = df.groupBy(
        entity_col.alias("entity_id"), trunc(date_col, "month").alias("month")
    ).count()
    n_newer = F.sum("count").over(
        preceding_window(Window.partitionBy("entity_id").orderBy(desc("month")))
    )
    tail_months = monthly_counts.withColumn("n_newer", coalesce(n_newer, lit(0)))
    tail_months = tail_months.filter(col("n_newer") < _tail_length(dataset))
    start_dates = materialize(
        tail_months.groupBy("entity_id").agg(F.min("month").alias("start"))
    )
    if not fits_broadcast(start_dates):
        return df
    in_tail = (entity_col == col("entity_id")) & (date_col >= col("start"))
    return df.join(broadcast(start_dates), in_tail, "semi")


def _find_entities_lacking_context(
    df: DataFrame, start_dates: DataFrame, dataset: Dataset
) -> DataFrame:
    """Return entities present in ``df`` with too few lookback rows before their ``start`` date."""
    n_before = count_if(col(dataset.day) < col("start")).alias("n_before")
    matched = df.join(broadcast_if_small(start_dates), dataset.entity)
    counts = matched.groupBy(dataset.entity, "start").agg(
        n_before, count("*").alias("n_rows")
    )
    return counts.filter(col("n_before") < dataset.context_rows).drop("n_before")


def _filter_by_entities(
    df: DataFrame, entities: DataFrame, dataset: Dataset
) -> DataFrame:
    return df.join(
        broadcast_if_small(entities.select(dataset.entity)), dataset.entity, "semi"
    )


def _tail_length(dataset: Dataset) -> int:
    return dataset.context_rows + RECENT_ROWS


def _tails_table(fact: Table) -> Table:
    return fact.companion("tails", fact.schema)


def _write_tails(fact: Table, dataset: Dataset, df: DataFrame) -> None:
    latest_rows = latest_n_per_key(
        df.dropna(subset=dataset.key), *dataset.key, _tail_length(dataset)
    )
    _tails_table(fact).replace(latest_rows, fact.offset_now())
