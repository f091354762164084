"""Key-based merges into stored tables.

Key lookups are pruned to the periods a delta touches, so the key must determine a row's period.
New keys are appended, and only data directories containing a replaced key are rewritten. All merges
are atomic and idempotent. Materialize the delta first, as it is read more than once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace, struct

from marketmart.operators.key_sets import KeySet
from marketmart.runtime import materialize
from marketmart.sources.tables import Table


def upsert(table: Table, delta: DataFrame, keys: Sequence[str]) -> None:
    """Replace the stored rows that share a key with the delta and insert the rest."""
    replace_rows(table, delta, delta, keys)


def replace_rows(
    table: Table, deletes: DataFrame, inserts: DataFrame, keys: Sequence[str]
) -> None:
    """Delete rows matching the keys in ``deletes``, within its periods, and add ``inserts``."""
    data_dirs = table.folders(table.periods_of(deletes)) if table.folders() else []
    if data_dirs:
        delete_keys = KeySet.of(deletes, keys)
        dir_col = regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
        matched_df = delete_keys.inside(
            table.read_pieces(data_dirs).select(*keys, dir_col)
        )
        matched_paths = [
            path for (path,) in matched_df.select("folder").distinct().collect()
        ]
        data_dirs = [
            d for d in data_dirs if any(path.endswith(d) for path in matched_paths)
        ]
    if data_dirs:
        existing_df = table.read_pieces(data_dirs)
        merged_df = delete_keys.outside(existing_df).unionByName(
            inserts.select(*table.schema)
        )
        table.for_bulk(existing_df).replace_pieces(merged_df, data_dirs)
    elif not inserts.isEmpty():
        table.append(inserts)


def upsert_by_rank(
    table: Table, delta: DataFrame, keys: Sequence[str], rank: Sequence[str]
) -> None:
    """Upsert a delta with one row per key, keeping the row with the greater ``rank``.

    Rows with the same key and rank must be identical, so deltas can be applied in any order.
    """
    if not table.folders():
        table.append(delta)
        return
    row_key = struct(*keys)
    row_rank = struct(*rank)
    existing_df = table.read(table.periods_of(delta)).select(
        row_key.alias("held"), row_rank.alias("held_at")
    )
    is_stale = (row_key == col("held")) & (row_rank <= col("held_at"))
    upsert(
        table,
        materialize(
            delta.select(*table.schema).join(existing_df, is_stale, "left_anti")
        ),
        keys,
    )
