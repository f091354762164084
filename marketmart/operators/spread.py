"""Repartitioning that scales the partition count with input size."""

import math

from pyspark.sql import DataFrame

TASK_BYTES = 8 * 2**20
TASK_ROWS = 250_000
# The size Spark reports for a source with no size statistics.
_UNKNOWN_BYTES = 2**63 - 1


def scanned_bytes(df: DataFrame) -> int:
    """Sum the known sizes of the query plan's leaf nodes, so joins don't inflate the estimate."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def spread(
    df: DataFrame, *keys: str, n_rows: int | None = None, scale: int = 1
) -> DataFrame:
    """Repartition bounded-size groups by key so partition size doesn't grow with the input.

    Spark sizes tasks by compressed shuffle bytes, but narrow rows need many times more space in a
    sort or hash table. Partitions are instead sized by ``n_rows`` if given, or by source bytes.
    ``scale`` multiplies the target partition size.
    """
    base_partitions = (
        scanned_bytes(df) / TASK_BYTES if n_rows is None else n_rows / TASK_ROWS
    )
    if base_partitions <= scale:
        return df.repartition(*keys)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(base_partitions / scale), n_cores), *keys)
