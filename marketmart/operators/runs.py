"""Number runs of equal values (gaps and islands) in ordered groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lag,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from marketmart.operators.rows import anti_join
from marketmart.operators.spread import spread
from marketmart.runtime import broadcast_if_small, materialize

MAX_GROUP_ROWS_PER_TASK = 50_000


def number_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    largest_group: int = MAX_GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Add ``run_no``, which starts at 1 in each group and increments whenever ``values`` change.

    Rows that tie in ``order`` must be equal in ``values``. With ``values`` equal to ``order``
    this is a dense rank.

    Groups of up to ``largest_group`` rows use a window, which sorts each group in one task. Larger
    groups are range-partitioned, numbered per partition and then combined using offsets.
    """
    counts = rows.groupBy(*keys).count()
    n_rows, max_count = (
        n or 0 for n in counts.agg(F.sum("count"), F.max("count")).first()
    )
    if max_count <= largest_group:
        return _number_runs_by_window(
            spread(rows, *keys, n_rows=n_rows), keys, order, values
        )
    skewed_keys = counts.filter(col("count") > largest_group).select(*keys)
    skewed_keys = broadcast_if_small(
        materialize(skewed_keys.withColumn("group_no", monotonically_increasing_id()))
    )
    non_skewed_df = spread(anti_join(rows, skewed_keys, keys), *keys, n_rows=n_rows)
    non_skewed_df = _number_runs_by_window(non_skewed_df, keys, order, values)
    group_ids = skewed_keys.select(struct(*keys).alias("group_key"), "group_no")
    skewed_df = rows.join(group_ids, struct(*keys) == col("group_key")).drop(
        "group_key"
    )
    return non_skewed_df.unionByName(
        _number_runs_by_range_partition(skewed_df, order, values).select(
            *non_skewed_df.columns
        )
    )


def _number_runs_by_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    run_value = struct(*values)
    flagged_df = rows.withColumn(
        "opens_run", ~run_value.eqNullSafe(lag(run_value).over(window))
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return flagged_df.withColumn(
        "run_no", count_if("opens_run").over(running_window)
    ).drop("opens_run")


def _number_runs_by_range_partition(
    rows: DataFrame, order: Sequence[str], values: Sequence[str]
) -> DataFrame:
    # The file row index lets exact duplicates span partitions. Range bounds are sampled, so
    # materialize the result to give later reads and task retries the same partitions.
    partitioned_df = materialize(
        materialize(rows)
        .repartitionByRange("group_no", *order, "_metadata.row_index")
        .withColumn("range_no", spark_partition_id())
    )
    range_keys = ["group_no", "range_no"]
    numbered_df = _number_runs_by_window(partitioned_df, range_keys, order, values)
    range_stats = numbered_df.groupBy(*range_keys).agg(
        F.max("run_no").alias("n_runs"),
        min_by(struct(*values), "run_no").alias("first_values"),
        max_by(struct(*values), "run_no").alias("last_values"),
    )
    window = Window.partitionBy("group_no").orderBy("range_no")
    continues_run = col("first_values").eqNullSafe(lag("last_values").over(window))
    offsets = range_stats.withColumn(
        "n_new_runs", col("n_runs") - continues_run.cast("int")
    ).select(
        *range_keys,
        (F.sum("n_new_runs").over(window) - col("n_runs")).alias("runs_before"),
    )
    return numbered_df.join(offsets, range_keys).withColumn(
        "run_no", expr("run_no + runs_before")
    )
