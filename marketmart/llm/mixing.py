"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

All documents in a source have the same fractional sampling rate. Rounding each independently would
accumulate error against the target. Instead, pairs of undecided documents exchange size-weighted
probability mass until one reaches 0 or 1, preserving the source total and marginal probabilities.
Rounding runs as a tree reduction in which each node passes one undecided document to its parent,
so no task has to hold an entire source.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from marketmart.llm.texts import WORD_PATTERN, wrap_documents, text_or_empty
from marketmart.runtime import broadcast_if_small, materialize

MAX_EPOCHS = 3
FAN_IN = 1024
ROW_KEY = ["doc_id", "text_hash", "source"]


def _with_row_key(docs: DataFrame) -> DataFrame:
    return wrap_documents(
        docs, col("source").cast("string").alias("source"), text_or_empty()
    )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each document's ``source`` and ``size`` in words; a null text has size 0.

    Rows with the same id, text and source are grouped into one document and counted in ``n_rows``.
    """
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("size")
    row_sizes = _with_row_key(docs).select(*ROW_KEY, word_count)
    return materialize(
        row_sizes.groupBy(*ROW_KEY, "size").agg(count("*").alias("n_rows"))
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` round-robin from ``cycle``, in code-point order, null last."""
    ordered = sizes.select("source").distinct().orderBy(asc_nulls_last("source"))
    numbered = materialize(
        ordered.withColumns(
            {"part": spark_partition_id(), "n": monotonically_increasing_id()}
        )
    )
    # Ids are consecutive within a partition, so the global window needs only one row per partition.
    partitions = numbered.groupBy("part").agg(
        count("*").alias("held"), F.min("n").alias("first")
    )
    n_preceding = F.sum("held").over(Window.orderBy("part")) - col("held")
    offsets = partitions.select("part", (n_preceding - col("first")).alias("shift"))
    cycle_index = ((col("n") + col("shift")) % len(cycle)).cast("int")
    weight = get(lit([float(weight) for weight in cycle]), cycle_index)
    return numbered.join(broadcast(offsets), "part").select(
        "source", weight.alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Return each source's ``n_documents``, with its ``source_size`` and ``target`` in words.

    A budget of ``share`` of all words is allocated by ``weight``. Each target is capped at
    ``max_epochs`` times the source size, and the excess is redistributed until none is over its
    cap. Null is treated as a regular source. Sources without a positive weight get a target of 0.
    """
    totals = sizes.groupBy("source").agg(
        count("*").alias("n_documents"), expr("sum(size * n_rows) AS source_size")
    )
    source_weights = weights.filter("weight > 0").groupBy(
        col("source").alias("weighed")
    )
    source_weights = source_weights.agg(F.sum("weight").cast("double").alias("weight"))
    sources = totals.join(source_weights, expr("source <=> weighed"), "left").fillna(
        {"weight": 0.0}
    )
    sources = materialize(sources)
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        remaining = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        new_rate = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if new_rate is None or new_rate <= words_per_weight:
            target = least(cap, col("weight") * words_per_weight).alias("target")
            return sources.select("source", "n_documents", "source_size", target)
        words_per_weight = new_rate


def plan_mix(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = FAN_IN
) -> DataFrame:
    """Add each document's integer number of ``copies`` and total sampled words (``taken``).

    A source's last undecided document is rounded to the nearest integer, so the source misses its
    target by at most half that document. The plan is deterministic for a given seed, regardless of
    row order or partitioning.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    targets = targets.withColumnRenamed("source", "targeted")
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    seeded_hash = xxhash64(*ROW_KEY, lit(seed))
    n_leaves = ceil(col("n_documents") / fan_in)
    undecided = sizes.join(
        broadcast_if_small(targets), expr("source <=> targeted")
    ).select(
        *sizes.columns,
        "source_size",
        "target",
        floor(rate).alias("copies"),
        (rate - floor(rate)).alias("chance"),
        seeded_hash.alias("draw"),
        pmod(seeded_hash, n_leaves).alias("branch"),
    )
    n_nodes = targets.agg(F.max(n_leaves)).first()[0] or 1
    is_fractional = (col("chance") > 0) & (col("chance") < 1)
    decided = undecided.limit(0)
    while True:
        nodes = undecided.groupBy("source", "branch")
        level = materialize(
            nodes.applyInArrow(_round_probabilities, undecided.schema.toNullable())
        )
        if n_nodes == 1:
            break
        decided = decided.union(level.filter(~is_fractional))
        parent_cols = {"branch": expr(f"branch DIV {fan_in}"), "draw": xxhash64("draw")}
        undecided = level.filter(is_fractional).withColumns(parent_cols)
        n_nodes = -(-n_nodes // fan_in)
    copies = col("copies") + (col("chance") >= 0.5).cast("bigint")
    plan = (
        decided.union(level)
        .withColumn("copies", copies)
        .drop("chance", "draw", "branch")
    )
    return plan.withColumn("taken", expr("copies * size * n_rows"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row by its planned ``copies``, preserving all columns including the id."""
    copy_counts = plan.filter("copies > 0").select(
        struct(*ROW_KEY).alias("row"), "copies"
    )
    rows = _with_row_key(docs).select(struct(*ROW_KEY).alias("row"), "document")
    rows = rows.join(broadcast_if_small(materialize(copy_counts)), "row")
    return rows.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "document.*"
    )


def pivot(probs: list[float], sizes: list[int], draws: list[float]) -> list[float]:
    """Round all but one probability to 0 or 1, preserving expectations and the size-weighted sum.

    ``draws`` are uniform in [0, 1). Zero-size items carry no mass and are rounded independently.
    """
    probs, pending = list(probs), None
    for i, (size, draw) in enumerate(zip(sizes, draws)):
        if size == 0:
            probs[i] = float(draw < probs[i])
        if not 0 < probs[i] < 1:
            continue
        if pending is None:
            pending = i
            continue
        max_gain = min((1 - probs[pending]) * sizes[pending], probs[i] * size)
        max_loss = min(probs[pending] * sizes[pending], (1 - probs[i]) * size)
        receiver, donor = (
            (pending, i) if draw * (max_gain + max_loss) < max_loss else (i, pending)
        )
        mass = probs[pending] * sizes[pending] + probs[i] * size
        if mass < sizes[receiver]:
            probs[receiver], probs[donor], pending = (
                mass / sizes[receiver],
                0.0,
                receiver,
            )
        else:
            probs[receiver], probs[donor], pending = (
                1.0,
                (mass - sizes[receiver]) / sizes[donor],
                donor,
            )
    return probs


def _round_probabilities(node: pa.Table) -> pa.Table:
    # Process long documents first so that the one left undecided tends to be short.
    node = node.sort_by([("size", "descending"), ("draw", "ascending")])
    sizes = node["size"].to_numpy() * node["n_rows"].to_numpy()
    draws = (node["draw"].to_numpy().view(np.uint64) >> 11) / 2**53
    probs = pivot(node["chance"].to_pylist(), sizes.tolist(), draws.tolist())
    return node.set_column(node.column_names.index("chance"), "chance", pa.array(probs))
