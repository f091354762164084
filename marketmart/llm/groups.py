"""Skew-resistant sampling, blocking and connected components for groups of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    collect_set,
    count,
    explode,
    pmod,
    xxhash64,
)

from marketmart.runtime import broadcast_if_small, materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` rows of a materialized DataFrame by key hash.

    All rows are returned if there are no more than ``size``. Rows are filtered by hash first,
    since a plain top-k would collect ``size`` rows from every partition.
    """
    key_hash = xxhash64(key)
    return (
        df.filter(pmod(key_hash, max(df.count(), 1)) < size)
        .orderBy(key_hash)
        .limit(size)
    )


def with_blocks(
    df: DataFrame, bucket_cols: list[str], id_col: str, block_size: int
) -> DataFrame:
    """Hash each bucket's rows into ``n_blocks`` blocks of up to roughly ``block_size`` rows."""
    block_counts = df.groupBy(*bucket_cols).agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    large_buckets = materialize(block_counts.filter("n_blocks > 1"))
    df = df.join(broadcast_if_small(large_buckets), bucket_cols, "left").fillna(
        {"n_blocks": 1}
    )
    return df.withColumn("block", pmod(xxhash64(id_col), "n_blocks"))


def find_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def find_connected_components(
    edges: DataFrame, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each node of the (``node``, ``other``) edges with the smallest node in its component.

    Each task contracts its partition of the edges to local roots. A node with several roots adds
    edges between them, and this much smaller graph is contracted in turn. No step collects all
    edges of a high-degree node or all members of a component. Every level is materialized, so
    losing an executor means recomputing only one level.
    """
    levels = []
    while not levels or not edges.isEmpty():
        roots = materialize(_find_local_roots(edges, links_in_memory))
        min_root = array_min("roots")
        levels.append(roots.select("node", min_root.alias("component_id")))
        edges = roots.select(min_root.alias("node"), explode("roots").alias("other"))
        edges = edges.filter("node != other")
    components = levels.pop()
    for level in reversed(levels):
        root_mapping = components.selectExpr(
            "node AS component_id", "component_id AS least"
        )
        level = level.join(broadcast_if_small(root_mapping), "component_id", "left")
        min_root = coalesce("least", "component_id")
        components = materialize(level.select("node", min_root.alias("component_id")))
    return components


def _find_local_roots(edges: DataFrame, links_in_memory: int) -> DataFrame:
    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, links_in_memory):
            nodes, roots = find_component_roots(
                chunk["node"].to_numpy(), chunk["other"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    # Unlike groupBy, a rebalance lets Spark split the skewed partition of a high-degree node.
    rebalanced = symmetric_edges.hint("rebalance", "node").sortWithinPartitions("node")
    local_roots = rebalanced.mapInArrow(contract_edges, "node bigint, root bigint")
    return local_roots.groupBy("node").agg(collect_set("root").alias("roots"))


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
