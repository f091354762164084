"""Near-duplicate detection with SimHash (Charikar, 2002) and exact search over sharded BK-trees.

Fingerprints are deduplicated first, so any number of exact duplicates becomes a single node.
Similar fingerprints match on whole blocks of bits (Manku et al., 2007), so those blocks are used
to route each fingerprint to the few shards that can contain a match instead of to every tree.
"""

import math
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from marketmart.llm import bktree
from marketmart.llm.groups import (
    find_connected_components,
    find_component_roots,
    with_blocks,
)
from marketmart.llm.texts import (
    document_id,
    wrap_documents,
    make_sliced_udf,
    text_or_empty,
)
from marketmart.runtime import broadcast_if_small, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 1024
HASH_SEED = 42
SHINGLES_IN_MEMORY = 2**15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the text's shingle hashes.

    ASCII letters are lowercased. Text shorter than a shingle is one shingle; blank text returns zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, SHINGLES_IN_MEMORY), ">u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and SimHash ``fingerprint``."""

    def fingerprint_slice(texts: pa.Array) -> list:
        texts = texts.cast(pa.binary()).tolist()
        return [
            pa.array([fingerprint(text, shingle_words) for text in texts], pa.int64())
        ]

    result = make_sliced_udf(fingerprint_slice, {"bits": "bigint"})(text_or_empty())
    return docs.select(document_id(), result["bits"].alias("fingerprint"))


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's connected component.

    Edges connect fingerprints within Hamming distance ``max_distance``. All rows are preserved, and
    duplicate rows get the same result. Rows with a null id have no edges and a null component.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    grouped = fingerprints.filter("doc_id IS NOT NULL").groupBy("fingerprint")
    distinct = materialize(
        grouped.agg(F.min("doc_id").alias("node"), count("*").alias("n"))
    )
    trees = materialize(
        _build_shard_trees(distinct.drop("n"), max_distance, shard_size)
    )
    components = find_connected_components(_find_edges(trees, max_distance))
    duplicates = distinct.join(components, "node", "left").filter(
        "n > 1 OR component_id < node"
    )
    duplicates = materialize(
        duplicates.selectExpr("fingerprint", "coalesce(component_id, node) AS least")
    )
    component_id = when(isnotnull("doc_id"), coalesce("least", "doc_id")).alias(
        "component_id"
    )
    return fingerprints.join(duplicates, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row; see ``group_fingerprints``.

    Null and blank texts all have fingerprint zero, so they belong to the same group.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = groups.groupBy("doc_id").agg(
        bool_or(col("doc_id") == col("component_id")).alias("leads"),
        count("*").alias("n"),
    )
    affected_ids = materialize(id_stats.filter("NOT leads OR n > 1").drop("n"))
    rows = wrap_documents(docs)
    result = rows.join(broadcast_if_small(affected_ids), "doc_id", "left_anti").select(
        "document"
    )
    if not (repeated_ids := affected_ids.filter("leads")).isEmpty():
        duplicates = rows.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
        result = result.union(
            duplicates.dropDuplicates(["doc_id", "text_hash"]).select("document")
        )
    return result.select("document.*")


def routing_masks(n_routes: int, max_distance: int) -> list[int]:
    """Return signed bitmasks such that fingerprints within the distance match under at least one.

    Bits are assigned round-robin to blocks, of which at most ``max_distance`` can differ. Larger
    corpora use more blocks, so that each mask has enough bits to address every route.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("max_distance must be from 0 to 15")
    n_blocks = max_distance + 1
    while 2 ** (64 // n_blocks * (n_blocks - max_distance)) < n_routes:
        n_blocks += 1
    bit_values = [*(1 << bit for bit in range(63)), -(1 << 63)]
    block_masks = [sum(bit_values[block::n_blocks]) for block in range(n_blocks)]
    return [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]


def _build_shard_trees(
    distinct: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Build one BK-tree row per shard. Routes average half a shard; skewed routes are split."""
    n_routes = max(1, math.ceil(2 * distinct.count() / shard_size))
    routes = [
        table * n_routes + pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), n_routes)
        for table, mask in enumerate(routing_masks(n_routes, max_distance))
    ]
    routed = distinct.withColumn("route", explode(array(*routes)))

    def build_tree(shard: pa.Table) -> pa.Table:
        fingerprints = shard["fingerprint"].to_numpy()
        tree = {"nodes": [shard["node"].to_numpy()], "prints": [fingerprints]}
        metadata = {name: shard[name][:1] for name in ("route", "block", "n_blocks")}
        return pa.table(metadata | tree | {"edges": [bktree.build(fingerprints)]})

    shards = with_blocks(routed, ["route"], "fingerprint", shard_size).groupBy(
        "route", "block"
    )
    return shards.applyInArrow(
        build_tree,
        "route bigint, block bigint, n_blocks bigint, "
        "nodes array<bigint>, prints array<bigint>, edges array<int>",
    )


def _find_edges(trees: DataFrame, max_distance: int) -> DataFrame:
    """Search for each shard's fingerprints in its own tree and in earlier shards of its route."""
    probe_exprs = ["nodes AS probe_nodes", "prints AS probes"]
    same_shard = trees.selectExpr("nodes", "prints", "edges", *probe_exprs)
    split_trees = materialize(trees.filter("n_blocks > 1"))
    sources = split_trees.selectExpr("route", "block AS home", *probe_exprs).filter(
        "home > 0"
    )
    probes = sources.withColumn("block", explode(sequence(lit(0), col("home") - 1)))
    probes = probes.hint("rebalance", "route", "block")
    cross_shard = probes.join(
        broadcast_if_small(split_trees), ["route", "block"]
    ).select(same_shard.columns)
    search = partial(_search_trees, max_distance)
    return same_shard.union(cross_shard).mapInArrow(search, "node bigint, other bigint")


def _search_trees(max_distance: int, batches):
    """Yield a spanning forest of each search's matches instead of every matching pair."""
    for batch in batches:
        forests = [np.empty((2, 0), np.int64)]
        for row in zip(*batch.columns):
            nodes, fingerprints, edges, probe_nodes, probes = (
                cell.values.to_numpy() for cell in row
            )
            probe_idx, match_idx = bktree.search(
                fingerprints, edges, probes, max_distance
            )
            forest = np.stack(
                find_component_roots(probe_nodes[probe_idx], nodes[match_idx])
            )
            forests.append(forest[:, forest[0] != forest[1]])
        yield pa.record_batch(list(np.concatenate(forests, axis=1)), ["node", "other"])
