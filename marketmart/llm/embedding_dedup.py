"""Find near-duplicate vectors by Hamming lookup on learned codes, then rerank by cosine similarity.

Exact duplicates are collapsed first. The hash tables hold only codes, and a full vector is joined
to a bucket only if its code has a candidate there. Large buckets are compared in tiles, each a pair
of blocks. A tile emits edge counts and a spanning forest rather than every matching pair.

A *dense cluster* (the ``crowd`` column) is a large group of near-duplicates that all lie within
half the threshold angle of one centroid. By the triangle inequality every pair of them matches, so
their edges are counted without pairwise comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from marketmart.llm import ragged
from marketmart.llm.groups import (
    find_connected_components,
    sample_by_hash,
    find_component_roots,
)
from marketmart.llm.quantizer import Quantizer, fit_quantizer, l2_normalize
from marketmart.llm.texts import make_sliced_udf
from marketmart.runtime import broadcast_if_small, materialize

THRESHOLD = 0.93
RECALL = 0.998
SAMPLE_SIZE = 8192
BLOCK_SIZE = 256
MIN_KEY_BITS = 8
# Clusters with fewer sampled vectors, or beyond the cluster limit, fall back to tiled comparison.
MIN_DENSE_CLUSTER_SAMPLES = 4
MAX_DENSE_CLUSTERS = 256
BUCKET_COLUMNS = ["scope", "table", "key"]
TILE_COLUMNS = [*BUCKET_COLUMNS, "low", "high"]
EDGE_SCHEMA = "node bigint, other bigint, n bigint"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    sample_size: int = SAMPLE_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows match if they have the same ``label`` and ``embedding`` dimension and their cosine
    similarity is at least ``threshold``. There are no false positives. Recall is about ``recall``
    for pairs right at the threshold and higher for more similar pairs. The quantizer is fitted on
    ``sample_size`` vectors, but all vectors are indexed.

    A row matches nothing if its id or label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Duplicate rows match each other.
    """
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    is_valid = has_id_and_label & is_finite & exists("embedding", lambda x: x != 0)
    scope = concat_ws(":", size("embedding"), col("label").cast("string"))
    digest = unhex(sha2(concat(scope, col("embedding").cast("string")), 256))
    vec_id = col("vec_id").cast("bigint")
    by_digest = vectors.filter(is_valid).groupBy(
        digest.alias("digest"), scope.alias("scope")
    )
    unique_vectors = materialize(
        by_digest.agg(
            F.min(vec_id).alias("node"),
            count("*").alias("copies"),
            any_value("embedding").alias("embedding"),
        )
    )
    # Invalid rows never match, but a shared null join key would skew them all into one task.
    join_key = when(is_valid, digest).otherwise(vec_id.cast("string").cast("binary"))
    keyed_rows = vectors.select(vec_id.alias("vec_id"), join_key.alias("digest"))

    quantizer, centroids = _fit_index(
        unique_vectors, threshold, recall, sample_size, block_size
    )
    codes = materialize(_encode(unique_vectors, quantizer, centroids, threshold))
    candidates = materialize(
        _retrieve_candidates(_assign_tiles(codes, block_size), quantizer)
    )
    tiles = (
        unique_vectors.drop("digest", "scope")
        .join(candidates, "node")
        .groupBy(*TILE_COLUMNS)
    )
    edges = tiles.applyInArrow(
        lambda tile: _rerank(quantizer, threshold, tile), EDGE_SCHEMA
    )
    edges = materialize(edges.union(_build_dense_cluster_edges(codes)))

    components = find_connected_components(edges.filter("node != other"))
    degrees = edges.groupBy("node").agg(F.sum("n").alias("n"))
    nodes = unique_vectors.join(degrees, "node", "left").join(
        components, "node", "left"
    )
    assignments = nodes.selectExpr(
        "digest",
        "coalesce(n, 0) + copies - 1 AS n",
        "coalesce(component_id, node) AS least",
    )
    return keyed_rows.join(materialize(assignments), "digest", "left").selectExpr(
        "vec_id",
        "coalesce(n, 0) AS n_links",
        "coalesce(least, vec_id) AS component_id",
        "coalesce(least = vec_id, true) AS kept",
    )


def _fit_index(
    unique_vectors: DataFrame,
    threshold: float,
    recall: float,
    sample_size: int,
    block_size: int,
) -> tuple[Quantizer, np.ndarray]:
    """Fit the quantizer and find the dense cluster centroids.

    Keys are sized to split the largest scope into buckets of about half a block.
    """
    max_scope_size = (
        unique_vectors.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    )
    key_bits = max(MIN_KEY_BITS, (2 * max_scope_size // block_size).bit_length())
    sample = sample_by_hash(unique_vectors, "digest", sample_size).toArrow()
    by_dimension = _group_by_dimension(sample["embedding"].combine_chunks())
    largest_group = max(
        (matrix for _, matrix in by_dimension), key=len, default=np.ones((1, 1))
    )
    centroids, unclustered = _find_dense_clusters(
        l2_normalize(largest_group), _dense_cluster_threshold(threshold)
    )
    return (
        fit_quantizer(np.vstack([centroids, unclustered]), threshold, recall, key_bits),
        centroids,
    )


def _dense_cluster_threshold(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return np.sqrt((1 + threshold) / 2) + 1e-9


def _find_dense_clusters(
    sample: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of the sample's densest clusters and the vectors left unclustered."""
    blocks = np.array_split(sample, 16)
    n_neighbours = np.concatenate(
        [(block @ sample.T >= min_cosine).sum(axis=1) for block in blocks]
    )
    centroids = sample[:0]
    unassigned = np.ones(len(sample), bool)
    while (
        len(centroids) < MAX_DENSE_CLUSTERS
        and (density := n_neighbours * unassigned).max() >= MIN_DENSE_CLUSTER_SAMPLES
    ):
        is_neighbour = sample @ sample[density.argmax()] >= min_cosine
        centroids = np.vstack(
            [
                centroids,
                l2_normalize(
                    sample[is_neighbour & unassigned].mean(axis=0, keepdims=True)
                ),
            ]
        )
        unassigned &= ~is_neighbour & (sample @ centroids[-1] < min_cosine)
    return centroids, sample[unassigned]


def _group_by_dimension(embeddings: pa.Array):
    """Yield the row indices and the matrix of vectors for each embedding dimension."""
    dimensions = embeddings.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, embeddings.take(indices).flatten().to_numpy().reshape(
            -1, dimension
        )


def _encode(
    unique_vectors: DataFrame,
    quantizer: Quantizer,
    centroids: np.ndarray,
    threshold: float,
) -> DataFrame:
    """Replace each vector with its ``code``, ``keys`` and cluster id (``crowd``, 0 for none)."""

    def assign_clusters(unit_vectors: np.ndarray) -> np.ndarray:
        in_cluster = np.zeros((len(unit_vectors), len(centroids) + 1), bool)
        if unit_vectors.shape[1] == centroids.shape[1]:
            in_cluster[:, 1:] = unit_vectors @ centroids.T >= _dense_cluster_threshold(
                threshold
            )
        return in_cluster.argmax(axis=1)

    def encode_batch(embeddings: pa.Array) -> list:
        indices, matrices = zip(
            *(
                (idx, l2_normalize(matrix))
                for idx, matrix in _group_by_dimension(embeddings)
            )
        )
        order = np.argsort(np.concatenate(indices))
        offsets = np.arange(len(embeddings) + 1)
        codes = np.concatenate([quantizer.codes(matrix) for matrix in matrices])[order]
        return [
            ragged.pack_binary(codes, offsets * codes[0].nbytes).cast(pa.binary()),
            ragged.pack_lists(
                quantizer.keys(codes).ravel(), offsets * quantizer.n_tables
            ),
            np.concatenate([assign_clusters(matrix) for matrix in matrices])[order],
        ]

    fields = {"code": "binary", "keys": "array<bigint>", "crowd": "bigint"}
    encoded = unique_vectors.withColumn(
        "coded", make_sliced_udf(encode_batch, fields)(col("embedding"))
    )
    return encoded.select("node", "scope", "copies", "coded.*")


def _build_dense_cluster_edges(codes: DataFrame) -> DataFrame:
    members = codes.filter("crowd > 0")
    cluster_key = ["scope", "crowd"]
    totals = members.groupBy(*cluster_key).agg(
        F.min("node").alias("other"), F.sum("copies").alias("n")
    )
    members = members.join(broadcast_if_small(materialize(totals)), cluster_key)
    return members.selectExpr("node", "other", "n - copies AS n")


def _assign_tiles(codes: DataFrame, block_size: int) -> DataFrame:
    """Replicate each code once for every hash table and bucket tile it belongs to.

    In a large bucket, the blocks of the largest dense cluster are numbered last and are paired only
    with blocks outside that cluster.
    """
    entries = codes.select("*", posexplode("keys").alias("table", "key"))
    main_cluster = F.max(when(col("crowd") > 0, struct("count", "crowd"))).alias("main")
    sizes = entries.groupBy(*BUCKET_COLUMNS, "crowd").count()
    sizes = sizes.groupBy(*BUCKET_COLUMNS).agg(F.sum("count").alias("n"), main_cluster)
    main_size = coalesce("main.count", lit(0))
    layouts = sizes.filter(col("n") > block_size).select(
        *BUCKET_COLUMNS,
        col("main.crowd").alias("main"),
        ceil(main_size / block_size).alias("main_blocks"),
        ceil((col("n") - main_size) / block_size).alias("rest_blocks"),
    )
    in_main = expr("crowd = main")
    node_hash = xxhash64("node")
    rest_blocks = col("rest_blocks")
    block = when(in_main, rest_blocks + pmod(node_hash, "main_blocks")).otherwise(
        pmod(node_hash, rest_blocks)
    )
    n_partners = when(in_main, rest_blocks).otherwise(rest_blocks + col("main_blocks"))
    tile_exprs = ["least(block, partner) AS low", "greatest(block, partner) AS high"]
    return (
        entries.join(broadcast_if_small(materialize(layouts)), BUCKET_COLUMNS, "left")
        .fillna({"main_blocks": 0, "rest_blocks": 1})
        .filter(rest_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .selectExpr("node", "code", "crowd", "block", *BUCKET_COLUMNS, *tile_exprs)
    )


def _retrieve_candidates(tiles: DataFrame, quantizer: Quantizer) -> DataFrame:
    """Keep the rows that have at least one candidate match in their tile."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        left, right, pair_mask = _find_candidate_pairs(quantizer, tile)
        return tile.take(
            np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
        )

    with_counts = tiles.withColumn(
        "n", count("*").over(Window.partitionBy(*TILE_COLUMNS))
    )
    multi_row_tiles = with_counts.filter("n > 1").drop("n")
    return multi_row_tiles.groupBy(*TILE_COLUMNS).applyInArrow(
        filter_candidates, tiles.schema.toNullable()
    )


def _find_candidate_pairs(
    quantizer: Quantizer, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of a tile's two blocks and a mask marking each candidate pair once."""
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    codes = (
        ragged.unpack_binary(tile["code"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(tile), -1)
    )
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
    )
    cluster_ids = tile["crowd"].to_numpy()
    needs_comparison = (cluster_ids[left, None] != cluster_ids[right]) | (
        cluster_ids[right] == 0
    )
    pair_mask = (
        quantizer.candidates(codes[left], codes[right], table) & needs_comparison
    )
    return left, right, np.triu(pair_mask, 1) if low == high else pair_mask


def _rerank(quantizer: Quantizer, threshold: float, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs by exact cosine similarity.

    Return each matched ``node`` with the smallest node connected to it in the tile (``other``) and
    the number of rows it matches (``n``).
    """
    tile = tile.sort_by("node")
    left, right, pair_mask = _find_candidate_pairs(quantizer, tile)
    [(_, matrix)] = _group_by_dimension(tile["embedding"].combine_chunks())
    unit_vectors = l2_normalize(matrix)
    left_idx, right_idx = np.nonzero(
        pair_mask & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
    )
    left, right = left[left_idx], right[right_idx]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    rows, roots = find_component_roots(left, right)
    return pa.table(
        {
            "node": nodes[rows],
            "other": nodes[roots],
            "n": degrees[rows].astype(np.int64),
        }
    )
