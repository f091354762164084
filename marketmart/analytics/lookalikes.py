"""Market-wide similarity search for symbols with nearly identical returns.

Random-hyperplane LSH (Charikar, 2002) hashes similar symbols to the same buckets. Each bucket is
pruned by the Hamming distance between short fingerprints, and only the resulting candidate groups
are compared on their full return vectors. Every reported similarity is therefore exact.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_count,
    col,
    collect_list,
    count,
    exists,
    explode,
    posexplode,
    size,
    struct,
    xxhash64,
)

from marketmart.analytics.returns import to_dense_matrix, build_return_vectors
from marketmart.operators.tiles import TILE_SIZE, compare_in_tiles
from marketmart.runtime import broadcast_if_small, materialize

MIN_NONZERO_RETURNS = 60
# Probability of missing a pair exactly at the threshold; much lower for more similar pairs.
FALSE_NEGATIVE_RATE = 0.005
# Baseline similarity of two unrelated symbols due to shared market exposure.
BACKGROUND_SIMILARITY = 0.4
FINGERPRINT_WORDS = 4
MAX_COLLECTED_BUCKET_SIZE = 128


def find_similar_pairs(
    prices: DataFrame,
    threshold: float = 0.95,
    largest_bucket: int = MAX_COLLECTED_BUCKET_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find symbol pairs whose clipped returns have cosine similarity of at least ``threshold``."""
    eligible = build_return_vectors(prices, "clipped_return").where(
        col("n_moves") >= MIN_NONZERO_RETURNS
    )
    vectors = materialize(eligible)
    n_bits, n_bands = choose_lsh_params(vectors.count(), threshold)
    signatures = materialize(
        vectors.mapInPandas(
            partial(_compute_signatures, n_bits=n_bits, n_bands=n_bands),
            "symbol string, fingerprint array<bigint>, bands array<bigint>",
        )
    )
    pairs = compare_in_tiles(
        _build_candidate_groups(signatures, threshold, largest_bucket),
        vectors,
        "circle",
        "symbol",
        partial(_find_similar_pairs_in_tile, threshold=threshold),
        "symbol_a string, symbol_b string, similarity double",
        tile_size,
    )
    return pairs.groupBy("symbol_a", "symbol_b").agg(
        F.max("similarity").alias("similarity")
    )


def choose_lsh_params(n_symbols: int, threshold: float) -> tuple[int, int]:
    """Choose bits per band for about one false positive per bucket, and bands for target recall."""
    required_bits = math.log(max(n_symbols, 1)) / -math.log(
        _collision_probability(BACKGROUND_SIMILARITY)
    )
    n_bits = min(max(math.ceil(required_bits), 8), 62)
    return n_bits, math.ceil(
        math.log(FALSE_NEGATIVE_RATE)
        / math.log1p(-(_collision_probability(threshold) ** n_bits))
    )


def _collision_probability(similarity: float) -> float:
    """Return the probability that two vectors fall on the same side of a random hyperplane."""
    return 1 - math.acos(similarity) / math.pi


def _compute_signatures(
    batches: Iterator[pd.DataFrame], n_bits: int, n_bands: int
) -> Iterator[pd.DataFrame]:
    n_fingerprint_bits = 64 * FINGERPRINT_WORDS
    n_planes = n_fingerprint_bits + n_bits * n_bands
    for vectors in batches:
        days, returns = to_dense_matrix(vectors)
        # Seed by day so every task generates the same hyperplanes without a broadcast.
        planes = [
            np.random.default_rng(int(day) % 2**32).standard_normal(n_planes)
            for day in days
        ]
        sign_bits = returns @ np.array(planes) > 0
        fingerprints = np.packbits(sign_bits[:, :n_fingerprint_bits], axis=1).view(
            np.int64
        )
        bands = sign_bits[:, n_fingerprint_bits:].reshape(-1, n_bands, n_bits) @ (
            1 << np.arange(n_bits)
        )
        yield vectors[["symbol"]].assign(
            fingerprint=list(fingerprints), bands=list(bands)
        )


def _build_candidate_groups(
    signatures: DataFrame, threshold: float, largest_bucket: int
) -> DataFrame:
    """Build groups of candidate symbols to compare, each keyed by its minimum symbol.

    This key merges near-identical groups from different bands, so they are compared only once.
    Buckets too large to collect into a single row are passed through without pruning.
    """
    entries = signatures.select("symbol", "fingerprint", posexplode("bands")).select(
        "symbol", "fingerprint", xxhash64("pos", "col").alias("bucket")
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("symbol").alias("circle")
    )
    oversized_buckets = broadcast_if_small(
        materialize(bucket_sizes.where(col("size") > largest_bucket))
    )

    n_bits = 64 * FINGERPRINT_WORDS
    p_mismatch = 1 - _collision_probability(threshold)
    max_distance = n_bits * p_mismatch + 4 * math.sqrt(
        n_bits * p_mismatch * (1 - p_mismatch)
    )

    def has_neighbour(member: Column) -> Column:
        def is_neighbour(other: Column) -> Column:
            a, b = member["fingerprint"], other["fingerprint"]
            hamming_distance = sum(
                bit_count(a[n].bitwiseXOR(b[n])) for n in range(FINGERPRINT_WORDS)
            )
            return (member["symbol"] != other["symbol"]) & (
                hamming_distance <= max_distance
            )

        return exists("members", is_neighbour)

    pruned = (
        entries.join(oversized_buckets, "bucket", "left_anti")
        .groupBy("bucket")
        .agg(collect_list(struct("symbol", "fingerprint")).alias("members"))
        .where(size("members") > 1)
        .select(F.filter("members", has_neighbour)["symbol"].alias("symbols"))
        .select(
            array_min("symbols").alias("circle"), explode("symbols").alias("symbol")
        )
    )
    unpruned = entries.join(oversized_buckets, "bucket").select("circle", "symbol")
    return pruned.unionByName(unpruned).distinct()


def _find_similar_pairs_in_tile(
    rows: pd.DataFrame, left: np.ndarray, right: np.ndarray, threshold: float
) -> pd.DataFrame:
    _, returns = to_dense_matrix(rows)
    returns /= np.linalg.norm(returns, axis=1, keepdims=True)
    similarities = np.minimum(returns[left] @ returns[right].T, 1)
    i, j = np.nonzero(
        (np.triu(similarities, 1) if left is right else similarities) >= threshold
    )
    symbols = rows["symbol"].to_numpy()
    return pd.DataFrame(
        {
            "symbol_a": symbols[np.minimum(left[i], right[j])],
            "symbol_b": symbols[np.maximum(left[i], right[j])],
            "similarity": similarities[i, j],
        }
    )
