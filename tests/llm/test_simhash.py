import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from marketmart.llm import bktree, simhash
from marketmart.llm.groups import find_connected_components
from marketmart.llm.queries import simhash_groups
from marketmart.runtime import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.llm.graphs import min_id_by_component
from tests.support import collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = split_words(ascii_lower(text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_adjacency_matrix(fingerprints: np.ndarray, radius: int = 3) -> np.ndarray:
    return (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= radius
    )


def generate_clustered_fingerprints(n: int) -> np.ndarray:
    """Generate random fingerprints, many within a few bits of an earlier one or of zero."""
    rng, fingerprints = random.Random(3), [0]
    while len(fingerprints) < n:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(
            rng.choice([rng.getrandbits(64), rng.choice(fingerprints), 0]) ^ flip_mask
        )
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_fingerprints_match_reference():
    for text in [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "a b c d",
        "a b c a b c a b c x",
        generate_text(1, 34_000),
    ]:
        assert simhash.fingerprint(
            (text or "").encode()
        ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bktree_radius_search_matches_brute_force(radius):
    fingerprints = np.append(generate_clustered_fingerprints(300), -1)
    matches = bktree.search(
        fingerprints, bktree.build(fingerprints), fingerprints, radius
    )
    assert sorted(zip(*matches)) == list(
        zip(*np.nonzero(hamming_adjacency_matrix(fingerprints, radius)))
    )


@pytest.mark.parametrize(
    "n_routes, n_masks", [(1, 4), (2**16, 4), (2**20, 10), (2**28, 20)]
)
def test_near_duplicates_share_a_routing_key_at_any_scale(n_routes, n_masks):
    rng = random.Random(4)
    masks = simhash.routing_masks(n_routes, 3)
    assert len(masks) == n_masks
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(flip_mask & mask == 0 for mask in masks)


def test_skewed_routing_keys_preserve_connected_components(spark):
    fingerprints = generate_clustered_fingerprints(900)
    ids = np.random.default_rng(5).permutation(900) - 100
    schema = {"doc_id": "bigint", "fingerprint": "bigint"}
    fingerprints_df = create_local_df(
        spark, list(zip(ids.tolist(), fingerprints.tolist())), schema
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, shard_size=16)
    assert dict(
        collect_sorted_rows(groups_df, "doc_id", "component_id")
    ) == min_id_by_component(ids, hamming_adjacency_matrix(fingerprints))


def test_finds_chain_and_star_components_exceeding_in_memory_limit(spark):
    chain = random.Random(6).sample(range(100, 220), 120)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(500, 650))]
    edges_df = create_local_df(spark, edges, {"node": "bigint", "other": "bigint"})
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    try:
        components = dict(
            find_connected_components(edges_df, links_in_memory=40).collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert components == dict.fromkeys(chain, 100) | dict.fromkeys(
        [900, *range(500, 650)], 500
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(7, 3000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, text),
        (20, text),
        (21, text.upper()),
        (22, text + " more"),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, text)])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        0,
        4,
        5,
        6,
        20,
    ]


def test_simhash_groups_match_brute_force_on_sample_data(spark, sample_data):
    data_dir = sample_data / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet")
    ids = docs["doc_id"].to_numpy()
    fingerprints = np.array(
        [reference_fingerprint(text) for text in docs["text"].to_pylist()], np.uint64
    )
    component_ids = min_id_by_component(ids, hamming_adjacency_matrix(fingerprints))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in zip(ids, fingerprints)
    ]
    assert collect_sorted_rows(simhash_groups(spark, str(data_dir))) == sorted(expected)
