import numpy as np
import pytest
from pyspark.sql.functions import lit

from marketmart.llm.embedding_dedup import find_near_duplicate_vectors
from marketmart.llm.quantizer import fit_quantizer, learn_rotation, l2_normalize
from marketmart.runtime import create_local_df
from tests.llm.graphs import min_id_by_component
from tests.support import collect_sorted_rows

VECTOR_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}


def make_vectors_df(spark, rows):
    conflicting_columns = dict.fromkeys(
        ["node", "digest", "scope", "n_links", "key"], lit(1)
    )
    return create_local_df(spark, rows, VECTOR_SCHEMA).withColumns(conflicting_columns)


def rotate_vectors(anchors: np.ndarray, cosine: float, rng) -> np.ndarray:
    directions = rng.standard_normal(anchors.shape)
    directions = l2_normalize(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    return cosine * anchors + np.sqrt(1 - cosine**2) * directions


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 16)) * np.linspace(0.2, 3, 16)
    learned_rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16)))[0]
    assert learned_rotation @ learned_rotation.T == pytest.approx(np.eye(16))
    assert (
        np.abs(points @ learned_rotation).sum() > np.abs(points @ random_rotation).sum()
    )
    assert (points @ learned_rotation > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)


@pytest.mark.parametrize(
    "dimension, offset, key_bits",
    [(64, 0, 8), (64, 0, 18), (64, 1.5, 10), (256, 0, 8), (3, 0, 8)],
)
def test_pairs_at_threshold_are_candidates_in_exactly_one_hash_table(
    dimension, offset, key_bits
):
    rng = np.random.default_rng(1)
    sample, anchors = np.split(
        l2_normalize(rng.standard_normal((1300, dimension)) + offset), [1000]
    )
    quantizer = fit_quantizer(sample, 0.93, 0.998, key_bits)
    codes = quantizer.codes(anchors), quantizer.codes(
        rotate_vectors(anchors, 0.93, rng)
    )
    bucket_matches = enumerate(np.equal(*map(quantizer.keys, codes)).T)
    candidate_counts = sum(
        mask & quantizer.candidates(*codes, table).diagonal()
        for table, mask in bucket_matches
    )
    assert candidate_counts.max() == 1 and candidate_counts.mean() > 0.97


def test_finds_near_duplicates_with_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((300, 64)))
    cluster = rotate_vectors(np.repeat(base[-1:], 150, axis=0), 0.995, rng)
    positives = rotate_vectors(base[:150], 0.931, rng)
    negatives = rotate_vectors(base[150:250], 0.929, rng)
    points = np.concatenate(
        [base, positives, negatives, cluster, cluster[:40], base[:20]]
    )
    labels = (np.arange(len(points)) >= len(points) - 20).astype(int)
    ids = np.arange(len(points))
    adjacency = (
        (points @ points.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )

    rows = list(zip(ids.tolist(), (3 * points).tolist(), labels.tolist()))
    result_df = find_near_duplicate_vectors(make_vectors_df(spark, rows), block_size=32)
    actual = result_df.toPandas().sort_values("vec_id")
    n_links = actual.n_links.to_numpy()
    assert (n_links <= adjacency.sum(axis=1)).all()
    assert n_links[:150].mean() > 0.95 and (n_links[550:740] == 190).all()
    assert (
        actual.component_id == list(min_id_by_component(ids, adjacency).values())
    ).mean() > 0.99
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_counts_links_for_dense_cluster_and_border_points(spark):
    rng = np.random.default_rng(3)
    centroid = np.repeat(l2_normalize(rng.standard_normal((1, 64))), 3000, axis=0)
    points = np.concatenate(
        [rotate_vectors(centroid, 0.995, rng), rotate_vectors(centroid[:5], 0.935, rng)]
    )
    expected_links = (points @ points.T >= 0.93).sum(axis=1) - 1
    rows = [(vec_id, point, 0) for vec_id, point in enumerate(points.tolist())]
    rows += [(-1, points[0].tolist(), 1)]
    result_df = find_near_duplicate_vectors(make_vectors_df(spark, rows))
    singleton, *cluster_rows = collect_sorted_rows(
        result_df, "vec_id", "n_links", "component_id"
    )
    _, actual_links, component_ids = np.array(cluster_rows).T
    assert singleton == (-1, 0, -1) and not component_ids.any()
    assert (actual_links <= expected_links).all() and actual_links[:3000].min() >= 2999
    assert (
        0.95 * expected_links[3000:].sum() < actual_links[3000:].sum()
        and expected_links[3000:].max() < 2999
    )


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (None, [1.0, 2.0], 1)]
    rows += [(30, [1.0, 2.0], 1), (31, [1e300, 2e300], 1), (31, [1e300, 2e300], 1)]
    rows += [(40, [1.0, 2.0, 0.0], 1), (41, [2.0, 4.0, 0.0], 1)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [None, *range(12), 20, 21]]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(make_vectors_df(spark, rows))
    ) == singletons + [
        (30, 2, 30, True),
        (31, 2, 30, False),
        (31, 2, 30, False),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]


def test_empty_input_returns_empty_result(spark):
    result_df = find_near_duplicate_vectors(make_vectors_df(spark, []))
    assert (
        result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and result_df.isEmpty()
    )
