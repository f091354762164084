import numpy as np
import pyarrow as pa
import pytest

from marketmart.llm import nbsvm
from marketmart.llm.ngrams import FEATURE_BITS, extract_binary_features
from marketmart.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from marketmart.llm.queries import quality_scores, read_table
from marketmart.runtime import create_local_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_sorted_rows

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def test_binary_features_are_distinct_and_do_not_cross_texts():
    texts = ["a b a b", "", "b b", " \n", "a b a b"]
    features, offsets = extract_binary_features(pa.array(texts))
    # Two word unigrams and two bigrams, plus one word-shape unigram, bigram and trigram.
    assert np.diff(offsets)[[0, 1, 3]].tolist() == [7, 0, 0]
    per_text_features = [extract_binary_features(pa.array([text]))[0] for text in texts]
    assert np.array_equal(features, np.concatenate(per_text_features))


def test_log_count_ratios_match_hand_computed_values():
    rows = [np.array([0, 1]), np.array([0]), np.array([1, 2])]
    ratios = nbsvm.log_count_ratios(rows, np.array([1, 1, -1]), 4)
    assert np.exp(ratios) == pytest.approx(
        [(3 / 7) / (1 / 6), (2 / 7) / (2 / 6), 3 / 7, 1]
    )


def test_fit_hyperplane_minimizes_hinge_loss(monkeypatch):
    monkeypatch.setattr(nbsvm, "GRADIENT_TOLERANCE", 1e-4)
    rng = np.random.default_rng(0)
    features = rng.random((60, 12)) < 0.4
    labels = np.where(features[:, 0] ^ (rng.random(60) < 0.15), 1, -1)
    hyperplane = nbsvm.fit_hyperplane(
        [np.flatnonzero(row) for row in features], labels, 12, cost=1
    )

    scaled = features * hyperplane.ratios
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-9)
    signed = np.column_stack([scaled, np.ones(60)]) * labels[:, None]
    duals = np.zeros(60)
    for _ in range(40_000):
        duals = np.clip(duals + (1 - signed @ (duals @ signed)) / 120, 0, 1)
    assert [*hyperplane.weights, hyperplane.bias] == pytest.approx(
        duals @ signed, abs=0.01
    )


def test_scoring_handles_edge_case_texts_and_labels(spark):
    high_quality_rows = [(n, generate_text(n, 40)) for n in range(10, 40)]
    low_quality_rows = [
        (n, generate_text(n, 40).upper().replace(" ", "!! ")) for n in range(40, 70)
    ]
    labels = [(n, int(n < 40)) for n in range(12, 68)]
    labels += [(0, 0), (1, None), (4, 0), (4, 1), (None, 1), (999, 1), (12, 1)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *high_quality_rows,
        *low_quality_rows,
        high_quality_rows[5],
        (None, generate_text(0, 300_000)),
    ]
    docs_df = make_documents_df(spark, rows)
    model = fit_quality_model(docs_df, create_local_df(spark, labels, LABEL_SCHEMA))
    scored_rows = collect_sorted_rows(score_quality(docs_df, model))
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert min(scores[10], scores[11]) > 0.7 > 0.3 > max(scores[68], scores[69])


def test_model_save_and_load_preserves_scores(spark, tmp_path):
    ratios, weights = np.random.default_rng(1).standard_normal(
        (2, 2**FEATURE_BITS), np.float32
    )
    model = QualityModel(nbsvm.Hyperplane(ratios, weights, 0.1), 1.5, -0.2)
    model.save(spark, f"{tmp_path}/model")
    loaded = QualityModel.load(spark, f"{tmp_path}/model")
    texts = pa.array(["", generate_text(1, 50)])
    assert np.array_equal(loaded.scores(texts), model.scores(texts))


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_scores_are_neutral_without_labels(spark, rows):
    docs_df = make_documents_df(spark, rows)
    model = fit_quality_model(docs_df, create_local_df(spark, [], LABEL_SCHEMA))
    assert collect_sorted_rows(score_quality(docs_df, model), "score") == [
        (0.5,)
    ] * len(rows)


def test_held_out_labels_are_predicted(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    scored_df = quality_scores(spark, data_dir).where("held_out")
    predictions = scored_df.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).toPandas()
    assert (predictions.predicted == predictions.quality).groupby(
        predictions.quality
    ).mean().min() > 0.9
