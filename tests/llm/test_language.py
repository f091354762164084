import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from marketmart.llm import language, ppm
from marketmart.llm.queries import language_predictions, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_sorted_rows

ALPHABETS = {"aa": "abcde", "bb": "cdefé"}
TRAINING_ROWS = [
    (n, generate_text(n, 60, ALPHABETS[lang]), lang)
    for n, lang in enumerate(["aa", "bb"] * 4)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(20, None, "cc"), (21, "zzz", None)]
    return language.fit_language_model(
        make_documents_df(spark, TRAINING_ROWS + ignored_rows)
    )


def reference_ppm_bits(
    training_texts: list[str], text: str, order: int = language.NGRAM_ORDER
) -> float:
    """Return the byte-level PPM code length in bits, using context escapes and symbol exclusion."""

    def iter_ngrams(string):
        padded = b" " * order + string.encode()
        for pos in range(order, len(padded)):
            yield [
                padded[pos - length : pos] for length in range(order, -1, -1)
            ], padded[pos]

    context_counts = defaultdict(Counter)
    for contexts, symbol in (
        ngram for string in training_texts for ngram in iter_ngrams(string)
    ):
        for context in contexts:
            context_counts[context][symbol] += 1
    bits = 0.0
    for contexts, symbol in iter_ngrams(text):
        excluded = set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total_count = len(counts) + sum(
                n for candidate, n in counts.items() if candidate not in excluded
            )
            bits -= math.log2(counts.get(symbol, len(counts)) / total_count)
            if symbol in counts:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(257 - len(excluded))
    return bits


@pytest.mark.parametrize("window", [7, 2**20])
def test_code_lengths_match_reference_ppm(model, monkeypatch, window):
    monkeypatch.setattr(ppm, "WINDOW_BYTES", window)
    texts = ["a", "", generate_text("x", 40, "abcdeféz"), TRAINING_ROWS[0][1], "漢 cd"]
    bits, _ = model.code_lengths(pa.array(texts))
    assert list(model.trees) == ["aa", "bb"]
    for lang, actual in zip(model.trees, bits.T):
        training_texts = [text for _, text, label in TRAINING_ROWS if label == lang]
        assert actual == pytest.approx(
            [reference_ppm_bits(training_texts, text) for text in texts]
        )


def test_code_lengths_ignore_case_digits_and_punctuation(model):
    bits, n_bytes = model.code_lengths(pa.array(["abé cd", "** ABÉ,\n42 cd"]))
    assert np.array_equal(*bits) and n_bytes.tolist() == [7, 7]


def test_classifies_edge_case_texts_and_keeps_only_known_languages(spark, model):
    known_rows = [
        (10, generate_text(1, 900_000, ALPHABETS["aa"])),
        *[(None, generate_text(2, 30, ALPHABETS["bb"]))] * 2,
    ]
    docs_df = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS[:4] + EDGE_CASE_TEXTS[5:]), *known_rows]
    )
    actual = collect_sorted_rows(
        language.identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert actual[:7] == [(None, "bb", 1)] * 2 + [
        (doc_id, "und", 0) for doc_id in range(5)
    ]
    assert actual[7][1] in ALPHABETS and actual[8] == (10, "aa", 1)
    filtered_df = language.filter_known_languages(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and collect_sorted_rows(
        filtered_df, "doc_id"
    ) == [(None,), (None,), (10,)]


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    predictions_df = language.identify_languages(
        docs_df, language.fit_language_model(docs_df)
    )
    assert collect_sorted_rows(predictions_df) == [
        (1, "und", 0, None),
        (2, "und", 0, None),
    ]


def test_save_and_load_preserves_code_lengths(spark, model, tmp_path):
    texts = pa.array([generate_text("x", 40, "abcdeféz"), "漢 cd"])
    for name, fitted in {"two": model, "none": language.LanguageModel({}, 4)}.items():
        fitted.save(spark, f"{tmp_path}/{name}")
        loaded = language.LanguageModel.load(spark, f"{tmp_path}/{name}")
        assert list(loaded.trees) == list(fitted.trees)
        assert np.array_equal(
            loaded.code_lengths(texts)[0], fitted.code_lengths(texts)[0]
        )


def test_model_respects_size_limits(spark):
    small_model = language.fit_language_model(
        make_documents_df(spark, TRAINING_ROWS), 3, 3, max_grams=200
    )
    assert [0 < len(tree.grams) <= 100 for tree in small_model.trees.values()] == [
        True,
        True,
    ]
    bits, _ = small_model.code_lengths(
        pa.array([generate_text(3, 20, alphabet) for alphabet in ALPHABETS.values()])
    )
    assert bits.argmin(axis=1).tolist() == [0, 1]


def test_predictions_are_accurate_on_held_out_documents(spark, sample_data):
    sample_dir = str(sample_data / "sf0.01")
    predictions = (
        language_predictions(spark, sample_dir)
        .join(read_table(spark, sample_dir), "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert len(predictions) == 1000 and predictions.score.between(0, 1).all()
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() > 0.98
