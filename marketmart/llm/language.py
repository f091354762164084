"""Language identification: predict the language whose PPM model compresses a text best."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, make_valid_utf8, pmod, xxhash64

from marketmart.llm.ppm import MAX_ORDER, ContextTree, gram_suffixes, gram_windows
from marketmart.llm.ragged import unpack_binary, segment_sum
from marketmart.llm.texts import (
    document_id,
    make_sliced_udf,
    iter_slices,
    text_or_empty,
)
from marketmart.runtime import broadcast_if_small, materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\pL"
NGRAM_ORDER = 4
DOCUMENTS_PER_LANGUAGE = 10_000
MAX_NGRAMS = 2_000_000
MIN_SCORE = 0.5
# A text that does not compress below its raw size is in none of the model's languages.
MAX_BITS_PER_BYTE = 8.0
NGRAM_COUNT_SCHEMA = pa.schema(
    {"lang": pa.string(), "gram": pa.int64(), "n": pa.int64()}
)


@dataclass(frozen=True)
class LanguageModel:
    trees: dict[str, ContextTree]
    order: int

    @classmethod
    def from_counts(cls, counts: pa.Table, order: int) -> "LanguageModel":
        """Build a model from the count ``n`` of each ``gram`` in each ``lang``."""
        trees = {}
        for lang in sorted(counts["lang"].unique().tolist()):
            lang_counts = counts.filter(pc.field("lang") == lang)
            trees[lang] = ContextTree(
                lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
            )
        return cls(trees, order)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        counts = spark.read.parquet(path).toArrow()
        return cls.from_counts(counts, pc.max(counts["order"]).as_py() or 0)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the n-gram counts to a new Parquet directory."""
        batches = [
            pa.record_batch(
                [pa.repeat(lang, len(tree.grams)), tree.grams, tree.counts],
                NGRAM_COUNT_SCHEMA,
            )
            for lang, tree in self.trees.items()
        ]
        counts = spark.createDataFrame(
            pa.Table.from_batches(batches, NGRAM_COUNT_SCHEMA)
        )
        counts.withColumn("order", lit(self.order)).write.parquet(path)

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's code length in bits per language, and its normalised size in bytes."""
        data, offsets = normalise_to_bytes(texts)
        bits = np.zeros((len(texts), len(self.trees)))
        for ngrams, bounds in gram_windows(data, offsets, self.order):
            ngrams = pa.array(ngrams).dictionary_encode()
            unique_ngrams = ngrams.dictionary.to_numpy()
            inverse = ngrams.indices.to_numpy().astype(np.intp)
            for lang_idx, tree in enumerate(self.trees.values()):
                bits[:, lang_idx] += segment_sum(
                    tree.code_lengths(unique_ngrams)[inverse], bounds
                )
        return bits, np.diff(offsets)

    def verdict(self) -> Column:
        """Return a struct column of ``lang_pred``, ``score`` and ``bits_per_byte`` for ``text``."""
        fields = {"lang_pred": "string", "score": "double", "bits_per_byte": "double"}
        return make_sliced_udf(self._judge, fields)(make_valid_utf8(text_or_empty()))

    def _judge(self, texts: pa.Array) -> list:
        n_texts = len(texts)
        if not self.trees:
            return [
                [UNDETERMINED] * n_texts,
                np.zeros(n_texts),
                pa.nulls(n_texts, pa.float64()),
            ]
        has_letters = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        bits, n_bytes = self.code_lengths(texts)
        min_bits = bits.min(axis=1)
        labels = pa.array([*self.trees, UNDETERMINED])
        return [
            labels.take(np.where(has_letters, bits.argmin(axis=1), len(self.trees))),
            has_letters / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            pa.array(min_bits / np.maximum(n_bytes, 1), mask=~has_letters),
        ]


def normalise_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased bytes and offsets, collapsing each run of ASCII non-letters to a space."""
    data, offsets = unpack_binary(pc.utf8_lower(texts))
    is_separator = (data < ord("a")) | ((data > ord("z")) & (data < 128))
    follows_separator = np.concatenate([[True], is_separator])
    follows_separator[offsets] = True
    is_redundant = is_separator & follows_separator[:-1]
    offsets = offsets - np.searchsorted(np.flatnonzero(is_redundant), offsets)
    return np.where(is_separator, np.uint8(ord(" ")), data)[~is_redundant], offsets


def fit_language_model(
    labelled_docs: DataFrame,
    order: int = NGRAM_ORDER,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    max_grams: int = MAX_NGRAMS,
) -> LanguageModel:
    """Fit one context tree per ``lang`` on ``text``, ignoring rows where either is null.

    Languages with more than ``documents_per_language`` rows are hash-sampled down to about that
    many, and Spark counts n-grams over the full sampled texts. ``max_grams`` is split equally among
    the languages, each keeping its most frequent n-grams, so model size is bounded for any input.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    lang = col("lang").cast("string")
    text = make_valid_utf8(text_or_empty())
    doc_hash = xxhash64(document_id(), text_or_empty())
    docs = labelled_docs.select(
        lang.alias("lang"), text.alias("text"), doc_hash.alias("draw")
    )
    doc_counts = materialize(docs.filter("lang IS NOT NULL").groupBy("lang").count())
    sample = docs.join(broadcast_if_small(doc_counts), "lang")
    sample = sample.filter(pmod("draw", "count") < documents_per_language)
    ngram_counts = materialize(_count_ngrams(sample.select("lang", "text"), order))
    pruned_counts = _prune_ngrams(ngram_counts, max_grams // max(doc_counts.count(), 1))
    return LanguageModel.from_counts(pruned_counts.toArrow(), order)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` per row, without a shuffle.

    The score is the predicted language's share of the total likelihood; ties go to the language
    that sorts first. Texts that are null or have no letters get ``und`` with a score of 0, as do
    all texts if the model is empty.
    """
    return docs.select(document_id(), model.verdict().alias("found")).select(
        "doc_id", "found.*"
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    max_bits_per_byte: float = MAX_BITS_PER_BYTE,
) -> DataFrame:
    """Keep rows confidently identified as one of the model's languages, preserving all columns.

    An empty model cannot rule out any language, so it keeps every text that contains a letter.
    """
    if not model.trees:
        return docs.filter(text_or_empty().rlike(LETTER_PATTERN))
    prediction = model.verdict()
    return docs.filter(
        (prediction["score"] >= min_score)
        & (prediction["bits_per_byte"] < max_bits_per_byte)
    )


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    def count_partition_ngrams(batches):
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for row_slice in iter_slices(texts):
                    for ngrams, _ in gram_windows(
                        *normalise_to_bytes(texts[row_slice]), order
                    ):
                        ngrams, counts = map(
                            np.asarray, pa.array(ngrams).value_counts().flatten()
                        )
                        for length in range(order + 1, 0, -1):
                            ngrams, inverse = np.unique(
                                gram_suffixes(ngrams, length), return_inverse=True
                            )
                            counts = np.bincount(inverse, counts).astype(np.int64)
                            columns = [pa.repeat(lang, len(ngrams)), ngrams, counts]
                            yield pa.record_batch(columns, ["lang", "gram", "n"])

    partial_counts = sample.mapInArrow(
        count_partition_ngrams, "lang string, gram bigint, n bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _prune_ngrams(counts: DataFrame, max_per_lang: int) -> DataFrame:
    """Apply a minimum count per language so that each keeps at most ``max_per_lang`` n-grams.

    An n-gram's suffixes are at least as frequent as the n-gram, so the context tree stays complete.
    """
    histogram = counts.groupBy("lang", "n").count()
    running_total = F.sum("count").over(Window.partitionBy("lang").orderBy(desc("n")))
    within_limit = histogram.withColumn("held", running_total).filter(
        col("held") <= max_per_lang
    )
    min_counts = materialize(
        within_limit.groupBy("lang").agg(F.min("n").alias("floor"))
    )
    return (
        counts.join(broadcast_if_small(min_counts), "lang")
        .filter("n >= floor")
        .drop("floor")
    )
