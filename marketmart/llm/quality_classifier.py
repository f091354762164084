"""Document quality classifier: a naive Bayes SVM (NBSVM) over full-text n-gram features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, size, xxhash64

from marketmart.llm import nbsvm
from marketmart.llm.groups import sample_by_hash
from marketmart.llm.ngrams import FEATURE_BITS, extract_binary_features
from marketmart.llm.ragged import pack_lists
from marketmart.llm.texts import document_id, make_sliced_udf, text_or_empty
from marketmart.runtime import materialize

MAX_ROWS = 10_000
MAX_INDICATORS = 12_000_000
SLICE_BYTES = 2**20


@dataclass(frozen=True)
class QualityModel:
    plane: nbsvm.Hyperplane
    slope: float
    intercept: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        row = spark.read.parquet(path).toArrow()
        ratios, weights = (
            row[name][0].values.to_numpy() for name in ("ratios", "weights")
        )
        bias, slope, intercept = (
            row[name][0].as_py() for name in ("bias", "slope", "intercept")
        )
        return cls(nbsvm.Hyperplane(ratios, weights, bias), slope, intercept)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model parameters as a single row to a new Parquet directory."""
        parameters = vars(self.plane) | {
            "slope": self.slope,
            "intercept": self.intercept,
        }
        row = pa.table({name: [value] for name, value in parameters.items()})
        spark.createDataFrame(row).write.parquet(path)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return nbsvm.sigmoid(
            self.slope * self.plane.margins(*extract_binary_features(texts))
            + self.intercept
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_ROWS,
    max_indicators: int = MAX_INDICATORS,
    cost: float = nbsvm.COST,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Training uses a hash-based sample of whole documents, capped at ``max_rows`` rows and
    ``max_indicators`` nonzero features in total. Null and conflicting labels are ignored. With no
    labels, every text scores 0.5.
    """
    doc_labels = labels.filter(col("quality").isin(0, 1)).groupBy(document_id())
    doc_labels = doc_labels.agg(
        F.min("quality").alias("worst"), F.max("quality").alias("quality")
    )
    doc_labels = doc_labels.filter("worst = quality").join(
        docs.select(document_id()), "doc_id", "semi"
    )
    sampled_labels = sample_by_hash(materialize(doc_labels), "doc_id", max_rows)

    def extract_features(texts: pa.Array) -> list:
        features, offsets = extract_binary_features(texts)
        return [pack_lists(features.astype(np.int32), offsets)]

    features = make_sliced_udf(
        extract_features, {"features": "array<int>"}, SLICE_BYTES
    )(col("text"))
    examples = docs.select(document_id(), text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = examples.select(
        "doc_id", "quality", features["features"].alias("features")
    )
    sample_key = xxhash64("doc_id", "features").alias("draw")
    examples = materialize(
        examples.select(sample_key, "quality", "features").dropDuplicates(["draw"])
    )

    sizes = (
        examples.select("draw", size("features").alias("n"))
        .orderBy("draw")
        .limit(max_rows)
    )
    sizes = sizes.toArrow().sort_by("draw")
    selected_keys = (
        sizes["draw"]
        .filter(np.cumsum(sizes["n"].to_numpy()) <= max_indicators)
        .to_pylist()
    )
    sample = examples.filter(col("draw") <= max(selected_keys, default=None)).toArrow()
    sort_idx = np.argsort(sample["draw"].to_numpy())
    rows = list(sample["features"].to_numpy()[sort_idx])
    signed_labels = 2 * sample["quality"].to_numpy()[sort_idx] - 1
    margins = nbsvm.out_of_fold_margins(rows, signed_labels, 2**FEATURE_BITS, cost)
    hyperplane = nbsvm.fit_hyperplane(rows, signed_labels, 2**FEATURE_BITS, cost)
    return QualityModel(hyperplane, *nbsvm.fit_sigmoid(margins, signed_labels))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, P(quality = 1), without a shuffle.

    Null or blank text has no features, so its margin is just the model's bias.
    """
    score_udf = make_sliced_udf(
        lambda texts: [model.scores(texts)], {"score": "double"}, SLICE_BYTES
    )
    return docs.select(
        document_id(), score_udf(text_or_empty())["score"].alias("score")
    )
