"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from marketmart.llm import language, line_dedup, mixing, pii, quality_rules, simhash
from marketmart.llm.bpe import BytePairCodec
from marketmart.llm.embedding_dedup import find_near_duplicate_vectors
from marketmart.llm.quality_classifier import fit_quality_model, score_quality
from marketmart.sources.inputs import input_path

TOKENIZER_FILE = "word_bpe_49k.json"
LINE_RULE = line_dedup.LineDedupRule(min_chars=20, min_documents=3, keep="last")
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.3
SURROGATE_KEY_SETTING = "spark.marketmart.pii.secret"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` in a deterministic ``n_folds``-way split."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's packed token ``ids``, with SHA-256 hashes of the ids and decoded text."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    codec = BytePairCodec(os.path.join(directory, TOKENIZER_FILE))
    return codec.encode(
        docs, codec.compile_lexicon(docs), packed=True, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def plan_weighted_mix(docs: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix with cyclic source weights 5, 2, 1 and at most three epochs each."""
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.plan_mix(sizes, targets)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash both results."""
    return tokenize(read_table(spark, data_dir)).drop("ids")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings into connected components at cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on 80% of the labels and score every document."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by 3+ documents from all but the last, and hash the remaining text."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, data_dir), LINE_RULE)
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language identifier on 75% of the documents and predict on all of them."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at SimHash Hamming distance <= 3."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII with surrogates, using the configured key or else one derived from the corpus."""
    docs = read_table(spark, data_dir)
    key = spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or pii.derive_corpus_key(
        docs
    )
    return pii.replace_personal_data(docs, key).withColumn("n_replaced", size("spans"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics once, evaluate the base and standard policies, and report per-rule impact."""
    metrics = quality_rules.build_metrics_table(read_table(spark, data_dir))
    results = quality_rules.apply_policy(quality_rules.with_sole_failed_rule(metrics))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (quality_rules.BASE.violations() != 0).alias("base_failed")
    result_cols = ["kept", "failures", "policy", "sole_rule", "n_rescued"]
    return results.select("doc_id", *metric_cols, base_failed, *result_cols)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of copies of each document in the training mix."""
    plan = plan_weighted_mix(read_table(spark, data_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
