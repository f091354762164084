"""Corpus pipeline: language identification, cleaning, deduplication, mixing and tokenization.

Each stage consumes the previous stage's output. All stages except the last preserve the input
columns, and empty input produces empty output. Executor heap usage grows over a long run, so
stages that send text to Python workers use small Arrow batches.
"""

from pyspark.sql import DataFrame, SparkSession

from marketmart.llm import language, line_dedup, mixing, simhash
from marketmart.llm.queries import LINE_RULE, plan_weighted_mix, read_table, tokenize
from marketmart.llm.stages import run_stages
from marketmart.llm.texts import limit_arrow_batch_bytes


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the language labels and drop null, letterless or unknown-language texts."""
    limit_arrow_batch_bytes(spark)
    return language.filter_known_languages(docs, language.fit_language_model(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each boilerplate line only in the last document containing it. No rows are dropped."""
    limit_arrow_batch_bytes(spark)
    return line_dedup.drop_repeated_lines(docs, LINE_RULE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group. Blank texts form one group."""
    limit_arrow_batch_bytes(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights. Null counts as a source."""
    return mixing.apply_mix(docs, plan_weighted_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each sampled row as packed token ids, with digests for verification."""
    limit_arrow_batch_bytes(spark)
    return tokenize(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, checkpointing each stage to Parquet.

    If ``work_dir`` is set, checkpoints are kept there and an interrupted run resumes after the
    last completed stage.
    """
    return run_stages(STAGES, read_table(spark, sf_dir), sf_dir, work_dir)
