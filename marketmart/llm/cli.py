"""Apply a corpus operator to a Parquet table and write the result to a new directory."""

import argparse
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from marketmart.llm import (
    embedding_dedup,
    language,
    licenses,
    mixing,
    quality_rules,
    simhash,
)
from marketmart.llm.bpe import BytePairCodec
from marketmart.llm.line_dedup import LineDedupRule, drop_repeated_lines
from marketmart.llm.pii import replace_personal_data
from marketmart.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from marketmart.llm.quality_rules import BASE, STANDARD, STRICT
from marketmart.runtime import build_session, create_local_df, scratch_scope
from marketmart.sources import files

Options = argparse.Namespace
POLICIES = {policy.version: policy for policy in (BASE, STANDARD, STRICT)}


def learn_languages(docs: DataFrame, options: Options) -> language.LanguageModel:
    """Fit a language identification model on the text and lang columns."""
    return language.fit_language_model(docs)


def keep_languages(docs: DataFrame, options: Options) -> DataFrame:
    """Keep documents written in one of the model's languages."""
    model = language.LanguageModel.load(docs.sparkSession, options.model)
    return language.filter_known_languages(docs, model)


def drop_lines(docs: DataFrame, options: Options) -> DataFrame:
    """Deduplicate lines across documents, keeping each repeated line in one document."""
    rule = LineDedupRule(options.min_chars, options.min_documents, options.keep)
    return drop_repeated_lines(docs, rule)


def drop_copies(docs: DataFrame, options: Options) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return simhash.drop_near_duplicates(
        docs, options.shingle_words, options.max_distance
    )


def group_vectors(vectors: DataFrame, options: Options) -> DataFrame:
    """Group near-duplicate embeddings within each label."""
    return embedding_dedup.find_near_duplicate_vectors(vectors, options.threshold)


def learn_quality(docs: DataFrame, options: Options) -> QualityModel:
    """Fit a quality classifier on labelled documents."""
    return fit_quality_model(docs, docs.sparkSession.read.parquet(options.labels))


def score(docs: DataFrame, options: Options) -> DataFrame:
    """Score every document with a quality classifier."""
    return score_quality(docs, QualityModel.load(docs.sparkSession, options.model))


def measure(docs: DataFrame, options: Options) -> DataFrame:
    """Evaluate every quality rule once to build a metrics table."""
    return quality_rules.build_metrics_table(docs)


def judge(ledger: DataFrame, options: Options) -> DataFrame:
    """Apply a quality policy to a metrics table without reading the document text."""
    return quality_rules.apply_policy(ledger, POLICIES[options.policy])


def scan_licenses(source_files: DataFrame, options: Options) -> DataFrame:
    """Detect each file's licence from its own text or from an ancestor directory."""
    return licenses.scan_licenses(source_files)


def disguise(docs: DataFrame, options: Options) -> DataFrame:
    """Replace PII with surrogates derived from a secret key."""
    return replace_personal_data(docs, options.key_file.read_bytes())


def mix(docs: DataFrame, options: Options) -> DataFrame:
    """Upsample and downsample documents to match each source's target weight."""
    source_weights = json.loads(options.weights.read_text(encoding="utf-8"))
    rows = [(source, float(weight)) for source, weight in source_weights.items()]
    weights = create_local_df(
        docs.sparkSession, rows, {"source": "string", "weight": "double"}
    )
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, weights, options.share, options.max_epochs
    )
    return mixing.apply_mix(docs, mixing.plan_mix(sizes, targets, options.seed))


def encode(docs: DataFrame, options: Options) -> DataFrame:
    """Encode text as token ids, packed as little-endian 32-bit integers."""
    codec = BytePairCodec(options.tokenizer)
    return codec.encode(docs, codec.compile_lexicon(docs), packed=True)


def decode(encoded: DataFrame, options: Options) -> DataFrame:
    """Decode token ids back into text."""
    return BytePairCodec(options.tokenizer).decode(encoded).drop("ids")


# Maps each subcommand to its job and the arguments it takes besides input and output.
JOBS = {
    "learn-languages": (learn_languages, ""),
    "keep-languages": (keep_languages, "--model"),
    "drop-lines": (drop_lines, "--min-chars --min-documents --keep"),
    "drop-copies": (drop_copies, "--shingle-words --max-distance"),
    "group-vectors": (group_vectors, "--threshold"),
    "learn-quality": (learn_quality, "--labels"),
    "score": (score, "--model"),
    "measure": (measure, ""),
    "judge": (judge, "--policy"),
    "scan-licenses": (scan_licenses, ""),
    "disguise": (disguise, "--key-file"),
    "mix": (mix, "--weights --share --max-epochs --seed"),
    "encode": (encode, "--tokenizer"),
    "decode": (decode, "--tokenizer"),
}


def build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "input": dict(help="Parquet file or folder"),
        "output": dict(help="new folder for the result"),
        "--model": dict(required=True, help="folder of a learned model"),
        "--labels": dict(
            required=True, help="Parquet table of doc_id and quality, 0 or 1"
        ),
        "--min-chars": dict(
            type=int, default=LineDedupRule.min_chars, help="shorter lines stay"
        ),
        "--min-documents": dict(
            type=int, default=LineDedupRule.min_documents, help="rarer lines stay"
        ),
        "--keep": dict(
            choices=("first", "last"), default=LineDedupRule.keep, help="by doc_id"
        ),
        "--shingle-words": dict(type=int, default=simhash.SHINGLE_WORDS),
        "--max-distance": dict(type=int, default=simhash.MAX_DISTANCE, help="in bits"),
        "--threshold": dict(
            type=float, default=embedding_dedup.THRESHOLD, help="least cosine"
        ),
        "--policy": dict(choices=POLICIES, default=STANDARD.version),
        "--key-file": dict(
            type=Path, required=True, help="file that holds the secret key"
        ),
        "--weights": dict(
            type=Path, required=True, help="JSON file of weights by source"
        ),
        "--share": dict(
            type=float, default=1.0, help="words of the mix per word of the corpus"
        ),
        "--max-epochs": dict(
            type=float, default=mixing.MAX_EPOCHS, help="passes over a source"
        ),
        "--seed": dict(type=int, default=0),
        "--tokenizer": dict(
            required=True, help="JSON file of a byte-level BPE tokenizer"
        ),
    }
    parser = argparse.ArgumentParser("python -m marketmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, flags) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in ("input", "output", *flags.split()):
            subparser.add_argument(argument, **argument_specs[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = build_session()
    if files.exists(spark, options.output):
        raise SystemExit(f"{options.output} exists already")
    job, _ = JOBS[options.command]
    with scratch_scope():
        result = job(spark.read.parquet(options.input), options)
        if isinstance(result, DataFrame):
            result.write.parquet(options.output)
        else:
            result.save(spark, options.output)
