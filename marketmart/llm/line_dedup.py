"""Deduplicate lines across documents, using Bloom filters to shuffle only candidate duplicates.

Tasks insert line hashes into a seen-once and a seen-twice filter, and the partial filters are
merged. The seen-twice filter is broadcast and has no false negatives. Only lines that match it are
shuffled, to get exact document counts and to choose the document that retains each line.

The filters are split-block filters (Putze et al., 2007): a hash selects one 64-bit word and a bit
in each of its four 16-bit lanes. A task therefore emits only the words that it updated.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    get,
    inline,
    isnull,
    length,
    lit,
    sequence,
    sha2,
    split,
    transform,
    unhex,
    when,
)

from marketmart.llm.ragged import unpack_lists
from marketmart.llm.texts import wrap_documents, iter_slices, text_or_empty
from marketmart.runtime import broadcast_if_small, estimate_size_bytes, materialize

BITS_PER_HASH = 4
# Sizes the distributed filters before folding; affects only the false positive rate.
INPUT_BYTES_PER_WORD = 64
MAX_UNFOLDED_WORDS = 2**46
MAX_FILTER_BYTES = 64 * 2**20


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for dropping duplicate lines.

    A line's key is the line trimmed of ASCII whitespace, with A to Z lower-cased. A key of at
    least ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept
    only in the first or last of them by ``doc_id``. That document keeps all its occurrences.
    """

    min_chars: int = 20
    min_documents: int = 3
    keep: Literal["first", "last"] = "first"

    def __post_init__(self):
        if self.min_documents < 2 or self.keep not in ("first", "last"):
            raise ValueError(
                "a repeat takes two documents or more, and the first or last keeps it"
            )


def dedup_lines(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, deduplicated ``text`` and input ``document``.

    A null or empty text counts as one empty line. Rows that share an id count as one document.
    Rows with a null id are not counted, but still lose lines duplicated among other documents.
    """
    texts = wrap_documents(docs, text_or_empty()).drop("document")
    candidates = materialize(
        find_candidate_lines(texts, rule.min_chars, max_filter_bytes)
    )
    lines_to_drop = materialize(_find_lines_to_drop(candidates, rule))
    join_condition = expr("doc_id <=> dropping_id AND text_hash = dropping_hash")
    rows = wrap_documents(docs).join(
        broadcast_if_small(lines_to_drop), join_condition, "left"
    )
    # Extract the text after the join so that a shuffle join transfers it only once.
    rows = rows.withColumn("text", text_or_empty("document.text"))
    rows = rows.withColumn("lines", split("text", "\n"))
    kept_indices = array_except(sequence(lit(0), F.size("lines") - 1), "dropped")
    deduped_text = array_join(
        transform(kept_indices, lambda index: get("lines", index)), "\n"
    )
    return rows.select(
        "doc_id",
        F.size("lines").cast("bigint").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("bigint").alias("n_dropped"),
        when(isnull("dropped"), col("text")).otherwise(deduped_text).alias("text"),
        "document",
    )


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Apply ``dedup_lines`` and return all documents with their original columns.

    A document that loses every line is kept with empty text. If present, ``n_chars`` is recomputed
    for modified texts.
    """
    updated = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated = updated.withField("n_chars", n_chars)
    document = when(col("n_dropped") > 0, updated).otherwise(col("document"))
    return dedup_lines(docs, rule).select(inline(array(document)))


def find_candidate_lines(
    texts: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return each candidate duplicate's ``key`` and line index (``place``); no duplicate is missed.

    Folding the filter to fit ``max_filter_bytes`` adds false positives. Once it is over half full,
    keys are replaced by their SHA-256 digests, so the shuffle stays a fraction of the corpus.
    """
    bloom_filter = build_duplicate_bloom_filter(texts, min_chars, max_filter_bytes)
    saturated = np.bitwise_count(bloom_filter).mean() > 32
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(bloom_filter)

    def filter_candidates(batches):
        words = broadcast_filter.value
        for batch in batches:
            for lines, hashes in _iter_hashed_lines(batch, min_chars):
                word_indices, masks = _bloom_positions(hashes, len(words))
                yield lines.filter(words[word_indices] & masks == masks)

    candidates = texts.mapInArrow(
        filter_candidates, "doc_id bigint, text_hash bigint, place int, key binary"
    )
    return (
        candidates.withColumn("key", unhex(sha2("key", 256)))
        if saturated
        else candidates
    )


def build_duplicate_bloom_filter(
    texts: DataFrame, min_chars: int, max_filter_bytes: int
) -> np.ndarray:
    """Build the merged seen-twice filter, folded to about 20% full or to fit the size limit."""
    n_words = _next_power_of_two(
        min(estimate_size_bytes(texts) // INPUT_BYTES_PER_WORD, MAX_UNFOLDED_WORDS)
    )

    def build_partials(batches):
        for batch in batches:
            hashes = [hashes for _, hashes in _iter_hashed_lines(batch, min_chars)]
            if sum(map(len, hashes)):
                yield _build_partial_filter(np.concatenate(hashes), n_words)

    partials = texts.mapInArrow(
        build_partials, "word bigint, once bigint, twice bigint"
    )
    preceding = (
        Window.partitionBy("word")
        .orderBy("once")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partials = partials.withColumn(
        "seen", coalesce(bit_or("once").over(preceding), lit(0))
    )
    merged = partials.groupBy("word").agg(expr("bit_or(twice | (once & seen)) AS bits"))
    merged = materialize(merged.filter(bit_count("bits") >= BITS_PER_HASH))

    n_set_bits = merged.agg(F.sum(bit_count("bits"))).first()[0] or 0
    size = min(
        n_words,
        _next_power_of_two(5 * n_set_bits // 64),
        _next_power_of_two(max_filter_bytes // 16),
    )
    folded = merged.groupBy((col("word") % size).cast("int").alias("word"))
    folded = folded.agg(bit_or("bits").alias("bits")).toArrow()
    bloom_filter = np.zeros(size, np.int64)
    bloom_filter[folded["word"].to_numpy()] = folded["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _next_power_of_two(number: int) -> int:
    """Return the smallest power of two strictly greater than ``number``."""
    return 1 << number.bit_length()


def _iter_hashed_lines(
    batch: pa.RecordBatch, min_chars: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of lines whose keys are at least ``min_chars`` long, with the key hashes."""
    for chunk in iter_slices(batch["text"]):
        rows = batch[chunk]
        lines, offsets = unpack_lists(pc.split_pattern(rows["text"], "\n"))
        keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        row_indices = np.searchsorted(offsets, line_indices, side="right") - 1
        keys = keys.take(line_indices).cast(pa.binary())
        records = rows.select(["doc_id", "text_hash"]).take(row_indices)
        records = records.append_column(
            "place", pa.array(line_indices - offsets[row_indices], pa.int32())
        )
        hashes = map(xxhash.xxh3_64_intdigest, keys.to_numpy(zero_copy_only=False))
        yield records.append_column("key", keys), np.fromiter(hashes, np.uint64)


def _bloom_positions(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the filter word index and bit mask for each hash."""
    lanes = np.arange(BITS_PER_HASH, dtype=np.uint64)
    bits = np.uint64(1) << (16 * lanes + (hashes[:, None] >> 4 * lanes & 15))
    return ((hashes >> 16) % n_words).astype(np.int64), np.bitwise_or.reduce(
        bits, axis=1
    )


def _build_partial_filter(hashes: np.ndarray, n_words: int) -> pa.RecordBatch:
    """Insert hashes into the seen-once and seen-twice filters and return the updated words."""
    hashes, counts = np.unique(hashes, return_counts=True)
    word_indices, masks = _bloom_positions(
        np.repeat(hashes, np.minimum(counts, 2)), n_words
    )
    updated_words, slots = np.unique(word_indices, return_inverse=True)
    seen_once, seen_twice = np.zeros((2, len(updated_words)), np.int64)
    masks = masks.view(np.int64)
    while len(slots):
        unique_slots, first_indices = np.unique(slots, return_index=True)
        seen_twice[unique_slots] |= seen_once[unique_slots] & masks[first_indices]
        seen_once[unique_slots] |= masks[first_indices]
        slots = np.delete(slots, first_indices)
        masks = np.delete(masks, first_indices)
    return pa.record_batch(
        {"word": updated_words, "once": seen_once, "twice": seen_twice}
    )


def _find_lines_to_drop(candidates: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the ``dropped`` line indices for each row that has lines to remove."""
    canonical_id = (F.min if rule.keep == "first" else F.max)("doc_id").alias("keeper")
    doc_counts = candidates.groupBy("key").agg(
        count_distinct("doc_id").alias("n"), canonical_id
    )
    # Materializing this side lets Spark split the skewed join partition of a very common line.
    duplicates = materialize(
        doc_counts.filter(col("n") >= rule.min_documents).drop("n")
    )
    to_drop = candidates.join(broadcast_if_small(duplicates), "key").filter(
        "NOT doc_id <=> keeper"
    )
    by_row = to_drop.groupBy(
        expr("doc_id AS dropping_id"), expr("text_hash AS dropping_hash")
    )
    return by_row.agg(collect_set("place").alias("dropped"))
