"""Pseudonymize PII with keyed surrogates that keep the text natural.

An identifier maps to the same surrogate throughout the corpus. The surrogate is a function of the
key, the identifier and an attempt number, so only the few identifiers whose first attempt collided
have to be joined back to the documents. Person names are resolved per document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from marketmart.llm import identifiers, person_names
from marketmart.llm.identifiers import Mention, format_surrogate, generate_surrogate
from marketmart.llm.ragged import unpack_lists, lengths_to_offsets
from marketmart.llm.texts import (
    document_id,
    make_sliced_udf,
    iter_slices,
    text_or_empty,
)
from marketmart.runtime import broadcast_if_small, materialize

MAX_ATTEMPTS = 64
ENTITY_KEY = ["kind", "identity"]
SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
ENTITIES_TYPE = pa.list_(pa.struct(dict.fromkeys(ENTITY_KEY, pa.string())))


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text`` and the surrogate ``spans`` in it.

    Replaces e-mail, IP and street addresses, phone, card, account and social security numbers,
    credentials and person names. Distinct identifiers get distinct surrogates, none of which is a
    real identifier in the corpus. Spans are zero-based, end-exclusive code point offsets. Null
    texts and texts without PII are returned unchanged.
    """
    text = make_valid_utf8(col("text").cast("string"))
    # Include the id in the join key so that heavily duplicated texts don't skew the final join.
    rows = docs.select(document_id(), text.alias("text"))
    rows = rows.withColumn("row_hash", xxhash64("doc_id", "text"))
    mentions = materialize(
        rows.select("row_hash", inline(_extract_entities(col("text"))))
    )
    retried = resolve_collisions(mentions.select(*ENTITY_KEY).distinct(), key)
    retried = mentions.join(broadcast_if_small(retried), ENTITY_KEY).groupBy("row_hash")
    retried = materialize(
        retried.agg(collect_set(struct(*ENTITY_KEY, "attempt")).alias("retried"))
    )

    @arrow_udf("text string, spans array<struct<kind: string, start: int, end: int>>")
    def pseudonymize(texts: pa.Array, retries: pa.Array) -> pa.Array:
        parts = [
            _pseudonymize_texts(texts[chunk], retries[chunk].to_pylist(), key)
            for chunk in iter_slices(texts)
        ]
        return pa.concat_arrays(parts)

    rows = rows.join(broadcast_if_small(retried), "row_hash", "left")
    return rows.withColumn("new", pseudonymize("text", "retried")).select(
        "doc_id", "new.*"
    )


def derive_corpus_key(docs: DataFrame) -> bytes:
    """Derive a fallback key for when none is stored; computing it requires all original texts."""
    hashes = [
        xxhash64(lit(salt), text_or_empty()).cast("decimal(38)") for salt in range(2)
    ]
    return repr(tuple(docs.agg(*map(F.sum, hashes)).first())).encode()


def resolve_collisions(entities: DataFrame, key: bytes) -> DataFrame:
    """Return the accepted ``attempt`` for each distinct identifier whose first attempt collided.

    A candidate is rejected if it equals a real identifier or an earlier surrogate, or if a smaller
    identifier generates it in the same round. Identifiers with rejected candidates are retried.
    """
    pending = entities = materialize(entities)
    reserved = entities.selectExpr("kind", "identity AS value")
    collisions = entities.limit(0)
    for attempt in range(MAX_ATTEMPTS):
        candidates = materialize(
            pending.withColumn("value", _candidate_surrogate(key, attempt))
        )
        available = candidates.join(reserved, ["kind", "value"], "left_anti")
        accepted = available.groupBy("kind", "value").agg(
            F.min("identity").alias("identity")
        )
        pending = materialize(pending.join(accepted, ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return materialize(
                collisions.groupBy(*ENTITY_KEY).agg(count("*").alias("attempt"))
            )
        reserved = reserved.union(candidates.select("kind", "value"))
        collisions = collisions.union(pending)
    raise RuntimeError(f"some identifiers still collide after {MAX_ATTEMPTS} attempts")


def _candidate_surrogate(key: bytes, attempt: int) -> Column:
    @arrow_udf("string")
    def generate_candidates(kinds: pa.Array, identities: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), identities.to_pylist())
        return pa.array(
            [generate_surrogate(key, *entity, attempt) for entity in entities],
            pa.string(),
        )

    return generate_candidates(*ENTITY_KEY)


def _extract_entities(text: Column) -> Column:
    def extract_from_slice(texts: pa.Array) -> list:
        entities = [set() for _ in range(len(texts))]
        for row, mention in _iter_mentions(texts):
            entities[row].add((mention.kind, mention.identity))
        return [pa.array(map(sorted, entities), ENTITIES_TYPE)]

    fields = {"entities": "array<struct<kind: string, identity: string>>"}
    return make_sliced_udf(extract_from_slice, fields)(text)["entities"]


def _iter_mentions(texts: pa.Array) -> Iterator[tuple[int, Mention]]:
    """Yield the row index and mention of every identifier in ``texts``."""
    lines, offsets = unpack_lists(pc.split_pattern(texts, "\n"))
    line_starts = lengths_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    for line_index in _matching_indices(lines, identifiers.PREFILTER_PATTERN):
        row = int(np.searchsorted(offsets, line_index, side="right")) - 1
        line_offset = int(line_starts[line_index] - line_starts[offsets[row]])
        for start, end, kind, identity in identifiers.find_identifiers(
            lines[line_index].as_py()
        ):
            yield row, Mention(start + line_offset, end + line_offset, kind, identity)


def _matching_indices(strings: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(strings, pattern)).to_pylist()


def _pseudonymize_texts(
    texts: pa.Array, retries: list[list[dict] | None], key: bytes
) -> pa.Array:
    strings = texts.to_pylist()
    edits = [[] for _ in retries]
    attempts = [
        {(r["kind"], r["identity"]): r["attempt"] for r in entries or ()}
        for entries in retries
    ]
    for row, mention in _iter_mentions(texts):
        start, end, kind, identity = mention
        surrogate = generate_surrogate(
            key, kind, identity, attempts[row].get((kind, identity), 0)
        )
        edits[row].append(
            (mention, format_surrogate(surrogate, kind, strings[row][start:end]))
        )
    for row in _matching_indices(texts, person_names.TRIGGER):
        masks = [
            (mention, "\0" * (mention.end - mention.start)) for mention, _ in edits[row]
        ]
        edits[row] += person_names.pseudonymize_names(
            _apply_edits(strings[row], masks)[0], key
        )
    strings, spans = zip(*map(_apply_edits, strings, edits))
    columns = [pa.array(strings, pa.string()), pa.array(spans, SPANS_TYPE)]
    return pa.StructArray.from_arrays(columns, ["text", "spans"])


def _apply_edits(
    text: str | None, edits: list[tuple[Mention, str]]
) -> tuple[str | None, list[tuple]]:
    """Return the text with mentions replaced, and the spans of the replacements in the new text."""
    if not edits:
        return text, []
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for mention, replacement in sorted(edits):
        parts += [text[read_pos : mention.start], replacement]
        start = write_pos + mention.start - read_pos
        read_pos = mention.end
        write_pos = start + len(replacement)
        spans.append((mention.kind, start, write_pos))
    return "".join([*parts, text[read_pos:]]), spans
