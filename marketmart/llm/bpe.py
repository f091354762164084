"""BPE encoding and decoding, with the corpus's frequent words precompiled into a transducer."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, make_valid_utf8

from marketmart.llm import ragged
from marketmart.llm.texts import (
    document_id,
    make_sliced_udf,
    iter_slices,
    text_or_empty,
)
from marketmart.llm.transducer import Transducer, compile_transducer
from marketmart.llm.vocabulary import (
    SHORT_WORD_BYTES,
    BpeMerger,
    WordSplitter,
    spellings,
)
from marketmart.runtime import materialize, distribute_file

MAX_LEXICON_WORDS = 100_000
PACKED_ID_DTYPE = np.dtype("<u4")


class BytePairCodec:
    """Byte-level BPE encoder and decoder that matches the output of the ``tokenizers`` library.

    Special tokens in the input are recognised but never added. No truncation or padding is applied.
    """

    def __init__(self, tokenizer_path: str):
        spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        self.splitter = WordSplitter(spec)
        self.merger = BpeMerger(spec)
        self.spellings = spellings(spec)

    def count_words(self, docs: DataFrame) -> DataFrame:
        """Count the occurrences (``n``) of each ``word``, pre-aggregating before the shuffle."""
        splitter = self.splitter

        def count_slice(texts: pa.Array) -> pa.Table:
            chunks, counts = splitter.chunks(texts)[0].value_counts().flatten()
            words, offsets = ragged.unpack_lists(splitter.words(chunks))
            return _sum_word_counts(
                words.cast(pa.binary()), np.repeat(counts, np.diff(offsets))
            )

        def count_batches(batches):
            for batch in batches:
                partial_counts = pa.concat_tables(
                    count_slice(batch[0][row_slice])
                    for row_slice in iter_slices(batch[0])
                )
                yield from _sum_word_counts(*partial_counts.columns).to_batches()

        texts = docs.select(make_valid_utf8(text_or_empty()).alias("text"))
        counts = texts.mapInArrow(count_batches, "word binary, n bigint")
        return counts.groupBy("word").agg(F.sum("n").alias("n"))

    def compile_lexicon(
        self, docs: DataFrame, max_words: int = MAX_LEXICON_WORDS
    ) -> bytes:
        """Compile up to ``max_words`` of the most frequent short words into a reusable transducer.

        The lexicon only caches BPE merges: any lexicon for the same tokenizer gives the same ids.
        """
        is_short = length("word") <= SHORT_WORD_BYTES
        counts = materialize(self.count_words(docs).filter(is_short & (col("n") > 1)))
        # Derive the cutoff from a histogram, as a top-k would collect max_words rows per partition.
        histogram = (
            counts.groupBy("n")
            .count()
            .orderBy(desc("n"))
            .limit(max_words + 1)
            .toArrow()
        )
        excluded_freqs = (
            histogram["n"].filter(np.cumsum(histogram["count"]) > max_words).to_pylist()
        )
        frequent = counts.filter(col("n") > max(excluded_freqs, default=0))
        words = frequent.toArrow()["word"].combine_chunks()
        return compile_transducer(
            dict(zip(words.tolist(), self.merger.encode(words).tolist()))
        )

    def encode(
        self,
        docs: DataFrame,
        lexicon: bytes,
        packed: bool = False,
        decoded: bool = False,
    ) -> DataFrame:
        """Encode each input row into ``doc_id``, ``n_tokens`` and ``ids``, without a shuffle.

        The ids are an array or, if ``packed``, little-endian 32-bit integers as in a training
        shard. Null text has no tokens, and invalid UTF-8 is read as replacement characters.
        ``decoded`` adds the same column as ``decode``, without a second Python worker per task.
        """
        lexicon_file = distribute_file(docs.sparkSession, "lexicon", lexicon)
        splitter = self.splitter
        merger = self.merger
        decode_args = self.spellings

        def encode_slice(texts: pa.Array) -> list:
            ids = encode_texts(
                texts, splitter, Transducer(SparkFiles.get(lexicon_file)), merger
            )
            columns = [
                ids.value_lengths().cast(pa.int64()),
                _pack(ids) if packed else ids,
            ]
            return (
                [*columns, decode_ids(columns[1], *decode_args)] if decoded else columns
            )

        fields = {"n_tokens": "bigint", "ids": "binary" if packed else "array<int>"}
        fields |= {"decoded": "string"} if decoded else {}
        tokens = make_sliced_udf(encode_slice, fields)(make_valid_utf8(text_or_empty()))
        return docs.select(document_id(), tokens.alias("tokens")).select(
            "doc_id", "tokens.*"
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode packed or unpacked ``ids`` into the ``decoded`` column, replacing it if present.

        Special tokens are included in the text. Null and unknown ids are skipped.
        """
        decode_args = self.spellings
        decode_udf = make_sliced_udf(
            lambda ids: [decode_ids(ids, *decode_args)], {"text": "string"}
        )
        return encoded.withColumn("decoded", decode_udf(col("ids"))["text"])


def encode_texts(
    texts: pa.Array, splitter: WordSplitter, lexicon: Transducer, merger: BpeMerger
) -> pa.Array:
    """Encode texts to token ids, looking up each distinct word once and running BPE on misses."""
    chunks, chunk_offsets = splitter.chunks(texts)
    chunks = chunks.dictionary_encode()
    words, word_offsets = ragged.unpack_lists(splitter.words(chunks.dictionary))
    words = words.dictionary_encode()
    in_lexicon, lexicon_ids = lexicon.look_up(words.dictionary)
    merged_ids = merger.encode(words.dictionary.filter(~in_lexicon))
    indices = np.where(
        in_lexicon,
        np.arange(len(in_lexicon)),
        len(in_lexicon) + np.cumsum(~in_lexicon) - 1,
    )
    ids_by_word = pa.concat_arrays([lexicon_ids, merged_ids]).take(indices)
    ids_by_chunk = ragged.concat_selected_lists(
        ids_by_word, words.indices, word_offsets
    )
    return ragged.concat_selected_lists(ids_by_chunk, chunks.indices, chunk_offsets)


def decode_ids(ids: pa.Array, token_bytes: pa.Array, separator: bytes) -> pa.Array:
    """Decode packed or unpacked token ids to strings."""
    flat_ids, offsets = _unpack(ids)
    in_vocab = (flat_ids >= 0) & (flat_ids < len(token_bytes))
    offsets = ragged.lengths_to_offsets(ragged.segment_sum(in_vocab, offsets))
    joined = pc.binary_join(
        ragged.pack_lists(token_bytes.take(flat_ids[in_vocab]), offsets), separator
    )
    return pa.array(
        [text.decode(errors="replace") for text in joined.tolist()], pa.string()
    )


def _sum_word_counts(words: pa.Array, counts: pa.Array) -> pa.Table:
    by_word = pa.table({"word": words, "n": counts}).group_by("word", use_threads=False)
    return by_word.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})


def _pack(ids: pa.Array) -> pa.Array:
    flat_ids, offsets = ragged.unpack_lists(ids)
    packed = ragged.pack_binary(
        flat_ids.to_numpy().astype(PACKED_ID_DTYPE), offsets * PACKED_ID_DTYPE.itemsize
    )
    return packed.cast(pa.binary())


def _unpack(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(ids.type):
        flat_ids, offsets = ragged.unpack_lists(ids)
        return flat_ids.fill_null(-1).to_numpy(), offsets
    data, offsets = ragged.unpack_binary(ids)
    return data.view(PACKED_ID_DTYPE), offsets // PACKED_ID_DTYPE.itemsize
