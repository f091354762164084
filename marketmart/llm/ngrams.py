"""Extract hashed binary n-gram features from full texts.

Features are word unigrams and bigrams, plus 1- to 3-grams of word *shapes*. A shape encodes which
character classes a word contains and whether it repeats the previous word, so that all-caps text,
markup and repetition are recognised even in out-of-vocabulary words.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketmart.llm.ragged import unpack_binary, unpack_lists

FEATURE_BITS = 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CHAR_CLASSES = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
]
CHAR_CLASS_BITS = {
    ord(char): 1 << bit for bit, chars in enumerate(CHAR_CLASSES) for char in chars
}
CHAR_CLASS_BY_BYTE = np.array(
    [CHAR_CLASS_BITS.get(byte, 0) for byte in range(256)], np.uint64
)


def extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct feature indices, and the per-text offsets."""
    words, offsets = unpack_lists(pc.ascii_split_whitespace(texts))
    non_empty = pc.binary_length(words).to_numpy() > 0
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))[
        non_empty
    ]
    words = words.filter(non_empty).cast(pa.binary()).dictionary_encode()
    word_ids = words.indices.to_numpy().astype(np.intp)
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[word_ids]
    data, starts = unpack_binary(words.dictionary)
    shapes = (
        np.bitwise_or.reduceat(CHAR_CLASS_BY_BYTE[data], starts[:-1])[word_ids] << 2 | 2
    )
    shapes[1:] |= (word_ids[1:] == word_ids[:-1]) & (row_ids[1:] == row_ids[:-1])

    packed = np.sort(
        np.concatenate(
            [
                *_iter_ngram_features(hashes, row_ids, 2),
                *_iter_ngram_features(shapes, row_ids, 3),
            ]
        )
    )
    packed = np.concatenate([packed[:1], packed[1:][packed[1:] != packed[:-1]]]).view(
        np.int64
    )
    offsets = np.searchsorted(packed, np.arange(len(texts) + 1) << FEATURE_BITS)
    return packed & (1 << FEATURE_BITS) - 1, offsets


def _iter_ngram_features(tokens: np.ndarray, row_ids: np.ndarray, max_n: int):
    """Yield hashed within-text n-grams for n up to ``max_n``, with the row id in the high bits."""
    hashes = tokens * HASH_MULTIPLIER
    yield row_ids << FEATURE_BITS | hashes >> 64 - FEATURE_BITS
    for shift in range(1, max_n):
        hashes = (hashes[:-1] >> 7 ^ tokens[shift:]) * HASH_MULTIPLIER
        same_row = row_ids[shift:] == row_ids[:-shift]
        yield (row_ids[shift:] << FEATURE_BITS | hashes >> 64 - FEATURE_BITS)[same_row]
