"""Pre-tokenization and merge rules from a byte-level BPE tokenizer file."""

import heapq
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from marketmart.llm.ragged import (
    pack_binary,
    pack_lists,
    unpack_binary,
    search_sorted,
    lengths_to_offsets,
    segment_sum,
)

# Split patterns for the two supported tokenizer families: one keeps whitespace, one drops it.
SPACE_PREFIXED_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Possible first bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"
SHORT_WORD_BYTES = 64


def _byte_alphabet() -> dict[str, int]:
    """Map token characters to bytes. Non-printable bytes use code points from 256 upward."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


CHAR_TO_BYTE = _byte_alphabet()


class WordSplitter:
    """Normalizes and pre-tokenizes text into words that are BPE-encoded independently."""

    def __init__(self, spec: dict):
        normalizers = _get_stage_steps(spec["normalizer"], "normalizers")
        pre_tokenizers = _get_stage_steps(spec["pre_tokenizer"], "pretokenizers")
        match normalizers, pre_tokenizers:
            case [], [
                {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
            ]:
                self.pattern = SPACE_PREFIXED_WORD_PATTERN
                self.lower_case = False
            case [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ], [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
            ] if (
                pattern == BARE_WORD_PATTERN
            ):
                self.pattern = BARE_WORD_PATTERN
                self.lower_case = True
            case _:
                raise ValueError(
                    "the tokenizer's normalizer or pre-tokenizer is not supported"
                )
        options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(token[option] for token in spec["added_tokens"] for option in options):
            raise ValueError("only added tokens that match literally are supported")
        self.specials = sorted(
            (t["content"] for t in spec["added_tokens"]), key=len, reverse=True
        )
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self.front_end = json.dumps(spec | empty_model)

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before spaces that no tokenizer rule spans, so chunks can be deduplicated."""
        data, offsets = unpack_binary(texts)
        is_word_start = np.ones(256, bool)
        is_word_start[
            [
                *WHITESPACE_LEAD_BYTES,
                *(special.encode()[0] for special in self.specials),
            ]
        ] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & is_word_start[data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return pack_binary(data, boundaries), np.searchsorted(boundaries, offsets)

    def words(self, chunks: pa.Array) -> pa.Array:
        """Split each chunk into a list of words, treating each special token as one word."""
        # Outside the Latin blocks the result depends on the Unicode version, so fall back to the
        # tokenizer's own Unicode tables.
        special_pattern = "|".join(map(regex.escape, self.specials)) or r"[^\s\S]"
        chunks = chunks.cast(pa.large_string())
        needs_fallback = pc.match_substring_regex(
            chunks, r"[^\x00-\x{2FF}]|" + special_pattern
        )
        strings = chunks.to_numpy(zero_copy_only=False)
        normalized = map(str.lower, strings) if self.lower_case else strings
        words = list(map(regex.compile(self.pattern).findall, normalized))
        tokenizer = Tokenizer.from_str(self.front_end)
        split_specials = regex.compile(f"({special_pattern})").split
        for idx in pc.indices_nonzero(needs_fallback).to_pylist():
            words[idx] = _pretokenize_parts(split_specials(strings[idx]), tokenizer)
        return pa.array(words, pa.list_(pa.large_binary()))


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _pretokenize_parts(parts: list[str], tokenizer: Tokenizer) -> list[bytes]:
    """Split ``parts``, which alternate between plain text and special tokens, into words."""
    words = []
    for idx, part in enumerate(parts):
        if idx % 2:
            words.append(part.encode())
            continue
        if tokenizer.normalizer is not None:
            part = tokenizer.normalizer.normalize_str(part)
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(part)
        words += [bytes(map(CHAR_TO_BYTE.get, piece)) for piece, _ in pieces]
    return words


class BpeMerger:
    """Exact BPE encoder that repeatedly merges the lowest-rank pair, leftmost first on ties."""

    def __init__(self, spec: dict):
        model = spec["model"]
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(map(model.get, options)):
            raise ValueError("only plain BPE models are supported")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self.byte_ids = np.array([vocab[char] for char in alphabet])
        self.last_byte_ids = np.array([vocab[char + suffix] for char in alphabet])
        self.special_ids = {
            t["content"].encode(): t["id"] for t in spec["added_tokens"]
        }
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        pairs = np.array([vocab[left] << 32 | vocab[right] for left, right in merges])
        self.ranks = np.argsort(pairs)
        self.pairs = pairs[self.ranks]
        self.merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token IDs for each word. Words must be non-empty."""
        is_special = pc.is_in(words, pa.array(self.special_ids, words.type))
        use_heap = pc.or_(
            is_special, pc.greater(pc.binary_length(words), SHORT_WORD_BYTES)
        )
        vectorized_ids = self._merge_in_step(words.filter(pc.invert(use_heap)))
        if not use_heap.true_count:
            return vectorized_ids
        pair_ranks = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
        heap_ids = [
            self._merge_by_heap(word, pair_ranks)
            for word in words.filter(use_heap).to_pylist()
        ]
        all_ids = pa.concat_arrays(
            [vectorized_ids, pa.array(heap_ids, vectorized_ids.type)]
        )
        return all_ids.take(pc.sort_indices(pc.sort_indices(use_heap)))

    def _merge_in_step(self, words: pa.Array) -> pa.Array:
        """Encode many short words in vectorized passes, applying one merge per word per pass."""
        data, offsets = unpack_binary(words)
        first_pos = offsets[:-1]
        last_pos = offsets[1:] - 1
        end = len(data)
        # Each word is a linked list of symbols whose ends point to a sentinel that never merges.
        symbols = np.append(self.byte_ids[data], -1)
        symbols[last_pos] = self.last_byte_ids[data[last_pos]]
        prev_pos = np.arange(-1, end)
        next_pos = np.arange(1, end + 2)
        prev_pos[first_pos] = next_pos[last_pos] = next_pos[end] = end
        no_merge = np.iinfo(np.int64).max

        def get_priority(pos: np.ndarray) -> np.ndarray:
            indices, found = search_sorted(
                self.pairs, symbols[pos] << 32 | symbols[next_pos[pos]]
            )
            return np.where(found, self.ranks[indices] << 32 | pos, no_merge)

        queue = get_priority(np.arange(end + 1))
        while len(
            best := (minima := np.minimum.reduceat(queue, first_pos))[minima < no_merge]
        ):
            pos = best & 0xFFFFFFFF
            right = next_pos[pos]
            symbols[pos], symbols[right], queue[right] = (
                self.merged_ids[best >> 32],
                -1,
                no_merge,
            )
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            queue[pos], queue[prev_pos[pos]] = get_priority(pos), get_priority(
                prev_pos[pos]
            )
        active = symbols[:end] >= 0
        return pack_lists(
            symbols[:end][active].astype(np.int32),
            lengths_to_offsets(segment_sum(active, offsets)),
        )

    def _merge_by_heap(self, word: bytes, pair_ranks: dict[int, int]) -> list[int]:
        """Encode one word in O(n log n) using a heap. Suited to long words."""
        if word in self.special_ids:
            return [self.special_ids[word]]
        end = len(word)
        symbols = [
            *self.byte_ids[list(word[:-1])].tolist(),
            int(self.last_byte_ids[word[-1]]),
            -1,
        ]
        prev_pos = [end, *range(end)]
        next_pos = [*range(1, end + 1), end]

        def get_rank(pos: int) -> int | None:
            return pair_ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = sorted(
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        )
        while heap:
            queued_rank, pos = heapq.heappop(heap)
            if queued_rank != get_rank(pos):
                continue
            right = next_pos[pos]
            symbols[pos], symbols[right], next_pos[pos] = (
                int(self.merged_ids[queued_rank]),
                -1,
                next_pos[right],
            )
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [symbol for symbol in symbols if symbol >= 0]


def spellings(spec: dict) -> tuple[pa.Array, bytes]:
    """Return the decoded bytes for each token ID and the separator between tokens."""
    tokens = {token_id: token for token, token_id in spec["model"]["vocab"].items()}
    if spec["decoder"] is None:
        decoded = {token_id: token.encode() for token_id, token in tokens.items()}
        separator = b" "
    elif spec["decoder"]["type"] == "ByteLevel":
        decoded = {
            token_id: bytes(map(CHAR_TO_BYTE.get, token))
            for token_id, token in tokens.items()
        }
        separator = b""
    else:
        raise ValueError("the tokenizer's decoder is not supported")
    decoded |= {
        token["id"]: token["content"].encode() for token in spec["added_tokens"]
    }
    return pa.array(map(decoded.get, range(max(decoded) + 1)), pa.binary()), separator
