"""Prediction by partial matching (PPM) with static counts, escape method C and full exclusion.

A *gram* is a byte n-gram of up to seven bytes packed into an integer, with a leading sentinel bit
that encodes its length. The last byte is the predicted symbol; the preceding bytes are the context.
"""

from collections.abc import Iterator

import numpy as np

from marketmart.llm.ragged import search_sorted

MAX_ORDER = 6
WINDOW_BYTES = 4 * 2**20
SPACE_CONTEXT = int.from_bytes(b" " * 7)


def gram_suffixes(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Truncate each gram to its last ``length`` bytes."""
    sentinel = 1 << 8 * length
    return grams & (sentinel - 1) | sentinel


def gram_windows(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's grams, one per byte, and the text offsets relative to that window.

    The context at the start of each text is padded with spaces.
    """
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    sliding_view = np.ndarray(len(data), ">i8", padded, offset=1, strides=1)
    lengths = np.diff(offsets)
    for start in range(0, len(data), WINDOW_BYTES):
        grams = sliding_view[start : start + WINDOW_BYTES].astype(np.int64)
        for pos in range(order):
            idx = offsets[:-1][lengths > pos] + pos - start
            idx = idx[(idx >= 0) & (idx < len(grams))]
            text_mask = (1 << 8 * (pos + 1)) - 1
            grams[idx] = grams[idx] & text_mask | SPACE_CONTEXT & ~text_mask
        yield gram_suffixes(grams, order + 1), np.clip(offsets - start, 0, len(grams))


class ContextTree:
    """PPM context tree for one language, where a context's parent is its one-byte-shorter suffix.

    In a context with n observations of d distinct symbols, a symbol with count c has probability
    c / (n + d), and the escape probability is d / (n + d). After an escape, the parent excludes
    the symbols seen in the child. This factor is constant, so it is included in the escape cost.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        """Build the tree from distinct grams and their counts. All suffixes must be included."""
        sort_idx = np.argsort(grams)
        counts = counts[sort_idx]
        self.order = order
        self.grams = grams[sort_idx]
        self.counts = counts
        self.contexts, starts, context_idx, n_symbols = np.unique(
            self.grams >> 8, return_index=True, return_inverse=True, return_counts=True
        )
        mass = np.add.reduceat(counts, starts) + n_symbols
        self.symbol_bits = np.log2(mass[context_idx] / counts)

        depth = np.searchsorted(1 << 8 * np.arange(2, 8), self.grams, side="right")
        suffix_idx, _ = search_sorted(self.grams, gram_suffixes(self.grams, depth))
        # The root escapes to a uniform distribution over the 256 byte values and end-of-text.
        parent_mass = np.where(depth > 0, mass[context_idx[suffix_idx]], 257)[starts]
        excluded = np.add.reduceat(np.where(depth > 0, counts[suffix_idx], 1), starts)
        self.escape_bits = np.log2(
            mass / n_symbols * (parent_mass - excluded) / parent_mass
        )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each gram's last byte given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length in range(self.order + 1, 0, -1):
            suffixes = gram_suffixes(grams[pending], length)
            idx, gram_found = search_sorted(self.grams, suffixes)
            bits[pending[gram_found]] += self.symbol_bits[idx[gram_found]]
            pending = pending[~gram_found]
            idx, context_found = search_sorted(
                self.contexts, suffixes[~gram_found] >> 8
            )
            bits[pending[context_found]] += self.escape_bits[idx[context_found]]
        bits[pending] += np.log2(257)
        return bits
