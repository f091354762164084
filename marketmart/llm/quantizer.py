"""Binary codes from iterative quantization (Gong and Lazebnik, 2011), with multi-index hashing.

A code concatenates the sign bits of several independently initialized rotations. Each consecutive
substring of the code is the key for one hash table (Norouzi et al., 2012).
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

ROTATION_BITS = 64
MIN_CODE_BITS = 192
MAX_TABLES = 96
CALIBRATION_PAIRS = 4096
TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantizer:
    """A fitted quantizer. Candidate pairs share a key and are within Hamming distance ``radius``."""

    mean: np.ndarray
    projection: np.ndarray
    n_tables: int
    key_bits: int
    radius: int

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode unit vectors of any dimension as rows of 64-bit words."""
        bits = (
            resize_vectors(vectors, len(self.mean)) - self.mean
        ) @ self.projection > 0
        return np.packbits(
            np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)]), axis=1
        ).view(np.uint64)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket key in every hash table."""
        bits = np.unpackbits(codes.view(np.uint8), axis=1)[
            :, : self.n_tables * self.key_bits
        ]
        substrings = bits.reshape(len(codes), self.n_tables, self.key_bits)
        return substrings @ (1 << np.arange(self.key_bits))

    def candidates(self, left: np.ndarray, right: np.ndarray, table: int) -> np.ndarray:
        """Flag a bucket's code pairs that are within the radius and collided in no earlier table."""
        distance = np.zeros((len(left), len(right)), np.uint16)
        for left_values, right_values in zip(left.T, right.T):
            distance += np.bitwise_count(left_values[:, None] ^ right_values)
        is_candidate = distance <= self.radius
        for left_values, right_values in zip(
            self.keys(left).T[:table], self.keys(right).T
        ):
            is_candidate &= left_values[:, None] != right_values
        return is_candidate


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm without overflow. Zero rows are unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True, initial=0).astype(np.float64)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def resize_vectors(vectors: np.ndarray, dimension: int) -> np.ndarray:
    """Zero-pad rows and sum ``dimension``-sized chunks, so vectors of any size can be encoded."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % dimension)])
    return padded.reshape(len(vectors), -1, dimension).sum(axis=1)


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Alternate binarization and orthogonal Procrustes updates until the objective converges."""
    rotation, _ = np.linalg.qr(rng.standard_normal((projected.shape[1],) * 2))
    objective = 0.0
    while True:
        signs = np.where(projected @ rotation > 0, 1.0, -1.0)
        u, singular_values, vt = np.linalg.svd(projected.T @ signs)
        if singular_values.sum() <= objective * (1 + TOLERANCE) + TOLERANCE:
            return rotation
        rotation = u @ vt
        objective = singular_values.sum()


def fit_quantizer(
    sample: np.ndarray, threshold: float, recall: float, key_bits: int, seed: int = 0
) -> Quantizer:
    """Fit codes on half of a sample of unit vectors and calibrate the hash tables on all of it.

    Calibration uses synthetic pairs exactly at the cosine threshold, the worst case. Tables are added
    until a ``recall`` fraction share a key. If ``MAX_TABLES`` is not enough, the keys are shortened.
    """
    rng = np.random.default_rng(seed)
    mean = sample[::2].mean(axis=0)
    # Clip the mean's norm: centering between two near-duplicates would give them opposite directions.
    max_norm = max(1 - np.sqrt(2 - 2 * threshold), 0)
    mean *= max_norm / max(np.linalg.norm(mean), max_norm, TOLERANCE)
    centered = sample[::2] - mean
    pca_axes = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -ROTATION_BITS:]
    anchors, neighbors = _generate_calibration_pairs(sample, threshold, rng) - mean
    projection = np.empty((len(mean), 0))
    bit_diffs = np.empty((CALIBRATION_PAIRS, 0), bool)
    for key_bits in count(key_bits, -1):
        shares_key = np.zeros(CALIBRATION_PAIRS, bool)
        for table in range(MAX_TABLES):
            while bit_diffs.shape[1] < (
                n_bits := max(MIN_CODE_BITS, (table + 1) * key_bits)
            ):
                new_axes = pca_axes @ learn_rotation(centered @ pca_axes, rng)
                projection = np.hstack([projection, new_axes])
                bit_diffs = np.hstack(
                    [bit_diffs, (anchors @ new_axes > 0) != (neighbors @ new_axes > 0)]
                )
            shares_key |= ~bit_diffs[:, table * key_bits : (table + 1) * key_bits].any(
                axis=1
            )
            if shares_key.mean() >= recall:
                radius = int(bit_diffs[:, :n_bits].sum(axis=1).max())
                return Quantizer(
                    mean, projection[:, :n_bits], table + 1, key_bits, radius
                )


def _generate_calibration_pairs(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Pair sampled anchors with neighbors at ``cosine``, rotated randomly or toward other samples."""
    anchors, others = sample[rng.integers(len(sample), size=(2, CALIBRATION_PAIRS))]
    directions = l2_normalize(rng.standard_normal(anchors.shape))
    directions[::2] += 10 * others[::2]
    directions = l2_normalize(
        directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
    )
    return np.stack(
        [anchors, l2_normalize(cosine * anchors + np.sqrt(1 - cosine**2) * directions)]
    )
