"""Iterative quantisation (ITQ) binary codes (Gong and Lazebnik, 2011), split into keys for multi-index hashing."""

import math
from dataclasses import dataclass

import numpy as np

from loadproof.llm.vectors import normalize_rows, nearest_orthonormal_matrix

ROTATION_BITS = 64

# Number of leading code bits used to compute Hamming distances.
SIGNATURE_BITS = 256

_FEWEST_TABLES, _MOST_TABLES = 16, 128
_ITERATIONS = 20

# Centring balances the bits but widens angles. Capping the centre's norm here means angles at most double.
_MAX_CENTRE_NORM = 0.5


@dataclass(frozen=True)
class MultiIndex:
    """A multi-index hashing model that encodes a unit vector ``x`` as the signs of ``(x - centre) @ projection``.

    Each table is keyed by a disjoint substring of ``key_bits`` bits. Codes at a Hamming distance below ``tables``
    always collide in some table (Norouzi, Punjani and Fleet, 2012), and slightly more distant ones nearly always do.
    Vectors whose signatures differ in more than ``radius`` bits are treated as unrelated.
    """

    centre: np.ndarray
    projection: np.ndarray
    tables: int
    key_bits: int
    radius: int

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's signature, packed into 64-bit words, and its bucket in each hash table."""
        bits = (normalize_rows(vectors)[0] - self.centre).astype(
            np.float32
        ) @ self.projection > 0
        substrings = bits[:, : self.tables * self.key_bits].reshape(
            len(bits), self.tables, self.key_bits
        )
        buckets = np.arange(self.tables)
        for bit_index in range(self.key_bits):
            buckets = buckets << 1 | substrings[:, :, bit_index]
        return np.packbits(bits[:, :SIGNATURE_BITS], axis=1).view(np.int64), buckets


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating sign quantisation with orthogonal Procrustes updates."""
    rotation = nearest_orthonormal_matrix(
        rng.normal(size=(points.shape[1], ROTATION_BITS))
    )
    for _ in range(_ITERATIONS):
        # Regularise towards the previous rotation to constrain the directions that the points do not span.
        rotation = nearest_orthonormal_matrix(
            points.T @ np.sign(points @ rotation) + 1e-3 * rotation
        )
    return rotation


def fit_multi_index(
    sample: np.ndarray, num_rows: int, threshold: float, recall: float, seed: int
) -> MultiIndex:
    """Fit a multi-index for ``num_rows`` vectors distributed like the sample.

    A pair with cosine similarity ``threshold`` collides with probability ``recall``. Keys have about
    ``log2(num_rows)`` bits, so unrelated vectors rarely collide. Rotations learnt from different random
    initialisations are concatenated until the code is long enough for all tables.
    """
    rng = np.random.default_rng(seed)
    unit_vectors = normalize_rows(sample)[0]
    centre = unit_vectors.sum(axis=0) / max(len(unit_vectors), 1)
    centre /= max(1, np.linalg.norm(centre) / _MAX_CENTRE_NORM)
    centred = unit_vectors - centre
    pca_basis = np.linalg.eigh(centred.T @ centred)[1][:, -ROTATION_BITS:]

    def learn_projections(num_bits: int) -> list[np.ndarray]:
        return [
            pca_basis @ learn_rotation(centred @ pca_basis, rng)
            for _ in range(0, num_bits, ROTATION_BITS)
        ]

    signature_proj = np.hstack(learn_projections(SIGNATURE_BITS))
    flips = (centred @ signature_proj > 0) != (
        (_rotate_to_cosine(unit_vectors, threshold) - centre) @ signature_proj > 0
    )
    flip_rate = max(
        flips.sum() / max(flips.size, 1), math.acos(threshold) / math.pi, 0.01
    )

    def estimate_num_tables(key_bits: int) -> int:
        return max(
            _FEWEST_TABLES,
            math.ceil(math.log1p(-recall) / math.log1p(-((1 - flip_rate) ** key_bits))),
        )

    key_lengths = range(1, num_rows.bit_length() + 1)
    key_bits = max(
        (
            num_bits
            for num_bits in key_lengths
            if estimate_num_tables(num_bits) <= _MOST_TABLES
        ),
        default=1,
    )
    tables = estimate_num_tables(key_bits)
    projection = np.hstack(
        [signature_proj, *learn_projections(tables * key_bits - SIGNATURE_BITS)]
    ).astype(np.float32)
    hamming_radius = round(SIGNATURE_BITS * (flip_rate + 0.5) / 2)
    return MultiIndex(centre, projection, tables, key_bits, hamming_radius)


def _rotate_to_cosine(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Rotate each unit vector towards another in the sample until it has the given cosine similarity to the original."""
    targets = np.roll(vectors, 1, axis=0)
    orthogonal = normalize_rows(
        targets - (targets * vectors).sum(axis=1, keepdims=True) * vectors
    )[0]
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal
