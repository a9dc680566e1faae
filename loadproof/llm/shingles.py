"""Build word shingle sets and their similarity sketches, one chunk of texts at a time. Shingles are 64-bit hashes."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from loadproof.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
)
from loadproof.llm.words import hash_strings, split_words

EMPTY_BIN = np.iinfo(np.uint64).max

# Number of incidence matrix columns that `intersection_sizes` multiplies per batch.
_COLUMNS = 4096


class ShingleSets(NamedTuple):
    """Flattened shingle sets. Set ``i`` is ``elements[offsets[i]:offsets[i + 1]]``, in ascending order."""

    elements: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit hash of each set. Equal sets have equal hashes."""
        return pa.array(
            [
                xxhash.xxh3_128_digest(self.elements[start:stop])
                for start, stop in pairwise(self.offsets)
            ],
            pa.binary(),
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Return each text's distinct word n-grams after ASCII lowercasing. Texts shorter than n words yield one."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    starts = sizes_to_offsets(words.sizes + shingle_size - 1)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[concat_ranges(starts[:-1], words.sizes)] = hash_strings(
        words.vocabulary
    )[words.codes]
    rolling_hashes = padded_hashes
    for shift in range(1, shingle_size):
        rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + padded_hashes[shift:]

    counts = np.where(words.sizes > 0, np.maximum(words.sizes - shingle_size + 1, 1), 0)
    elements = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets):
        elements[start:stop].sort()
    is_new = elements != np.roll(elements, 1)
    is_new[offsets[:-1][counts > 0]] = True
    return ShingleSets(elements[is_new], sizes_to_offsets(is_new)[offsets])


def sketch_sets(sets: ShingleSets, num_bins: int) -> np.ndarray:
    """Sketch each set as ``num_bins`` values (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching", 2017).

    Each round hashes every element into a bin, and each bin keeps the minimum value from the first round that
    filled it. After ``num_bins`` random rounds, round ``num_bins + j`` maps every element to bin ``j``, so a
    non-empty set has no empty bins. A set is skipped once all its bins are filled, which takes one round for a
    large set. Two sketches match in a bin with probability equal to the sets' Jaccard similarity, and the number
    of matches satisfies the same Chernoff bounds as with independent MinHashes.
    """
    bins = np.full((len(sets.sizes), num_bins), EMPTY_BIN)
    pending = np.flatnonzero(sets.sizes)
    rounds_done = 0
    while len(pending):
        # Later rounds never overwrite earlier ones, so rounds can be batched for the few small sets that remain.
        rounds = np.arange(
            rounds_done,
            min(2 * num_bins, rounds_done + 1 + rounds_done // 2),
            dtype=np.uint64,
        )[:, None]
        sizes = sets.sizes[pending]
        hashes = mix64(
            sets.elements[concat_ranges(sets.offsets[pending], sizes)]
            + rounds * GOLDEN_RATIO_64
        )
        bin_indices = np.where(
            rounds < num_bins, (hashes & 0xFFFFFFFF) * num_bins >> 32, rounds - num_bins
        ).view(np.int64)
        bin_indices += np.repeat(pending * num_bins, sizes)
        np.minimum.at(
            bins.reshape(-1), bin_indices.ravel(), (rounds << 48 | hashes >> 16).ravel()
        )
        pending = pending[(bins[pending] == EMPTY_BIN).any(axis=1)]
        rounds_done = rounds_done + len(rounds)
    return bins


def hash_bands(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Return a signed 64-bit hash of each LSH band of ``band_width`` values, seeded with the band index."""
    bands = sketches.reshape(len(sketches), -1, band_width)
    keys = np.arange(bands.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    for coordinate in range(band_width):
        keys = mix64(keys + bands[:, :, coordinate])
    return keys.view(np.int64)


def intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, with a zero diagonal. Intended for a few hundred sets."""
    order = np.argsort(elements)
    sorted_elements = elements[order]
    is_duplicate = sorted_elements[1:] == sorted_elements[:-1]
    equals_previous = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    is_shared = equals_previous | equals_next
    rows = sizes_to_segment_ids(sizes)[order[is_shared]]
    columns = np.cumsum(~equals_previous[is_shared]) - 1

    overlap_counts = np.zeros((len(sizes), len(sizes)), np.int64)
    num_columns = int(columns.max(initial=-1)) + 1
    for start in range(0, num_columns, _COLUMNS):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMNS]))
        incidence = np.zeros(
            (len(sizes), min(_COLUMNS, num_columns - start)), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        overlap_counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlap_counts, 0)
    return overlap_counts
