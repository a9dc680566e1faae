"""Represent the n-grams in a chunk of texts as columns of word keys.

All counts and lookups identify a word by a 63-bit key. Every task has the same bounded list of *common words*.
Common words get an even key derived from their index in the list, and all other words get an odd hash. The list
only affects how n-grams are distributed across shards, never the results.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from loadproof.llm.arrays import (
    mix64,
    sizes_to_offsets,
    concat_ranges,
    reduce_segments,
    find_run_offsets,
    stable_argsort,
)
from loadproof.llm.words import SPACE, to_byte_buffer, hash_spans, hash_strings

# Start, end and padding tokens. They are whitespace, so they cannot collide with words. They occupy the
# first indices of the common word list.
SPECIAL_TOKENS = ["\t", "\n", "\r"]

PLACES, PLACE_SHIFT = 1 << 15, 48
START_KEY, END_KEY, BEYOND_KEY = (
    index << PLACE_SHIFT for index in range(len(SPECIAL_TOKENS))
)


class Tokens(NamedTuple):
    """The concatenated tokens of a chunk, with each text wrapped in start and end tokens and padded to fit an n-gram.

    ``keys`` holds one key per position. Text ``i`` has ``sizes[i]`` words, and its start token is at
    ``starts[i]``.
    """

    keys: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int, common_word_index: pd.Index) -> "Tokens":
        """Tokenise texts, hashing words directly from the buffer and looking them up in the common word index."""
        data, offsets = to_byte_buffer(_append_space(pc.ascii_lower(texts)))
        data = data.copy()
        data[np.flatnonzero((data >= ord("\t")) & (data <= ord("\r")))] = SPACE
        boundaries = np.flatnonzero(np.diff(data == SPACE, prepend=True))
        word_starts = boundaries[::2]
        sizes = np.diff(np.searchsorted(boundaries, offsets)) // 2
        hashes = hash_spans(data, word_starts, boundaries[1::2] + 1 - word_starts)
        indices = common_word_index.get_indexer(hashes)

        offsets = sizes_to_offsets(sizes + order + 1)
        keys = np.full(offsets[-1], BEYOND_KEY)
        starts = offsets[:-1]
        keys[starts], keys[starts + sizes + 1] = START_KEY, END_KEY
        word_keys = np.where(
            indices < 0,
            (hashes >> 1 | 1).view(np.int64),
            indices + len(SPECIAL_TOKENS) << PLACE_SHIFT,
        )
        keys[concat_ranges(starts + 1, sizes)] = word_keys
        return cls(keys, starts, sizes)

    def beginnings(self, length: int) -> np.ndarray:
        """Return the start positions of all n-grams of the given length."""
        return concat_ranges(self.starts, np.maximum(self.sizes + 3 - length, 0))

    def keys_at(
        self, positions: np.ndarray, offsets: Iterable[int]
    ) -> list[np.ndarray]:
        """Return the keys at ``positions + offset`` for each offset. Every text is also preceded by padding."""
        return [self.keys.take(positions + offset) for offset in offsets]


def build_common_word_index(common_words: pa.Array) -> pd.Index:
    """Build an index of common word hashes. Each task builds it once and reuses it for all its chunks."""
    return pd.Index(hash_strings(_append_space(common_words))).unique()


def _append_space(strings: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(strings.cast(pa.string()), "", " ")


def hash_ngrams(keys: list[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    hashes = np.uint64(1)
    for column in keys:
        hashes = mix64(hashes + column.view(np.uint64))
    return hashes


def count_ngrams(
    keys: list[np.ndarray], counts: np.ndarray | None = None
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the keys of the distinct n-grams and their frequencies, or their summed ``counts`` if given."""
    hashes = hash_ngrams(keys)
    order = stable_argsort(hashes)
    run_offsets = find_run_offsets(hashes[order])
    first_indices = order[run_offsets[:-1]]
    totals = (
        np.diff(run_offsets)
        if counts is None
        else reduce_segments(counts[order], run_offsets)
    )
    return [column[first_indices] for column in keys], totals
