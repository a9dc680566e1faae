"""A compact trie of n-grams (Pibiri and Venturini, "Efficient data structures for massive n-gram datasets", 2017).

Each word has a 63-bit key, and its word id is the rank of that key in the first level. In deeper levels,
the successors of a context are stored contiguously. Their word ids are offset by the end of the previous
context's range, so the whole level forms a single increasing sequence.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from loadproof.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    unique_with_inverse,
    find_run_offsets,
    stable_argsort,
)
from loadproof.llm.elias_fano import DecodedSequence, EliasFano
from loadproof.llm.task_files import map_file, write_file

# Weights are base-10 logarithms, quantised to 16 bits with this step size. They are rounded down so that even a
# highly predictable text cannot get a probability above one.
QUANTUM = 1 / 1024

ABSENT = -1

# Looking up one path in the encoded sequences costs about as much as decoding this many nodes.
_NODES_PER_SEARCH = 32


def quantise_weights(weights: np.ndarray) -> np.ndarray:
    return np.floor(weights / QUANTUM).astype(np.int16)


def fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Like `numpy.divmod`, but several times faster because NumPy vectorises integer division and not modulo."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def rank_word_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `unique_with_inverse`, but deduplicates before sorting, which is faster for highly repetitive word keys."""
    codes, unique_keys = pd.factorize(keys, size_hint=len(keys) // 3)
    order = stable_argsort(unique_keys)
    ranks = np.empty(len(unique_keys), np.int64)
    ranks[order] = np.arange(len(order))
    return unique_keys[order], ranks[codes]


class Level(NamedTuple):
    """A trie level holding n-grams of one length. The children of parent node ``i`` start at ``pointers[i]``."""

    pointers: EliasFano | DecodedSequence
    words: EliasFano | DecodedSequence
    weights: np.ndarray

    @classmethod
    def first(cls, keys: np.ndarray, weights: np.ndarray) -> "Level":
        """Build the unigram level from word keys in ascending order."""
        return cls(
            EliasFano.encode(np.array([0, len(keys)])), EliasFano.encode(keys), weights
        )

    @classmethod
    def of(
        cls,
        contexts: np.ndarray,
        word_ids: np.ndarray,
        n_parents: int,
        weights: np.ndarray,
    ) -> "Level":
        """Build a deeper level from sorted (parent node, word id) pairs. ``n_parents`` is the parent level's size."""
        pointers = sizes_to_offsets(np.bincount(contexts, minlength=n_parents))
        spans = np.append(0, word_ids + 1)[pointers[1:]] * (
            pointers[1:] > pointers[:-1]
        )
        return cls(
            EliasFano.encode(pointers),
            EliasFano.encode(sizes_to_offsets(spans)[contexts] + word_ids),
            weights,
        )

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode the (parent node, word id) pairs that were passed to `of`."""
        pointers = self.pointers.decoded().values
        offset_ids = self.words.decoded().values
        contexts = sizes_to_segment_ids(np.diff(pointers))
        return contexts, offset_ids - np.append(0, offset_ids + 1)[pointers][contexts]

    def find(self, contexts: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (context, word id) pair, or `ABSENT`. Equal contexts should be contiguous."""
        is_run_start = np.diff(contexts, prepend=ABSENT) != 0
        unique_contexts = contexts[np.flatnonzero(is_run_start)]
        run_ids = np.cumsum(is_run_start) - 1
        starts = self.pointers.at(unique_contexts)
        ends = self.pointers.at(unique_contexts + 1)
        base = np.zeros_like(starts)
        base[starts > 0] = self.words.at(starts[starts > 0] - 1) + 1
        nodes, is_match = self.words.successor(base[run_ids] + word_ids)
        return np.where(is_match & (nodes < ends[run_ids]), nodes, ABSENT)


class Trie(NamedTuple):
    """An n-gram trie, stored as its levels and the prefix sums of its unigram counts."""

    levels: list[Level]
    counts: EliasFano | DecodedSequence

    @classmethod
    def build(
        cls,
        keys: Sequence[np.ndarray],
        lengths: np.ndarray,
        weights: np.ndarray,
        counts: np.ndarray,
    ) -> "Trie":
        """Index n-grams, where ``keys[j][i]`` is word ``j`` of n-gram ``i`` if ``j < lengths[i]``.

        Weights and counts of duplicate n-grams are summed. Words and prefixes that are not listed default to zero.
        """
        valid_keys = [column[lengths > depth] for depth, column in enumerate(keys)]
        vocabulary, word_ids = rank_word_keys(np.concatenate(valid_keys))
        word_ids = np.split(
            word_ids, np.cumsum([len(column) for column in valid_keys[:-1]])
        )
        nodes, vocab_size = word_ids[0], len(vocabulary)
        word_counts = np.bincount(
            nodes[lengths == 1], counts[lengths == 1], vocab_size
        ).astype(np.int64)

        def compute_level_weights(length: int, n_nodes: int) -> np.ndarray:
            return quantise_weights(
                np.bincount(
                    nodes[lengths == length], weights[lengths == length], n_nodes
                )
            )

        levels = [Level.first(vocabulary, compute_level_weights(1, vocab_size))]
        for length, column in enumerate(word_ids[1:], 2):
            in_level = lengths >= length
            edges, nodes[in_level] = unique_with_inverse(
                nodes[in_level] * vocab_size + column
            )
            contexts, next_word_ids = fast_divmod(edges, vocab_size)
            levels.append(
                Level.of(
                    contexts,
                    next_word_ids,
                    len(levels[-1].weights),
                    compute_level_weights(length, len(edges)),
                )
            )
        return cls(levels, EliasFano.encode(sizes_to_offsets(word_counts)))

    @classmethod
    def mapped(cls, uri: str) -> "Trie":
        """Memory-map a trie from a file. Its arrays are zero-copy views, shared by processes on the same machine."""
        columns = pa.ipc.open_file(map_file(uri)).get_batch(0).columns
        arrays = [column.values.to_numpy() for column in columns]

        def read_sequence() -> EliasFano:
            return EliasFano(*(arrays.pop(0) for _ in EliasFano._fields))

        trie = cls([], read_sequence())
        while arrays:
            trie.levels.append(Level(read_sequence(), read_sequence(), arrays.pop(0)))
        return trie

    def save(self, uri: str) -> int:
        """Write the arrays as the columns of a one-row Arrow file, and return its size in bytes."""
        arrays = list(self.counts)
        for level in self.levels:
            arrays += [*level.pointers, *level.words, level.weights]
        batch = pa.record_batch(
            {
                str(i): pa.ListArray.from_arrays([0, len(a)], a)
                for i, a in enumerate(arrays)
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write(batch)
        content = sink.getvalue()
        write_file(uri, [content])
        return content.size

    def ready_for(self, n_lookups: int) -> "Trie":
        """Return a decoded trie if ``n_lookups`` path lookups justify the decoding cost, or this trie otherwise."""
        if n_lookups * _NODES_PER_SEARCH < sum(
            len(level.weights) for level in self.levels
        ):
            return self
        levels = [
            Level(pointers.decoded(), words.decoded(), weights)
            for pointers, words, weights in self.levels
        ]
        return Trie(levels, self.counts.decoded())

    def word_numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the word id for each key, or `ABSENT` if it is out of vocabulary."""
        unique_keys, ranks = rank_word_keys(keys)
        positions, is_match = self.levels[0].words.successor(unique_keys)
        return np.where(is_match, positions, ABSENT)[ranks]

    def word_counts(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the unigram count for each word id. All words must be in the vocabulary."""
        return self.counts.at(word_ids + 1) - self.counts.at(word_ids)

    def path_weights(self, paths: np.ndarray) -> np.ndarray:
        """For each row of word ids, sum the weights of its stored prefixes of two or more words, in `QUANTUM` units."""
        totals = np.zeros(len(paths), np.int64)
        rows = np.arange(len(paths))
        nodes = paths[:, 0]
        radix = len(self.levels[0].weights)
        for level, word_ids in zip(self.levels[1:], paths.T[1:]):
            word_ids = word_ids[rows]
            active = np.flatnonzero((nodes != ABSENT) & (word_ids != ABSENT))
            # Look up each distinct edge once, in the level's sort order.
            edges = (nodes * radix + word_ids)[active]
            order = stable_argsort(edges)
            rows, edges = rows[active][order], edges[order]
            run_offsets = find_run_offsets(edges)
            nodes = level.find(*fast_divmod(edges[run_offsets[:-1]], radix)).repeat(
                np.diff(run_offsets)
            )
            found = np.flatnonzero(nodes != ABSENT)
            totals[rows[found]] += level.weights[nodes[found]]
        return totals
