"""Trigram counts and smoothing for one shard of a language model.

Trigrams are sharded by their middle word and stored as trie paths of middle, previous and next word. A trigram's first
two words are its *context*, and its last two are its *ending*. Context, ending and middle-word counts are sums of
trigram counts, so they need no rows of their own. Only words split across several shards, and endings that start with
such a word, cannot be aggregated within a single shard.
"""

from typing import NamedTuple

import numpy as np

from loadproof.llm.arrays import sizes_to_offsets, unique_with_inverse
from loadproof.llm.elias_fano import EliasFano
from loadproof.llm.ngram_keys import BEYOND_KEY, START_KEY
from loadproof.llm.ngram_trie import (
    Level,
    Trie,
    fast_divmod,
    quantise_weights,
    rank_word_keys,
)


class TrigramCounts(NamedTuple):
    """The trigram counts of one shard. Word ids are indices into the sorted ``keys``.

    ``middle`` and ``before`` hold the word ids of each context. ``context``, ``after`` and ``counts`` hold each
    trigram's context id, last word id and count. A text's last bigram is counted as a trigram padded with `BEYOND_KEY`.
    """

    keys: np.ndarray
    middle: np.ndarray
    before: np.ndarray
    context: np.ndarray
    after: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, paths: np.ndarray, counts: np.ndarray, multi_shard_keys: np.ndarray
    ) -> "TrigramCounts":
        """Sum the counts per distinct column of ``paths``. ``multi_shard_keys`` get ids even if they are in no path."""
        keys, word_ids = rank_word_keys(np.append(paths, multi_shard_keys))
        middle, before, after = word_ids[: paths.size].reshape(paths.shape)
        contexts, context_ids = unique_with_inverse(middle * len(keys) + before)
        trigrams, trigram_ids = unique_with_inverse(context_ids * len(keys) + after)
        totals = np.bincount(trigram_ids, counts).astype(np.int64)
        return cls(
            keys,
            *fast_divmod(contexts, len(keys)),
            *fast_divmod(trigrams, len(keys)),
            totals
        )

    @classmethod
    def load(cls, uri: str) -> "TrigramCounts":
        words, contexts, trigrams = Trie.mapped(uri).levels
        keys = words.words.decoded().values
        counts = trigrams.weights.astype(np.int64)
        return cls(keys, *contexts.edges(), *trigrams.edges(), counts)

    def save(self, uri: str) -> None:
        """Write a trie that stores counts in place of weights."""
        empty = np.zeros(0, np.int16)
        counts = self.counts.astype(np.min_scalar_type(self.counts.max(initial=0)))
        levels = [
            Level.first(self.keys, empty),
            Level.of(self.middle, self.before, len(self.keys), empty),
            Level.of(self.context, self.after, len(self.middle), counts),
        ]
        Trie(levels, EliasFano.encode(sizes_to_offsets(empty))).save(uri)

    def endings(
        self, trigrams: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct endings, encoded with `pair`, and each trigram's index into them."""
        return unique_with_inverse(
            self.pair(self.middle[self.context[trigrams]], self.after[trigrams])
        )

    def pair(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Encode two word ids as a single integer."""
        return first * len(self.keys) + last

    def word_figures(
        self, pairs: np.ndarray, counts: np.ndarray, discount: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's count and reserved backoff mass, summed over the given `endings` that start with it."""
        first_word_ids = pairs // len(self.keys)
        totals, backoff_mass = (
            np.bincount(first_word_ids, weights, len(self.keys))
            for weights in (counts, np.minimum(counts, discount))
        )
        return totals.astype(np.int64), backoff_mass.astype(float)

    def smoothed(self, stats: "Figures", discount: float) -> Trie:
        """Build the shard's smoothed trie, keeping the n-grams whose counts exceed the discount."""
        totals = np.bincount(self.context, self.counts)
        is_padded = (self.keys == BEYOND_KEY)[self.after]
        discounts = np.where(is_padded, self.counts, np.minimum(self.counts, discount))
        backoff_mass = np.bincount(self.context, discounts)
        retained_trigrams = np.flatnonzero(discounts < self.counts)

        def compute_log_weights(
            counts: np.ndarray, backoff_counts: np.ndarray
        ) -> np.ndarray:
            return np.log10(1 + (counts - discount) / backoff_counts).astype(np.float32)

        context_ids = self.context[retained_trigrams]
        context_mask = totals > discount
        trigram_weights = compute_log_weights(
            self.counts[retained_trigrams],
            backoff_mass[context_ids] * stats.ending_probabilities[retained_trigrams],
        )
        context_weights = (
            compute_log_weights(totals[context_mask], stats.backed_off[context_mask])
            + np.log10(backoff_mass / totals)[context_mask]
        )
        local_words = np.flatnonzero(stats.word_counts)
        word_weights = np.zeros(len(self.keys))
        word_weights[local_words] = np.log10(stats.word_probabilities[local_words]) * (
            self.keys[local_words] != START_KEY
        )
        word_weights[local_words] += np.log10(
            stats.word_reserves[local_words] / stats.word_counts[local_words]
        )
        levels = [
            Level.first(self.keys, quantise_weights(word_weights)),
            Level.of(
                self.middle[context_mask],
                self.before[context_mask],
                len(self.keys),
                quantise_weights(context_weights),
            ),
            Level.of(
                sizes_to_offsets(context_mask)[context_ids],
                self.after[retained_trigrams],
                len(context_weights),
                quantise_weights(trigram_weights),
            ),
        ]
        return Trie(levels, EliasFano.encode(sizes_to_offsets(stats.word_counts)))


class Figures(NamedTuple):
    """Corpus-wide statistics needed to smooth a shard.

    The first three fields are per word; a word whose paths start in other shards has a count of zero. ``backed_off``
    is per context: the backoff mass of its first word times the probability of its last. ``ending_probabilities``
    is per trigram.
    """

    word_counts: np.ndarray
    word_reserves: np.ndarray
    word_probabilities: np.ndarray
    backed_off: np.ndarray
    ending_probabilities: np.ndarray
