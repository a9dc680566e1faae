"""Feature selection for the words and character n-grams that a text network learns embeddings for.

Embedding every rare word would let the network overfit its few thousand training texts. The lexicon contains the
most frequent words and n-grams, plus the *cues*: a small set of discriminative features that together cover the
positive texts and rarely occur in negative ones.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from loadproof.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from loadproof.llm.words import TokenizedTexts, character_ngrams, hash_strings

NGRAM_LENGTHS = range(3, 9)

# For words and for each n-gram length: the number of features kept by frequency, and the maximum cue candidates.
_COMMON, _SHORTLIST = 300, 4000

_MAX_CUES = 2000

# Minimum surprisal of a cue in nats, counting only the texts that earlier cues leave uncovered.
_MIN_SURPRISAL = 4.0


class Entries(NamedTuple):
    """Lexicon entries per word in CSR layout: those found in word ``i`` are ``rows[offsets[i]:offsets[i + 1]]``."""

    rows: np.ndarray
    offsets: np.ndarray

    def take(self, word_ids: np.ndarray) -> "Entries":
        sizes = self.offsets[word_ids + 1] - self.offsets[word_ids]
        return Entries(
            self.rows[concat_ranges(self.offsets[word_ids], sizes)],
            sizes_to_offsets(sizes),
        )


class Lexicon(NamedTuple):
    """Each entry's hash, whether it is a whole word rather than an n-gram, and its strength as a cue from 0 to 1."""

    hashes: pd.Index
    is_word: np.ndarray
    cue: np.ndarray


def look_up_entries(words: pa.Array, hashes: pd.Index) -> Entries:
    """Return the lexicon entries that match each word or any of its character n-grams."""
    matched_word_ids, rows = [], []
    for word_ids, features in _extract_features(words):
        indices = hashes.get_indexer(features)
        matched_word_ids.append(word_ids[indices >= 0])
        rows.append(indices[indices >= 0])
    entry_word_ids = np.concatenate(matched_word_ids)
    order = np.argsort(entry_word_ids, kind="stable")
    return Entries(
        np.concatenate(rows)[order],
        sizes_to_offsets(np.bincount(entry_word_ids, minlength=len(words))),
    )


def build_lexicon(words: TokenizedTexts, is_positive: np.ndarray) -> Lexicon:
    """Build a lexicon from tokenized texts with binary labels."""
    text_ids, word_ids = np.divmod(
        pd.unique(
            sizes_to_segment_ids(words.sizes) * len(words.vocabulary) + words.codes
        ),
        len(words.vocabulary),
    )
    doc_freqs = [
        np.bincount(word_ids, weights, len(words.vocabulary))
        for weights in (None, is_positive[text_ids])
    ]
    prior = is_positive[text_ids].mean()

    common, shortlist = [], []
    for feature_word_ids, features in _extract_features(words.vocabulary):
        codes, distinct = pd.factorize(features)
        totals, positive_counts = (
            np.bincount(codes, counts[feature_word_ids]) for counts in doc_freqs
        )
        by_frequency = np.argsort(-totals, kind="stable")
        is_discriminative = (positive_counts > 1) & (
            positive_counts * (1 - prior) >= 8 * (totals - positive_counts) * prior
        )
        common.append(distinct[by_frequency[:_COMMON]])
        shortlist.append(
            distinct[by_frequency[is_discriminative[by_frequency]][:_SHORTLIST]]
        )

    candidates = pd.Index(np.concatenate(shortlist)).unique()
    entries = look_up_entries(words.vocabulary, candidates).take(word_ids)
    pairs = pd.unique(
        entries.rows * len(is_positive) + text_ids.repeat(np.diff(entries.offsets))
    )
    candidate_ids, matched_text_ids = np.divmod(pairs, len(is_positive))
    strength = pd.Series(
        _select_cues_greedily(
            candidate_ids, matched_text_ids, is_positive, len(candidates), prior
        ),
        candidates,
    )

    hashes = pd.Index(np.concatenate([candidates[strength > 0], *common])).unique()
    is_word = hashes.isin(np.concatenate([common[0], shortlist[0]]))
    return Lexicon(hashes, is_word, strength.reindex(hashes, fill_value=0).to_numpy())


def _extract_features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, feature hashes), first for whole words and then for each character n-gram length."""
    yield np.arange(len(words), dtype=np.int32), hash_strings(words)
    yield from character_ngrams(words, NGRAM_LENGTHS)


def _select_cues_greedily(
    candidate_ids: np.ndarray,
    text_ids: np.ndarray,
    is_positive: np.ndarray,
    num_candidates: int,
    prior: float,
) -> np.ndarray:
    """Greedily select cues from (candidate, text) occurrence pairs, and return every candidate's strength.

    Each selected cue halves the weight of the texts it covers, so other rare words in those texts no longer
    look like cues.
    """
    is_hit = is_positive[text_ids]
    true_pos = np.bincount(candidate_ids[is_hit], minlength=num_candidates)
    false_pos = np.bincount(candidate_ids[~is_hit], minlength=num_candidates)
    candidate_ids = candidate_ids[is_hit]
    text_ids = text_ids[is_hit]
    text_weights = np.ones(len(is_positive))
    strength = np.zeros(num_candidates)
    odds = prior / (1 - prior)
    for _ in range(min(num_candidates, _MAX_CUES)):
        gain = np.where(
            strength > 0,
            0,
            np.bincount(candidate_ids, text_weights[text_ids], num_candidates)
            - false_pos * 2 * odds,
        )
        best = gain.argmax()
        if gain[best] * -np.log(prior) < _MIN_SURPRISAL:
            break
        strength[best] = (
            gain[best]
            / (gain[best] + 1)
            * true_pos[best]
            / (true_pos[best] + false_pos[best])
        )
        text_weights[text_ids[candidate_ids == best]] /= 2
    return strength
