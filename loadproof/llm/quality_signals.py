"""Surface-level text quality signals: heuristic labeller votes and hashed features."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from loadproof.llm.arrays import mix64, sizes_to_segment_ids, reduce_segments
from loadproof.llm.label_model import ABSTAIN, BAD, GOOD
from loadproof.llm.words import (
    CharClass,
    to_code_points,
    hash_strings,
    classify_code_points,
    split_words,
)

# Labellers abstain on texts with fewer words than this, because the ratios are too noisy.
_MIN_WORDS = 6


class SurfaceFeatures:
    """The ``words`` of a chunk of texts, with character class counts for each vocabulary word."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(texts)
        self.text = sizes_to_segment_ids(self.words.sizes)
        code_points, offsets = to_code_points(self.words.vocabulary)
        char_classes = classify_code_points(code_points)
        self.length = np.diff(offsets)
        class_counts = np.bincount(
            sizes_to_segment_ids(self.length) * len(CharClass) + char_classes,
            minlength=len(self.length) * len(CharClass),
        )
        self.lower, self.upper, marks, self.digits, self.punctuation, self.symbols = (
            class_counts.reshape(-1, len(CharClass)).T
        )
        self.letters = self.lower + self.upper + marks
        self.last_sign = np.where(
            char_classes[offsets[1:] - 1] >= CharClass.PUNCTUATION,
            code_points[offsets[1:] - 1],
            0,
        )

    def share(self, vocabulary_mask: np.ndarray) -> np.ndarray:
        """Return the fraction of matching words in each text, given a mask over the vocabulary."""
        return self.share_of_places(vocabulary_mask[self.words.codes])

    def share_of_places(self, occurrence_mask: np.ndarray) -> np.ndarray:
        """Return the fraction of matching words in each text, given a mask over word occurrences."""
        return reduce_segments(occurrence_mask, self.words.offsets) / np.maximum(
            self.words.sizes, 1
        )

    def echoes(self, lag: int) -> np.ndarray:
        """Flag word occurrences that equal the word ``lag`` positions earlier in the same text."""
        codes = self.words.codes
        is_repeat = np.zeros(len(self.text), bool)
        is_repeat[lag:] = (codes[lag:] == codes[:-lag]) & (
            self.text[lag:] == self.text[:-lag]
        )
        return is_repeat

    def repeated_pairs(self) -> np.ndarray:
        """Flag word occurrences that end a bigram already seen in the same text."""
        codes = self.words.codes.astype(np.uint64)
        previous_codes = np.where(
            np.diff(self.text, prepend=-1) == 0, np.roll(codes, 1) + 1, 0
        )
        return (
            pd.Series(mix64(previous_codes << 32 | codes) + self.text.astype(np.uint64))
            .duplicated()
            .to_numpy()
        )

    def unlike_prose(self) -> np.ndarray:
        """Flag vocabulary words that have no letters, any symbol, or more than one punctuation mark."""
        return (self.letters == 0) | (self.symbols > 0) | (self.punctuation > 1)


class Labeller(NamedTuple):
    """A heuristic that votes `GOOD` if ``measure`` is at most ``good_to``, and `BAD` if it is at least ``bad_from``."""

    name: str
    good_to: float
    bad_from: float
    measure: Callable[[SurfaceFeatures], np.ndarray]


def _symbol_char_ratio(surface: SurfaceFeatures) -> np.ndarray:
    return surface.words.totals(surface.symbols) / np.maximum(
        surface.words.totals(surface.length), 1
    )


LABELLERS = (
    Labeller("symbol_characters", 0.02, 0.1, _symbol_char_ratio),
    Labeller("words_with_symbols", 0.05, 0.25, lambda s: s.share(s.symbols > 0)),
    Labeller("words_without_letters", 0.1, 0.3, lambda s: s.share(s.letters == 0)),
    Labeller(
        "piled_up_signs", 0.1, 0.3, lambda s: s.share(s.punctuation + s.symbols > 1)
    ),
    Labeller(
        "words_in_capitals", 0.1, 0.3, lambda s: s.share((s.upper > 1) & (s.lower == 0))
    ),
    Labeller("stutter", 0.1, 0.3, lambda s: s.share_of_places(s.echoes(1))),
    Labeller("alternation", 0.1, 0.3, lambda s: s.share_of_places(s.echoes(2))),
    Labeller(
        "repeated_pairs", 0.3, 0.6, lambda s: s.share_of_places(s.repeated_pairs())
    ),
    Labeller(
        "little_prose",
        0.15,
        0.35,
        lambda s: s.share_of_places(s.unlike_prose()[s.words.codes] | s.echoes(1)),
    ),
)


def apply_labellers(texts: pa.Array, labellers: tuple[Labeller, ...]) -> np.ndarray:
    """Return a vote matrix with one row per text and one column per labeller."""
    surface = SurfaceFeatures(texts)
    metrics = np.column_stack([labeller.measure(surface) for labeller in labellers])
    good_thresholds, bad_thresholds = np.array(
        [(labeller.good_to, labeller.bad_from) for labeller in labellers]
    ).T
    too_short = (surface.words.sizes < _MIN_WORDS)[:, None]
    return np.select(
        [too_short, metrics <= good_thresholds, metrics >= bad_thresholds],
        [ABSTAIN, GOOD, BAD],
        ABSTAIN,
    )


def hash_features(surface: SurfaceFeatures, num_buckets: int) -> list[np.ndarray]:
    """Return hash buckets per word occurrence for the word, its shape, trailing punctuation or symbol, and repeats."""
    shape = np.zeros_like(surface.length)
    for count in (
        surface.lower > 0,
        surface.upper,
        surface.digits > 0,
        surface.punctuation,
        surface.symbols,
    ):
        shape = shape * 3 + np.minimum(count, 2)

    def hash_to_buckets(namespace: int, values: np.ndarray) -> np.ndarray:
        return (
            mix64(values.astype(np.uint64) + (namespace << 32)) % num_buckets
        ).astype(np.int32)

    word_features = [
        hash_to_buckets(1, hash_strings(surface.words.vocabulary)),
        hash_to_buckets(2, shape),
        hash_to_buckets(3, surface.last_sign),
    ]
    repeat_feature = hash_to_buckets(4, np.arange(4))[
        surface.echoes(1) + 2 * surface.echoes(2)
    ]
    return [
        *(feature[surface.words.codes] for feature in word_features),
        repeat_feature,
    ]
