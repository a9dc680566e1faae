"""Toxicity scoring with a bidirectional recurrent network with attention over word and character features.

Each word is represented by its word embedding concatenated with its pooled character n-gram embeddings, which
generalise to spellings not seen in training. Texts are split into overlapping windows. A text's score is the
probability that any of its top five windows is toxic, so weak signals accumulate but length alone does not raise it.

Labels apply to whole texts, and most windows of a toxic text may be non-toxic. Training therefore alternates between
estimating which windows explain the label and fitting the network to those windows.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from loadproof.llm import recurrent_network as network
from loadproof.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    reduce_segments,
    sigmoid,
)
from loadproof.llm.frames import annotate, sample_texts, select_id_and_text
from loadproof.llm.lexicon import Entries, Lexicon, build_lexicon, look_up_entries
from loadproof.llm.optimiser import Adam
from loadproof.llm.shingles import build_shingle_sets
from loadproof.llm.words import TokenizedTexts, split_words
from loadproof.operators.joins import lookup_join

WINDOW_WORDS, WINDOW_STRIDE = 48, 32
_TOP_K_WINDOWS = 5

_EMBEDDING_SIZE, _STATE_SIZE = 8, 12
_PHASES = 2
_STEPS_PER_PHASE = 100
_WINDOWS_PER_CLASS = 32
_WINDOW_BATCH_SIZE = 512

_PUNCTUATION = string.punctuation + "‘’“”«»¡¿…"


@dataclass(frozen=True)
class Windows:
    """Sliding windows covering every word of every text. Text ``i`` has windows ``offsets[i]`` to ``offsets[i + 1]``."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(cls, words: TokenizedTexts) -> "Windows":
        max_starts = np.maximum(words.sizes - WINDOW_WORDS, 0)
        counts = np.where(words.sizes > 0, -(-max_starts // WINDOW_STRIDE) + 1, 0)
        text_ids = sizes_to_segment_ids(counts)
        starts = words.offsets[text_ids] + np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * WINDOW_STRIDE,
            max_starts[text_ids],
        )
        return cls(
            words.codes,
            starts,
            np.minimum(starts + WINDOW_WORDS, words.offsets[text_ids + 1]),
            sizes_to_offsets(counts),
        )

    def matrix(self, window_ids: np.ndarray | slice) -> np.ndarray:
        """Return the selected windows as a padded matrix of word codes, one column per window."""
        positions = self.starts[window_ids] + np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            positions < self.ends[window_ids],
            self.codes.take(positions, mode="clip"),
            network.PADDING,
        )

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, indexed by vocabulary entry, over the words of each window."""
        prefix_sums = np.append(0, np.cumsum(word_values[self.codes]))
        return prefix_sums[self.ends] - prefix_sums[self.starts]

    def worst_first(self, scores: np.ndarray) -> np.ndarray:
        """Return window indices sorted by text, then by descending score."""
        return np.lexsort((-scores, sizes_to_segment_ids(np.diff(self.offsets))))

    def worst_logits(self, logits: np.ndarray) -> np.ndarray:
        """Return one row per text with its top-k window logits, padded with negative infinity."""
        positions = self.offsets[:-1, None] + np.arange(_TOP_K_WINDOWS)
        sorted_logits = np.append(logits[self.worst_first(logits)], -np.inf)
        return sorted_logits[
            np.where(positions < self.offsets[1:, None], positions, -1)
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the network parameters, including an ``embedding`` row for each lexicon entry."""

    lexicon: Lexicon
    parameters: network.Parameters

    def score(self, texts: pa.Array) -> np.ndarray:
        words = _normalize_words(texts)
        windows = Windows.over(words)
        logits = self.window_logits(
            windows, look_up_entries(words.vocabulary, self.lexicon.hashes)
        )
        return _any_toxic_probability(windows.worst_logits(logits))

    def embed(self, entries: Entries) -> np.ndarray:
        """Return each word's input vector: its word embedding, followed by its pooled n-gram embeddings."""
        return np.tanh(
            reduce_segments(self.parameters["embedding"][entries.rows], entries.offsets)
        )

    def window_logits(self, windows: Windows, entries: Entries) -> np.ndarray:
        gate_inputs = network.compute_gate_inputs(self.parameters, self.embed(entries))
        logits = np.empty(len(windows.starts))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            logits[batch] = network.compute_logits(
                self.parameters, gate_inputs, windows.matrix(batch)
            )
        return logits


@dataclass(frozen=True)
class ConstantModel:
    """Fallback model for training data with fewer than two classes."""

    toxic_share: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return (split_words(texts).sizes > 0) * self.toxic_share


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = 4000,
    sample_bytes: int = 10 << 20,
    seed: int = 0,
) -> ToxicityModel | ConstantModel:
    """Fit the network to at most ``sample_rows`` labelled texts and ``sample_bytes`` bytes, split evenly by class.

    ``labels`` holds 1 or 0 for a subset of the ids. Null ids and null labels are ignored, and an id with both
    labels is treated as toxic. If only one class has non-blank texts, the model gives every non-blank text that
    class's score. If neither does, it always scores 0.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    labels_by_id = labels.groupBy(col(id_column).alias("id")).agg(
        F.max(col(label_column).cast("boolean")).alias("label")
    )
    candidates = lookup_join(
        texts.select("id", octet_length("text").alias("bytes")),
        labels_by_id,
        "id",
        "inner",
    )
    sample = (
        sample_texts(texts, candidates, sample_rows, sample_bytes)
        .toArrow()
        .sort_by("id")
    )
    return fit_network(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), seed
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel | ConstantModel,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1 to every row, including duplicates.

    Null or blank texts score 0, and long texts are scored without truncation. An existing ``toxicity`` column is
    replaced, other columns pass through, and empty input returns an empty result.
    """
    return annotate(
        documents, text_column, "toxicity double", lambda texts: [model.score(texts)]
    )


def fit_network(
    texts: pa.Array, is_toxic: np.ndarray, seed: int = 0
) -> ToxicityModel | ConstantModel:
    """Train on texts that fit in memory."""
    unique_indices = _deduplicate_texts(texts, is_toxic)
    words = _normalize_words(texts.take(unique_indices))
    is_toxic = is_toxic[unique_indices]
    if is_toxic.all() or not is_toxic.any():
        return ConstantModel(float(is_toxic.any()))

    rng = np.random.default_rng(seed)
    lexicon = build_lexicon(words, is_toxic)
    # Initialise all toxicity cues similarly so that what the network learns about one transfers to rarer ones.
    embedding = rng.normal(
        lexicon.cue[:, None], 0.02, (len(lexicon.cue), 2 * _EMBEDDING_SIZE)
    ) * _build_embedding_mask(lexicon)
    weights = network.init_parameters(2 * _EMBEDDING_SIZE, _STATE_SIZE, rng)
    embeddings = {"embedding": embedding.astype(np.float32)}
    model = ToxicityModel(lexicon, weights | embeddings)
    network_optimiser = Adam(weights, rate=0.02)
    embedding_optimiser = Adam(embeddings, rate=0.001, decay=1)

    entries = look_up_entries(words.vocabulary, lexicon.hashes)
    windows = Windows.over(words)
    window_scores = np.tanh(
        windows.totals(reduce_segments(lexicon.cue[entries.rows], entries.offsets))
    )
    for phase in range(_PHASES):
        if phase:
            window_scores = sigmoid(model.window_logits(windows, entries))
        for batch in islice(
            _sample_training_batches(windows, window_scores, is_toxic, rng),
            _STEPS_PER_PHASE,
        ):
            network_grads, embedding_grad = _compute_gradients(
                model, entries, windows.matrix(batch)
            )
            network_optimiser.step(network_grads)
            embedding_optimiser.step({"embedding": embedding_grad})
    weights["output_bias"] += _fit_calibration_bias(
        windows.worst_logits(model.window_logits(windows, entries)), is_toxic
    )
    return model


def _any_toxic_probability(logits: np.ndarray) -> np.ndarray:
    """Return the probability that any window along the last axis is toxic (noisy-OR)."""
    return -np.expm1(-np.logaddexp(0, logits).sum(axis=-1))


def _fit_calibration_bias(logits: np.ndarray, is_toxic: np.ndarray) -> float:
    """Grid-search the logit shift that minimises text-level squared error, weighting both classes equally."""
    shifts = np.linspace(-6, 4, 101)
    errors = (_any_toxic_probability(logits + shifts[:, None, None]) - is_toxic) ** 2
    return shifts[
        (errors[:, is_toxic].mean(axis=1) + errors[:, ~is_toxic].mean(axis=1)).argmin()
    ]


def _sample_training_batches(
    windows: Windows,
    window_scores: np.ndarray,
    is_toxic: np.ndarray,
    rng: np.random.Generator,
) -> Iterator[np.ndarray]:
    """Yield class-balanced batches of window indices indefinitely, with negatives before positives.

    Half of the negatives are hard negatives, each the highest-scoring window of a non-toxic text.
    """
    text_ids = sizes_to_segment_ids(np.diff(windows.offsets))
    negative_pools = windows.worst_first(window_scores)[
        windows.offsets[:-1][~is_toxic]
    ], np.flatnonzero(~is_toxic[text_ids])
    # Weight a toxic text's windows by their scores. If they all score low, their weights stay small, since the
    # network could only memorise them.
    sample_weights = (window_scores + 1e-3) * is_toxic[text_ids]
    sample_weights /= np.maximum(reduce_segments(sample_weights, windows.offsets), 1)[
        text_ids
    ]
    while True:
        negatives = [
            rng.choice(pool, _WINDOWS_PER_CLASS // 2) for pool in negative_pools
        ]
        yield np.concatenate(
            [
                *negatives,
                rng.choice(
                    len(sample_weights),
                    _WINDOWS_PER_CLASS,
                    p=sample_weights / sample_weights.sum(),
                ),
            ]
        )


def _build_embedding_mask(lexicon: Lexicon) -> np.ndarray:
    """Build a mask of the input dimensions each entry uses: the first half for words, the second for n-grams."""
    return np.repeat(
        np.column_stack([lexicon.is_word, ~lexicon.is_word]), _EMBEDDING_SIZE, axis=1
    )


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words with leading and trailing punctuation stripped."""
    words = split_words(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.vocabulary), _PUNCTUATION
    ).dictionary_encode()
    return TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


def _deduplicate_texts(texts: pa.Array, is_toxic: np.ndarray) -> np.ndarray:
    """Return the indices of non-blank texts, dropping near-duplicates within each class.

    Otherwise, rare words in duplicated texts could be mistaken for toxicity cues.
    """
    shingle_sets = build_shingle_sets(texts, 5)
    non_empty = np.flatnonzero(shingle_sets.sizes)
    keys = pd.DataFrame(
        {
            "toxic": is_toxic[non_empty],
            "least_shingle": shingle_sets.elements[shingle_sets.offsets[non_empty]],
        }
    )
    return non_empty[~keys.duplicated().to_numpy()]


def _compute_gradients(
    model: ToxicityModel, entries: Entries, windows: np.ndarray
) -> tuple[network.Parameters, np.ndarray]:
    """Compute the network and embedding gradients for a class-balanced batch with negatives before positives."""
    is_word = windows != network.PADDING
    words, windows[is_word] = np.unique(windows[is_word], return_inverse=True)
    batch_entries = entries.take(words)
    inputs = model.embed(batch_entries)
    network_grads, input_grad = network.compute_gradients(
        model.parameters, inputs, windows, np.repeat([0, 1], _WINDOWS_PER_CLASS)
    )
    embedding_grad = np.zeros_like(model.parameters["embedding"])
    np.add.at(
        embedding_grad,
        batch_entries.rows,
        np.repeat(input_grad * (1 - inputs**2), np.diff(batch_entries.offsets), axis=0),
    )
    return network_grads, embedding_grad * _build_embedding_mask(model.lexicon)
