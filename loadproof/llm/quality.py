"""A weakly supervised text quality classifier that needs no manual labels.

Overlapping heuristics vote on every text. Expectation-maximisation over the whole corpus estimates the reliability
of each heuristic and converts a text's votes into a probability. These probabilities are the soft labels for a
logistic regression on hashed features, which also scores texts on which the heuristics abstain or disagree.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, octet_length

from loadproof.llm.arrays import reduce_segments, sigmoid
from loadproof.llm.frames import (
    annotate,
    filter_by_annotation,
    sample_texts,
    store,
    select_id_and_text,
)
from loadproof.llm.label_model import BAD, LabelModel, fit_label_model
from loadproof.llm.optimiser import Adam
from loadproof.llm.quality_signals import (
    LABELLERS,
    Labeller,
    SurfaceFeatures,
    apply_labellers,
    hash_features,
)
from loadproof.llm.words import iter_chunk_slices

# Distinct vote patterns are collected to the driver, and there can be up to 3 ** MAX_LABELLERS of them.
MAX_LABELLERS = 12

# Smoothing term added to the word count when averaging features, so that very short texts stay near the prior.
_PRIOR_WORDS = 3

_TRAINING_STEPS = 120


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the linear scorer trained on its soft labels."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        surface = SurfaceFeatures(texts)
        word_scores = sum(
            self.weights[feature]
            for feature in hash_features(surface, len(self.weights))
        )
        mean_scores = reduce_segments(word_scores, surface.words.offsets) / (
            surface.words.sizes + _PRIOR_WORDS
        )
        return np.where(surface.words.sizes > 0, sigmoid(self.bias + mean_scores), 0)


def train_quality_model(
    documents: DataFrame,
    labellers: tuple[Labeller, ...] = LABELLERS,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = 3000,
    sample_bytes: int = 8 << 20,
    num_buckets: int = 1 << 18,
) -> QualityModel:
    """Fit the label model on all rows with a non-null id, then train the scorer on a sample of them.

    The sample is capped at ``sample_rows`` texts and ``sample_bytes`` bytes. Texts with at least one `BAD` vote
    make up half of it, if there are enough. With empty input, the model accepts any text that contains a word.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be between 1 and {MAX_LABELLERS} labellers")

    def compute_votes(chunk: pa.Array) -> list[pa.Array]:
        return [
            pa.FixedSizeListArray.from_arrays(
                apply_labellers(chunk, labellers).ravel(), len(labellers)
            )
        ]

    texts = select_id_and_text(documents, id_column, text_column)
    with_votes = annotate(
        texts.withColumn("bytes", octet_length("text")),
        "text",
        "votes array<byte>",
        compute_votes,
    )
    with_votes = store(with_votes.drop("text"), "votes")
    pattern_counts = sorted(with_votes.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(
        -1, len(labellers)
    )
    label_model = fit_label_model(
        patterns, np.array([count for _, count in pattern_counts])
    )

    candidates = with_votes.select(
        "id", array_contains("votes", BAD).alias("label"), "bytes"
    )
    sample = (
        sample_texts(texts, candidates, sample_rows, sample_bytes)
        .toArrow()
        .sort_by("id")["text"]
    )
    return _fit_scorer(sample.combine_chunks(), labellers, label_model, num_buckets)


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``quality``, the probability that the text is good, to every row, including duplicates.

    Null or blank texts score 0, and long texts are not truncated. An existing ``quality`` column is replaced and
    other columns pass through. Empty input returns an empty DataFrame.
    """
    return annotate(
        documents, text_column, "quality double", lambda texts: [model.score(texts)]
    )


def drop_low_quality(
    documents: DataFrame,
    model: QualityModel,
    min_quality: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score at least ``min_quality``, unchanged."""
    return filter_by_annotation(
        documents,
        text_column,
        lambda df: score_quality(df, model),
        col("quality") >= min_quality,
    )


def _fit_scorer(
    texts: pa.Array,
    labellers: tuple[Labeller, ...],
    label_model: LabelModel,
    num_buckets: int,
) -> QualityModel:
    """Fit a logistic regression to the label model's posteriors, initialising the bias from its prior."""
    prior_logit = float(np.log(label_model.good_share / (1 - label_model.good_share)))
    if not len(texts):
        return QualityModel(label_model, np.zeros(num_buckets), prior_logit)
    targets = np.concatenate(
        [
            label_model.posterior(apply_labellers(texts[chunk], labellers))
            for chunk in iter_chunk_slices(texts)
        ]
    )
    rows, columns, values = map(
        np.concatenate,
        zip(
            *(
                _build_sparse_features(texts, chunk, num_buckets)
                for chunk in iter_chunk_slices(texts)
            )
        ),
    )

    weights = np.zeros(num_buckets)
    bias = np.array([prior_logit])
    optimiser = Adam({"weights": weights, "bias": bias}, rate=0.3)
    for _ in range(_TRAINING_STEPS):
        errors = (
            sigmoid(bias + np.bincount(rows, weights[columns] * values, len(texts)))
            - targets
        ) / len(texts)
        gradient = (
            np.bincount(columns, errors[rows] * values, num_buckets) + 1e-5 * weights
        )
        optimiser.step({"weights": gradient, "bias": errors.sum(keepdims=True)})
    return QualityModel(label_model, weights, float(bias[0]))


def _build_sparse_features(
    texts: pa.Array, chunk: slice, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's sparse feature matrix in COO format, as (rows, columns, values)."""
    surface = SurfaceFeatures(texts[chunk])
    flat_indices = np.concatenate(
        [
            surface.text * num_buckets + feature
            for feature in hash_features(surface, num_buckets)
        ]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, num_buckets)
    return (
        rows + chunk.start,
        columns,
        counts / (surface.words.sizes[rows] + _PRIOR_WORDS),
    )
