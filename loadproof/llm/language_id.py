"""Word-level language identification with backoff to shorter character n-grams (Jauhiainen et al., 2016).

A word is a lowercased run of letters and marks. A word seen in any training language is scored by its log frequency
in each language. An out-of-vocabulary word is scored by the mean log frequency of its known n-grams, using the
longest n-gram length with a match. The predicted language has the highest total score over a text's words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from loadproof.llm.arrays import sizes_to_offsets, reduce_segments, softmax
from loadproof.llm.frames import (
    annotate,
    filter_by_annotation,
    sample_labelled,
    select_id_and_text,
)
from loadproof.llm.words import (
    SPACE,
    CharClass,
    TokenizedTexts,
    to_byte_buffer,
    character_ngrams,
    iter_chunk_slices,
    to_code_points,
    from_byte_buffer,
    hash_strings,
    classify_code_points,
    split_words,
)

UNDETERMINED = "und"

# Pseudocount for features unseen in a language, normalized by the largest per-language total count.
_SMOOTHING_COUNT = 0.1


class FrequencyTable(NamedTuple):
    """Hashes of known words or n-grams and their log frequencies, with a row per hash and a column per language."""

    known: pd.Index
    logs: np.ndarray


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained frequency tables: ``tables[0]`` for words and ``tables[n]`` for character n-grams of length ``n``."""

    languages: list[str]
    tables: list[FrequencyTable]

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a row of language scores per word, backing off to shorter n-grams only for unscored words."""
        scores = np.zeros((len(words), len(self.languages)))
        row_indices = self.tables[0].known.get_indexer(hash_strings(words))
        scores[row_indices >= 0] = self.tables[0].logs[row_indices[row_indices >= 0]]
        unscored = np.flatnonzero(row_indices < 0)
        for length in range(len(self.tables) - 1, 0, -1):
            word_indices, ngrams = next(
                character_ngrams(words.take(unscored), range(length, length + 1))
            )
            row_indices = self.tables[length].known.get_indexer(ngrams)
            match_counts = np.bincount(
                word_indices[row_indices >= 0], minlength=len(unscored)
            )
            score_sums = reduce_segments(
                self.tables[length].logs[row_indices[row_indices >= 0]],
                sizes_to_offsets(match_counts),
            )
            scores[unscored] = score_sums / np.maximum(match_counts, 1)[:, None]
            unscored = unscored[match_counts == 0]
        return scores

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language and its probability for each text."""
        labels = pa.array([*self.languages, UNDETERMINED])
        if not self.languages:
            return labels.take(np.zeros(len(texts), int)), np.zeros(len(texts))
        tokens, words, has_letter = _tokenize_letter_runs(texts)
        token_scores = words.totals(self.word_scores(words.vocabulary))
        text_scores = np.column_stack(
            [tokens.totals(column) for column in np.ascontiguousarray(token_scores.T)]
        )
        # Words in a text are highly correlated, so divide by the square root of the word count to limit overconfidence.
        probabilities = softmax(
            text_scores / np.sqrt(np.maximum(tokens.totals(words.sizes), 1))[:, None],
            axis=1,
        )
        text_has_letter = tokens.totals(has_letter) > 0
        return (
            labels.take(
                np.where(
                    text_has_letter, text_scores.argmax(axis=1), len(self.languages)
                )
            ),
            probabilities.max(axis=1) * text_has_letter,
        )


def train_language_profiles(
    documents: DataFrame,
    language_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
    longest_ngram: int = 5,
    sample_rows: int = 8000,
    sample_bytes: int = 16 << 20,
) -> LanguageProfiles:
    """Train language profiles from word and n-gram counts in a sample stratified by language.

    The sample is capped at ``sample_rows`` texts and ``sample_bytes`` bytes, split evenly across languages. This also
    bounds the size of the profiles, which are sent to every task. Rows with no id, language or words are ignored.
    """

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["label"].unique():
                texts = batch["text"].filter(pc.equal(batch["label"], language))
                for chunk in iter_chunk_slices(texts):
                    for length, (keys, counts) in enumerate(
                        _count_features(texts[chunk], longest_ngram)
                    ):
                        columns = [
                            pa.repeat(language, len(keys)),
                            np.full(len(keys), length),
                            keys,
                            counts,
                        ]
                        yield pa.record_batch(
                            columns, names=["language", "length", "key", "n"]
                        )

    labelled_df = select_id_and_text(
        documents,
        id_column,
        text_column,
        col(language_column).cast("string").alias("label"),
    )
    partial_counts_df = sample_labelled(
        labelled_df, sample_rows, sample_bytes
    ).mapInArrow(
        count_partition_features, "language string, length long, key long, n double"
    )
    counts = (
        partial_counts_df.groupBy("language", "length", "key")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(counts["language"].unique().to_pylist())
    counts_by_length = [
        counts.filter(pc.equal(counts["length"], length))
        for length in range(longest_ngram + 1)
    ]
    return LanguageProfiles(
        languages,
        [_build_frequency_table(table, languages) for table in counts_by_length],
    )


def identify_language(
    documents: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``lang_score`` to every row.

    Null texts and texts without letters are `UNDETERMINED` with score 0, as are all texts if the profiles contain no
    languages. Ties go to the language whose name sorts first. Long texts are not truncated, and duplicate rows are
    scored independently. Existing ``lang_pred`` and ``lang_score`` columns are overwritten and other columns are
    preserved. Empty input returns an empty DataFrame.
    """
    return annotate(
        documents, text_column, "lang_pred string, lang_score double", profiles.identify
    )


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    allowed_languages: list[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose predicted language is in ``allowed_languages`` and whose score exceeds ``min_score``.

    Rows are returned unchanged. By default, all languages in ``profiles`` are allowed.
    """
    is_allowed = col("lang_pred").isin(
        profiles.languages if allowed_languages is None else allowed_languages
    )
    is_confident = col("lang_score") > min_score
    return filter_by_annotation(
        documents,
        text_column,
        lambda df: identify_language(df, profiles),
        is_allowed & is_confident,
    )


def _tokenize_letter_runs(
    texts: pa.Array,
) -> tuple[TokenizedTexts, TokenizedTexts, np.ndarray]:
    """Return whitespace-delimited tokens and, for each distinct token, its words and whether it contains a letter."""
    tokens = split_words(texts)
    lowercased = pc.utf8_lower(tokens.vocabulary)
    (code_points, code_point_offsets), (utf8_bytes, byte_offsets) = to_code_points(
        lowercased
    ), to_byte_buffer(lowercased)
    char_classes = classify_code_points(code_points)
    byte_to_char_index = np.cumsum(utf8_bytes & 0xC0 != 0x80) - 1
    masked_bytes = np.where(
        (char_classes <= CharClass.MARK)[byte_to_char_index],
        utf8_bytes,
        np.uint8(SPACE),
    )
    return (
        tokens,
        split_words(from_byte_buffer(masked_bytes, byte_offsets)),
        reduce_segments(char_classes <= CharClass.UPPER, code_point_offsets) > 0,
    )


def _count_features(
    texts: pa.Array, longest_ngram: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct hashes and their counts, first for words and then for each n-gram length."""
    tokens, words, _ = _tokenize_letter_runs(texts)
    word_counts = np.bincount(
        words.codes, np.repeat(np.bincount(tokens.codes), words.sizes)
    ).astype(float)
    yield hash_strings(words.vocabulary).view(np.int64), word_counts
    for word_indices, ngrams in character_ngrams(
        words.vocabulary, range(1, longest_ngram + 1)
    ):
        codes, unique_hashes = pd.factorize(ngrams)
        yield unique_hashes.view(np.int64), np.bincount(
            codes, word_counts[word_indices]
        ).astype(float)


def _build_frequency_table(counts: pa.Table, languages: list[str]) -> FrequencyTable:
    row_indices, unique_hashes = pd.factorize(counts["key"].to_numpy().view(np.uint64))
    language_indices = pc.index_in(
        counts["language"], pa.array(languages, pa.string())
    ).to_numpy()
    feature_counts = counts["n"].to_numpy()
    language_totals = np.bincount(language_indices, feature_counts, len(languages))
    log_frequencies = np.full(
        (len(unique_hashes), len(languages)),
        np.log(_SMOOTHING_COUNT / language_totals.max(initial=1)),
        np.float32,
    )
    log_frequencies[row_indices, language_indices] = np.log(
        feature_counts / language_totals[language_indices]
    )
    return FrequencyTable(pd.Index(unique_hashes), log_frequencies)
