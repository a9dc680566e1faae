"""A bounded lookup table of counts and backoff mass for a language model's most frequent words, sent to every shard.

A trigram model shard can aggregate bigram counts from its own trigrams. To smooth them it only needs per-word
statistics, so bigrams whose words are in the table do not have to be joined or shuffled to it. The table only affects
how statistics reach a shard, never the results.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, log2

MOST_LISTED = 1 << 19


class WordFigures(NamedTuple):
    """Sorted ``keys`` and statistics of the frequent words. All other words map to a trailing NaN sentinel entry."""

    keys: np.ndarray
    totals: np.ndarray
    reserves: np.ndarray

    @classmethod
    def of(cls, listed: DataFrame) -> "WordFigures":
        table = listed.toArrow().sort_by("w0")
        sentinel = {"w0": np.iinfo(np.int64).max, "total": np.nan, "reserve": np.nan}
        return cls(
            *(
                np.append(table[name].to_numpy(), value)
                for name, value in sentinel.items()
            )
        )

    def entries(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key in the table, or -1 (the sentinel entry) if it is missing."""
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, indices, -1)


def filter_most_frequent(words: DataFrame) -> DataFrame:
    """Keep rows whose ``total`` meets the lowest power-of-two threshold that leaves at most `MOST_LISTED` rows."""
    magnitude = floor(log2("total"))
    histogram = sorted(words.groupBy(magnitude).count().collect(), reverse=True)
    cumulative_counts = np.cumsum([count for _, count in histogram])
    return words.where(
        magnitude.isin(
            [
                power
                for (power, _), count in zip(histogram, cumulative_counts)
                if count <= MOST_LISTED
            ]
        )
    )
