"""A distributed n-gram language model, trained on a full corpus and stored in sharded tries, for scoring documents.

Tokens are words, with A to Z lowercased, plus one end token. The model uses interpolated absolute discounting:

    P(w | h) = (max(count(h w) - discount, 0) + reserve(h) * P(w | h without its first word)) / count(h)

where ``reserve`` is the backoff mass: the total discounted from the successors of ``h``. The unigram level uses
add-0.5 smoothing, with one extra token for all out-of-vocabulary words.

The model grows with the corpus, so it is never loaded into a single process. The log probability is decomposed into
a sum with one weight per stored n-gram of a text: the n-gram's smoothed probability relative to backing off, times
its own backoff weight as a context. Each term can then be looked up independently. The lower-order n-grams that end
at a token position, and the highest-order n-gram that extends one word further, form one trie path in one shard.
A text therefore sends one lookup request per position, and the partial sums from the shards are aggregated.

There are nearly as many highest-order n-grams as tokens, and as rows they are several times the size of the corpus.
They are therefore never materialized as a table, but smoothed in the shard that stores them. Both they and the
requests are shuffled in a few passes, each of which releases its shuffle data before the next begins.

A trigram model, the common case, needs very few other rows. Its shards first persist their trigram counts and derive
bigram and unigram counts from them. Once all words are counted, each shard receives its missing statistics and is
smoothed. Other orders count and smooth their lower-order n-grams in tables.

Each scoring task processes one tile of requests: those from one block of texts to one band (group) of shards. More
text adds more blocks, so a text has one partial sum per band regardless of the number of tasks.
"""

import json
import math
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    ifnull,
    least,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    split,
    translate,
    when,
    xxhash64,
)

from loadproof.llm.arrays import (
    sizes_to_segment_ids,
    unique_with_inverse,
    find_run_offsets,
    stable_argsort,
)
from loadproof.llm.frames import (
    sanitize_text,
    store,
    select_id_and_text,
    hash_to_uniform,
)
from loadproof.llm.ngram_keys import (
    BEYOND_KEY,
    END_KEY,
    SPECIAL_TOKENS,
    PLACE_SHIFT,
    PLACES,
    START_KEY,
    Tokens,
    build_common_word_index,
    hash_ngrams,
    count_ngrams,
)
from loadproof.llm.ngram_trie import ABSENT, QUANTUM, Trie, fast_divmod, rank_word_keys
from loadproof.llm.trigram_counts import Figures, TrigramCounts
from loadproof.llm.word_figures import WordFigures, filter_most_frequent
from loadproof.llm.words import CHUNK_BYTES, iter_chunk_slices
from loadproof.operators.joins import lookup_join, union_all
from loadproof.session import default_settings
from loadproof.sources.storage import (
    join_path,
    qualify_path,
    read_text,
    new_scratch_path,
    temporary_folder,
    write_text,
)

Numbers = TypeVar("Numbers", Column, np.ndarray)

# Approximate size of the text sample used to select the common words.
_SAMPLE_BYTES = 6 << 20

_MIN_SHARDS = 4
_METADATA_FILE = "model.json"

# Estimated token size, used to plan the shard layout before any counts are available.
_BYTES_PER_TOKEN = 6

# A frequent word is salted into lanes (salt buckets) that each fill at most this fraction of a shard.
_LANE_SHARE = 1 / 3

# Keys are taken modulo these primes to select a word's first shard and a path's lane.
_WORD_PRIME = 1_000_000_007
_LANE_PRIME = 998_244_353

# Bytes of text per pass. Each pass scans the corpus, so the number of passes is capped.
_PASS_BYTES, _MOST_PASSES = 24 << 20, 8

# Trigram counts and requests are narrow rows that share the disk with little other data, so they need fewer passes.
_MOST_COUNTING_PASSES = 2
_MOST_SMOOTHING_PASSES = 3
_MOST_SCORING_PASSES = 3

# Size of each training pass relative to the previous one. Shrinking leaves space for the tries already written.
_PASS_DECAY = 5 / 6

# Default number of shard bands, and the maximum tries a task may open. Bands are added only to stay within that limit.
_BANDS, _BAND_SHARDS = 16, 1024

# Approximate maximum number of requests per tile, assuming an even distribution across bands.
_TILE_REQUESTS = 3_000_000

# Maximum number of requests a task buffers before flushing. Includes headroom for skewed tiles.
_HELD_REQUESTS = 3_500_000

# Lookup batch size for hot shards, since a lookup uses several times the memory of its requests.
_LOOKED_UP_AT_ONCE = 1 << 18

# Maximum number of shards per trigram counting task.
_SHARDS_PER_TASK = 4

# Number of new rows after which a task aggregates its buffer.
_BUFFER_ROWS = 1 << 19

# A batch is copied several times on its way to Python, so allow many numeric rows but only a few chunks of text.
_BATCH_ROWS = 1 << 16
_BATCH_BYTES = 10 * CHUNK_BYTES

# Number of consecutive rows measured together to determine how many texts fit in a batch.
_RUN_ROWS = 1024

# Sentinel ``length`` for a suffix row. A suffix is the lower-order n-gram that a highest-order n-gram backs off to.
_SUFFIX = 0


@dataclass(frozen=True)
class ShardLayout:
    """Maps n-grams to shards. ``lanes`` holds the number of salt buckets for each special token and frequent word."""

    shards: int
    order: int
    common_words: pa.Array
    lanes: list[int]

    @property
    def tabled(self) -> int:
        """The maximum length of the n-grams materialized as tables during training."""
        return max(2, self.order - 1)

    @property
    def path(self) -> list[int]:
        """The offsets of the words in a trie path, relative to its token position."""
        return [*range(0, -self.tabled, -1), 1][: self.order]

    @property
    def spread_keys(self) -> np.ndarray:
        """The salted keys: special tokens and words with multiple lanes. No single shard holds all their paths."""
        return np.arange(max(len(SPECIAL_TOKENS), len(self.lanes))) << PLACE_SHIFT

    def is_spread(self, word: Numbers) -> Numbers:
        """Return whether the word key is in `spread_keys`."""
        is_hashed = word % 2 if isinstance(word, Column) else word & 1
        return (is_hashed == 0) & (word <= int(self.spread_keys[-1]))

    def lanes_of(self, word: Numbers) -> Numbers:
        """Return the number of shards holding paths that start with this word key."""
        lanes = [*self.lanes, 1]
        default_index = len(self.lanes)
        if isinstance(word, Column):
            index = least(
                shiftright(word, PLACE_SHIFT) + word % 2 * default_index,
                lit(default_index),
            )
            return expr(f"array({', '.join(map(str, lanes))})")[index.cast("int")]
        return np.take(
            lanes, (word >> PLACE_SHIFT) + (word & 1) * default_index, mode="clip"
        )

    def shard_of(self, word: Numbers, prev_word: Numbers) -> Numbers:
        """Return a path's shard from its current and previous word keys. The previous word selects the lane."""
        if isinstance(word, Column):
            return (
                word % _WORD_PRIME + prev_word % _LANE_PRIME % self.lanes_of(word)
            ) % self.shards
        shards = fast_divmod(word, _WORD_PRIME)[1]
        salted = np.flatnonzero(word <= self.spread_keys[-1])
        shards[salted] += fast_divmod(prev_word[salted], _LANE_PRIME)[
            1
        ] % self.lanes_of(word[salted])
        return fast_divmod(shards, self.shards)[1]


@dataclass(frozen=True)
class LanguageModel(ShardLayout):
    """A trained model: one trie file per shard in ``folder``, plus total and distinct training token counts."""

    folder: str
    tokens: int
    distinct_tokens: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model that `train_language_model` wrote to ``folder``."""
        metadata = json.loads(read_text(spark, join_path(folder, _METADATA_FILE)))
        common_words = pa.array(metadata["common_words"], pa.string())
        return cls(
            **metadata
            | {"folder": qualify_path(spark, folder), "common_words": common_words}
        )

    def word_probability(self, count: Numbers) -> Numbers:
        """Return the smoothed unigram probability of a token with this count."""
        return (count + 0.5) / (self.tokens + 0.5 * (self.distinct_tokens + 1))

    def shard_file(self, shard: int) -> str:
        return _shard_path(self.folder, shard)


def train_language_model(
    documents: DataFrame,
    order: int = 3,
    discount: float = 0.6,
    text_column: str = "text",
    folder: str | None = None,
    shard_ngrams: int = 400_000,
) -> LanguageModel:
    """Count every n-gram of up to ``order`` tokens in every row, and write the model to ``folder``.

    With a ``discount`` below one (the default), every n-gram is stored, including singletons. A larger
    discount prunes the n-grams whose counts do not exceed it, so they get only the backoff probability.
    A null or blank text counts as one end token, and rows are not deduplicated. With empty input, every
    token is out of vocabulary and has probability one. ``folder`` defaults to a scratch folder.
    """
    if order < 2 or discount <= 0:
        raise ValueError("the order must be at least 2, and the discount positive")
    spark = documents.sparkSession
    texts = documents.select(sanitize_text(text_column).alias("text"))
    total_bytes, num_rows, batch_settings = _measure_corpus(documents, text_column)
    layout = _plan_shard_layout(texts, total_bytes, num_rows, order, shard_ngrams)
    model_path = folder or new_scratch_path(spark, "language-model")
    train = _train_in_shards if order == 3 else _train_in_tables
    with default_settings(spark, batch_settings), temporary_folder(
        spark, "ngram-tables"
    ) as tables:
        model = train(
            texts,
            total_bytes,
            layout,
            discount,
            qualify_path(spark, model_path),
            tables,
        )
    metadata = vars(model) | {"common_words": model.common_words.to_pylist()}
    write_text(spark, join_path(model_path, _METADATA_FILE), json.dumps(metadata))
    return model


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per id with ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities.

    ``score`` uses the full model, with weights rounded down to a multiple of `QUANTUM`. ``base_score`` is the
    unigram score, computed from exact counts. A null or blank text counts as one end token. Rows with a null id are
    dropped, and rows that share an id are summed. Long texts are not truncated, other columns are ignored, and
    empty input gives empty output. Scores are computed eagerly and materialized in scratch tables.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    total_bytes, num_rows, batch_settings = _measure_corpus(documents, text_column)
    passes = _estimate_num_passes(total_bytes, _MOST_SCORING_PASSES)
    parts = [
        texts.where(pmod(xxhash64("id"), lit(passes)) == part) for part in range(passes)
    ]
    with default_settings(documents.sparkSession, batch_settings):
        scores = [
            store(
                _score(
                    part, model, _estimate_positions(total_bytes, num_rows) / passes
                ),
                "scores",
            )
            for part in parts
        ]
    return union_all(scores).withColumnRenamed("id", id_column)


def _measure_corpus(
    documents: DataFrame, text_column: str
) -> tuple[int, int, dict[str, str]]:
    """Return the corpus size in bytes, its row count, and Spark settings that limit the Arrow batch size.

    With a byte limit, Spark measures the batch after every row, which is slower than sending a numeric row.
    Batches are therefore limited by row count, unless some texts are too long for that.
    """
    sizes = ifnull(octet_length(col(text_column).cast("string")), lit(0))
    numbered = documents.select(
        monotonically_increasing_id().alias("row"), sizes.alias("size")
    )
    runs = numbered.groupBy(expr(f"row DIV {_RUN_ROWS}")).agg(
        F.sum("size").alias("size"), F.count("*").alias("n")
    )
    total_bytes, num_rows, max_run_bytes = (
        value or 0
        for value in runs.selectExpr("sum(size)", "sum(n)", "max(size)").first()
    )
    batch_rows = min(_BATCH_ROWS, _BATCH_BYTES // max(max_run_bytes, 1) * _RUN_ROWS)
    max_rows, max_bytes = (
        (batch_rows, np.iinfo(np.int32).max)
        if batch_rows
        else (_BATCH_ROWS, int(1.95 * CHUNK_BYTES))
    )
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(max_rows),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes),
    }
    return total_bytes, num_rows, settings


def _estimate_positions(text_bytes: int, rows: int) -> float:
    """Estimate the number of token positions in the corpus."""
    return text_bytes / _BYTES_PER_TOKEN + rows + 1


def _estimate_num_passes(text_bytes: int, max_passes: int) -> int:
    return min(max_passes, text_bytes // _PASS_BYTES + 1)


def _split_shards_by_pass(num_shards: int, passes: int) -> list[range]:
    """Return the range of shards built by each training pass."""
    progress = 1 - _PASS_DECAY ** np.arange(passes + 1)
    return [
        range(*bounds)
        for bounds in pairwise(
            np.unique(np.rint(num_shards * progress / progress[-1]).astype(int))
        )
    ]


def _word_columns(length: int) -> list[str]:
    return [f"w{i}" for i in range(length)]


def _request_columns(order: int) -> list[str]:
    return ["id", *_word_columns(order)]


def _shard_path(folder: str, shard: int) -> str:
    return join_path(folder, f"trie-{shard:06}.arrow")


def _plan_shard_layout(
    texts: DataFrame, size: int, rows: int, order: int, shard_ngrams: int
) -> ShardLayout:
    """Choose the shard count for ``rows`` texts totaling ``size`` bytes, and salt the frequent words of a sample."""
    num_positions = _estimate_positions(size, rows)
    num_shards = max(_MIN_SHARDS, math.ceil(num_positions / shard_ngrams))
    words, counts = _count_top_words(
        texts.where(hash_to_uniform("words", "text") * size < _SAMPLE_BYTES)
    )
    frequencies = np.append(
        [rows / num_positions] * len(SPECIAL_TOKENS), counts / counts.sum()
    )
    lanes = (
        np.ceil(frequencies * num_shards / _LANE_SHARE).clip(1, num_shards).astype(int)
    )
    return ShardLayout(
        num_shards, order, words, (np.trim_zeros(lanes - 1, "b") + 1).tolist()
    )


def _count_top_words(texts: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the most frequent words and their counts, in descending order of count."""
    lowered = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    counts = (
        texts.select(explode(split(lowered, r"\s+")).alias("word"))
        .groupBy("word")
        .count()
    )
    sorted_counts = counts.where("length(word) BETWEEN 1 AND 100").orderBy(
        desc("count"), "word"
    )
    # Materialize first so that the per-partition results are merged in a task rather than on the driver.
    top_words = store(
        sorted_counts.limit(PLACES - len(SPECIAL_TOKENS)), "common-words"
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    return (
        top_words["word"].combine_chunks().cast(pa.string()),
        top_words["count"].to_numpy(),
    )


def _count_ngrams_per_chunk(
    texts: DataFrame, layout: ShardLayout, part: range, with_tabled: bool
) -> DataFrame:
    """Return per-chunk counts ``n`` of the highest-order n-gram paths in the shard range ``part``.

    ``with_tabled`` adds the n-grams up to length ``layout.tabled``, last word first. For the longest of those,
    ``shard`` is the shard of the n-gram they are a suffix of. A trigram model adds only those in ``part`` that no shard
    can derive from its own trigrams: salted words, bigrams that start with one, and bigrams that end a text.
    """
    word_columns = _word_columns(layout.order)
    columns = ["length", "n", "shard", *word_columns]

    def build_count_batches(
        keys: list[np.ndarray], *shards: np.ndarray
    ) -> list[pa.RecordBatch]:
        distinct, counts = count_ngrams([*keys, *shards])
        rows = dict.fromkeys(columns, np.zeros_like(counts)) | dict(
            zip([*word_columns[: len(keys)], "shard"], distinct)
        )
        return pa.table(
            rows | {"length": np.full_like(counts, len(keys)), "n": counts}
        ).to_batches(_BATCH_ROWS)

    def in_shard_range(shards: np.ndarray) -> np.ndarray:
        return (shards >= part.start) & (shards < part.stop)

    def find_tabled_ngram_ends(tokens: Tokens, shards: np.ndarray) -> list[np.ndarray]:
        if layout.order != 3:
            return [
                tokens.beginnings(length) + length - 1
                for length in range(1, layout.tabled + 1)
            ]
        in_text = tokens.keys != BEYOND_KEY
        is_salted = layout.is_spread(tokens.keys) & in_text
        salted = np.flatnonzero(is_salted)
        first_shards = layout.shard_of(
            layout.spread_keys, np.zeros_like(layout.spread_keys)
        )
        ends_bigram = (
            (np.roll(is_salted, 1) | (tokens.keys == END_KEY))
            & in_text
            & in_shard_range(shards)
        )
        return [
            salted.compress(
                in_shard_range(first_shards)[tokens.keys[salted] >> PLACE_SHIFT]
            ),
            np.flatnonzero(ends_bigram),
        ]

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_word_index = build_common_word_index(layout.common_words)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                tokens = Tokens.of(
                    batch["text"][chunk], layout.order, common_word_index
                )
                shards = _compute_shard_ids(tokens, layout)
                if with_tabled:
                    for length, ends in enumerate(
                        find_tabled_ngram_ends(tokens, shards), 1
                    ):
                        target_shards = (
                            [shards[ends - 1]] if length == layout.tabled else []
                        )
                        yield from build_count_batches(
                            tokens.keys_at(ends, layout.path[:length]), *target_shards
                        )
                if part and layout.order > layout.tabled:
                    positions = tokens.beginnings(layout.order) + layout.tabled - 1
                    yield from build_count_batches(
                        tokens.keys_at(
                            positions.compress(in_shard_range(shards)[positions]),
                            layout.path,
                        )
                    )

    return texts.mapInArrow(count_chunks, ", ".join(f"{name} long" for name in columns))


def _compute_shard_ids(tokens: Tokens, layout: ShardLayout) -> np.ndarray:
    """Compute the shard of every token position, in chunks that fit in the CPU cache."""
    chunks = (
        np.array_split(keys, (len(keys) >> 14) + 1)
        for keys in (tokens.keys, np.roll(tokens.keys, 1))
    )
    return np.concatenate(list(map(layout.shard_of, *chunks)))


def _coalesce_batches(batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small batches, each an array of columns, until they are large enough to process efficiently."""
    buffer, num_rows = [], 0
    for columns in batches:
        buffer.append(columns)
        num_rows += columns.shape[1]
        if num_rows >= _BATCH_ROWS:
            yield np.hstack(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.hstack(buffer)


def _split_by_shard(
    columns: np.ndarray, shards: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Partition a batch into (shard, columns) pairs. This is cheaper than sorting the rows in Spark."""
    order = stable_argsort(shards)
    shards, columns = shards[order], columns.take(order, axis=1)
    return (
        (int(shards[start]), columns[:, start:end])
        for start, end in pairwise(find_run_offsets(shards))
    )


def _build_model_from_counts(
    layout: ShardLayout, folder: str, words: DataFrame, count_column: str
) -> LanguageModel:
    totals = words.where(f"w0 != {START_KEY}").selectExpr(
        f"ifnull(sum({count_column}), 0)", "count(*)"
    )
    return LanguageModel(*vars(layout).values(), folder, *totals.first())


def _write_tries(
    rows: DataFrame,
    model: LanguageModel,
    build: Callable[[int, Iterator[pa.RecordBatch]], Trie],
) -> None:
    """Group the rows by ``shard``, then build and save a trie for each group."""

    def write_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        yield pa.record_batch(
            {"bytes": [build(shard, batches).save(model.shard_file(shard))]}
        )

    store(rows.groupBy("shard").applyInArrow(write_shard, "bytes long"), "trie-sizes")


def _train_in_shards(
    texts: DataFrame,
    size: int,
    layout: ShardLayout,
    discount: float,
    folder: str,
    tables: str,
) -> LanguageModel:
    """Train a trigram model: count per shard, send each shard its missing statistics, and smooth it locally."""
    spark = texts.sparkSession
    staging_path = qualify_path(spark, join_path(tables, "trigram-counts"))
    counts = union_all(
        store(
            _count_in_shards(texts, layout, part, discount, staging_path),
            f"counts-{part.start}",
            tables,
        )
        for part in _split_shards_by_pass(
            layout.shards, _estimate_num_passes(size, _MOST_COUNTING_PASSES)
        )
    )
    bigrams = counts.where("length = 2")
    words = counts.where("length = 1").selectExpr("w0", "n AS total", "reserve")
    partial_stats = union_all(
        [
            words.where(layout.is_spread(col("w0"))),
            bigrams.selectExpr("w1 AS w0", "reserve"),
        ]
    )
    merged_stats = partial_stats.groupBy("w0").agg(
        F.sum("total").alias("total"), F.sum("reserve").alias("reserve")
    )
    # The end token has no successors, so its backoff mass is its full count.
    merged_stats = merged_stats.selectExpr(
        "w0", "total", f"if(w0 = {END_KEY}, total, reserve) AS reserve"
    )
    words = store(
        words.where(~layout.is_spread(col("w0"))).union(merged_stats), "words", tables
    )
    # Salted words are a subset of the common words, so their number is bounded.
    salted_stats = WordFigures.of(words.where(layout.is_spread(col("w0"))))
    model = _build_model_from_counts(layout, folder, words, "total")
    frequent_stats = WordFigures.of(filter_most_frequent(words))

    # Spark estimates anything derived from the shard range to be as small as it, and would broadcast without the hint.
    rare_words = words.where(
        col("total") < float(frequent_stats.totals[:-1].min(initial=np.inf))
    ).hint("merge")
    suffixes = bigrams.where(f"w1 != {START_KEY}").selectExpr(
        "shard", f"{_SUFFIX} AS length", "w0", "w1", "n AS figure"
    )
    stat_column = (
        when(col("length") == _SUFFIX, col("total"))
        .otherwise(col("reserve"))
        .alias("figure")
    )
    broadcast_stats = spark.sparkContext.broadcast(frequent_stats)
    for part in _split_shards_by_pass(
        layout.shards, _estimate_num_passes(size, _MOST_SMOOTHING_PASSES)
    ):
        shards = spark.range(
            part.start, part.stop, 1, _choose_num_tasks(spark, part)
        ).toDF("shard")
        missing = shards.mapInPandas(
            partial(_find_missing_bigram_stats, staging_path, broadcast_stats),
            "shard int, length int, node int, w0 long",
        )
        matched = missing.join(rare_words, "w0").select(
            "shard", "length", "node", stat_column
        )
        rows = union_all(
            [
                shards.coalesce(1),
                matched,
                suffixes.where(col("shard").between(part[0], part[-1])),
            ]
        )
        # A shard is expensive to smooth even with few input rows, so the task count must not depend on data size.
        rows = rows.repartition(_choose_num_tasks(spark, part), "shard")
        _write_tries(
            rows,
            model,
            partial(
                _smooth_shard,
                staging_path,
                broadcast_stats,
                salted_stats,
                model,
                discount,
            ),
        )
    broadcast_stats.destroy()
    return model


def _choose_num_tasks(spark: SparkSession, part: range) -> int:
    return min(
        len(part),
        max(
            math.ceil(len(part) / _SHARDS_PER_TASK),
            spark.sparkContext.defaultParallelism,
        ),
    )


def _count_in_shards(
    texts: DataFrame, layout: ShardLayout, part: range, discount: float, draft: str
) -> DataFrame:
    """Shuffle the per-chunk counts to the shards in ``part``, and return the `_count_shard` output for each."""

    def count_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffers = defaultdict(list)
        for values in _coalesce_batches(batch.to_numpy().T for batch in batches):
            for shard, chunk in _split_by_shard(values, layout.shard_of(*values[1:3])):
                buffers[shard].append(chunk)
                if (
                    sum(pending.shape[1] for pending in buffers[shard][1:])
                    > _BUFFER_ROWS
                ):
                    counts, *keys = np.hstack(buffers[shard])
                    keys, counts = count_ngrams(keys, counts)
                    buffers[shard] = [np.stack([counts, *keys])]
                    # Copy the other shards' chunks: they are views that would keep the aggregated rows in memory.
                    buffers.update(
                        {
                            shard_id: [np.hstack(chunks)]
                            for shard_id, chunks in buffers.items()
                        }
                    )
        for shard in sorted(buffers):
            yield from _count_shard(
                np.hstack(buffers.pop(shard)),
                layout,
                discount,
                _shard_path(draft, shard),
            )

    # Every column is costly at this row count. Keys are never negative, so a lower-order n-gram's unused last key
    # can encode its length and shard.
    last_key = when(col("length") == 3, col("w2")).otherwise(
        -col("length") - col("shard")
    )
    rows = _count_ngrams_per_chunk(texts, layout, part, with_tabled=True).select(
        "n", "w0", "w1", last_key.alias("w2")
    )
    # A zero-count placeholder path ensures that every shard writes a file, even if it has no data.
    placeholders = texts.sparkSession.range(part.start, part.stop, 1, 1).selectExpr(
        "0L", "id", "0L", "0L"
    )
    num_tasks = _choose_num_tasks(texts.sparkSession, part)
    partitioned = rows.union(placeholders).repartitionById(
        num_tasks, (layout.shard_of(col("w0"), col("w1")) % num_tasks).cast("int")
    )
    return partitioned.mapInPandas(
        count_partition,
        "length int, shard int, w0 long, w1 long, n long, reserve double",
    )


def _count_shard(
    rows: np.ndarray, layout: ShardLayout, discount: float, file: str
) -> Iterator[pd.DataFrame]:
    """Write a shard's `TrigramCounts`, and yield the total counts ``n`` of its words and materialized bigrams.

    ``rows`` holds counts and the three keys of each path. The last key is -1 for a unigram. For a bigram it is -2
    minus the id of a shard that needs it as a suffix, and one row is emitted per such ``shard``. The ``reserve`` of a
    salted word is the sum of the reserves in the rows of the bigrams that start with it.
    """
    counts, *keys = rows.compress((rows[3] < 0) & layout.is_spread(rows[2]), axis=1)
    (last, first, tags), counts = count_ngrams(keys, counts)
    is_bigram = tags < -1
    # A unigram is padded with the start token's key, so only its tag distinguishes it from a text's first bigram.
    ngram_ids = unique_with_inverse(
        hash_ngrams([last, first, is_bigram.astype(np.int64)])
    )[1]
    ngram_totals = np.bincount(ngram_ids, counts).astype(np.int64)
    reserves = np.zeros(len(ngram_ids))
    reserves[_find_representative_indices(ngram_ids)] = np.minimum(
        ngram_totals, discount
    )
    stats = {"n": ngram_totals[ngram_ids], "reserve": reserves * is_bigram}
    yield pd.DataFrame(
        {"length": 1 + is_bigram, "shard": -2 - tags, "w0": last, "w1": first} | stats
    )

    rows[3, (rows[1] == END_KEY) & (rows[3] < -1)] = BEYOND_KEY
    rows = rows.compress((rows[0] > 0) & (rows[3] >= 0), axis=1)
    shard_counts = TrigramCounts.of(rows[1:], rows[0], layout.spread_keys)
    shard_counts.save(file)
    pairs, suffix_ids = shard_counts.endings()
    totals, reserves = shard_counts.word_figures(
        pairs, np.bincount(suffix_ids, shard_counts.counts), discount
    )
    local_words = np.flatnonzero((totals > 0) & ~layout.is_spread(shard_counts.keys))
    stats = {"n": totals[local_words], "reserve": reserves[local_words]}
    yield pd.DataFrame(
        {"length": 1, "shard": -1, "w0": shard_counts.keys[local_words], "w1": 0}
        | stats
    )


def _find_missing_bigram_stats(
    draft: str, listed: Broadcast[WordFigures], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield a row for each context that starts with, and each suffix that ends in, a word ``w0`` not in ``listed``.

    ``node`` is the bigram's index among the shard's contexts, or the index of one trigram with that suffix.
    """
    for shard in (shard for batch in batches for shard in batch["shard"]):
        shard_counts = TrigramCounts.load(_shard_path(draft, shard))
        is_missing = listed.value.entries(shard_counts.keys) < 0
        contexts = np.flatnonzero(is_missing[shard_counts.before])
        trigrams = np.flatnonzero(is_missing[shard_counts.after])
        trigrams = trigrams[
            _find_representative_indices(shard_counts.endings(trigrams)[1])
        ]
        for length, nodes, words in (
            (2, contexts, shard_counts.before),
            (_SUFFIX, trigrams, shard_counts.after),
        ):
            yield pd.DataFrame(
                {
                    "shard": shard,
                    "length": length,
                    "node": nodes,
                    "w0": shard_counts.keys[words[nodes]],
                }
            )


def _smooth_shard(
    draft: str,
    listed: Broadcast[WordFigures],
    spread: WordFigures,
    model: LanguageModel,
    discount: float,
    shard: int,
    batches: Iterator[pa.RecordBatch],
) -> Trie:
    """Build a shard's smoothed trie from its staged counts.

    The ``figure`` column holds the statistic for each `_find_missing_bigram_stats` row, and the count of each
    suffix that starts with a salted word.
    """
    shard_counts = TrigramCounts.load(_shard_path(draft, shard))
    received = pa.Table.from_batches(batches)
    keys, entries, (pairs, suffix_ids) = (
        shard_counts.keys,
        listed.value.entries(shard_counts.keys),
        shard_counts.endings(),
    )
    (first, last), suffix_counts = fast_divmod(pairs, len(keys)), np.bincount(
        suffix_ids, shard_counts.counts
    )

    def select_non_null(*names: str) -> list[np.ndarray]:
        return [
            column.to_numpy() for column in received.select(names).drop_null().columns
        ]

    totals, reserves = shard_counts.word_figures(pairs, suffix_counts, discount)
    salted_ids = np.searchsorted(keys, spread.keys[:-1])
    totals[salted_ids], reserves[salted_ids] = spread.totals[:-1], spread.reserves[:-1]
    *words, counts = select_non_null("w1", "w0", "figure")
    suffix_counts[
        np.searchsorted(pairs, shard_counts.pair(*np.searchsorted(keys, words)))
    ] = counts

    lengths, nodes, stats = select_non_null("length", "node", "figure")
    first_reserves = listed.value.reserves[entries][shard_counts.before]
    last_totals = listed.value.totals[entries][last]
    first_reserves[nodes[lengths == 2]] = stats[lengths == 2]
    last_totals[suffix_ids[nodes[lengths == _SUFFIX]]] = stats[lengths == _SUFFIX]

    p_word = model.word_probability(totals)
    p_suffix = (
        suffix_counts - discount + reserves[first] * model.word_probability(last_totals)
    ) / totals[first]
    backoff = first_reserves * p_word[shard_counts.middle]
    return shard_counts.smoothed(
        Figures(totals, reserves, p_word, backoff, p_suffix[suffix_ids]), discount
    )


def _train_in_tables(
    texts: DataFrame,
    size: int,
    layout: ShardLayout,
    discount: float,
    folder: str,
    tables: str,
) -> LanguageModel:
    """Count and smooth the lower-order n-grams with joins, then send them to the shards with the highest order."""
    parts = _split_shards_by_pass(
        layout.shards, _estimate_num_passes(size, _MOST_PASSES)
    )
    # With multiple passes, the materialized n-grams get a dedicated scan so that they are counted only once.
    scans = parts if len(parts) == 1 else [range(0), *parts]
    chunk_counts = {
        part: _count_ngrams_per_chunk(texts, layout, part, with_tabled=part == scans[0])
        for part in scans
    }
    with temporary_folder(texts.sparkSession, "ngram-counts") as counts_path:
        counts = _count_tabled(chunk_counts[scans[0]], layout, discount, counts_path)
        model = _build_model_from_counts(
            layout, folder, counts.where("length = 1"), "n"
        )
        terms = _compute_tabled_terms(counts, model, discount, tables)
    for part in parts:
        highest_order = _assign_shards(
            chunk_counts[part].where(col("length") > model.tabled), model.order, model
        )
        rows = union_all(
            [terms.where(col("shard").between(part[0], part[-1])), highest_order]
        ).fillna(0)
        _write_tries(rows, model, partial(_build_trie_from_terms, model, discount))
    return model


def _count_tabled(
    chunk_counts: DataFrame, layout: ShardLayout, discount: float, folder: str
) -> DataFrame:
    """Return the count ``n`` and target ``shards`` of every word and every materialized n-gram above the discount."""
    group_keys = ["length", *_word_columns(layout.tabled)]
    by_shard = (
        chunk_counts.where(col("length") <= layout.tabled)
        .groupBy(*group_keys, "shard")
        .agg(F.sum("n").alias("n"))
    )
    by_shard = store(by_shard, "counts", folder)
    is_salted = (col("length") == layout.tabled) & (layout.lanes_of(col("w1")) > 1)
    merged = (
        by_shard.where(is_salted)
        .groupBy(group_keys)
        .agg(F.sum("n").alias("n"), collect_list("shard").alias("shards"))
    )
    unsalted = by_shard.where(~is_salted).select(
        *group_keys, "n", array("shard").alias("shards")
    )
    return unsalted.union(store(merged, "merged", folder)).where(
        (col("length") == 1) | (col("n") > discount)
    )


def _compute_tabled_terms(
    counts: DataFrame, model: LanguageModel, discount: float, tables: str
) -> DataFrame:
    """Return, per ``shard``, its required suffixes and the ``weight`` of each materialized n-gram.

    A context gets an additional row for its backoff weight. The ``weight`` of a suffix is its probability.
    """
    lower_order = counts.where("length = 1").select(
        "w0", "n", model.word_probability(col("n")).alias("p")
    )
    lower_order = store(lower_order, "words", tables)
    unigram_weight = when(col("w0") != START_KEY, log10("p"))
    # A start token row with no weight ensures that every shard writes a file, even if it has no data.
    start = counts.sparkSession.range(0, 1, 1, 1).selectExpr(f"{START_KEY}L AS w0")
    terms = [
        _assign_shards(start, 1, model),
        _assign_shards(
            lower_order.select("w0", "n", unigram_weight.alias("weight")), 1, model
        ),
    ]
    for length in range(2, model.tabled + 1):
        word_columns = _word_columns(length)
        suffix_keys, context_keys = word_columns[:-1], word_columns[1:]
        ngrams = counts.where(col("length") == length).select(
            *word_columns, "n", "shards"
        )
        discounted = col("n") - discount

        discounted_sums = (
            ngrams.groupBy(context_keys)
            .agg(F.sum(discounted))
            .toDF(*suffix_keys, "given")
        )
        contexts = discounted_sums.join(lower_order, suffix_keys).selectExpr(
            *suffix_keys, "n AS total", "n - given AS reserve"
        )
        contexts = store(contexts, f"contexts-{length}", tables)
        terms.append(
            _assign_shards(
                contexts.selectExpr(*suffix_keys, "log10(reserve / total) AS weight"),
                length - 1,
                model,
            )
        )

        suffixes = lower_order.selectExpr(*suffix_keys, "p AS p_ending")
        # The joined statistics have low cardinality, so they take less space than the values derived from them.
        joined = union_all(
            store(
                union_all(_split_skewed_join(part, suffixes, suffix_keys)),
                f"joined-{length}-{i}",
                tables,
            )
            for i, part in enumerate(
                _split_skewed_join(
                    ngrams,
                    contexts.toDF(*context_keys, "total", "reserve"),
                    context_keys,
                )
            )
        )
        backoff = col("reserve") * col("p_ending")
        lower_order = joined.withColumn("p", (discounted + backoff) / col("total"))
        weight = log10(1 + discounted / backoff).cast("float").alias("weight")
        terms.append(
            _assign_shards(joined.select(*word_columns, weight), length, model)
        )

    if model.order > model.tabled:
        last, *preceding = _word_columns(model.tabled)
        suffixes = lower_order.where(col(preceding[-1]) != START_KEY)
        suffixes = suffixes.select(
            *preceding, last, lit(_SUFFIX), "p", explode("shards")
        )
        terms.append(
            suffixes.toDF(
                *_word_columns(len(preceding)),
                f"w{model.tabled}",
                "length",
                "weight",
                "shard",
            )
        )
    return union_all(terms)


def _split_skewed_join(
    ngrams: DataFrame, stats: DataFrame, join_keys: list[str]
) -> list[DataFrame]:
    """Return a join as parts to union. With a single key, the bounded common words are broadcast to avoid a shuffle."""
    if len(join_keys) > 1:
        return [lookup_join(ngrams, stats, join_keys, "inner")]
    # Common word keys differ only in their highest bits, which Spark's hash table for long keys ignores.
    is_common = col(join_keys[0]) % 2 == 0
    word_rank = shiftright(join_keys[0], PLACE_SHIFT)
    broadcast_stats = broadcast(
        stats.where(is_common).withColumn("place", word_rank).drop(*join_keys)
    )
    common = (
        ngrams.where(is_common)
        .withColumn("place", word_rank)
        .join(broadcast_stats, "place")
        .drop("place")
    )
    return [ngrams.where(~is_common).join(stats.where(~is_common), join_keys), common]


def _assign_shards(terms: DataFrame, length: int, model: LanguageModel) -> DataFrame:
    """Add ``length`` and ``shard`` columns. Replicate a unigram to all its lanes, and the start token to all shards."""
    word = col("w0")
    terms = terms.withColumn("length", lit(length))
    if length > 1:
        return terms.withColumn("shard", model.shard_of(word, col("w1")))
    lanes = when(word == START_KEY, model.shards).otherwise(model.lanes_of(word))
    by_lane = terms.withColumn("lane", explode(sequence(lit(0), lanes - 1)))
    return by_lane.withColumn(
        "shard", (model.shard_of(word, lit(0)) + col("lane")) % model.shards
    ).drop("lane")


def _build_trie_from_terms(
    model: LanguageModel, discount: float, _: int, batches: Iterator[pa.RecordBatch]
) -> Trie:
    """Build a shard's trie from its precomputed terms and the per-chunk counts of its highest-order n-grams."""
    word_columns = _word_columns(model.order)

    def concat_columns(batches: list[pa.RecordBatch], *names: str) -> list[np.ndarray]:
        return [
            np.concatenate([batch[name].to_numpy() for batch in batches])
            for name in names
        ]

    def aggregate_counts(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
        keys, totals = count_ngrams(
            concat_columns(counts, *word_columns), *concat_columns(counts, "n")
        )
        return pa.record_batch([*keys, totals], names=[*word_columns, "n"])

    terms, suffixes, counts = [], [], []
    for batch in batches:
        lengths = batch["length"].to_numpy()
        terms.append(batch.filter((lengths != _SUFFIX) & (lengths <= model.tabled)))
        suffixes.append(batch.filter(lengths == _SUFFIX))
        counts.append(batch.filter(lengths > model.tabled))
        if sum(map(len, counts[1:])) > _BUFFER_ROWS:
            counts = [aggregate_counts(counts)]
    if model.order > model.tabled:
        terms.append(
            _smooth_highest_order(
                aggregate_counts(counts), pa.Table.from_batches(suffixes), discount
            )
        )
    return Trie.build(
        concat_columns(terms, *word_columns),
        *concat_columns(terms, "length", "weight", "n"),
    )


def _smooth_highest_order(
    ngrams: pa.RecordBatch, suffixes: pa.Table, discount: float
) -> pa.RecordBatch:
    """Compute the terms of a shard's highest-order n-grams and their contexts, whose successors are all local."""
    *word_columns, _ = ngrams.column_names
    *keys, counts = (column.to_numpy() for column in ngrams.columns)
    context_ids = unique_with_inverse(hash_ngrams(keys[:-1]))[1]
    discounted = np.maximum(counts - discount, 0)
    totals = np.bincount(context_ids, counts)
    reserves = totals - np.bincount(context_ids, discounted)
    unpruned = np.flatnonzero(discounted)

    # The second-to-last word of a path is the n-gram's first word, which is not part of its suffix.
    suffix_keys = [*word_columns[:-2], word_columns[-1]]
    suffix_hashes, lookup_hashes = (
        hash_ngrams([rows[name].to_numpy() for name in suffix_keys])
        for rows in (suffixes, ngrams)
    )
    p_suffix = (
        suffixes["weight"]
        .take(pc.index_in(lookup_hashes[unpruned], pa.array(suffix_hashes)))
        .to_numpy()
    )
    weights = np.log10(
        1 + discounted[unpruned] / (reserves[context_ids[unpruned]] * p_suffix)
    ).astype(np.float32)

    context_rows = _find_representative_indices(context_ids)
    weighted_contexts = np.flatnonzero(reserves < totals)
    rows = np.append(unpruned, context_rows[weighted_contexts])
    stats = {
        "length": np.repeat(
            [len(word_columns), len(word_columns) - 1],
            [len(unpruned), len(weighted_contexts)],
        ),
        "weight": np.append(weights, np.log10(reserves / totals)[weighted_contexts]),
        "n": np.zeros_like(rows),
    }
    return pa.record_batch(
        {name: column[rows] for name, column in zip(word_columns, keys)} | stats
    )


def _find_representative_indices(group_ids: np.ndarray) -> np.ndarray:
    """Return the index of one element of each group."""
    positions = np.empty(group_ids.max(initial=-1) + 1, np.int64)
    positions[group_ids] = np.arange(len(group_ids))
    return positions


def _score(texts: DataFrame, model: LanguageModel, num_positions: float) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in _request_columns(model.order))
    requests = texts.mapInArrow(partial(_build_lookup_requests, model), schema)
    bands = min(model.shards, max(_BANDS, math.ceil(model.shards / _BAND_SHARDS)))
    blocks = math.ceil(num_positions / bands / _TILE_REQUESTS)
    # Any task can open any shard, so a hot shard's load is distributed across the tiles of all blocks.
    tile = (
        floor(hash_to_uniform("block") * blocks) * bands
        + _get_lookup_shard(model, *map(col, requests.columns[1:])) % bands
    )
    partial_sums = requests.repartitionById(
        blocks * bands, tile.cast("int")
    ).mapInArrow(
        partial(_process_lookup_requests, model),
        "id long, n_tokens long, n_known long, base_score double, quanta long",
    )
    totals = [F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score")]
    return partial_sums.groupBy("id").agg(
        *totals, (F.sum("quanta") * QUANTUM).alias("score")
    )


def _get_lookup_shard(
    model: LanguageModel, word: Numbers, prev_word: Numbers, *other_words: Numbers
) -> Numbers:
    """Return the shard to query for a path. The start token is in every shard, so it is routed with the first token."""
    *_, first_token = prev_word, *other_words
    if isinstance(word, Column):
        return when(word == START_KEY, model.shard_of(first_token, word)).otherwise(
            model.shard_of(word, prev_word)
        )
    shards = model.shard_of(word, prev_word)
    starts = np.flatnonzero(word == START_KEY)
    shards[starts] = model.shard_of(first_token[starts], word[starts])
    return shards


def _build_lookup_requests(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per token position, containing the text id and the position's trie path."""
    common_word_index = build_common_word_index(model.common_words)
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            tokens = Tokens.of(batch["text"][chunk], model.order, common_word_index)
            ids = batch["id"][chunk].to_numpy().repeat(tokens.sizes + 2)
            keys = tokens.keys_at(tokens.beginnings(1), model.path)
            # No path continues past a start token, so its last key can hold the first token for any model order.
            keys[-1][keys[0] == START_KEY] = tokens.keys[tokens.starts + 1]
            yield from pa.table(
                [ids, *keys], names=_request_columns(model.order)
            ).to_batches(_BATCH_ROWS)


def _process_lookup_requests(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up a tile's requests shard by shard, and aggregate the results per text."""
    buffers = defaultdict(list)
    ids = []
    num_requests = 0
    num_runs = 0
    for columns in _coalesce_batches(
        np.array([column.to_numpy() for column in batch.columns]) for batch in batches
    ):
        # A text's requests are contiguous, so store one id per run and buffer each request with its run index.
        offsets = find_run_offsets(columns[0])
        ids.append(columns[0, offsets[:-1]])
        columns[0] = sizes_to_segment_ids(np.diff(offsets)) + num_runs
        for shard, chunk in _split_by_shard(
            columns, _get_lookup_shard(model, *columns[1:])
        ):
            buffers[shard].append(chunk)
        num_requests = num_requests + columns.shape[1]
        num_runs = num_runs + len(ids[-1])
        if num_requests > _HELD_REQUESTS:
            yield _flush_partial_sums(model, buffers, np.concatenate(ids))
            ids, num_requests, num_runs = [], 0, 0
    if num_requests:
        yield _flush_partial_sums(model, buffers, np.concatenate(ids))


def _flush_partial_sums(
    model: LanguageModel, buffers: dict[int, list[np.ndarray]], ids: np.ndarray
) -> pa.RecordBatch:
    """Drain all requests from ``buffers``, and return one row of partial sums per text."""
    unique_ids, run_to_text = unique_with_inverse(ids.view(np.uint64))
    dtypes = {
        "n_tokens": np.int64,
        "n_known": np.int64,
        "base_score": float,
        "quanta": np.int64,
    }
    sums = {name: np.zeros(len(unique_ids), dtype) for name, dtype in dtypes.items()}
    for shard in sorted(buffers):
        requests = np.hstack(buffers.pop(shard))
        trie = Trie.mapped(model.shard_file(shard)).ready_for(requests.shape[1])
        for chunk in np.array_split(
            requests, math.ceil(requests.shape[1] / _LOOKED_UP_AT_ONCE), axis=1
        ):
            text_indices = run_to_text[chunk[0]]
            for total, values in zip(sums.values(), _look_up(model, trie, chunk[1:])):
                np.add.at(total, text_indices, values.astype(total.dtype, copy=False))
    return pa.record_batch({"id": unique_ids.view(np.int64)} | sums)


def _look_up(model: LanguageModel, trie: Trie, keys: np.ndarray) -> list[np.ndarray]:
    """Return the token flag, in-vocabulary flag, base score and quantized score for each column of ``keys``."""
    paths = trie.word_numbers(keys.ravel()).reshape(keys.shape)
    is_token = keys[0] != START_KEY

    unique_words, inverse = rank_word_keys(paths[0] - ABSENT)
    unique_words += ABSENT
    is_present = unique_words != ABSENT
    counts = np.zeros(len(unique_words))
    counts[is_present] = trie.word_counts(unique_words[is_present])
    is_known = counts > 0
    base_scores = np.log10(model.word_probability(counts))
    quanta = np.floor(base_scores / QUANTUM).astype(np.int64)
    quanta[is_known] = trie.levels[0].weights[unique_words[is_known]]
    return [
        is_token,
        is_token & is_known[inverse],
        is_token * base_scores[inverse],
        quanta[inverse] + trie.path_weights(paths.T),
    ]
