import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadproof.llm import language_model, ngram_trie, word_figures
from loadproof.llm import words as chunking
from loadproof.llm.elias_fano import EliasFano
from loadproof.llm.language_model import (
    LanguageModel,
    score_texts,
    train_language_model,
)
from loadproof.llm.ngram_keys import PLACE_SHIFT, Tokens, build_common_word_index
from loadproof.llm.ngram_trie import ABSENT, QUANTUM, Trie
from loadproof.session import default_settings
from tests.llm.corpus import DOCUMENT_SCHEMA, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_rows

NUMBERS = st.integers(0, 2**63 - 1) | st.integers(0, 300)


def tokens_of(text):
    return ["start", *(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    """Reference implementation of an n-gram model with interpolated absolute discounting."""

    def __init__(self, texts, order, discount):
        self.order = order
        self.discount = discount
        self.given = Counter()
        tokens_and_orders = (
            (tokens, n) for tokens in map(tokens_of, texts) for n in range(1, order + 1)
        )
        self.counts = Counter(
            tuple(tokens[i : i + n])
            for tokens, n in tokens_and_orders
            for i in range(len(tokens) - n + 1)
        )
        for ngram, count in self.counts.items():
            self.given[ngram[:-1]] += max(count - discount, 0)
        self.vocabulary = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != ("start",)
        ]
        self.total = sum(self.counts[word,] + 0.5 for word in self.vocabulary) + 0.5

    def probability(self, *ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / self.total
        context_count = self.counts[ngram[:-1]]
        lower_order_prob = self.probability(*ngram[1:])
        discounted_count = max(self.counts[ngram] - self.discount, 0)
        return (
            (
                discounted_count
                + (context_count - self.given[ngram[:-1]]) * lower_order_prob
            )
            / context_count
            if context_count
            else lower_order_prob
        )

    def score(self, text, order):
        tokens = tokens_of(text)
        ends = range(2, len(tokens) + 1)
        return sum(
            math.log10(self.probability(*tokens[max(end - order, 0) : end]))
            for end in ends
        )


@settings(deadline=None, database=None)
@given(
    st.lists(NUMBERS, max_size=400) | st.lists(st.integers(0, 300), min_size=200),
    st.lists(NUMBERS),
)
def test_elias_fano_lookups_match_sorted_array(values, extra_queries):
    values, queries = np.sort(np.array(values, np.int64)), np.array(
        values + extra_queries, np.int64
    )
    sequence = EliasFano.encode(values)
    positions, is_match = sequence.successor(queries)
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    assert positions.tolist() == np.searchsorted(values, queries).tolist()
    assert is_match.tolist() == [value in values for value in queries]


def test_memory_mapped_trie_is_compact_and_lookups_are_exact(tmp_path):
    rng = np.random.default_rng(0)
    ngrams = np.unique(rng.integers(60, size=(30_000, 3)), axis=0)
    queries = rng.integers(62, size=(5000, 3))
    weights = dict(zip(map(tuple, ngrams), rng.integers(1, 9000, len(ngrams))))
    log_weights = np.fromiter(weights.values(), int) * QUANTUM
    built_trie = Trie.build(
        list(ngrams.T << 40),
        np.full(len(ngrams), 3),
        log_weights,
        np.zeros(len(ngrams)),
    )
    assert built_trie.save((tmp_path / "trie").as_uri()) < 4 * len(ngrams)

    trie = Trie.mapped((tmp_path / "trie").as_uri())
    word_ids = trie.word_numbers(queries.ravel() << 40).reshape(-1, 3)
    assert (word_ids == np.where(queries < 60, queries, ABSENT)).all()
    assert trie.path_weights(word_ids).tolist() == [
        weights.get(tuple(ngram), 0) for ngram in queries
    ]
    assert not trie.levels[2].weights.flags.writeable


@pytest.mark.parametrize(("order", "discount"), [(3, 1.0), (4, 0.6)])
def test_scores_match_reference_model_within_quantisation_error(
    spark, monkeypatch, output, order, discount
):
    monkeypatch.setattr(chunking, "CHUNK_BYTES", 3000)
    # Allow only ten common words so that most words are hashed, as in a real corpus.
    monkeypatch.setattr(language_model, "PLACES", 13)
    rng = random.Random(2)

    def make_text(num_words, vocab_size):
        return " ".join(f"W{int(vocab_size ** rng.random())}" for _ in range(num_words))

    train_texts = [make_text(rng.randrange(40), 50) for _ in range(200)] + [
        None,
        "",
        "the same " * 5000,
        "É é",
        "É é",
    ]
    texts = [
        *train_texts[190:],
        *(make_text(20, 80).lower() for _ in range(30)),
        "\t\n",
        "a\xa0b",
    ]
    documents = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, [(None, text) for text in train_texts])
    )
    train_language_model(documents, order, discount, folder=output, shard_ngrams=500)
    model = LanguageModel.load(spark, output)
    reference = ReferenceModel(train_texts, order, discount)
    assert sum(
        reference.probability(b"w1", b"w2", word)
        for word in [*reference.vocabulary, "unseen"]
    ) == pytest.approx(1)
    assert len(list(Path(output).glob("trie-*"))) == model.shards > 1

    eval_df = with_conflicting_columns(
        make_df(
            spark,
            DOCUMENT_SCHEMA,
            [*enumerate(texts), (None, "no id"), (99, ""), (99, "")],
        )
    )
    *scored_rows, duplicate_id_row = sorted(collect_rows(score_texts(eval_df, model)))
    assert duplicate_id_row[:3] == (99, 2, 2)
    for text, (_, n_tokens, n_known, base_score, score) in zip(
        texts, scored_rows, strict=True
    ):
        tokens = tokens_of(text)[1:]
        assert (n_tokens, n_known) == (
            len(tokens),
            sum(reference.counts[token,] > 0 for token in tokens),
        )
        assert base_score == pytest.approx(reference.score(text, 1))
        assert (
            0
            <= reference.score(text, order) - score
            <= (n_tokens * order + 1) * QUANTUM
        )


def test_counts_requests_and_partial_sums_have_only_numeric_columns(spark, monkeypatch):
    documents = make_df(spark, DOCUMENT_SCHEMA, [(1, "a b a b")])
    arrow_outputs = []
    map_in_arrow = type(documents).mapInArrow
    monkeypatch.setattr(
        type(documents),
        "mapInArrow",
        lambda *args: arrow_outputs.append(map_in_arrow(*args)) or arrow_outputs[-1],
    )
    score_texts(documents, train_language_model(documents))

    assert {dtype for df in arrow_outputs for _, dtype in df.dtypes} == {
        "bigint",
        "double",
    }
    counts, requests, partial_sums = arrow_outputs
    assert_rows_equal(counts.groupBy("length").sum("n"), [(1, 6), (2, 5), (3, 4)])
    assert requests.count() == 6
    assert_rows_equal(
        partial_sums.groupBy("id").sum("n_tokens", "n_known"), [(1, 5, 5)]
    )


def test_empty_tables(spark):
    empty_df = make_df(spark, DOCUMENT_SCHEMA, [])
    model = train_language_model(empty_df)
    assert_rows_equal(score_texts(empty_df, model), [])
    assert_rows_equal(
        score_texts(make_df(spark, DOCUMENT_SCHEMA, [(1, "two words")]), model),
        [(1, 3, 0, 0, 0)],
    )


def test_multiple_passes_preserve_scores_and_highest_order_ngrams_are_stored_only_in_tries(
    spark, monkeypatch
):
    # Synthetic texts with a small vocabulary and one very frequent word, so trigrams far outnumber bigrams.
    rng = random.Random(3)
    vocabulary = ["the"] * 8 + [f"w{n}" for n in range(25)]
    texts = [" ".join(rng.choices(vocabulary, k=300)) for _ in range(60)]
    documents = make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts, -30)))
    reference = ReferenceModel(texts, 3, 0.6)
    store_calls = []
    original_store = language_model.store

    def store_and_count(df, purpose, *args):
        stored_df = original_store(df, purpose, *args)
        store_calls.append((purpose, stored_df.count()))
        return stored_df

    monkeypatch.setattr(language_model, "store", store_and_count)
    single_pass_rows = sorted(
        collect_rows(
            score_texts(documents, train_language_model(documents)).drop("base_score")
        )
    )
    assert (
        max(row_count for _, row_count in store_calls)
        < sum(len(ngram) == 3 for ngram in reference.counts) / 4
    )

    store_calls.clear()
    monkeypatch.setattr(language_model, "_PASS_BYTES", 25_000)
    assert_rows_equal(
        score_texts(documents, train_language_model(documents, shard_ngrams=1000)).drop(
            "base_score"
        ),
        single_pass_rows,
    )
    assert [
        row_count for purpose, row_count in store_calls if purpose == "trie-sizes"
    ] == [5, 4, 3]
    assert (
        max(row_count for purpose, row_count in store_calls if purpose == "scores")
        < len(texts) / 2
    )
    assert [row[3] for row in single_pass_rows] == pytest.approx(
        [reference.score(text, 3) for text in texts], abs=904 * QUANTUM
    )


def test_bigram_scores_match_reference_model(spark):
    texts = ["a b a c", "b a", None, "c c c a b"]
    documents = make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))
    reference = ReferenceModel(texts[:3], 2, 0.6)
    scored_rows = sorted(
        collect_rows(
            score_texts(
                documents, train_language_model(documents.where("doc_id < 3"), order=2)
            )
        )
    )
    assert [row[4] for row in scored_rows] == pytest.approx(
        [reference.score(text, 2) for text in texts], abs=13 * QUANTUM
    )


def test_one_partial_sum_per_text_and_band_regardless_of_shard_and_task_count(
    spark, monkeypatch
):
    # Synthetic texts long enough to query nearly every shard.
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(200)) for _ in range(20)]
    documents = make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))
    reference = ReferenceModel(texts, 3, 0.6)
    model = train_language_model(documents, shard_ngrams=70)
    arrow_outputs = []
    map_in_arrow = type(documents).mapInArrow
    monkeypatch.setattr(
        type(documents),
        "mapInArrow",
        lambda *args: arrow_outputs.append(map_in_arrow(*args)) or arrow_outputs[-1],
    )
    monkeypatch.setattr(language_model, "_TILE_REQUESTS", 100)

    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 48)
    try:
        with default_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            scored_rows = sorted(collect_rows(score_texts(documents, model)))
            partial_sums = collect_rows(
                arrow_outputs[-1].selectExpr("id", "spark_partition_id()")
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)

    assert (
        max(Counter(doc_id for doc_id, _ in partial_sums).values())
        == 16
        < model.shards / 2
    )
    assert len({partition_id for _, partition_id in partial_sums}) == 3 * 16
    assert [row[4] for row in scored_rows] == pytest.approx(
        [reference.score(text, 3) for text in texts], abs=604 * QUANTUM
    )


def test_listed_word_bigrams_are_not_sent_to_shards_and_tries_are_unchanged(
    spark, monkeypatch, tmp_path
):
    # Synthetic texts with frequent and rare words, including a hot key that spans several lanes.
    rng = random.Random(5)
    texts = [
        " ".join(f"w{int(200 ** rng.random())}" for _ in range(100)) for _ in range(40)
    ] + [None, "w1"]
    documents = make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))
    write_tries = language_model._write_tries
    row_counts, tries = [], []

    def count_and_write(df, *args):
        row_counts.append(df.where("length IN (0, 2)").count())
        write_tries(df, *args)

    monkeypatch.setattr(language_model, "_write_tries", count_and_write)
    for max_listed in (0, 150):
        monkeypatch.setattr(word_figures, "MOST_LISTED", max_listed)
        assert (
            max(
                train_language_model(
                    documents, folder=str(tmp_path / str(max_listed))
                ).lanes
            )
            > 1
        )
        tries.append(
            [
                file.read_bytes()
                for file in sorted(tmp_path.glob(f"{max_listed}/trie-*"))
            ]
        )

    assert 0 < row_counts[1] < row_counts[0] / 2
    assert tries[0] == tries[1] != []


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aAbé \t\n\v\f\r\x00\x08\x0e\x1f\x85\xa0", "x" * 7])
        ).map("".join)
    )
)
def test_in_place_word_hashing_matches_string_hashing(texts):
    indexed_tokens = ["start", "end", "beyond", b"a", b"x" * 21]

    def get_expected_key(token):
        if token in indexed_tokens:
            return indexed_tokens.index(token) << PLACE_SHIFT
        return int(chunking.hash_strings(pa.array([token + b" "]))[0]) >> 1 | 1

    tokens = Tokens.of(
        pa.array(["skipped", *texts])[1:],
        2,
        build_common_word_index(pa.array(["a", "x" * 21])),
    )
    assert tokens.keys.tolist() == [
        get_expected_key(token)
        for text in texts
        for token in [*tokens_of(text), "beyond"]
    ]


def test_trigram_training_emits_few_unigram_and_bigram_rows(spark, monkeypatch):
    # Synthetic texts with no frequent words.
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(200)) for _ in range(10)]
    documents = make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))
    arrow_outputs = []
    map_in_arrow = type(documents).mapInArrow
    monkeypatch.setattr(
        type(documents),
        "mapInArrow",
        lambda *args: arrow_outputs.append(map_in_arrow(*args)) or arrow_outputs[-1],
    )
    model = train_language_model(documents)

    (counts,) = arrow_outputs
    assert_rows_equal(counts.groupBy("length").sum("n"), [(1, 20), (2, 20), (3, 2000)])
    assert (model.tokens, model.distinct_tokens) == (
        2010,
        len(ReferenceModel(texts, 3, 0.6).vocabulary),
    )


def test_scores_are_correct_with_few_listed_words_and_small_task_buffers(
    spark, monkeypatch
):
    # Synthetic texts with frequent and rare words.
    rng = random.Random(7)
    texts = [
        " ".join(f"w{int(300 ** rng.random())}" for _ in range(rng.randrange(60)))
        for _ in range(3000)
    ]
    documents = make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))
    reference = ReferenceModel(texts[100:], 3, 0.6)
    monkeypatch.setattr(word_figures, "MOST_LISTED", 5)
    monkeypatch.setattr(language_model, "PLACES", 40)
    model = train_language_model(documents.where("doc_id >= 100"), shard_ngrams=3000)

    def compute_scores():
        requests = language_model._build_lookup_requests(
            model, [pa.record_batch({"id": range(len(texts)), "text": texts})]
        )
        partial_sums = pa.Table.from_batches(
            language_model._process_lookup_requests(model, requests)
        )
        return (
            len(partial_sums),
            (
                np.bincount(partial_sums["id"], partial_sums["quanta"]) * QUANTUM
            ).tolist(),
        )

    row_count, decoded_scores = compute_scores()
    for text, score in zip(texts, decoded_scores, strict=True):
        assert (
            0
            <= reference.score(text, 3) - score
            <= (3 * len(text.split()) + 4) * QUANTUM
        )

    monkeypatch.setattr(language_model, "_HELD_REQUESTS", 1000)
    monkeypatch.setattr(language_model, "_LOOKED_UP_AT_ONCE", 700)
    monkeypatch.setattr(ngram_trie, "_NODES_PER_SEARCH", 0)
    small_buffer_row_count, search_scores = compute_scores()
    assert small_buffer_row_count > row_count == len(texts)
    assert search_scores == decoded_scores


def test_arrow_batches_are_limited_by_rows_unless_texts_exceed_byte_budget(
    spark, monkeypatch
):
    documents = spark.range(0, 5000, 1, 1).selectExpr(
        "if(id = 0, NULL, repeat('x', if(id < 4096, 1, 100))) AS text"
    )
    monkeypatch.setattr(language_model, "_BATCH_BYTES", 200_000)
    total_bytes, row_count, row_limit_conf = language_model._measure_corpus(
        documents, "text"
    )
    assert (total_bytes, row_count) == (94_495, 5000)
    assert list(map(int, row_limit_conf.values())) == [2048, 2**31 - 1]

    monkeypatch.setattr(language_model, "_BATCH_BYTES", 90_000)
    byte_limit_conf = language_model._measure_corpus(documents, "text")[2]
    assert (
        int(byte_limit_conf["spark.sql.execution.arrow.maxBytesPerBatch"])
        < 2 * chunking.CHUNK_BYTES
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**63 - 1), max_size=100), st.integers(0, 63))
def test_elias_fano_round_trip(values, dropped_bits):
    values = sorted(value >> dropped_bits for value in values)
    assert (
        EliasFano.encode(np.array(values, np.int64)).decoded().values.tolist() == values
    )
