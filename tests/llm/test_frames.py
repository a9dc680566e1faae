from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loadproof.llm import words
from loadproof.llm.frames import annotate, balanced_sample
from tests.support import assert_rows_equal, collect_rows


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \t\n\v\f\r\x1c\xa0\0aé😀"), min_size=1))
def test_split_words_splits_only_on_ascii_whitespace(texts):
    result = words.split_words(pa.array(["skipped", *texts])[1:])
    tokens = [
        word.encode() for word in result.vocabulary.take(result.codes).to_pylist()
    ]
    assert [tokens[a:b] for a, b in zip(result.offsets, result.offsets[1:])] == [
        text.encode().split() for text in texts
    ]


def test_annotate_processes_full_texts_regardless_of_chunk_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(words, "CHUNK_BYTES", 50)
    df = spark.range(40, numPartitions=2).selectExpr(
        "id", "if(id > 0, repeat('a ', id), NULL) AS text"
    )
    # Add a synthetic row with deliberately invalid UTF-8.
    df = df.union(spark.sql("SELECT 2, CAST(X'FF2061' AS string)"))
    word_counts_df = annotate(
        df, "text", "n long", lambda texts: [words.split_words(texts).sizes]
    )
    assert_rows_equal(
        word_counts_df.select("id", "n"), [(n, n) for n in [*range(40), 2]]
    )


def test_balanced_sample_respects_limits_and_keeps_all_rare_label_rows(spark):
    label_expr = "CASE WHEN id < 20 THEN 'rare' WHEN id < 2000 THEN 'some' WHEN id < 30000 THEN 'hot' END AS label"
    candidates_df = spark.range(31_000).selectExpr(
        "id", label_expr, "if(id = 5000, 1000000, 10) AS bytes"
    )
    sample = collect_rows(balanced_sample(candidates_df, 420, 10_000))
    counts = Counter(label for _, label, _ in sample)
    assert (
        len(sample) == 420
        and counts["rare"] == 20
        and np.allclose([counts["some"], counts["hot"]], 200, atol=40)
    )
    assert_rows_equal(
        balanced_sample(candidates_df.repartition(5), 420, 10_000), sample
    )
    assert balanced_sample(candidates_df, 420, 1005).count() == 100
