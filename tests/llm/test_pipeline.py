import random

import pytest

import corpus_pipeline
from loadproof.llm.frames import store
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_rows, write_tables

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(1)
    clean_rows = [
        (n, prose(rng, 120, lang), lang, f"site-{lang}")
        for n, lang in enumerate(["aa"] * 240 + ["bb"] * 60)
    ]
    clean_rows += [(300, prose(rng, 120), None), (301, prose(rng, 3000), "aa")]
    # Synthetic spam, and prose-like text in a script that neither language uses.
    low_quality_rows = [
        (400 + n, " ".join(f"BUY{n}{k}!! $$$" for k in range(30)), "aa")
        for n in range(20)
    ] + [(420, None, None)]
    unknown_lang_rows = [(500, "Жил был кот у моря и пел.", None)]
    duplicate_rows = [
        (600 + n, clean_rows[0][1] + " ka" * n, "aa") for n in range(10)
    ] + [clean_rows[1], (None, clean_rows[2][1], "aa")]
    docs = with_conflicting_columns(
        make_df(
            spark,
            CORPUS_SCHEMA,
            clean_rows + low_quality_rows + unknown_lang_rows + duplicate_rows,
        )
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = store(stage(spark, docs, ""), name)
        assert docs.columns == input_df.columns and docs.exceptAll(input_df).isEmpty()
        ids_by_stage[name] = collect_rows(docs.select("doc_id"))
    assert_rows_equal(
        ids_by_stage["quality"],
        [row[:1] for row in clean_rows + unknown_lang_rows + duplicate_rows],
    )
    assert_rows_equal(
        ids_by_stage["language"], [row[:1] for row in clean_rows + duplicate_rows]
    )
    assert_rows_equal(ids_by_stage["near_duplicates"], [row[:1] for row in clean_rows])
    lang_counts = dict(collect_rows(docs.groupBy("lang").count()))
    assert (
        lang_counts["aa"] / 240 == pytest.approx(0.58, abs=0.1)
        and lang_counts["bb"] / 60 > 0.85
    )

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    complete_docs = (
        packed_df.groupBy("doc_id", "doc_tokens")
        .sum("length")
        .where("`sum(length)` = doc_tokens")
    )
    assert_rows_equal(complete_docs.select("doc_id"), ids_by_stage["mixing"])


def test_mixing_downsamples_dominant_source_when_texts_are_identical(spark):
    text = prose(random.Random(1), 20)
    docs = make_df(
        spark,
        CORPUS_SCHEMA,
        [
            (n, text, "aa", source)
            for n, source in enumerate(["hot"] * 800 + ["a", "b"] * 100)
        ],
    )
    source_counts = dict(
        collect_rows(corpus_pipeline.mix(spark, docs, "").groupBy("source").count())
    )
    assert source_counts == {"hot": pytest.approx(400, rel=0.15), "a": 100, "b": 100}


@pytest.mark.parametrize("sources", [["a"], ["a", "b"], [None]])
def test_mixing_keeps_all_documents_when_corpus_matches_targets(spark, sources):
    rng = random.Random(1)
    docs = make_df(
        spark,
        CORPUS_SCHEMA,
        [(n, prose(rng, 20), "aa", source) for n, source in enumerate(sources * 50)],
    )
    assert_rows_equal(corpus_pipeline.mix(spark, docs, ""), collect_rows(docs))


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert_rows_equal(
        corpus_pipeline.run(
            spark, write_tables(tmp_path, {"documents": CORPUS_SCHEMA}, {})
        ),
        [],
    )
