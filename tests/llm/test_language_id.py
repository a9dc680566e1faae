import math
import random

import numpy as np
import pyarrow as pa
import pytest
from loadproof.llm.language_id import (
    identify_language,
    filter_by_language,
    train_language_profiles,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, collect_rows

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"


def test_scores_known_words_by_frequency_and_backs_off_to_longest_known_ngrams(spark):
    rows = [(1, "Ab, ab-ab cd", "x"), (2, "cd 42 ef", "y"), (3, "123", "z")]
    profiles = train_language_profiles(
        make_df(spark, LABELLED_SCHEMA, rows), longest_ngram=3
    )
    assert profiles.languages == ["x", "y"]
    expected = {
        "cd": [1 / 4, 1 / 2],
        "ab": [3 / 4, 0.1 / 4],
        # The only known trigram is " ab", which accounts for 3 of the 8 trigrams in the first language.
        "abq": [3 / 8, 0.1 / 8],
        # No trigram is known, so back off to bigrams. Only "ef" matches: 1 of the 6 in the second language.
        "qefq": [0.1 / 12, 1 / 6],
    }
    assert np.exp(profiles.word_scores(pa.array(list(expected)))) == pytest.approx(
        np.array(list(expected.values()))
    )
    assert profiles.identify(pa.array(["CD!"]))[1][0] == pytest.approx(2 / 3)


def test_identifies_language_from_full_text_and_returns_undetermined_without_letters(
    spark,
):
    rng = random.Random(1)
    rows = [
        (n, prose(rng, 60, language), language)
        for n, language in enumerate(["aa"] * 90 + ["bb"] * 10)
    ]
    rows += [
        rows[0],
        (200, None, "aa"),
        (201, prose(rng, 9, "bb"), None),
        (None, prose(rng, 9, "bb"), "aa"),
    ]
    profiles = train_language_profiles(
        with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows)), sample_rows=40
    )

    cases = [
        ("kakakakalomi", "aa"),
        ("SCHÜSCHÜWYQU", "bb"),
        (prose(rng, 5000) + prose(rng, 100_000, "bb"), "bb"),
    ]
    cases += [(text, "und") for text in (None, "", " \n", "12 + 3.5 😀", "́")]
    docs_df = with_conflicting_columns(
        make_df(
            spark, DOCUMENT_SCHEMA, [(n, text) for n, (text, _) in enumerate(cases)]
        )
    )
    actual = sorted(
        collect_rows(
            identify_language(docs_df, profiles).select(
                "doc_id", "lang_pred", "lang_score"
            )
        )
    )
    assert [language for _, language, _ in actual] == [
        language for _, language in cases
    ]
    assert [math.ceil(score) for _, _, score in actual] == [1] * 3 + [0] * 5
    assert profiles.identify(pa.array([""]))[0].to_pylist() == ["und"]
    assert_rows_equal(
        filter_by_language(docs_df, profiles, ["bb"]), docs_df.where("doc_id IN (1, 2)")
    )


def test_ties_break_alphabetically_and_empty_profiles_return_undetermined(spark):
    tied_df = make_df(spark, LABELLED_SCHEMA, [(1, "same", "q"), (2, "same", "p")])
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    output_cols = ["lang_pred", "lang_score"]
    assert_rows_equal(
        identify_language(tied_df, train_language_profiles(tied_df)).select(
            output_cols
        ),
        [("p", 0.5)] * 2,
    )
    empty_profiles = train_language_profiles(empty_df)
    assert_rows_equal(
        identify_language(tied_df, empty_profiles).select(output_cols), [("und", 0)] * 2
    )
    assert_rows_equal(identify_language(empty_df, empty_profiles), [])
