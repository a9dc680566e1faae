import random

import numpy as np
import pytest
from loadproof.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from loadproof.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, with_conflicting_columns, words
from tests.support import assert_rows_equal, make_df, collect_rows


def make_spam(rng, spam_type):
    """Generate synthetic spam: all caps (0), symbols (1), a navigation menu (2) or repeated words (3)."""
    sampled_words = words(rng, 40)
    return " ".join(
        [f"{word.upper()}!!", f"{word}$$$", f"{word} |", f"{word} " * 8][spam_type]
        for word in sampled_words
    )


def test_label_model_recovers_labeller_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    is_good = rng.random((60_000, 1)) < 0.7
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.99, 0.6])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.4, 0.6])
    votes = np.where(
        (rng.random((60_000, 5)) < np.where(is_good, accuracy_on_good, accuracy_on_bad))
        == is_good,
        GOOD,
        BAD,
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert np.hstack(model) == pytest.approx(
        np.hstack([0.7, accuracy_on_bad, accuracy_on_good]), abs=0.02
    )
    assert ((model.posterior(votes) > 0.5) == is_good.T).mean() > (
        (votes.sum(axis=1) >= 0) == is_good.T
    ).mean()


def test_drops_low_quality_rows_and_leaves_other_rows_unchanged(spark):
    rng = random.Random(1)
    clean_rows = [(n, prose(rng, rng.choice([1, 3, 30, 200]))) for n in range(150)] + [
        (150, prose(rng, 200_000))
    ]
    clean_rows += [clean_rows[0], (None, prose(rng, 50))]
    trailing_spam_text = prose(rng, 3000) + " ".join(
        make_spam(rng, 1) for _ in range(500)
    )
    low_quality_texts = [
        *(make_spam(rng, n % 4) for n in range(40)),
        trailing_spam_text,
        None,
        "",
        " \n",
    ]
    documents = with_conflicting_columns(
        make_df(
            spark, DOCUMENT_SCHEMA, [*clean_rows, *enumerate(low_quality_texts, 200)]
        )
    )

    filtered_df = drop_low_quality(
        documents, train_quality_model(documents, sample_rows=120)
    )
    assert filtered_df.columns == documents.columns
    assert_rows_equal(
        filtered_df,
        with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, clean_rows)),
    )


@pytest.mark.parametrize("size", [0, 1, 100])
def test_model_trained_on_clean_corpus_rejects_only_blank_texts(spark, size):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(100)]
    model = train_quality_model(
        make_df(spark, DOCUMENT_SCHEMA, enumerate([" ", *texts][:size]))
    )
    scores = dict(
        collect_rows(
            score_quality(
                make_df(spark, DOCUMENT_SCHEMA, enumerate([None, *texts])), model
            ).drop("text")
        )
    )
    assert scores.pop(0) == 0 and all(0.5 < score <= 1 for score in scores.values())
    assert_rows_equal(score_quality(make_df(spark, DOCUMENT_SCHEMA, []), model), [])
