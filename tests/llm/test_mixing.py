import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from loadproof.llm import mixing
from loadproof.llm.mixing import (
    UNLABELLED,
    MixTargets,
    apply_mixture,
    fit_mixture,
    fit_rates,
    train_domain_classifier,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan, make_df, collect_rows

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"


def make_soft_label_corpus(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 600)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 600)
    rows = zip(range(600), token_counts.tolist(), posteriors.tolist())
    return (
        make_df(spark, "id long, n_tokens long, posterior array<double>", rows),
        token_counts[:, None] * posteriors,
    )


def test_expected_token_counts_meet_targets_with_soft_labels(spark):
    df, domain_tokens = make_soft_label_corpus(spark)
    mixture = fit_rates(
        df, ["a", "b", "c"], MixTargets({"a": 2, "b": 1, "c": 1}, size=0.4, max_rate=3)
    )
    rates = np.array(
        [rate for _, rate in sorted(collect_rows(mixture.rates.select("id", "rate")))]
    )
    assert rates @ domain_tokens == pytest.approx(
        domain_tokens.sum() * np.array([0.2, 0.1, 0.1]), rel=0.005
    )
    assert rates @ domain_tokens == pytest.approx(
        list(mixture.expected_tokens.values())
    )
    assert 0 <= rates.min() < rates.max() <= 3


def test_infeasible_targets_give_near_optimal_rates_within_bounds(spark):
    df, domain_tokens = make_soft_label_corpus(spark)
    mixture = fit_rates(
        df, ["a", "b", "c"], MixTargets({"c": 1}, size=0.15, max_rate=2)
    )
    rates = np.array(
        [rate for _, rate in sorted(collect_rows(mixture.rates.select("id", "rate")))]
    )
    target_tokens = np.array(list(mixture.target_tokens.values()))
    optimal_rates = np.ones(600)

    def compute_loss(candidate_rates):
        return (
            (candidate_rates @ domain_tokens - target_tokens) ** 2
            / domain_tokens.sum(axis=0)
        ).sum()

    for row in np.tile(np.arange(600), 30):
        scaled = domain_tokens[row] / domain_tokens.sum(axis=0)
        optimal_rates[row] = np.clip(
            optimal_rates[row]
            - scaled
            @ (optimal_rates @ domain_tokens - target_tokens)
            / (scaled @ domain_tokens[row]),
            0,
            2,
        )
    assert (rates.min(), rates.max()) == (0, 2)
    assert compute_loss(rates) - compute_loss(optimal_rates) < 0.002 * compute_loss(
        np.ones(600)
    )


def test_inferred_size_is_largest_feasible_ignoring_negligible_domains():
    weighted_targets = MixTargets({"a": 2, "b": 1, "empty": 1}, size=None, max_rate=1)
    assert weighted_targets.tokens({"a": 900, "b": 100, "c": 50, "empty": 0}) == {
        "a": 200,
        "b": 100,
        "c": 0,
        "empty": 0,
    }
    temperature_targets = MixTargets(temperature=1.5, size=None, max_rate=1)
    assert temperature_targets.tokens(
        {"a": 8e6, "b": 1e6, "stray": 10}
    ) == pytest.approx({"a": 4e6, "b": 1e6, "stray": 10})
    assert temperature_targets.tokens({"a": 0}) == {"a": 0}


def test_downsamples_dominant_source_and_upsamples_rare_source_without_python_udfs(
    spark, monkeypatch
):
    plans, original_store = [], mixing.store
    monkeypatch.setattr(
        mixing,
        "store",
        lambda df, name: plans.append(get_executed_plan(df))
        or original_store(df, name),
    )
    rng = random.Random(1)
    sources = ["aa"] * 900 + ["bb"] * 300
    rows = [
        (n, prose(rng, 30, source), source if n % 2 else None)
        for n, source in enumerate(sources)
    ]
    rows += [(2000, None, "aa"), (2001, " ", None), (None, "kalo", "aa"), rows[0]]
    documents = with_conflicting_columns(make_df(spark, LABELLED_SCHEMA, rows))

    mixture = fit_mixture(
        documents,
        train_domain_classifier(documents, "source"),
        MixTargets({"aa": 3, "bb": 5}),
    )
    mixed_df = apply_mixture(documents, mixture)
    assert_rows_equal(mixed_df.distinct().exceptAll(documents), [])
    source_counts = dict(
        collect_rows(
            mixed_df.where("doc_id < 2000").groupBy(col("doc_id") >= 900).count()
        )
    )
    assert source_counts == pytest.approx({False: 450, True: 750}, rel=0.08)
    edge_cases_df = mixture.rates.where("doc_id IN (0, 2000, 2001)").selectExpr(
        "doc_id", "n_tokens", "round(posterior.aa, 3)"
    )
    assert_rows_equal(edge_cases_df, [(0, 60, 1), (2000, 0, 0.5), (2001, 0, 0.5)])
    assert not re.findall(
        "Python|Pandas|Arrow", "".join([*plans, get_executed_plan(mixed_df)])
    )


def test_unlabelled_and_empty_tables(spark):
    unlabelled_df = make_df(spark, LABELLED_SCHEMA, [(1, "word " * 300_000, None)])
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    classifier = train_domain_classifier(unlabelled_df, "source")
    assert_rows_equal(
        fit_mixture(unlabelled_df, classifier).rates,
        [(1, 300_000, [(UNLABELLED, 1)], 1, 1)],
    )
    assert_rows_equal(
        apply_mixture(
            empty_df, fit_mixture(empty_df, train_domain_classifier(empty_df, "source"))
        ),
        [],
    )
    with pytest.raises(ValueError, match="does not know"):
        fit_mixture(unlabelled_df, classifier, MixTargets({"books": 1}))


def test_known_labels_restrict_candidate_domains(spark):
    rng = random.Random(1)
    labelled_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [
            (n, prose(rng, 2000, source), source)
            for n, source in enumerate(["aa", "bb"])
        ],
    )
    text = prose(rng, 200, "aa")
    rows = [
        (1, text, "bb"),
        (2, text, None),
        (3, text, "new"),
        (4, text, "aa"),
        (4, text, "bb"),
        (5, None, "bb"),
    ]
    classifier = train_domain_classifier(labelled_df, "source")
    rates = fit_mixture(
        make_df(spark, LABELLED_SCHEMA, rows), classifier, domain_column="source"
    ).rates
    assert_rows_equal(
        rates.selectExpr("doc_id", "round(posterior.aa, 3)"),
        [(1, 0), (2, 1), (3, 1), (4, 1), (5, 0)],
    )


def test_label_uncertainty_shifts_posterior_towards_more_likely_domain(spark):
    log_likelihoods = spark.range(mixing.BUCKETS).selectExpr(
        "id AS bucket", "ln(1) AS log_0", "ln(5) AS log_1"
    )
    rows = [
        (1, "word", "aa"),
        (2, "word " * 4, "aa"),
        (3, "word", "bb"),
        (4, "", "aa"),
        (5, "word", None),
    ]
    texts = make_df(spark, "id long, text string, label string", rows)
    posteriors = mixing.compute_domain_posteriors(
        texts, mixing.DomainClassifier(["aa", "bb"], log_likelihoods), doubt=0.2
    )
    probabilities = [
        prob
        for _, prob in sorted(collect_rows(posteriors.selectExpr("id", "posterior[0]")))
    ]
    assert probabilities == pytest.approx([1 / 2, 1 / 7, 0, 1, 1 / 6], abs=1e-6)
