"""Resample a corpus to target domain weights using soft domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains. A document sampled at
``rate`` contributes ``rate * tokens * posterior`` to each domain's expected token count. Projected gradient descent
finds the non-negative sampling rates that minimise the squared error between those counts and their targets.

All per-document work uses native Spark expressions; only per-domain aggregates are collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log,
    map_from_arrays,
    pmod,
    split,
    struct,
    when,
)

from loadproof.llm.frames import (
    sample_labelled,
    store,
    select_id_and_text,
    hash_to_uniform,
)
from loadproof.operators.joins import lookup_join

# The classifier is broadcast, with a row for each bucket and a column for each domain: 35 MB at most.
# A set of domains must fit in a 64-bit mask.
BUCKETS, MOST_DOMAINS = 1 << 16, 64

# Fallback domain for a classifier trained without any labelled words.
UNLABELLED = "unlabelled"

_MAX_STEP_SIZE = 64

# The scarcest domains, up to this share of the total weight, are ignored when deriving the mixture size. Otherwise a
# single outlier document in its own domain would force most of the corpus to be dropped.
_OFF_DOMAIN_SHARE = 0.01


class DomainClassifier(NamedTuple):
    """Naive Bayes model over hashed words. ``log_<i>`` is the log frequency of each ``bucket`` in domain ``i``."""

    domains: list[str]
    table: DataFrame


@dataclass(frozen=True)
class MixTargets:
    """Targets for a mixture with ``size`` times the corpus's token count, split across domains by weight.

    Domains missing from ``weights`` get a target of zero. If ``weights`` is None, each domain is weighted by its
    token count raised to ``1 / temperature``, which flattens the distribution. Sampling rates are capped at
    ``max_rate``, and each domain's target is capped at what it can supply at that rate.

    If ``size`` is None, the largest size at which all domains can meet their targets is used, ignoring outlier and
    empty domains. With a ``max_rate`` of one, a corpus that already matches the weights is then kept in full.
    """

    weights: Mapping[str, float] | None = None
    temperature: float = 2.0
    size: float | None = 1.0
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        settings = [
            value
            for value in (self.temperature, self.size, self.max_rate)
            if value is not None
        ]
        if min(settings) <= 0 or min((self.weights or {}).values(), default=0) < 0:
            raise ValueError(
                "weights must not be negative, and the other settings must be positive"
            )

    def tokens(self, available: Mapping[str, float]) -> dict[str, float]:
        """Return each domain's target token count, given its expected token count in the corpus."""
        tempered = {
            domain: tokens ** (1 / self.temperature)
            for domain, tokens in available.items()
        }
        weights = tempered if self.weights is None else self.weights
        if unknown := weights.keys() - available.keys():
            raise ValueError(
                f"the classifier does not know the domains {sorted(unknown)}"
            )
        if self.size is None:
            tokens_per_weight = self._largest_unit(weights, available)
        else:
            tokens_per_weight = (
                self.size * sum(available.values()) / (sum(weights.values()) or 1)
            )
        return {
            domain: min(
                tokens_per_weight * weights.get(domain, 0),
                self.max_rate * available[domain],
            )
            for domain in available
        }

    def _largest_unit(
        self, weights: Mapping[str, float], available: Mapping[str, float]
    ) -> float:
        """Return the maximum feasible tokens per unit of weight, ignoring outlier and empty domains."""
        active_weights = {
            domain: weight
            for domain, weight in weights.items()
            if weight and available[domain]
        }
        outlier_budget = _OFF_DOMAIN_SHARE * sum(active_weights.values())
        for tokens_per_weight, weight in sorted(
            (available[domain] / weight, weight)
            for domain, weight in active_weights.items()
        ):
            outlier_budget -= weight
            if outlier_budget < 0:
                return self.max_rate * tokens_per_weight
        return 0.0


class Mixture(NamedTuple):
    """Fitted sampling ``rates``, with the target and expected token counts for each domain.

    ``rates`` has one row per id with ``n_tokens``, the ``posterior`` by domain, the ``rate``, and ``copies``: the
    rate after stochastic rounding, which is reproducible across runs.
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]


def train_domain_classifier(
    labelled_df: DataFrame,
    domain_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = 8000,
    sample_bytes: int = 16 << 20,
) -> DomainClassifier:
    """Train a classifier on at most ``sample_rows`` documents and ``sample_bytes`` bytes, split evenly by domain.

    Rows missing an id, domain or text are ignored. If no rows remain, the only domain is `UNLABELLED`.
    """
    texts = select_id_and_text(
        labelled_df,
        id_column,
        text_column,
        col(domain_column).cast("string").alias("label"),
    )
    words = _explode_word_buckets(
        sample_labelled(texts, sample_rows, sample_bytes)
    ).dropna()
    counts = store(words.groupBy("label", "bucket").count(), "domain-words")
    totals = dict(
        counts.groupBy("label")
        .sum("count")
        .orderBy("label")
        .limit(MOST_DOMAINS + 1)
        .collect()
    )
    if len(totals) > MOST_DOMAINS:
        raise ValueError(f"{domain_column} has more than {MOST_DOMAINS} values")
    totals = totals or {UNLABELLED: 1}

    # Smooth each domain's frequencies with the pooled ones, so an unseen word has the same penalty in every domain.
    pooled_freq = F.sum("count") / sum(totals.values())
    log_freqs = [
        log(
            F.sum(when(col("label") == domain, col("count")).otherwise(0)) / total
            + 0.1 * pooled_freq
        )
        for domain, total in totals.items()
    ]
    table = counts.groupBy("bucket").agg(
        *(log_freq.alias(f"log_{i}") for i, log_freq in enumerate(log_freqs))
    )
    return DomainClassifier(list(totals), table)


def compute_domain_posteriors(
    texts: DataFrame, classifier: DomainClassifier, doubt: float = 0.0
) -> DataFrame:
    """Return each ``id`` with its word count ``n_tokens`` and its ``posterior``, an array in domain order.

    A document's prior is uniform over the domains in its rows' ``label``, or over all domains if no label matches.
    ``doubt`` is the prior probability that the label is wrong, split across the other domains. Each of those is
    weighted only by how far its likelihood exceeds the label's, which keeps domains with similar vocabulary separate.
    """
    if not 0 <= doubt < 1:
        raise ValueError("the doubt must be at least 0 and below 1")
    label_position = array_position(lit(classifier.domains), col("label")).cast("int")
    label_mask = "if(place > 0, shiftleft(1L, place - 1), 0L) AS named"
    texts_with_mask = texts.withColumn("place", label_position).selectExpr(
        "id", "text", label_mask
    )
    # A document's words stay in one partition, so partial aggregation leaves one row per document to shuffle.
    words = _explode_word_buckets(texts_with_mask).join(
        broadcast(classifier.table), "bucket", "left"
    )
    log_likelihoods = ", ".join(
        f"ifnull(sum(log_{i}), 0)" for i in range(len(classifier.domains))
    )
    scored = words.groupBy("id").agg(
        count("bucket").alias("n_tokens"),
        bit_or("named").alias("named"),
        expr(f"array({log_likelihoods}) AS logs"),
    )
    # Words in a document are far from independent, so confidence grows only with the square root of the word count.
    sqrt_tokens = "sqrt(greatest(n_tokens, 1))"
    matches_label = "named = 0 OR bit_get(named, i) = 1"
    n_other_domains = f"greatest({len(classifier.domains)} - bit_count(named), 1)"
    prior_odds = (
        f"double('{doubt / (1 - doubt)}') * bit_count(named) / {n_other_domains}"
    )
    other_domain_score = f"ifnull(x + {sqrt_tokens} * ln({prior_odds} * -expm1(least(own - x, 0) / {sqrt_tokens})), double('-inf'))"
    scored = scored.withColumn(
        "own", expr(f"array_max(filter(logs, (x, i) -> {matches_label}))")
    )
    scored = scored.withColumn(
        "logs",
        expr(
            f"transform(logs, (x, i) -> if({matches_label}, x, {other_domain_score}))"
        ),
    )
    odds = f"transform(logs, x -> exp((x - array_max(logs)) / {sqrt_tokens})) AS odds"
    posterior = "aggregate(odds, 0D, (total, x) -> total + x, total -> transform(odds, x -> x / total)) AS posterior"
    return scored.selectExpr("id", "n_tokens", odds).selectExpr(
        "id", "n_tokens", posterior
    )


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: MixTargets = MixTargets(),
    id_column: str = "doc_id",
    text_column: str = "text",
    domain_column: str | None = None,
    doubt: float = 0.0,
) -> Mixture:
    """Classify each document and fit its sampling rate. Tokens are whitespace-separated words.

    If a row's ``domain_column`` holds a domain known to the classifier, that domain gets the entire prior, so domains
    with similar vocabulary are still mixed correctly. Other rows are classified by their text. For noisy labels, set
    ``doubt`` to the prior probability of a wrong label; the posterior then shifts toward better-fitting domains.

    Null or blank texts have no tokens and keep their prior. Rows without an id are dropped, and rows with the same id
    form one document. Long texts are not truncated, other columns are ignored, and empty input produces no rates.
    """
    label = (
        (col(domain_column) if domain_column else lit(None))
        .cast("string")
        .alias("label")
    )
    posteriors = compute_domain_posteriors(
        select_id_and_text(documents, id_column, text_column, label), classifier, doubt
    )
    mixture = fit_rates(store(posteriors, "posteriors"), classifier.domains, targets)
    return mixture._replace(rates=mixture.rates.withColumnRenamed("id", id_column))


def fit_rates(
    posteriors: DataFrame,
    domains: Sequence[str],
    targets: MixTargets,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> Mixture:
    """Fit sampling rates to the materialised output of `compute_domain_posteriors`, with one aggregation per step.

    The loss is the sum over domains of the squared residual divided by the available tokens. Dividing a document's
    gradient by its token count makes a step size of one safe: the rate changes by the posterior mean of the relative
    residuals, and is then clipped to its bounds. Larger Barzilai-Borwein steps are tried, and rejected if they do not
    improve the loss. Descent stops when the total absolute residual is within ``tolerance`` as a fraction of the total
    target, or when the loss plateaus because the targets cannot all be met.
    """

    def compute_expected_tokens(rate: Column) -> np.ndarray:
        weighted = posteriors.select(
            "posterior", (rate * col("n_tokens")).alias("tokens")
        )
        sums = weighted.selectExpr(
            *(f"ifnull(sum(tokens * posterior[{i}]), 0D)" for i in range(len(domains)))
        )
        return np.array(sums.first())

    totals = available = compute_expected_tokens(lit(1.0))
    target_tokens = targets.tokens(dict(zip(domains, available.tolist())))
    target_totals = np.array(list(target_tokens.values()))
    scale = 1 / np.maximum(available, 1)
    steps, step_size, last_loss = [], 1.0, np.inf
    for _ in range(max_steps):
        # Round so that the rates do not depend on Spark's floating-point summation order.
        step = np.round(step_size * scale * (target_totals - totals), 8).tolist()
        new_totals = compute_expected_tokens(
            _replay_rate_updates([*steps, step], targets.max_rate)
        )
        loss = scale @ (target_totals - new_totals) ** 2
        stalled = loss > last_loss * (1 - 10 * tolerance)
        if stalled and step_size > 1:
            step_size = 1.0
            continue
        steps.append(step)
        delta = new_totals - totals
        totals = new_totals
        last_loss = loss
        if (
            stalled
            or not delta.any()
            or np.abs(target_totals - totals).sum() <= tolerance * target_totals.sum()
        ):
            break
        step_size = np.clip(delta @ step / (scale @ delta**2), 1, _MAX_STEP_SIZE)

    rates = posteriors.withColumn(
        "rate", _replay_rate_updates(steps, targets.max_rate)
    ).withColumns(
        {
            "posterior": map_from_arrays(lit(list(domains)), "posterior"),
            "copies": floor(col("rate") + hash_to_uniform("copies")).cast("int"),
        }
    )
    return Mixture(rates, target_tokens, dict(zip(domains, totals.tolist())))


def apply_mixture(
    documents: DataFrame, mixture: Mixture, id_column: str = "doc_id"
) -> DataFrame:
    """Repeat each row, unchanged, according to the mixture's ``copies`` for its id."""
    rows = documents.select(col(id_column).alias("id"), struct("*").alias("row"))
    copy_counts = mixture.rates.where("copies > 0").select(
        col(id_column).alias("id"), "copies"
    )
    return (
        lookup_join(rows, copy_counts, "id", "inner")
        .selectExpr("row", "explode(sequence(1, copies))")
        .select("row.*")
    )


def _explode_word_buckets(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per word with its hash ``bucket``. Blank texts produce rows with a null bucket."""
    words = texts.withColumn("word", explode(split("text", r"\s+")))
    bucket = when(col("word") != "", pmod(F.hash("word"), lit(BUCKETS)))
    return words.withColumn("bucket", bucket).drop("text", "word")


def _replay_rate_updates(steps: list[list[float]], max_rate: float) -> Column:
    """Replay the steps from an initial rate of one. This is cheaper than materialising all rates after each step."""
    history = ", ".join(
        "array(" + ", ".join(f"{delta!r}D" for delta in step) + ")" for step in steps
    )
    updated_rate = "aggregate(zip_with(posterior, step, (p, move) -> p * move), rate, (total, x) -> total + x)"
    clipped_rate = f"greatest(0D, least(double('{max_rate}'), {updated_rate}))"
    return expr(f"aggregate(array({history}), 1D, (rate, step) -> {clipped_rate})")
