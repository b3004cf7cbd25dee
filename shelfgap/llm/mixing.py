"""Resample a corpus to match target domain weights, using probabilistic domain assignments.

All processing uses DataFrame expressions; the driver only collects per-domain totals.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.llm.corpus import (
    doc_id,
    materialize,
    deduplicate_by_key,
    training_sample,
    unique_column_name,
)

WORD_BUCKETS = 1 << 16
TRAINING_ROWS = 10_000
_SMOOTHING = 0.1
_STEP_SIZES = (1.0, 2.0, 8.0, 64.0)
_CHECKPOINT_INTERVAL = 6
_MIN_IMPROVEMENT = 1e-3


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes. ``evidence`` has a log-likelihood per domain for at most ``WORD_BUCKETS`` buckets."""

    domains: list[str]
    log_priors: list[float]
    evidence: DataFrame


def _explode_word_buckets(df: DataFrame, key_col: str) -> DataFrame:
    """Return the key and hash ``bucket`` for each word. A text without words still has a row, with a null bucket."""
    words_df = df.select(
        key_col, F.explode_outer(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")
    )
    return words_df.select(
        key_col,
        F.when(F.col("word") != "", F.pmod(F.hash("word"), F.lit(WORD_BUCKETS))).alias(
            "bucket"
        ),
    )


def train_domain_classifier(
    labelled_df: DataFrame,
    domains: Sequence[str],
    max_rows: int = TRAINING_ROWS,
    max_bytes: int = 32 << 20,
) -> DomainClassifier:
    """Train a classifier on a sample of ``text, domain`` rows, capped at ``max_rows`` and ``max_bytes`` in total.

    Rows outside ``domains`` or without text are ignored, and a domain without examples is never predicted.
    """
    training_df = labelled_df.filter(F.col("domain").isin(list(domains))).select(
        "text", F.col("domain").alias("label")
    )
    sample_df = materialize(
        training_sample(training_df, max_rows, max_bytes), "domain-sample"
    )
    doc_counts = dict(sample_df.groupBy("label").count().collect())
    observed_domains = [domain for domain in domains if domain in doc_counts]
    counts_df = materialize(
        _explode_word_buckets(sample_df, "label")
        .dropna()
        .groupBy("bucket", "label")
        .count(),
        "domain-words",
    )
    word_totals = dict(counts_df.groupBy("label").sum("count").collect())

    def log_likelihood(domain: str) -> Column:
        bucket_count = F.sum(
            F.when(F.col("label") == domain, F.col("count")).otherwise(0)
        )
        return F.log(
            bucket_count / word_totals.get(domain, 1) + _SMOOTHING / WORD_BUCKETS
        )

    log_likelihoods = F.array(*map(log_likelihood, observed_domains)).cast(
        "array<double>"
    )
    likelihoods_df = counts_df.groupBy("bucket").agg(log_likelihoods.alias("evidence"))
    return DomainClassifier(
        observed_domains,
        [log(doc_counts[domain]) for domain in observed_domains],
        likelihoods_df,
    )


def domain_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` (word count) and a ``posteriors`` array ordered like ``classifier.domains``.

    Words aren't independent, so the summed log-likelihood is divided by the square root of the word count.
    A text without words falls back to the priors.
    """
    words_df = _explode_word_buckets(
        deduplicate_by_key(docs.select(doc_id(), "text")), "doc_id"
    )
    length_norm = F.sqrt(F.greatest(F.count("bucket"), F.lit(1)))
    scores = [
        F.coalesce(F.sum(F.col("evidence")[i]), F.lit(0.0)) / length_norm + log_prior
        for i, log_prior in enumerate(classifier.log_priors)
    ]
    return (
        words_df.join(F.broadcast(classifier.evidence), "bucket", "left")
        .groupBy("doc_id")
        .agg(
            F.count("bucket").alias("n_tokens"),
            F.array(*scores).cast("array<double>").alias("scores"),
        )
        .selectExpr(
            "doc_id",
            "n_tokens",
            "transform(scores, s -> exp(s - array_max(scores))) AS odds",
        )
        .withColumn(
            "posteriors",
            F.expr("transform(odds, o -> o / aggregate(odds, 0D, (a, b) -> a + b))"),
        )
        .drop("odds")
    )


def _expected_tokens(
    posteriors_df: DataFrame, rates: list[Column], n_domains: int
) -> list[list[float]]:
    """Compute the expected token count per domain for each sampling rate expression, in a single pass."""
    weighted_df = posteriors_df.select(
        "posteriors",
        F.array(*(rate * F.col("n_tokens") for rate in rates)).alias("tokens"),
    )
    agg_exprs = [
        F.array(
            *(
                F.sum(F.col("tokens")[rate_index] * F.col("posteriors")[domain])
                for domain in range(n_domains)
            )
        )
        for rate_index in range(len(rates))
    ]
    return [
        [total or 0.0 for total in totals]
        for totals in weighted_df.agg(*agg_exprs).first()
    ]


def fit_rates(
    posteriors_df: DataFrame,
    weights: Sequence[float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add a sampling ``rate`` in [0, max_rate] so each domain's expected tokens match its share of ``weights``.

    ``posteriors_df`` must have ``n_tokens`` and ``posteriors``. The target total is ``budget`` times its token count.
    Projected gradient descent starts from uniform rates and minimises the squared residuals, each divided by
    its domain's size. With this scaling a step size of 1 always reduces the loss, and each iteration also tries
    larger steps. It stops when all residuals are within ``tolerance`` times the target total or, for infeasible
    targets, when the loss stops improving. The weight of a domain without tokens is redistributed to the others.
    """
    rate = F.lit(float(min(budget, max_rate)))
    (domain_sizes,) = _expected_tokens(posteriors_df, [F.lit(1.0)], len(weights))
    nonempty_domains = [domain for domain, size in enumerate(domain_sizes) if size > 0]
    target_tokens = budget * sum(domain_sizes)
    total_weight = sum(weights[domain] for domain in nonempty_domains)
    if not total_weight:
        return posteriors_df.withColumn("rate", rate)

    def compute_residuals(tokens: list[float]) -> dict[int, float]:
        return {
            domain: tokens[domain] - target_tokens * weights[domain] / total_weight
            for domain in nonempty_domains
        }

    def loss(residuals: dict[int, float]) -> float:
        return sum(
            value**2 / domain_sizes[domain] for domain, value in residuals.items()
        )

    residuals, n_steps = (
        compute_residuals([min(budget, max_rate) * size for size in domain_sizes]),
        0,
    )
    while max(map(abs, residuals.values())) > tolerance * target_tokens:
        gradient = sum(
            F.col("posteriors")[domain] * (value / domain_sizes[domain])
            for domain, value in residuals.items()
        )
        trial_rates = [
            F.least(F.greatest(rate - step * gradient, F.lit(0.0)), F.lit(max_rate))
            for step in _STEP_SIZES
        ]
        trials = zip(
            map(
                compute_residuals,
                _expected_tokens(posteriors_df, trial_rates, len(weights)),
            ),
            trial_rates,
        )
        previous_loss, (residuals, rate) = loss(residuals), min(
            trials, key=lambda trial: loss(trial[0])
        )
        if loss(residuals) > previous_loss * (1 - _MIN_IMPROVEMENT):
            break
        n_steps += 1
        if n_steps % _CHECKPOINT_INTERVAL == 0:
            posteriors_df, rate = materialize(
                posteriors_df.withColumn("rate", rate), "rates"
            ), F.col("rate")
    return posteriors_df.withColumn("rate", rate)


def build_mixing_plan(
    docs: DataFrame,
    classifier: DomainClassifier,
    target_weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``doc_id, n_tokens, posteriors`` (by domain), sampling ``rate`` and number of ``copies``.

    The rate is stochastically rounded using a hash of the id, so task retries are deterministic. Null texts and
    texts without words have no tokens and fall back to the priors. Rows with a null id are dropped, and rows are
    deduplicated by id, keeping the maximum text. If the classifier has none of the domains in ``target_weights``,
    all rates are equal. Other columns are ignored, and nothing is grouped by source or domain, so neither can
    be a hot key.
    """
    posteriors_df = materialize(
        domain_posteriors(docs, classifier), "domain-posteriors"
    )
    rates_df = fit_rates(
        posteriors_df,
        [target_weights.get(domain, 0.0) for domain in classifier.domains],
        budget,
        max_rate,
    )
    uniform_draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / (
        1 << 53
    )
    posteriors_by_domain = F.map_from_arrays(
        F.lit(classifier.domains).cast("array<string>"), "posteriors"
    )
    copies = F.floor(F.col("rate") + uniform_draw).cast("int")
    return rates_df.select(
        "doc_id",
        "n_tokens",
        posteriors_by_domain.alias("posteriors"),
        "rate",
        copies.alias("copies"),
    )


def domain_totals(plan_df: DataFrame) -> DataFrame:
    """Return token totals per ``domain``: ``available`` in the corpus, ``expected`` from the rates, and ``drawn``.

    Use this to measure the shortfall when a target can't be met at the maximum sampling rate.
    """
    exploded_df = plan_df.select(
        "n_tokens",
        "rate",
        "copies",
        F.explode("posteriors").alias("domain", "posterior"),
    )
    weighted_tokens = F.col("n_tokens") * F.col("posterior")
    return exploded_df.groupBy("domain").agg(
        F.sum(weighted_tokens).alias("available"),
        F.sum(weighted_tokens * F.col("rate")).alias("expected"),
        F.sum(weighted_tokens * F.col("copies")).alias("drawn"),
    )


def apply_plan(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by the ``copies`` count for its id in ``plan_df``, preserving all columns."""
    copies_col = unique_column_name(docs, "copies")
    sampled_df = docs.join(
        plan_df.filter("copies > 0").select(
            "doc_id", F.col("copies").alias(copies_col)
        ),
        "doc_id",
    )
    return sampled_df.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(copies_col)
