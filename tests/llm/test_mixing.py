"""Sampling rates meet the target domain weights in expectation, or come as close as the rate bounds allow."""

import numpy as np
import pytest

from shelfgap.llm import mixing, queries
from shelfgap.sources.frames import create_literal_df
from tests.llm.support import SYLLABLES, documents, generate_text

LABELLED_SCHEMA = "text string, domain string"


def fit_and_collect_rates(
    spark, token_counts: np.ndarray, posteriors: np.ndarray, weights, **options
) -> np.ndarray:
    rows = zip(range(len(token_counts)), token_counts.tolist(), posteriors.tolist())
    posteriors_df = create_literal_df(
        spark, rows, "doc_id int, n_tokens bigint, posteriors array<double>"
    )
    return np.array(
        [
            row.rate
            for row in mixing.fit_rates(posteriors_df, weights, **options)
            .sort("doc_id")
            .collect()
        ]
    )


def test_soft_assignments_meet_targets_with_some_zero_rates(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 900, 400)
    posteriors = rng.dirichlet([1.2, 0.5, 0.3], 400)
    rates = fit_and_collect_rates(
        spark, token_counts, posteriors, [1, 1, 2], budget=0.5
    )
    assert (rates * token_counts) @ posteriors / token_counts.sum() == pytest.approx(
        [0.125, 0.125, 0.25], abs=1e-4
    )
    assert rates.min() == 0 and rates.max() <= 4


def test_caps_rates_for_infeasible_targets_and_redistributes_missing_domain_weight(
    spark,
):
    rates = fit_and_collect_rates(spark, np.array([990, 10]), np.eye(3)[:2], [1, 1, 5])
    assert rates == pytest.approx([500 / 990, 4], rel=0.01)


def test_mixing_plan_handles_edge_case_rows(spark):
    labelled = [
        (generate_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(20)
    ] + [(None, "en"), ("x", None)]
    classifier = mixing.train_domain_classifier(
        create_literal_df(spark, labelled, LABELLED_SCHEMA), ["en", "de", "xx"]
    )
    rows = [
        (doc_id, generate_text(100 + doc_id, 100, "en" if doc_id % 4 else "de"))
        for doc_id in range(200)
    ]
    docs = documents(
        spark,
        [
            *rows,
            rows[1],
            (200, None),
            (201, ""),
            (None, "nobody"),
            (202, generate_text(1, 20_000)),
        ],
    )
    plan = mixing.build_mixing_plan(docs, classifier, {"en": 1, "de": 1, "xx": 1})
    plan_by_id = {row.doc_id: row for row in plan.collect()}
    assert sorted(plan_by_id) == list(range(203))
    assert [plan_by_id[doc_id].n_tokens for doc_id in (1, 200, 201, 202)] == [
        100,
        0,
        0,
        20_000,
    ]
    assert plan_by_id[0].posteriors["de"] > 0.99 and plan_by_id[200].posteriors == {
        "en": 0.5,
        "de": 0.5,
    }
    assert (plan_by_id[0].rate, plan_by_id[1].rate) == pytest.approx(
        (4, 4 / 7), rel=0.01
    )
    totals = {row.domain: row[1:] for row in mixing.domain_totals(plan).collect()}
    assert totals["de"] == pytest.approx((5000, 20_000, 20_000), rel=0.01)
    assert totals["en"][:2] == pytest.approx((35_000, 20_000), rel=0.01)
    mixed_df = mixing.apply_plan(docs.distinct(), plan)
    assert mixed_df.columns == docs.columns and mixed_df.count() == sum(
        row.copies for row in plan_by_id.values()
    )
    assert mixing.build_mixing_plan(docs.limit(0), classifier, {"en": 1}).isEmpty()


def test_samples_each_document_once_without_training_examples(spark):
    classifier = mixing.train_domain_classifier(
        create_literal_df(spark, [], LABELLED_SCHEMA), ["en"]
    )
    assert mixing.build_mixing_plan(
        documents(spark, [(1, "a b")]), classifier, {"en": 1}
    ).collect() == [(1, 2, {}, 1.0, 1)]


def test_report_matches_domain_weights(spark, sample_dir):
    plan = queries.mixing_rates(spark, sample_dir).collect()
    total_tokens = sum(row.n_tokens for row in plan)
    weights = queries.DOMAIN_WEIGHTS
    shares = {
        domain: sum(r.rate * r.n_tokens * r.posteriors[domain] for r in plan)
        / total_tokens
        for domain in weights
    }
    assert shares == pytest.approx(weights, abs=2e-4)
