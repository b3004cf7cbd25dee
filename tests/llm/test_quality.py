"""Quality rule counts are exact, and the classifier generalizes to held-out documents."""

import numpy as np
import pytest

from shelfgap.llm import quality, queries, queries_sql
from shelfgap.llm.corpus import read_table, training_sample
from shelfgap.sources.frames import create_literal_df
from tests.llm.support import assert_columns_match_sql, documents, generate_text

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_rule_counts_match_sql(spark, sample_dir):
    assert_columns_match_sql(
        queries.document_quality(spark, sample_dir),
        queries_sql.QUALITY_RULE_COUNTS,
        sample_dir,
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    model = quality.train_quality_model(docs, labels.where("doc_id % 3 > 0"))
    predictions = (
        quality.assess_quality(docs, model)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    passed_rules = predictions[~predictions.base_failed]
    assert (passed_rules.quality == 0).sum() > 5 and (
        passed_rules.kept == (passed_rules.quality == 1)
    ).mean() > 0.97
    assert (
        (predictions.probability - predictions.quality) ** 2
    ).mean() < 0.25 * predictions.quality.var()


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(1 - margins / 3))
    assert quality.platt_scaling(margins, labels) == pytest.approx(
        (1 / 3, -1), abs=0.06
    )


def test_handles_edge_case_rows_without_usable_labels(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "é# b\n \né# b\n \né# b "),
        *[(4, "x " * 9)] * 2,
        (None, generate_text(1, 60_000)),
    ]
    docs = documents(spark, rows)
    model = quality.train_quality_model(
        docs,
        create_literal_df(spark, [(1, 0), (3, None), (None, 1), (4, 1)], LABEL_SCHEMA),
    )
    *short_docs, long_doc = quality.assess_quality(docs, model).collect()
    assert [row[:8] for row in short_docs] == [
        (1, 0, 0, 0, 0, 0, True, False),
        (2, 0, 0, 0, 0, 0, True, False),
        (3, 6, 9, 3, 1, 0, True, False),
        *[(4, 9, 9, 0, 0, 9, True, False)] * 2,
    ]
    assert (long_doc.n_words, long_doc.kept) == (60_000, True)
    assert (
        quality.assess_quality(documents(spark, rows[:1]), model).first().n_words == 0
    )
    assert quality.assess_quality(documents(spark, []), model).isEmpty()


def test_training_sample_respects_row_and_size_limits(spark):
    df = spark.range(500).selectExpr("lpad(id % 100, 10, '0') AS text", "1 AS label")
    for limits, expected_count in {
        (7, 1000): 7,
        (50, 95): 9,
        (999, 9999): 100,
        (5, 9): 0,
    }.items():
        assert training_sample(df, *limits).count() == expected_count
