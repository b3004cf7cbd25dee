"""Tests for GRU gradients, probabilities and hidden state, and for held-out scores against a unigram baseline."""

import numpy as np
import pytest

from shelfgap.llm import gru, language_model, queries, queries_sql
from shelfgap.sources.frames import snapshot
from tests.llm.support import assert_columns_match_sql, documents, generate_text

SMALL_SETTINGS = language_model.LanguageModelConfig(
    network_words=8, word_groups=4, embedding=4, hidden=8, broadcast_words=8
)


@pytest.fixture
def network() -> gru.Network:
    initial = gru.Network.from_frequencies(np.arange(20.0, 0, -1), 3, 4)
    return gru.Network(
        initial.shape,
        initial.parameters
        + np.random.default_rng(1).normal(0, 0.5, len(initial.parameters)),
    )


def test_gradients_match_finite_differences(network):
    rng = np.random.default_rng(2)
    window = (
        rng.integers(0, 5, (6, 3)),
        rng.integers(0, 20, (6, 3)),
        rng.normal(size=(4, 3)),
    )
    gradient = np.zeros_like(network.parameters)
    numerical_gradient = []
    log_likelihood = network.window(*window, gradient)[0].sum()
    for perturbation in 1e-6 * np.eye(len(gradient)):
        perturbed_network = gru.Network(
            network.shape, network.parameters + perturbation
        )
        numerical_gradient.append(
            (log_likelihood - perturbed_network.window(*window)[0].sum()) / 1e-6
        )
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.mark.parametrize(
    "scale", [1, 300], ids=["usual weights", "weights that could overflow"]
)
def test_factored_softmax_sums_to_one(network, scale):
    network.parameters *= scale
    log_p, _ = network.window(
        np.full((1, 20), 3), np.arange(20)[None], network.initial_state(20)
    )
    assert np.exp(log_p).sum() == pytest.approx(1)


def test_windowing_and_batching_preserve_document_scores(network):
    rng = np.random.default_rng(3)
    sequences = [
        np.append(rng.integers(1, 20, length), gru.END)
        for length in (0, 40, 3, 17, 0, 25, 9)
    ]
    initial_state = network.initial_state(1)
    expected = [
        network.window(np.roll(seq, 1)[:, None], seq[:, None], initial_state)[0].sum()
        for seq in sequences
    ]
    assert gru.log_likelihoods(
        network, np.concatenate(sequences), lanes=3, steps=4
    ) == pytest.approx(expected)


def test_learns_word_order(spark):
    model = language_model.train_language_model(
        documents(spark, [(doc_id, "a b c d " * 200) for doc_id in range(80)]),
        SMALL_SETTINGS,
    )
    docs = documents(spark, enumerate(["a b c d " * 9, "d c b a " * 9]))
    forward, backward = (
        language_model.score_documents(docs, model).sort("doc_id").collect()
    )
    assert (
        forward.base_score == pytest.approx(backward.base_score)
        and forward.score > forward.base_score > backward.score
    )


def test_scores_edge_case_rows_and_words_outside_broadcast_vocabulary(spark):
    long_text = generate_text(1, 20_000)
    rows = [(1, None), (2, ""), (3, "Rare É"), (3, "Rare É"), (None, long_text)]
    model = language_model.train_language_model(documents(spark, rows), SMALL_SETTINGS)
    scored = (
        language_model.score_documents(documents(spark, [*rows, (4, "rare é")]), model)
        .sort("doc_id")
        .collect()
    )
    assert [row[:3] for row in scored] == [
        (None, 20_001, 20_001),
        (1, 1, 1),
        (2, 1, 1),
        *[(3, 3, 3)] * 2,
        (4, 3, 2),
    ]
    smoothed_total = 20_009 + len(set(long_text.lower().split())) + 3 + 1
    assert scored[-1].base_score == pytest.approx(
        np.log10(3 * 1 * 6 / smoothed_total**3)
    )
    assert all(-np.inf < row.score < 0 for row in scored)


def test_handles_empty_tables(spark):
    model = language_model.train_language_model(documents(spark, []), SMALL_SETTINGS)
    assert language_model.score_documents(documents(spark, []), model).isEmpty()
    assert language_model.score_documents(
        documents(spark, [(1, "new words")]), model
    ).first()[:5] == (1, 3, 0, 0, 0.0)


def test_report_matches_sql_and_beats_unigram_on_held_out_documents(spark, sample_dir):
    scores = snapshot(queries.language_model_scores(spark, sample_dir), "scores")
    assert_columns_match_sql(scores, queries_sql.UNIGRAM_SCORES, sample_dir)
    unigram_score, model_score = (
        scores.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert model_score > 0.95 * unigram_score
