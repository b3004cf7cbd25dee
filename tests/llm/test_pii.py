"""PII patterns match a regex reference, and the CRF propagates evidence between mentions.

All names, numbers and credentials here are synthetic test data.
"""

import re
from dataclasses import replace
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfgap.llm import crf, pii, queries
from shelfgap.llm.pii_examples import generate_synthetic_examples
from shelfgap.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tests.llm.support import documents, generate_text


def find_reference_matches(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        return (
            sum(
                [d, 2 * d - 9 * (d > 4)][i % 2]
                for i, d in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.-+( é10",
                "256",
                "0255.",
                "1.2.",
                "x.org",
                "4111 111111111111",
                "+1 555 010",
            ]
        )
    )
)
def test_patterns_match_regex_reference(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_matches(
        "".join(fragments)
    )


def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(0)
    model = crf.CRFModel(
        np.arange(5), rng.normal(size=(3, 5)), rng.normal(0, 0.6, (2, 3, 3))
    )
    for chain, tolerance in (([0, 1, 3], 1e-3), ([0, 1, 2, 3], 0.03)):
        edges = [(np.array(chain), np.array(chain) + 1), (np.array([1]), np.array([4]))]
        exact = np.zeros((3, 5))
        for labels in map(np.array, product(range(3), repeat=5)):
            edge_score = sum(
                weights[labels[a], labels[b]].sum()
                for weights, (a, b) in zip(model.edge_weights, edges)
            )
            exact[labels, range(5)] += np.exp(
                model.node_weights[labels, range(5)].sum() + edge_score
            )
        actual = crf.marginals(model, crf.Graph(np.arange(5)[None], edges))
        assert actual == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


@pytest.fixture(scope="module")
def tagger(spark) -> crf.CRFModel:
    return pii.train_tagger(
        documents(
            spark, [(doc_id, generate_text(doc_id, 300)) for doc_id in range(200)]
        )
    )


def extract_tagged_text(text: str, tagger: crf.CRFModel) -> list[str]:
    return [text[start:end] for _, start, end in pii.tag_texts([text], tagger)[0]]


def test_unambiguous_mention_resolves_distant_and_similar_mentions(tagger):
    ambiguous_text = f"{generate_text(1, 500)} and Okafor left. {generate_text(2, 500)} near Lisbon with OKAFOR again"
    assert extract_tagged_text(
        f"we met Dr. Okafor there. {ambiguous_text}", tagger
    ) == ["Okafor", "Okafor", "OKAFOR"]
    assert extract_tagged_text(ambiguous_text, tagger) == []
    assert pii.tag_texts(["we met Dr. Okafor there", ambiguous_text], tagger)[1] == []


def test_skip_edges_improve_held_out_recall(tagger):
    texts, gold_spans = zip(
        *generate_synthetic_examples(
            [generate_text(seed, 200, "de") for seed in range(150)], 150, seed=9
        )
    )
    expected = {
        (n, *span)
        for n, spans in enumerate(gold_spans)
        for span in spans
        if texts[n][span.end] != "@"
    }

    def compute_precision_recall(model: crf.CRFModel) -> tuple[float, float]:
        results = enumerate(pii.tag_texts(list(texts), model))
        predicted = {
            (n, *span)
            for n, spans in results
            for span in spans
            if span.kind in pii.LABELS
        }
        return len(predicted & expected) / len(predicted), len(
            predicted & expected
        ) / len(expected)

    linear_chain = replace(
        tagger,
        edge_weights=tagger.edge_weights * np.float32([1, 1, 0, 0])[:, None, None],
    )
    precision, recall = compute_precision_recall(tagger)
    assert (
        precision > 0.95
        and recall > 0.9
        and recall > compute_precision_recall(linear_chain)[1] + 0.2
    )


def test_redacts_edge_case_rows(spark, tagger):
    long_text = generate_text(3, 50_000) + " " + "a" * 200_000 + " " + "7" * 200_000
    cases = {
        None: None,
        "": "",
        "😀 to a.b@example.org, password=k3j4h5g6f7d8s9a0q1w2 ok": "😀 to [EMAIL], password=[SECRET] ok",
        "at 10.0.0.1@example.org": "at [EMAIL]",
        f"{long_text} to x@example.org": f"{long_text} to [EMAIL]",
    }
    docs = documents(spark, [(1, text) for text in cases] + [(None, "")])
    redacted_df = pii.redact(docs, tagger)
    assert redacted_df.columns == docs.columns and [
        row.text for row in redacted_df.collect()
    ] == [*cases.values(), ""]
    assert [len(row.spans) for row in pii.detect_pii(docs, tagger).collect()] == [
        0,
        0,
        2,
        2,
        1,
        0,
    ]
    assert pii.detect_pii(
        docs.limit(0), pii.train_tagger(docs.limit(0), examples=50)
    ).isEmpty()


def test_redacts_numbers_adjacent_to_other_digits(spark, tagger):
    cases = {
        "by 4111 1111 1111 1111 12 2031 ok": "by [NUMBER] 12 2031 ok",
        "by 4111111111111111 5555555555554444 ok": "by [NUMBER] [NUMBER] ok",
        "on +1 (555) 010-0199 90210 ok": "on [NUMBER] 90210 ok",
        "on +1 (555) 010-0199 4111111111111111 ok": "on [NUMBER] [NUMBER] ok",
        "on +1 (555) 010-0199 or 4111111111111111": "on [PHONE] or [CARD]",
    }
    cases |= {
        text: text
        for text in (
            "lot 4111111111111112 12 2031",
            "in 1 2 3 5 8 13 21 34 55 89 144 233 377",
        )
    }
    assert [
        row.text
        for row in pii.redact(documents(spark, enumerate(cases)), tagger).collect()
    ] == [*cases.values()]


def test_report_includes_all_pattern_matches_and_ignores_plain_prose(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        matches = find_reference_matches(texts[row.doc_id])
        serialized_spans = [":".join(map(str, match)) for match in matches]
        assert row[1:5] == tuple(
            sum(match[0] == kind for match in matches) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", texts[row.doc_id]) or not row.spans
        assert "password=" not in texts[row.doc_id] or "secret" in row.spans
