"""End-to-end tests that each corpus pipeline stage passes its results on to the next."""

import pytest

import corpus_pipeline
from shelfgap.llm.corpus import read_table
from shelfgap.sources.frames import snapshot
from tests.llm.support import documents, with_conflicting_columns


def test_stages_apply_in_sequence(spark, sample_dir):
    sample = with_conflicting_columns(read_table(spark, sample_dir, "documents"))
    longest_text = (
        sample.where("lang = 'en'").orderBy(sample.n_chars.desc()).first().text
    )
    # The email address is synthetic.
    pii_text = " ".join(longest_text.split()[::-2]) + " write to someone@example.org"
    injected_rows = [
        (-1, None),
        (-2, "1 2 3"),
        (-3, longest_text),
        (-4, longest_text + " the"),
        (-4, longest_text + " the"),
        (-5, pii_text),
    ]
    docs = sample.unionByName(documents(spark, [*injected_rows, (None, longest_text)]))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = snapshot(stage(spark, docs, sample_dir), name)
        results[name] = docs.toPandas()

    filtered, deduplicated, redacted, mixed, encoded = results.values()
    assert all(
        list(table.columns) == sample.columns
        for table in (filtered, deduplicated, redacted, mixed)
    )
    assert (
        set(filtered.doc_id[filtered.doc_id < 0]) == {-3, -4, -5}
        and len(filtered) > 0.99 * sample.count()
    )
    assert (
        sorted(deduplicated.doc_id[deduplicated.doc_id < 0]) == [-5, -4]
        and deduplicated.text.is_unique
    )
    assert (
        sorted(redacted.doc_id) == sorted(deduplicated.doc_id)
        and not redacted.text.str.contains("@").any()
    )
    assert (redacted.n_chars == redacted.text.str.len()).all()
    assert set(mixed.doc_id) < set(redacted.doc_id)
    assert mixed.n_chars.sum() == pytest.approx(redacted.n_chars.sum(), rel=0.1)
    assert (
        sorted(encoded.doc_id) == sorted(mixed.doc_id) and (encoded.n_tokens > 0).all()
    )


def test_empty_corpus_returns_no_rows(spark, sample_dir, tmp_path):
    for table in ("documents", "labels"):
        read_table(spark, sample_dir, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
