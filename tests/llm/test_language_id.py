"""Language ID uses the text first and falls back on declared language, host, site and domain suffix."""

import pytest
from pyspark.sql import functions as F

from shelfgap.llm import language_id, queries
from shelfgap.llm.corpus import read_table
from shelfgap.sources.frames import create_literal_df
from tests.llm.support import SYLLABLES, documents, generate_text

# A word that is equally frequent in all synthetic languages.
SHARED = "taxi"


@pytest.fixture(scope="module")
def profiles(spark) -> language_id.LanguageProfiles:
    rows = [
        (0, f"{generate_text(seed, 200, lang)[:600]} {SHARED}", lang)
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return language_id.train_profiles(
        documents(spark, [*rows, (1, None, "xx"), (2, "text", None)])
    )


def test_context_resolves_ambiguous_text_without_overriding_clear_text(spark, profiles):
    def make_page(page_id, host, text, declared_lang=""):
        html = f"<html lang='{declared_lang}'><script>{generate_text(0, 90)}</script><p>{text}&nbsp;</p></html>"
        return page_id, f"https://user@{host}:8080/a.b?c", html

    host_langs = {"a.shop.example": "de", "b.shop.example": "fr", "news.example": "en"}
    host_langs |= {"m.site.test": "de", "x.invalid": "fr"}
    rows = [
        make_page(None, host, generate_text(seed, 50, lang), lang)
        for host, lang in host_langs.items()
        for seed in range(40)
    ]
    rows += [
        make_page(None, "other.test", generate_text(seed, 50), "en")
        for seed in range(80)
    ]
    rows += [
        make_page(1, "a.shop.example", SHARED),
        make_page(2, "b.shop.example", SHARED),
        make_page(3, "new.site.test", SHARED),
    ]
    rows += [
        make_page(4, "new.invalid", SHARED),
        make_page(5, "lone.localhost", SHARED, "FR-ca"),
    ]
    rows += [
        make_page(6, "a.shop.example", generate_text(1, 30), "de"),
        (7, None, None),
    ]
    pages = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    predictions = language_id.identify_languages(
        language_id.page_evidence(pages, F.col("page_id")), profiles
    ).collect()
    assert len(predictions) == len(rows)
    assert [
        row.language for row in sorted(row for row in predictions if row.key)
    ] == "de fr de fr fr en und".split()


def test_filter_drops_unidentifiable_documents_and_corrects_labels(spark, profiles):
    invalid_rows = [
        (doc_id, text, "en")
        for doc_id, text in enumerate([None, "", "12 34 !!", "это другой язык " * 7])
    ]
    valid_rows = [
        (5, generate_text(1, 50_000, "fr"), "en"),
        *[(6, generate_text(2, 30), None)] * 2,
        (None, generate_text(3, 30), "en"),
    ]
    docs = documents(spark, invalid_rows + valid_rows)
    result = language_id.filter_by_language(docs, profiles)
    assert result.columns == docs.columns
    assert result.select("doc_id", "lang").sort("doc_id").collect() == [
        (None, "en"),
        (5, "fr"),
        (6, "en"),
        (6, "en"),
    ]


def test_empty_input_or_profiles_return_no_rows(spark, profiles):
    empty_df = documents(spark, [])
    assert language_id.filter_by_language(empty_df, profiles).isEmpty()
    assert language_id.filter_by_language(
        documents(spark, [(1, "text")]), language_id.train_profiles(empty_df)
    ).isEmpty()


def test_identifies_held_out_documents_without_declared_language(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    held_out_df = language_id.document_evidence(
        docs.filter("doc_id % 2 = 0"), F.col("lang")
    )
    held_out_df = held_out_df.withColumn("declared", F.lit(""))
    predictions = language_id.identify_languages(
        held_out_df, language_id.train_profiles(docs.filter("doc_id % 2 = 1"))
    )
    assert predictions.selectExpr("avg(int(kept AND key = language))").first()[0] > 0.98


def test_report_covers_all_documents_and_pages(spark, sample_dir):
    counts = (
        queries.identified_languages(spark, sample_dir)
        .selectExpr("count(doc_id)", "count(page_id)")
        .first()
    )
    assert list(counts) == [
        read_table(spark, sample_dir, table).count() for table in ("documents", "pages")
    ]
