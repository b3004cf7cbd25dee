"""Predefined corpus reports. Each takes a SparkSession and the directory containing the corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.llm import (
    bpe,
    language_id,
    language_model,
    mixing,
    pii,
    quality,
    repeats,
    search,
    simhash,
)
from shelfgap.llm.corpus import read_table, join_sampled_labels
from shelfgap.llm.pii_patterns import PATTERN_KINDS

VOCABULARY_FILE = "word_bpe_49k.json"
# Target token share per domain: one domain per language for good text, and "poor" for all low-quality text.
DOMAIN_WEIGHTS = {"en": 0.49, "de": 0.18, "fr": 0.18, "es": 0.13, "poor": 0.02}


def vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def domain_classifier(spark: SparkSession, sf_dir: str) -> mixing.DomainClassifier:
    """Train a classifier for the domains in ``DOMAIN_WEIGHTS`` on documents with quality labels."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "quality")
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    domain = F.when(F.col("quality") > 0, F.col("lang")).otherwise("poor")
    labelled_docs = join_sampled_labels(docs, labels, mixing.TRAINING_ROWS).withColumn(
        "domain", domain
    )
    return mixing.train_domain_classifier(labelled_docs, list(DOMAIN_WEIGHTS))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by quantized inner product for each id divisible by 100."""
    vectors = search.quantize_embeddings(read_table(spark, sf_dir, "embeddings"))
    return search.top_k(
        vectors.filter("id % 100 = 0"), vectors, k=10
    ).withColumnRenamed("id", "vec_id")


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's domain posteriors and the sampling rate needed to match ``DOMAIN_WEIGHTS``."""
    return mixing.build_mixing_plan(
        read_table(spark, sf_dir, "documents"),
        domain_classifier(spark, sf_dir),
        DOMAIN_WEIGHTS,
    )


def _format_spans(spans: Column | str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's regex match counts and checksum, plus all PII spans including the tagger's."""
    docs = read_table(spark, sf_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return pii.detect_pii(docs, pii.train_tagger(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def identified_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the language, confidence and ``kept`` flag for each document (``doc_id``) and web page (``page_id``)."""
    docs = read_table(spark, sf_dir, "documents")
    pages = read_table(spark, sf_dir, "pages")
    null_id = F.lit(None).cast("bigint")
    evidence = language_id.document_evidence(
        docs, F.struct("doc_id", null_id.alias("page_id"))
    ).unionByName(
        language_id.page_evidence(pages, F.struct(null_id.alias("doc_id"), "page_id"))
    )
    predictions = language_id.identify_languages(
        evidence, language_id.train_profiles(docs)
    )
    return predictions.select("key.*", "language", "confidence", "kept")


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-document statistics from deduplicating 100-byte substrings, keeping the first occurrence."""
    return repeats.remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return bpe.round_trip_digests(
        read_table(spark, sf_dir, "documents"), vocabulary_path(tokenizer_dir)
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule counts and the prediction of a quality classifier trained on labelled documents."""
    docs = read_table(spark, sf_dir, "documents")
    return quality.assess_quality(
        docs, quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log-probability under a language model trained with 1/7 of the corpus held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = language_model.score_documents(
        docs, language_model.train_language_model(docs.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
