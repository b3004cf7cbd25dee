"""Corpus preprocessing pipeline: language filtering, near-deduplication, PII redaction, domain mixing, tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.llm import bpe, language_id, mixing, pii, simhash
from shelfgap.llm.corpus import interim_tables, materialize, read_table
from shelfgap.llm.queries import DOMAIN_WEIGHTS, domain_classifier, vocabulary_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with an unknown or low-confidence language (including null or empty text) and correct ``lang``."""
    return language_id.filter_by_language(docs, language_id.train_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders. No documents are dropped."""
    return pii.redact(docs, pii.train_tagger(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target domain weights, roughly preserving the token count."""
    return mixing.apply_plan(
        docs,
        mixing.build_mixing_plan(
            docs, domain_classifier(spark, sf_dir), DOMAIN_WEIGHTS
        ),
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the resampled documents, returning ``doc_id, n_tokens, token_ids`` for each row."""
    return bpe.encode(docs, vocabulary_path())


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_domains),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage writes Parquet; only the final output is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with interim_tables(spark, "pipeline") as write_interim:
        for name, stage in intermediate_stages:
            docs = write_interim(stage(spark, docs, sf_dir), name)
        return materialize(final_stage(spark, docs, sf_dir), final_name)
