"""Helpers for building small synthetic corpora and comparing results against DuckDB."""

import random

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.sources.frames import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = "label key salt row count rate copies change spans score rank part word id fingerprint host lone".split()
SYLLABLES = {
    "en": "th er an ing sh wh ly ed ou".split(),
    "de": "sch ung ein keit pf tz ü ß ge".split(),
    "fr": "eau oi que è ç aux é ier tre".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words from the syllables of ``lang``."""
    rng = random.Random(seed)
    stems = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    words = (stem + "." * (rng.random() < 0.1) for stem in stems)
    return ". ".join(
        sentence[:1].upper() + sentence[1:] for sentence in " ".join(words).split(". ")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus conflicting columns."""
    return with_conflicting_columns(
        create_literal_df(
            spark, [(*row, None, None, None)[:5] for row in rows], DOCUMENT_SCHEMA
        )
    )


def assert_columns_match_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches DuckDB's types and rows for the columns selected by ``sql``."""
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "conversations"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        relation = conn.sql(sql)
        spark_types = {"INTEGER": "int", "VARCHAR": "string"}
        expected_dtypes = [
            (name, spark_types.get(str(dtype), str(dtype).lower()))
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected_rows = sorted(relation.fetchall())
    actual_df = result_df.select(*dict(expected_dtypes))
    assert actual_df.dtypes == expected_dtypes
    approx_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in expected_rows
    ]
    assert approx_rows and sorted(map(tuple, actual_df.collect())) == approx_rows
