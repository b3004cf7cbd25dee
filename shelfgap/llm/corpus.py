"""Corpus table access and DataFrame transformations shared by several operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.session import default_settings
from shelfgap.sources.folders import work_folder
from shelfgap.sources.frames import snapshot

NUM_SALTS = 1024
MAX_LABELS = 256
Materializer = Callable[[DataFrame, str], DataFrame]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the corpus table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Return the column as ``text``, with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it doesn't collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def salt(*columns: Column | str) -> Column:
    """Hash ``columns`` to one of ``NUM_SALTS`` deterministic salt values.

    Replicating each lookup key once per salt present in its rows balances the join even for hot keys,
    and the lookup table never has more rows than the input.
    """
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_SALTS)).cast("smallint")


def with_group_min(
    rows: DataFrame, key: str, value: Column | str, spread_by: Column | str
) -> DataFrame:
    """Add ``least``, the minimum ``value`` among the rows with the same non-null ``key``.

    Rows are salted by ``spread_by`` to avoid skew; a window would send all rows of a key to one task.
    """
    salted = rows.withColumn("salt", salt(spread_by))
    minima = salted.groupBy(key).agg(
        F.min(value).alias("least"), F.collect_set("salt").alias("salts")
    )
    return salted.join(
        minima.select(key, "least", F.explode("salts").alias("salt")), [key, "salt"]
    ).drop("salt")


def materialize(rows: DataFrame, purpose: str, within: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared checkpoint folder and clean up the upstream shuffle files."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": "zstd",
    }
    with default_settings(rows.sparkSession, settings):
        return snapshot(rows, purpose, within)


@contextmanager
def interim_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a :func:`materialize` function whose tables are deleted when the block exits successfully."""
    with work_folder(spark, purpose) as work_dir:
        yield partial(materialize, within=work_dir)


def deduplicate_by_key(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop null keys and keep the greatest row per ``key``, comparing the other columns in order.

    If there are no duplicates, only the keys are shuffled.
    """
    non_null_rows = rows.filter(F.col(key).isNotNull())
    if (
        non_null_rows.groupBy(key)
        .agg(F.count("*").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return non_null_rows
    value_columns = [name for name in rows.columns if name != key]
    return (
        non_null_rows.groupBy(key)
        .agg(F.max(F.struct(*value_columns)).alias("row"))
        .select(key, "row.*")
    )


def join_sampled_labels(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Join ``docs`` to a deterministic sample of at most ``max_rows`` null-free rows of ``labels``."""
    sampled_labels = (
        labels.dropna().orderBy(F.xxhash64("doc_id"), *labels.columns).limit(max_rows)
    )
    return docs.join(F.broadcast(sampled_labels), "doc_id")


def _with_sampling_hash(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Filter to the rows eligible for sampling and add their content hash as ``draw``."""
    is_eligible = F.col("label").isNotNull() & F.octet_length("text").between(
        1, max_bytes
    )
    return (
        labelled.select(sanitize_text(), "label")
        .filter(is_eligible)
        .withColumn("draw", F.xxhash64("text", "label"))
    )


def _sample_lowest_hashes(rows: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    sizes = rows.select("draw", F.octet_length("text").alias("size"))
    candidates = sizes.distinct().orderBy("draw").limit(max_rows).collect()
    cumulative_bytes = accumulate(row.size for row in candidates)
    selected_hashes = [
        row.draw
        for row, total in zip(candidates, cumulative_bytes)
        if total <= max_bytes
    ]
    return (
        rows.filter(F.col("draw") <= selected_hashes[-1]).distinct()
        if selected_hashes
        else rows.limit(0)
    )


def training_sample(labelled: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Deterministically sample distinct ``(text, label)`` rows within both limits, without truncating texts.

    Rows with no text or no label are excluded. The ``draw`` column provides a reproducible sort order.
    """
    return _sample_lowest_hashes(
        _with_sampling_hash(labelled, max_bytes), max_rows, max_bytes
    )


def balanced_sample(
    labelled: DataFrame, max_rows: int, max_bytes: int, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Return a :func:`training_sample` of a whole corpus, balanced across its ``max_labels`` most frequent labels.

    A rare label is thus equally well represented at any corpus size. ``draw`` is the row's expected rank within
    its label, so the scan itself filters down to about twice the rows needed. The scan is retried with a higher
    threshold only if most of those rows are empty or duplicates.
    """
    sizes = (
        labelled.select("label")
        .dropna()
        .groupBy("label")
        .count()
        .sort(F.desc("count"), "label")
        .take(max_labels)
    )
    rows = _with_sampling_hash(labelled, max_bytes)
    counts = sorted(count for _, count in sizes)
    if not sizes:
        return rows.limit(0)
    label_size = F.try_element_at(F.create_map(*map(F.lit, chain(*sizes))), "label")
    rows = rows.withColumn("draw", (F.col("draw") / 2.0**64 + 0.5) * label_size)
    # Redistribute the quota that rarer labels can't fill among the remaining labels.
    prefix_sums = accumulate(counts, initial=0)
    threshold = max(
        (2 * max_rows - used) / n_labels
        for used, n_labels in zip(prefix_sums, range(len(counts), 0, -1))
    )
    while True:
        candidates = materialize(
            rows.filter(F.col("draw") <= threshold).distinct(), "sample-candidates"
        )
        if threshold >= counts[-1] or candidates.count() >= max_rows:
            return _sample_lowest_hashes(candidates, max_rows, max_bytes)
        threshold *= 8
