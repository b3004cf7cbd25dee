"""Partitioning strategies that minimize shuffle size for daily data.

String keys make up most of a daily row. Shuffle files are compressed in small blocks, so the keys compress
very well when a series' rows are adjacent, and not at all when rows are partitioned by date.
Each file of a large table holds only a day or two per series, so those keys are encoded with :class:`SeriesCodes`.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.sources.folders import estimated_bytes
from shelfgap.sources.frames import create_literal_df, snapshot
from shelfgap.vocabulary import SERIES_KEY, SERIES_CODE

# Estimated row count per (tenant, sales date, source).
Volumes = Mapping[tuple[str, date, str], int]

DATE_BUCKET_DAYS = 16
# Fact data expands to about 50x its on-disk size in task memory.
_STORED_BYTES_PER_TASK = 2 * 2**20
_MAX_STORED_BYTES_PER_TASK = 8 * 2**20
_DEFAULT_PARTITIONS = 200
_ROWS_PER_WRITER = 1_000_000
# Opening a file has a fixed cost regardless of its row count.
_DATE_BUCKETS_PER_WRITER = 2
# Below this size, shuffling a table is faster than computing its distinct series keys.
_FEWEST_BYTES_TO_CODE = 32 * 2**20


def date_bucket(day: Column | str, days: int = DATE_BUCKET_DAYS) -> Column:
    """Return a bucket ID shared by ``days`` consecutive dates."""
    return F.floor(F.unix_date(day) / days)


def by_series(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` by series key, so per-series aggregations and windows need no further shuffle."""
    return rows.repartition(_task_count(rows), *SERIES_KEY)


@dataclass(frozen=True)
class SeriesCodes:
    """Distinct series keys (``names``) and an expression (``code``) mapping each to a unique numeric surrogate key."""

    names: DataFrame
    code: Column

    def aggregate(
        self, rows: DataFrame, key: Sequence[str], aggregates: Sequence[Column]
    ) -> DataFrame:
        """Compute ``rows.groupBy(key).agg(aggregates)`` and add ``series_code``. Every series must be in ``names``.

        Rows are shuffled with the code in place of the series key, which is shuffled once per series. The sort-merge
        join that restores the key leaves each series' rows adjacent, so they compress well in later shuffles.
        Rows compress best when their varying fields are contiguous, so the measures directly follow the code.
        """
        num_partitions = _task_count(rows)
        non_series_keys = [name for name in key if name not in SERIES_KEY]
        time_cols = [
            name for name, dtype in rows.dtypes if dtype in ("date", "timestamp")
        ]
        measure_cols = [
            name for name in rows.columns if name not in (*SERIES_KEY, *time_cols)
        ]
        encoded_df = rows.select(
            *time_cols, self.code.alias(SERIES_CODE), *measure_cols
        ).repartition(num_partitions, SERIES_CODE)
        aggregated_df = encoded_df.groupBy(SERIES_CODE, *non_series_keys).agg(
            *aggregates
        )
        lookup_df = self.names.withColumn(SERIES_CODE, self.code).repartition(
            num_partitions, SERIES_CODE
        )
        return aggregated_df.join(lookup_df.hint("merge"), SERIES_CODE).select(
            *dict.fromkeys([*key, *aggregated_df.columns])
        )


def build_series_codes(
    *tables: DataFrame, within: str | None = None
) -> SeriesCodes | None:
    """Build surrogate keys for the series in ``tables``, eagerly reading and snapshotting their distinct keys.

    Each code is a short hash of the series key, falling back to a long hash on collision, so encoding needs
    no lookup. Returns None if the tables are small or long hashes collide; rows then keep their original keys.
    """
    keys_df = reduce(DataFrame.union, (table.select(*SERIES_KEY) for table in tables))
    spark = keys_df.sparkSession
    files = keys_df.inputFiles()
    if not files or estimated_bytes(spark, files) < _FEWEST_BYTES_TO_CODE:
        return None
    # Each scan task shuffles every distinct key it reads, so limit the scan to one task per core.
    series_df = snapshot(
        keys_df.coalesce(spark.sparkContext.defaultParallelism).distinct(),
        "series",
        within,
        bulky=True,
    )
    series_count = series_df.count()
    short_hash, long_hash = _hashes(series_count)
    collisions_df = (
        series_df.groupBy(short_hash.alias("short"))
        .agg(F.count("*").alias("series"))
        .filter("series > 1")
    )
    has_collision = short_hash.isin([row.short for row in collisions_df.collect()])
    if (
        not series_df.filter(has_collision)
        .groupBy(long_hash)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return None
    # Shift the short hash into the high bits so that no zero bytes separate it from the following measure.
    return SeriesCodes(
        series_df,
        F.when(has_collision, long_hash).otherwise(
            F.shiftleft(short_hash, 63 - _short_hash_bits(series_count))
        ),
    )


def _short_hash_bits(series: int) -> int:
    """Return a hash width in bits that gives at most about 2,000 colliding pairs among ``series`` keys."""
    return min(max(31, 2 * series.bit_length() - 12), 63)


def _hashes(series: int) -> tuple[Column, Column]:
    """Return a non-negative short hash sized for ``series`` keys and a negative long hash."""
    key_hash = F.xxhash64(*SERIES_KEY)
    return key_hash.bitwiseAND(2 ** _short_hash_bits(series) - 1), key_hash.bitwiseOR(
        -(2**63)
    )


def by_spans(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add a ``span`` date bucket and repartition by ``group``, using the bucket in place of ``sales_dt``.

    Aggregations and windows by ``group`` and ``span`` then need no further shuffle.
    If ``group`` has no ``sales_dt``, ``span`` is constant and the rows are not repartitioned.
    """
    if "sales_dt" not in group:
        return rows.withColumn("span", F.lit(0))
    bucketed_df = rows.withColumn("span", date_bucket("sales_dt"))
    return bucketed_df.repartition(
        _task_count(rows), *(name for name in group if name != "sales_dt"), "span"
    )


def repartition_for_write(
    rows: DataFrame, layout: Sequence[str], days: int, expected: Volumes
) -> DataFrame:
    """Repartition ``rows`` for writing, allocating tasks by size to each bucket of ``days`` dates in ``layout``.

    Large buckets are split by store. A file stores each distinct store key once, so repeating stores across files
    would make storage grow faster than the row count. Rows not covered by ``expected`` are spread over all tasks.
    """
    partition_cols = [name for name in ("tenant", "source") if name in layout]
    bucket_sizes = Counter()
    for (tenant, day, source), count in expected.items():
        partition_values = {"tenant": tenant, "source": source}
        bucket_sizes[
            *(partition_values[name] for name in partition_cols),
            (day - date(1970, 1, 1)).days // days,
        ] += count

    assignments = []
    total_tasks = 0
    remaining_capacity = 0
    for bucket, size in sorted(bucket_sizes.items()):
        size = max(size, _ROWS_PER_WRITER // _DATE_BUCKETS_PER_WRITER)
        num_splits = -(-size // _ROWS_PER_WRITER)
        if size > remaining_capacity:
            total_tasks = total_tasks + num_splits
            remaining_capacity = _ROWS_PER_WRITER
        remaining_capacity -= size
        assignments.append((*bucket, total_tasks - num_splits, num_splits))

    assignment_schema = ", ".join(
        [
            *(f"{name} string" for name in partition_cols),
            "_span bigint, _first_task int, _shares int",
        ]
    )
    assignments_df = F.broadcast(
        create_literal_df(rows.sparkSession, assignments, assignment_schema)
    )
    task_id = F.coalesce("_first_task", F.lit(0)) + F.pmod(
        F.xxhash64("store_hk"), F.coalesce("_shares", F.lit(total_tasks))
    )
    return (
        rows.withColumn("_span", date_bucket("sales_dt", days))
        .join(assignments_df, [*partition_cols, "_span"], "left")
        .select(*rows.columns, task_id.cast("int").alias("_task"))
        .repartitionById(total_tasks, "_task")
        .drop("_task")
    )


def sort_partitions_by_series(rows: DataFrame) -> DataFrame:
    """Sort date-partitioned input within each Spark partition so that each series' rows are adjacent."""
    return rows.sortWithinPartitions("store_hk", "item_hk")


def _task_count(rows: DataFrame) -> int:
    """Choose a partition count that scales with the input file size of ``rows`` to avoid spills.

    Beyond the larger of the session's shuffle partition count and Spark's default, partitions grow to their
    maximum size before more are added. AQE would coalesce by compressed size, overflowing task memory.
    """
    spark = rows.sparkSession
    configured_partitions = int(
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    if not (files := rows.inputFiles()):
        return configured_partitions
    input_bytes = estimated_bytes(spark, files)
    min_partitions = min(configured_partitions, spark.sparkContext.defaultParallelism)
    soft_limit = max(configured_partitions, _DEFAULT_PARTITIONS)
    return max(
        min_partitions,
        min(input_bytes // _STORED_BYTES_PER_TASK, soft_limit),
        input_bytes // _MAX_STORED_BYTES_PER_TASK,
    )
