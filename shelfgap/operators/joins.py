"""Joins for skewed keys, where a single item, store or product may account for a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.sources.partitioning import DATE_BUCKET_DAYS, date_bucket


def _bitmap_filter_join(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Semi or anti join against ``other``, aggregated to one bitmap of dates per key and date bucket."""
    non_date_key = [name for name in key if name != "sales_dt"]
    date_bit = F.expr(f"shiftleft(1L, pmod(unix_date(sales_dt), {DATE_BUCKET_DAYS}))")
    bitmaps = other.groupBy(*non_date_key, date_bucket("sales_dt").alias("_span")).agg(
        F.bit_or(date_bit).alias("_dates")
    )
    # Join on the bucket's first day instead of the grouping column so Spark can still split a skewed partition.
    other_key_cols = (F.col(name).alias(f"_other_{name}") for name in non_date_key)
    bitmaps = bitmaps.select(
        *other_key_cols,
        (F.col("_span") * DATE_BUCKET_DAYS).alias("_first_day"),
        "_dates",
    )
    conditions = [F.col(name) == F.col(f"_other_{name}") for name in non_date_key]
    conditions += [
        date_bucket("sales_dt") * DATE_BUCKET_DAYS == F.col("_first_day"),
        F.col("_dates").bitwiseAND(date_bit) != 0,
    ]
    return rows.join(bitmaps, conditions, how).select(
        *key, *(name for name in rows.columns if name not in key)
    )


def join_days(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``rows.join(other, key, how)``, co-locating adjacent sales dates for better shuffle compression.

    Rows are partitioned by date bucket instead of ``sales_dt``, and exact dates are compared within each bucket.
    """
    if "sales_dt" not in key:
        return rows.join(other, list(key), how)
    if how.endswith(("semi", "anti")):
        return _bitmap_filter_join(rows, other, key, how)
    aliases = {name: f"_other_{name}" for name in key}
    conditions = [
        F.col(name) == F.col(aliases[name]) for name in key if name != "sales_dt"
    ]
    conditions += [
        date_bucket("sales_dt") == date_bucket(aliases["sales_dt"]),
        F.datediff("sales_dt", aliases["sales_dt"]) == 0,
    ]
    joined = rows.join(other.withColumnsRenamed(aliases), conditions, how)
    if how.startswith(("full", "outer", "right")):
        joined = joined.withColumns(
            {name: F.coalesce(name, aliases[name]) for name in key}
        )
    return joined.select(
        *key,
        *(name for name in joined.columns if name not in (*key, *aliases.values())),
    )


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``rows.join(lookup, key, how)``, without sending all rows of a hot key to a single task.

    Spark broadcasts ``lookup`` if its runtime size is small enough, and otherwise splits skewed
    partitions. However, it skips the split if either side is already partitioned by the join key, as a
    per-key aggregate is, or if a later step could reuse the join's partitioning. Adding a temporary
    hash of the key to the join key prevents both cases. Key columns of different types are cast to
    their common type before hashing.
    """
    hash_columns = [name for name in key if name != "sales_dt"] or key
    left = rows.select(*hash_columns)
    right = lookup.select(*hash_columns)
    key_hash = {
        "_key_hash": F.xxhash64(
            *(F.col(c.name).cast(c.dataType) for c in left.union(right).schema)
        )
    }
    return join_days(
        rows.withColumns(key_hash), lookup.withColumns(key_hash), [*key, *key_hash], how
    ).drop(*key_hash)
