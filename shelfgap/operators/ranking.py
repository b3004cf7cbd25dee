"""Exact order statistics for groups that may be far too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.sources.partitioning import by_spans

# Bounds the quantile sketch's relative rank error at 1/10,000.
SKETCH_ACCURACY = 10_000


def histogram(df: DataFrame, group_key: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each value of ``value_col`` per group.

    Quantities have two decimal places and day counts are integers, so cardinality is low: even an item
    sold in every store is reduced to a few rows by partial aggregation before the shuffle.
    """
    return df.groupBy(*group_key, F.col(value_col).alias("value")).agg(
        F.count("*").alias("frequency")
    )


def percentiles(
    counts: DataFrame, group_key: Sequence[str], quantiles: Mapping[str, Column]
) -> DataFrame:
    """Return each :func:`histogram` group's size ``n`` and, for each quantile p, the value at rank ceil(p * n).

    Quantiles are decimals so that ranks are exact. A quantile of 0 gives the minimum.
    """
    window = Window.partitionBy(*group_key).orderBy("value")
    ranked = counts.withColumns(
        {
            "last_rank": F.sum("frequency").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "n": F.sum("frequency").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    last_rank, n = (F.col(name).cast("decimal(18,0)") for name in ("last_rank", "n"))
    aggregates = [
        F.min(F.when(last_rank >= quantile * n, F.col("value"))).alias(name)
        for name, quantile in quantiles.items()
    ]
    return ranked.groupBy(*group_key).agg(F.max("n").alias("n"), *aggregates)


def approx_percentiles(
    df: DataFrame,
    group_key: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Approximate :func:`percentiles` directly from the rows, using one mergeable, bounded-size sketch per group."""
    estimates = df.groupBy(*group_key).agg(
        F.count(value_col).alias("n"),
        F.percentile_approx(value_col, list(quantiles.values()), SKETCH_ACCURACY).alias(
            "estimates"
        ),
    )
    return estimates.select(
        *group_key,
        "n",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
    )


def top_with_count(
    df: DataFrame,
    group_key: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    member: str,
    num_salts: int = 64,
) -> DataFrame:
    """Return the top ``k`` rows per group, with their rank as ``place`` and the group's row count as ``group_size``.

    Groups are first salted into ``num_salts`` buckets by a hash of ``member``. Each bucket contributes
    only its own top ``k`` rows and its row count, so no task sorts an entire group.
    """
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    salted_window = Window.partitionBy(*group_key, "span", "slice").orderBy(*order_by)
    group_window = Window.partitionBy(*group_key, "span").orderBy(*order_by)
    salted = df.withColumn("slice", F.pmod(F.xxhash64(member), F.lit(num_salts)))
    candidates = (
        by_spans(salted, [*group_key, "slice"])
        .withColumns(
            {
                "slice_place": F.row_number().over(salted_window),
                "slice_size": F.count("*").over(
                    salted_window.rowsBetween(*unbounded_frame)
                ),
            }
        )
        .filter(F.col("slice_place") <= k)
    )
    bucket_size_on_first_row = F.when(F.col("slice_place") == 1, F.col("slice_size"))
    return (
        by_spans(candidates, group_key)
        .withColumns(
            {
                "place": F.row_number().over(group_window),
                "group_size": F.sum(bucket_size_on_first_row).over(
                    group_window.rowsBetween(*unbounded_frame)
                ),
            }
        )
        .filter(F.col("place") <= k)
        .drop("span", "slice", "slice_place", "slice_size")
    )
