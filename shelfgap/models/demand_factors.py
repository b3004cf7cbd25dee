"""Decomposition of demand into store size and item popularity factors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.joins import skew_safe_join
from shelfgap.sources.frames import snapshot
from shelfgap.vocabulary import SERIES_KEY

_STORE = ["tenant", "store_hk"]
_ITEM = ["tenant", "item_hk"]
# Iterations within one plan reuse the shuffles of the series totals; truncating lineage keeps plans small.
_ITERATIONS_PER_CHECKPOINT = 5


def _update_factor(
    totals_df: DataFrame,
    fixed_df: DataFrame,
    join_key: list[str],
    group_key: list[str],
    output_col: str,
) -> DataFrame:
    """Compute the factor that reproduces each group's total units, holding the factors in ``fixed_df`` constant."""
    (fixed_col,) = set(fixed_df.columns) - set(join_key)
    factor = F.try_divide(F.sum("units"), F.sum(F.col("days") * F.col(fixed_col)))
    return (
        skew_safe_join(totals_df, fixed_df, join_key)
        .groupBy(*group_key)
        .agg(F.coalesce(factor, F.lit(0.0)).alias(output_col))
    )


def store_item_demand_factors(
    sales_df: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Fit daily units as ``store_factor`` times ``item_rate`` within each tenant, using alternating updates.

    This is iterative proportional fitting. It needs only each series' total units and day count, so the
    daily rows are scanned once regardless of ``num_iterations``.
    """
    if num_iterations < 1:
        raise ValueError("at least one pass is needed")
    totals_df = snapshot(
        sales_df.filter(F.col("pos_qty") >= 0)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("pos_qty").cast("double").alias("units"), F.count("*").alias("days")
        ),
        "series-totals",
    )
    store_factors_df = (
        totals_df.select(*_STORE).distinct().withColumn("store_factor", F.lit(1.0))
    )
    for remaining in reversed(range(num_iterations)):
        item_rates_df = _update_factor(
            totals_df, store_factors_df, _STORE, _ITEM, "item_rate"
        )
        if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
            item_rates_df = snapshot(item_rates_df, "item-rates")
        store_factors_df = _update_factor(
            totals_df, item_rates_df, _ITEM, _STORE, "store_factor"
        )
    return (
        skew_safe_join(totals_df, store_factors_df, _STORE)
        .transform(skew_safe_join, item_rates_df, _ITEM)
        .select(
            *SERIES_KEY,
            "store_factor",
            "item_rate",
            (F.col("store_factor") * F.col("item_rate")).alias("expected_qty"),
            (F.col("units") / F.col("days")).alias("mean_qty"),
        )
    )
