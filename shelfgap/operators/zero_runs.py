"""Track runs of consecutive zero-sales days incrementally, carrying state from one week to the next."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.vocabulary import SERIES_KEY


def weekly_run_ends(sales: DataFrame, previous_run_ends: DataFrame) -> DataFrame:
    """Return each series' last day per week (``last_dt``) and the length of the run ending on it (``zero_days``).

    ``sales`` holds the current rows from a given week onward, each with its ``week_start``.
    ``previous_run_ends`` is this function's result for the preceding week. A missing day, a null or a
    non-zero quantity ends a run.
    """
    days = sales.select(
        *SERIES_KEY,
        F.col("sales_dt").alias("last_dt"),
        F.when(F.col("pos_qty") == 0, 1).otherwise(0).alias("zero_days"),
        "on_hand_qty",
        "week_start",
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("last_dt")
    is_zero_day = F.col("zero_days") > 0
    continues_run = (
        F.lag(F.when(is_zero_day, F.col("last_dt")))
        .over(series_window)
        .eqNullSafe(F.date_sub("last_dt", 1))
    )
    day_before_run = F.max(
        F.when(~continues_run, F.date_sub("last_dt", "zero_days"))
    ).over(series_window)
    return (
        days.unionByName(previous_run_ends.drop("week_start"), allowMissingColumns=True)
        .withColumns(
            {
                "zero_days": F.when(
                    is_zero_day, F.datediff("last_dt", day_before_run)
                ).otherwise(0),
                "next_week": F.lead("week_start").over(series_window),
            }
        )
        .filter(
            F.col("week_start").isNotNull()
            & ~F.col("next_week").eqNullSafe(F.col("week_start"))
        )
        .drop("next_week")
    )


def latest_runs(run_ends: DataFrame) -> DataFrame:
    """Return the latest :func:`weekly_run_ends` row per series. A positive ``zero_days`` indicates an ongoing outage."""
    return run_ends.groupBy(*SERIES_KEY).agg(
        F.max("last_dt").alias("last_dt"),
        F.max_by("zero_days", "last_dt").alias("zero_days"),
        F.max_by("on_hand_qty", "last_dt").alias("on_hand_qty"),
    )
