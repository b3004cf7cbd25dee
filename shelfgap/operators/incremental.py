"""Determine which sales dates an incremental run must process."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.vocabulary import TENANT_DAY_KEY

Watermark = DataFrame | datetime | None


def loads_after(
    load_log: DataFrame, watermark: Watermark, key_cols: Sequence[str] = ("tenant",)
) -> DataFrame:
    """Return the log rows loaded strictly after the watermark.

    The watermark is either a global timestamp or a DataFrame with one ``watermark`` per ``key_cols``.
    A missing watermark means nothing has been processed yet.
    """
    if watermark is None:
        return load_log
    if isinstance(watermark, datetime):
        return load_log.filter(F.col("load_ts") > watermark)
    joined = load_log.join(
        watermark.select(*key_cols, "watermark"), list(key_cols), "left"
    )
    return joined.filter("watermark IS NULL OR load_ts > watermark").drop("watermark")


def pending_sales_dates(load_log: DataFrame, watermark: Watermark = None) -> DataFrame:
    """Return the sales dates from :func:`loads_after`, each with its latest load timestamp.

    A restated date becomes pending again regardless of its age.
    """
    return (
        loads_after(load_log, watermark)
        .groupBy(*TENANT_DAY_KEY)
        .agg(F.max("load_ts").alias("load_ts"))
    )


def expand_date_window(
    df: DataFrame, start: Column | int, end: Column | int
) -> DataFrame:
    """Explode each row to one row per date ``dt`` from ``start`` to ``end`` days after its ``sales_dt``, inclusive."""
    return df.withColumn(
        "dt",
        F.explode(
            F.sequence(F.date_add("sales_dt", start), F.date_add("sales_dt", end))
        ),
    )


def distinct_dates_in_window(
    dates: DataFrame, start: int, end: int, key_cols: Sequence[str] = ("tenant",)
) -> DataFrame:
    """Return the distinct dates that fall ``start`` to ``end`` days after any of ``dates``, per ``key_cols``."""
    return (
        expand_date_window(dates, start, end)
        .select(*key_cols, F.col("dt").alias("sales_dt"))
        .distinct()
    )
