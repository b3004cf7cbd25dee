"""Weekly and year-over-year sales reports. ``sales`` must contain only current rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.dates import (
    DAYS_IN_52_WEEKS,
    FRIDAY,
    SATURDAY,
    to_date_key,
    week_start,
)
from shelfgap.functions.money import TOTAL_TYPE, safe_ratio
from shelfgap.operators.calendars import report_weeks
from shelfgap.operators.hubs import with_business_keys
from shelfgap.vocabulary import SERIES_KEY


def _conditional_measures(prefix: str, condition: Column) -> list[Column]:
    """Build aggregates for sales, units and Friday on-hand stock over the days matching ``condition``."""
    on_friday = condition & (F.weekday("sales_dt") == FRIDAY)
    return [
        F.sum(F.when(condition, F.col("pos_amt")))
        .try_cast(TOTAL_TYPE)
        .alias(f"{prefix}pos_sales"),
        F.sum(F.when(condition, F.col("pos_qty")))
        .try_cast(TOTAL_TYPE)
        .alias(f"{prefix}pos_qty"),
        F.max(F.when(on_friday, F.col("on_hand_qty"))).alias(f"{prefix}on_hand_qty"),
    ]


def _aggregate_weekly_report(
    sales: DataFrame,
    stores: DataFrame,
    items: DataFrame,
    week: Column,
    measures: list[Column],
) -> DataFrame:
    """Aggregate per series and week. The hub joins are one-to-one, so they run afterwards on far fewer rows."""
    weekly_totals = sales.groupBy(*SERIES_KEY, to_date_key(week).alias("week")).agg(
        *measures
    )
    measure_names = weekly_totals.columns[-len(measures) :]
    return with_business_keys(weekly_totals, stores, items).select(
        "tenant", "week", "store_nbr", "item_nbr", *measure_names
    )


def weekly_sales(
    sales: DataFrame, stores: DataFrame, items: DataFrame, first_weekday: int = SATURDAY
) -> DataFrame:
    """Return sales, units and Friday on-hand stock per store, item and week."""
    return _aggregate_weekly_report(
        sales,
        stores,
        items,
        week_start("sales_dt", first_weekday),
        _conditional_measures("", F.lit(True)),
    )


def ty_ly_sales(
    sales: DataFrame,
    stores: DataFrame,
    items: DataFrame,
    as_of: date,
    first_weekday: int = SATURDAY,
) -> DataFrame:
    """Return :func:`weekly_sales` for the 52 reporting weeks (``ty_``) and the same weeks a year earlier (``ly_``).

    Both years are read in one scan: last year's weeks are shifted forward so they share this year's grouping keys.
    """
    first_week, last_week = report_weeks(F.lit(as_of), first_weekday=first_weekday)
    sales_dt = F.col("sales_dt")
    week = week_start("sales_dt", first_weekday)
    in_this_year = sales_dt.between(first_week, F.date_add(last_week, 6))
    in_last_year = sales_dt.between(
        F.date_sub(first_week, DAYS_IN_52_WEEKS),
        F.date_sub(last_week, DAYS_IN_52_WEEKS - 6),
    )
    report_week = F.when(in_this_year, week).otherwise(
        F.date_add(week, DAYS_IN_52_WEEKS)
    )
    measures = _conditional_measures("ty_", in_this_year) + _conditional_measures(
        "ly_", in_last_year
    )
    return _aggregate_weekly_report(
        sales.filter(in_this_year | in_last_year), stores, items, report_week, measures
    )


def like_for_like_growth(ty_ly_report: DataFrame) -> DataFrame:
    """Compute each item's growth over the store weeks in :func:`ty_ly_sales` that have sales in both years."""
    ty_sales = F.col("ty_pos_sales")
    ly_sales = F.col("ly_pos_sales")
    return (
        ty_ly_report.filter(ty_sales.isNotNull() & ly_sales.isNotNull())
        .groupBy("tenant", "item_nbr")
        .agg(
            F.count_distinct("store_nbr").alias("stores"),
            F.count("*").alias("store_weeks"),
            F.sum(ty_sales).try_cast(TOTAL_TYPE).alias("ty_pos_sales"),
            F.sum(ly_sales).try_cast(TOTAL_TYPE).alias("ly_pos_sales"),
        )
        .withColumn("growth", safe_ratio(ty_sales - ly_sales, ly_sales))
    )


def weekly_item_totals(sales: DataFrame) -> DataFrame:
    """Sum sales and units per item and week across all of a tenant's stores."""
    return sales.groupBy(
        "tenant", "item_hk", week_start("sales_dt").alias("week_start")
    ).agg(
        F.count("*").alias("store_days"),
        F.sum("pos_amt").alias("pos_sales"),
        F.sum("pos_qty").alias("pos_qty"),
    )
