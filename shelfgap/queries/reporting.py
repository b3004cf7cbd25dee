"""Queries for the calendar dimension, weekly sales and year-over-year sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.operators import calendars, sales_reports
from shelfgap.operators.versions import current_rows
from shelfgap.queries.common import AS_OF
from shelfgap.sources.exchange import read_typed_csv, write_typed_csv
from shelfgap.sources.folders import new_scratch_path
from shelfgap.sources.inputs import Inputs


def calendar_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the calendar dimension covering all sales dates to CSV and read it back."""
    path = new_scratch_path(spark, "calendar")
    write_typed_csv(calendars.calendar_dim(Inputs(spark, data_dir).pos), path)
    return read_typed_csv(spark, path, calendars.CALENDAR_COLUMNS, trim=True)


def calendar_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each calendar day with its week number and the matching prior-year week."""
    return calendars.calendar_last_year(
        calendars.calendar_dim(Inputs(spark, data_dir).pos)
    )


def sliding_52_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's 52 reporting weeks as of its latest logged date, with the matching prior-year weeks."""
    latest_dates_df = (
        Inputs(spark, data_dir)
        .load_log.groupBy("tenant")
        .agg(F.max("sales_dt").alias("as_of"))
    )
    return calendars.sliding_52_weeks(latest_dates_df)


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly sales, units and closing stock per store and item over the full history."""
    inputs = Inputs(spark, data_dir)
    return sales_reports.weekly_sales(
        current_rows(inputs.pos), inputs.stores, inputs.items
    )


def ty_ly_sales(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compare the last 52 weeks of sales per store and item with the same weeks a year earlier."""
    inputs = Inputs(spark, data_dir)
    return sales_reports.ty_ly_sales(
        current_rows(inputs.pos), inputs.stores, inputs.items, as_of
    )


def like_for_like_growth(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute year-over-year growth per item, using only store-weeks with sales in both years."""
    return sales_reports.like_for_like_growth(ty_ly_sales(spark, data_dir, as_of))
