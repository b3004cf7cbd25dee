"""The calendar dimension and the mapping of each retail week to the same week in the prior year."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.dates import DAYS_IN_52_WEEKS, SATURDAY, to_date_key, week_start

FIRST_DAY = date(2019, 1, 1)

CALENDAR_COLUMNS = (
    "day_id int, day_date date, day_wkday_nm string, day_wkday_shnm string, day_clndr_day_of_yr_num int, "
    "clndr_mth_num int, clndr_mth_nm string, clndr_mth_shnm string, clndr_qtr_num int, clndr_qtr_nm string, "
    "clndr_yr_num int, clndr_mth_strt_date date, clndr_mth_end_date date, clndr_wk_num int, "
    "clndr_wk_strt_date date, clndr_wk_end_date date"
)


def _week_number(week: Column, first_week: Column) -> Column:
    return (F.datediff(week, first_week) / 7 + 1).cast("int")


def calendar_dim(
    facts: DataFrame, first_day: date = FIRST_DAY, first_weekday: int = SATURDAY
) -> DataFrame:
    """Build one row per day from ``first_day`` through the year end of the latest ``sales_dt`` in ``facts``.

    Week 1 of a year is the week containing 1 January.
    """
    dates = (
        facts.agg(
            F.make_date(F.year(F.max("sales_dt")), F.lit(12), F.lit(31)).alias(
                "last_day"
            )
        )
        .filter(F.col("last_day") >= first_day)
        .select(F.explode(F.sequence(F.lit(first_day), "last_day")).alias("day_date"))
    )
    day = F.col("day_date")
    week = week_start(day, first_weekday)
    return dates.select(
        to_date_key(day).alias("day_id"),
        day,
        F.date_format(day, "EEEE").alias("day_wkday_nm"),
        F.date_format(day, "EEE").alias("day_wkday_shnm"),
        F.dayofyear(day).alias("day_clndr_day_of_yr_num"),
        F.month(day).alias("clndr_mth_num"),
        F.date_format(day, "MMMM").alias("clndr_mth_nm"),
        F.date_format(day, "MMM").alias("clndr_mth_shnm"),
        F.quarter(day).alias("clndr_qtr_num"),
        F.date_format(day, "QQQ").alias("clndr_qtr_nm"),
        F.year(day).alias("clndr_yr_num"),
        F.trunc(day, "month").alias("clndr_mth_strt_date"),
        F.last_day(day).alias("clndr_mth_end_date"),
        _week_number(week, week_start(F.trunc(day, "year"), first_weekday)).alias(
            "clndr_wk_num"
        ),
        week.alias("clndr_wk_strt_date"),
        F.date_add(week, 6).alias("clndr_wk_end_date"),
    )


def calendar_last_year(
    calendar: DataFrame, first_day: date = FIRST_DAY, first_weekday: int = SATURDAY
) -> DataFrame:
    """Map each day to its sequential week number and to the week 52 weeks earlier.

    The first 52 weeks have no prior-year week and are excluded.
    """
    week = F.col("clndr_wk_strt_date")
    week_id = _week_number(week, week_start(F.lit(first_day), first_weekday))
    return calendar.filter(week_id > 52).select(
        "day_date",
        week.alias("week_start"),
        week_id.alias("week_id"),
        (week_id - 52).alias("week_id_prev"),
        F.date_sub(week, DAYS_IN_52_WEEKS).alias("week_start_ly"),
    )


def report_weeks(
    as_of: Column, first_day: date = FIRST_DAY, first_weekday: int = SATURDAY
) -> tuple[Column, Column]:
    """Return the start dates of the first and last of the 52 reporting weeks before the week containing ``as_of``.

    A week is reported only if its prior-year week is itself in :func:`calendar_last_year`.
    """
    earliest_week = F.date_add(
        week_start(F.lit(first_day), first_weekday), 2 * DAYS_IN_52_WEEKS
    )
    current_week = week_start(as_of, first_weekday)
    return F.greatest(
        F.date_sub(current_week, DAYS_IN_52_WEEKS), earliest_week
    ), F.date_sub(current_week, 7)


def sliding_52_weeks(
    as_of_dates: DataFrame, first_day: date = FIRST_DAY, first_weekday: int = SATURDAY
) -> DataFrame:
    """List the :func:`report_weeks` for each tenant's ``as_of``, numbered oldest first, with their prior-year weeks."""
    first_week, last_week = report_weeks(F.col("as_of"), first_day, first_weekday)
    return (
        as_of_dates.filter(first_week <= last_week)
        .select(
            "tenant",
            F.posexplode(
                F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS"))
            ).alias("index", "week"),
        )
        .select(
            "tenant",
            (F.col("index") + 1).alias("week_seq"),
            "week",
            F.date_sub("week", DAYS_IN_52_WEEKS).alias("week_ly"),
        )
    )
