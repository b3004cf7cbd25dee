"""Helpers for retail weeks, date filters and UTC conversion. All are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekdays are numbered from Monday = 0.
MONDAY, FRIDAY, SATURDAY = 0, 4, 5
DAYS_IN_52_WEEKS = 364
_MICROSECONDS_PER_DAY = 86_400_000_000


def day_of_retail_week(day: Column | str, first_weekday: int = SATURDAY) -> Column:
    """Return the index of ``day`` within its retail week, from 0 to 6."""
    return F.pmod(F.weekday(day) - first_weekday, F.lit(7))


def week_start(day: Column | str, first_weekday: int = SATURDAY) -> Column:
    """Return the first day of the retail week containing ``day``."""
    return F.date_sub(day, day_of_retail_week(day, first_weekday))


def clamp_to_min_date(day: Column) -> Column:
    """``day``, unless counting back from the stand-in date 0001-01-01 made it earlier than any Python date."""
    return F.greatest(day, F.expr("DATE '0001-01-01'"))


def to_date_key(day: Column | str) -> Column:
    """Convert ``day`` to an integer date key in yyyyMMdd format."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to UTC wall-clock time as a ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROSECONDS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROSECONDS_PER_DAY).cast("int"))


def add_days_clamped(day: date, offset: int) -> date:
    """The day ``offset`` days after ``day``. A stand-in date such as 9999-12-31 stops at the calendar's end."""
    return date.fromordinal(min(max(day.toordinal() + offset, 1), date.max.toordinal()))


def expand_dates(days: Iterable[date], start_offset: int, end_offset: int) -> set[date]:
    """Return all dates from ``start_offset`` to ``end_offset`` days (inclusive) after any of ``days``."""
    return {
        add_days_clamped(day, offset)
        for day in days
        for offset in range(start_offset, end_offset + 1)
    }


def sales_date_on_or_after(start_date: date) -> Column:
    """Build a literal predicate for sales dates on or after ``start_date``."""
    return F.expr(f"sales_dt >= DATE '{start_date.isoformat()}'")


def sales_date_in(days: Iterable[date]) -> Column:
    """Build a literal predicate for sales dates in ``days``, enabling partition and Parquet row group pruning."""
    sorted_days = sorted(set(days))
    if not sorted_days:
        return F.lit(False)
    literals = [f"DATE '{day.isoformat()}'" for day in sorted_days]
    range_predicate = f"sales_dt >= {literals[0]} AND sales_dt <= {literals[-1]}"
    is_contiguous = (sorted_days[-1] - sorted_days[0]).days < len(sorted_days)
    return F.expr(
        range_predicate
        if is_contiguous
        else f"{range_predicate} AND sales_dt IN ({', '.join(literals)})"
    )
