"""Exact arithmetic on quantities and amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(25,2)"


def to_amount(value: Column) -> Column:
    """Cast ``value`` to ``AMOUNT_TYPE``, rounding half away from zero and returning null on overflow."""
    return value.try_cast(AMOUNT_TYPE)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL_TYPE)


def to_hundredths(value: Column) -> Column:
    """Convert a scale-2 decimal to integer hundredths, which are cheap to buffer and exact as doubles."""
    return (value * 100).cast("bigint")


def from_hundredths(value: Column) -> Column:
    """Convert integer hundredths back to a decimal amount. Inverse of :func:`to_hundredths`."""
    return to_amount(value * F.lit(Decimal("0.01")))


def shortfall_value(
    baseline_qty: Column, pos_qty: Column, unit_price: Column
) -> Column:
    """Return the value of the sales shortfall against the baseline, or 0 if there is none or any input is null."""
    has_shortfall = (pos_qty < baseline_qty) & unit_price.isNotNull()
    return F.when(
        has_shortfall, to_amount((baseline_qty - pos_qty) * unit_price)
    ).otherwise(to_amount(F.lit(0)))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if ``denominator`` is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
