"""Rolling window sums over calendar-day ranges."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


class RangeSum(NamedTuple):
    """A sum of ``column`` over day offsets ``first`` to ``last``. ``first=None`` means unbounded preceding."""

    column: str
    first: int | None
    last: int


def with_span_totals(
    rows: DataFrame, timeline: WindowSpec, spans: Mapping[str, RangeSum]
) -> DataFrame:
    """Add a sum column per entry in ``spans``; empty ranges sum to 0. ``timeline`` must be ordered by a day number.

    Each sum is the difference of two running totals, because Spark updates those incrementally but
    recomputes a sliding frame for every row. Ranges with a common boundary reuse the same running total.
    """
    boundaries = {(span.column, span.last) for span in spans.values()}
    boundaries |= {
        (span.column, span.first - 1)
        for span in spans.values()
        if span.first is not None
    }
    running_col_names = {
        boundary: f"_running_{index}"
        for index, boundary in enumerate(sorted(boundaries))
    }
    running_totals = {
        name: F.sum(column).over(
            timeline.rangeBetween(Window.unboundedPreceding, end_offset)
        )
        for (column, end_offset), name in running_col_names.items()
    }

    def build_range_sum_sql(span: RangeSum) -> str:
        preceding_total = (
            "0"
            if span.first is None
            else running_col_names[span.column, span.first - 1]
        )
        return f"coalesce({running_col_names[span.column, span.last]}, 0) - coalesce({preceding_total}, 0)"

    range_sums = {
        name: F.expr(build_range_sum_sql(span)) for name, span in spans.items()
    }
    return (
        rows.withColumns(running_totals).withColumns(range_sums).drop(*running_totals)
    )
