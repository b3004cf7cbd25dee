"""Trailing-window features per series. To avoid leakage, no feature uses same-day or future sales."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfgap.functions.windows import RangeSum, with_span_totals
from shelfgap.operators.forecast import weekday_position
from shelfgap.vocabulary import SERIES_KEY

LONG_WINDOW_DAYS = 84
SHORT_WINDOW_DAYS = 14
LEVEL_FEATURES = ["level", "selling_level", "weekday_level", "recent_level"]


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ``day`` number."""
    return Window.partitionBy(*SERIES_KEY).orderBy("day")


def with_units(sales_df: DataFrame) -> DataFrame:
    """Add the epoch ``day`` and the observed demand ``units``, which is null for negative sales (net returns)."""
    pos_qty = F.col("pos_qty").cast("double")
    return sales_df.withColumns(
        {"day": F.unix_date("sales_dt"), "units": F.when(pos_qty >= 0, pos_qty)}
    )


def with_level_features(days: DataFrame, **extra_sums: RangeSum) -> DataFrame:
    """Add four trailing levels of ``units`` and the ``selling_share`` of days. All are null without prior history.

    Three levels are geometric means over days with sales, making them robust to stockouts and bulk
    purchases: ``selling_level`` over twelve weeks (or the full history after a longer gap),
    ``weekday_level`` over the same weekday in those weeks, and ``recent_level`` over two weeks. The last two
    have few observations and are shrunk towards the first. ``level`` also accounts for zero-sales days.
    ``extra_sums`` are computed in the same pass over :func:`series_window`.
    """
    temp_cols = {
        "position": weekday_position("sales_dt"),
        "known": F.col("units").isNotNull().cast("int"),
        "selling": (F.col("units") > 0).cast("int"),
        "logs": F.log1p("units"),
    }
    trailing_sums = {
        **{
            f"{name}_ever": RangeSum(name, None, -1)
            for name in ("logs", "known", "selling")
        },
        **{
            f"{name}_long": RangeSum(name, -LONG_WINDOW_DAYS, -1)
            for name in ("logs", "known", "selling")
        },
        **{
            f"{name}_short": RangeSum(name, -SHORT_WINDOW_DAYS, -1)
            for name in ("logs", "selling")
        },
    }
    weekday_sums = {
        f"{name}_weekday": RangeSum(name, -LONG_WINDOW_DAYS, -1)
        for name in ("logs", "selling")
    }
    return (
        days.withColumns(temp_cols)
        .transform(with_span_totals, series_window(), trailing_sums | extra_sums)
        .selectExpr(
            "*",
            "coalesce(try_divide(selling_long, known_long), try_divide(selling_ever, known_ever)) AS selling_share",
            "coalesce(try_divide(logs_long, selling_long), try_divide(logs_ever, selling_ever), selling_share)"
            " AS mean_log",
            "expm1(mean_log) AS selling_level",
            "selling_share * selling_level AS level",
            "expm1((logs_short + mean_log) / (selling_short + 1)) AS recent_level",
        )
        .transform(
            with_span_totals,
            Window.partitionBy(*SERIES_KEY).orderBy("position"),
            weekday_sums,
        )
        .withColumn(
            "weekday_level",
            F.expr("expm1((logs_weekday + mean_log) / (selling_weekday + 1))"),
        )
        .drop("mean_log", *temp_cols, *trailing_sums, *weekday_sums)
    )
