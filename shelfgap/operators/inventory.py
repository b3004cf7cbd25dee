"""Inventory cleanup: weeks of cover and the value of a store's on-hand stock."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.money import to_amount, to_hundredths
from shelfgap.functions.windows import RangeSum, with_span_totals
from shelfgap.operators.lost_sales import shelf_day_window
from shelfgap.operators.ranking import top_with_count
from shelfgap.vocabulary import CLEANUP_TYPE, SOURCE_SERIES_DAY_KEY

LOOKBACK_DAYS = 21
# Stock is valued at this fraction of its shelf price.
STOCK_VALUE_SHARE = Decimal("0.9")


def with_weekly_demand(
    shelf_days: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Add the rolling ``weekly_avg_qty`` (null unless ``has_demand``) and the number of sales ``days`` averaged.

    Daily demand is the greater of sales and baseline, so an outage doesn't make stock look
    slow-moving. Days without a sales row are excluded from the average.
    """
    demand = to_hundredths(
        F.greatest(
            F.coalesce("pos_qty", F.lit(0)), F.coalesce("baseline_qty", F.lit(0))
        )
    )
    daily_cols = {
        "hundredths": F.when(F.col("has_sales"), demand),
        "days": F.col("has_sales").cast("int"),
    }
    daily_avg = F.round(
        F.col("hundredths").cast("decimal(18,0)")
        / (F.col("days") * 100).cast("decimal(9,0)"),
        6,
    )
    has_demand = F.col("hundredths") > 0
    return (
        shelf_days.withColumns(daily_cols)
        .transform(
            with_span_totals,
            shelf_day_window(),
            {name: RangeSum(name, -lookback_days, 0) for name in daily_cols},
        )
        .withColumns(
            {
                "days": F.col("days").cast("int"),
                "has_demand": has_demand,
                "weekly_avg_qty": F.when(
                    has_demand, (daily_avg * 7).cast("decimal(21,6)")
                ),
            }
        )
        .drop("hundredths")
    )


def stocked_items(shelf_days: DataFrame) -> DataFrame:
    """Keep the shelf days with positive on-hand stock and a price row. The price itself may be null."""
    return shelf_days.filter((F.col("on_hand_qty") > 0) & F.col("has_price"))


def inventory_cleanup_alerts(
    assessed: DataFrame, value_share: Decimal = STOCK_VALUE_SHARE
) -> DataFrame:
    """Compute weeks of cover and stock value for the rows of :func:`with_weekly_demand` that have stock and demand."""
    return (
        stocked_items(assessed)
        .filter("has_demand")
        .select(
            *SOURCE_SERIES_DAY_KEY,
            F.lit(CLEANUP_TYPE).alias("alert_type"),
            F.lit("").alias("alert_message"),
            "on_hand_qty",
            to_amount(
                F.col("on_hand_qty") * F.col("unit_price") * F.lit(value_share)
            ).alias("lost_sales_amt"),
            to_amount(F.try_divide("on_hand_qty", "weekly_avg_qty")).alias(
                "weeks_cover"
            ),
        )
    )


def excess_stock_ranking(cleanup_alerts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` stores by weeks of cover per item and day, with the total number of ``stores`` ranked."""
    group_cols = ["tenant", "item_hk", "sales_dt", "source"]
    order_by = [F.desc("weeks_cover"), F.desc("on_hand_qty"), F.asc("store_hk")]
    alerts_with_cover = cleanup_alerts.filter(F.col("weeks_cover").isNotNull())
    return top_with_count(
        alerts_with_cover, group_cols, order_by, top_n, member="store_hk"
    ).select(
        *group_cols,
        "place",
        "store_hk",
        "weeks_cover",
        "on_hand_qty",
        "lost_sales_amt",
        F.col("group_size").alias("stores"),
    )
