"""Build requests for the external forecaster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.forecast import HORIZON_DAYS

# The forecaster predicts at most 14 days and treats the IDLE_* sentinel values as a no-op request.
MAX_REQUEST_DAYS = 14
IDLE_LAST_DAY = "00010101"
IDLE_NUM_DAYS = "0"


def forecast_horizon(
    tenants: DataFrame, pending: DataFrame, pos: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Build one request per tenant to forecast ``num_days`` days ending on ``last_day``.

    The request is a no-op if there are no pending dates, or if they only restate dates before the
    tenant's latest sales date. ``MAX_REQUEST_DAYS`` caps ``num_days`` but doesn't affect ``last_day``.
    """
    latest_pending = pending.groupBy("tenant").agg(
        F.max("sales_dt").alias("newest_pending")
    )
    latest_sales = pos.groupBy("tenant").agg(F.max("sales_dt").alias("newest_sales"))
    needs_forecast = F.col("newest_pending") >= F.coalesce(
        "newest_sales", "newest_pending"
    )
    last_day = F.date_format(F.date_add("newest_pending", days), "yyyyMMdd")
    name_parts = F.split("tenant", "_")
    return (
        tenants.join(latest_pending, "tenant", "left")
        .join(latest_sales, "tenant", "left")
        .select(
            "tenant",
            F.get(name_parts, 0).alias("retailer"),
            F.get(name_parts, 1).alias("client"),
            F.when(needs_forecast, last_day).otherwise(IDLE_LAST_DAY).alias("last_day"),
            F.when(needs_forecast, str(min(days, MAX_REQUEST_DAYS)))
            .otherwise(IDLE_NUM_DAYS)
            .alias("num_days"),
        )
    )
