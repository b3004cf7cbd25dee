"""Queries for on-hand inventory, weekly demand and weeks of cover."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.mart.tables import CLEANUP_ALERTS
from shelfgap.operators import inventory
from shelfgap.operators.versions import align_current
from shelfgap.plans.duties import Stage
from shelfgap.plans.runs import run_stages
from shelfgap.queries.common import all_shelf_days, scratch_mart
from shelfgap.sources.inputs import Inputs
from shelfgap.vocabulary import EXTERNAL, SERIES_DAY_KEY, TENANT_DAY_KEY


def _logged_days_with_demand(inputs: Inputs) -> DataFrame:
    return inventory.with_weekly_demand(all_shelf_days(inputs)).join(
        inputs.load_log, TENANT_DAY_KEY, "left_semi"
    )


def stocked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys with a positive on-hand quantity and a price row, for the dates in the load log."""
    inputs = Inputs(spark, data_dir)
    daily_facts = align_current({"has_sales": inputs.pos, "has_price": inputs.prices})
    stocked = inventory.stocked_items(daily_facts).join(
        inputs.load_log, TENANT_DAY_KEY, "left_semi"
    )
    return stocked.select(*SERIES_DAY_KEY, "on_hand_qty", "unit_price")


def weekly_avg_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`stocked_items` with their average weekly demand over the trailing 22 days."""
    stocked = inventory.stocked_items(_logged_days_with_demand(Inputs(spark, data_dir)))
    return stocked.select(
        *SERIES_DAY_KEY, "on_hand_qty", "unit_price", "days", "weekly_avg_qty"
    )


def inventory_cleanup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleanup stage over all dates in the load log using the external forecast, and return its alerts."""
    mart = scratch_mart(spark)
    run_stages(Inputs(spark, data_dir), mart, EXTERNAL, Stage.CLEANUP)
    return mart.current(CLEANUP_ALERTS)


def excess_stock_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stores by weeks of cover per item and day, where an extra display would help most."""
    alerts = inventory.inventory_cleanup_alerts(
        _logged_days_with_demand(Inputs(spark, data_dir))
    )
    return inventory.excess_stock_ranking(alerts).drop("source")
