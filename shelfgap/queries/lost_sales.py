"""Queries for the revenue lost when sales fall below the baseline."""

from pyspark.sql import DataFrame, SparkSession

from shelfgap.mart.tables import LOST_SALES
from shelfgap.operators import alert_reports, lost_sales
from shelfgap.plans.duties import Stage
from shelfgap.plans.runs import run_stages
from shelfgap.queries.common import all_shelf_days, scratch_mart, days_with_lost_sales
from shelfgap.sources.inputs import Inputs
from shelfgap.vocabulary import EXTERNAL


def lost_sales_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lost-sales stage for all logged dates against the external forecast and return the stored rows."""
    mart = scratch_mart(spark)
    run_stages(Inputs(spark, data_dir), mart, EXTERNAL, Stage.LOST_SALES)
    return mart.current(LOST_SALES)


def lost_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lost sales and availability by item and week, with subtotals per item, week and tenant."""
    return alert_reports.lost_sales_rollup(
        days_with_lost_sales(Inputs(spark, data_dir))
    )


def unpriced_lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lost sales that are unreported due to a missing price, valued at the last known price."""
    shelf_days_df = all_shelf_days(
        Inputs(spark, data_dir), needed=lost_sales.unpriced_facts
    )
    return lost_sales.unpriced_lost_sales(shelf_days_df).drop("source")


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lost-sales amounts that are stale because their facts were restated after the first write."""
    inputs = Inputs(spark, data_dir)
    return lost_sales.restatement_impact(inputs.pos, inputs.prices, inputs.forecasts)
