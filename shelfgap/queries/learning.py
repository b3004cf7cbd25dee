"""Queries that train and apply the machine learning models."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelfgap.mart.tables import EXTERNAL_BASELINE, FORECAST_REQUESTS
from shelfgap.models import demand, demand_factors, zero_sales
from shelfgap.models import store_segments as segments
from shelfgap.operators.versions import current_rows
from shelfgap.plans.runs import run_forecast_cycle
from shelfgap.queries.common import AS_OF, WATERMARK, scratch_mart
from shelfgap.sources.inputs import Inputs
from shelfgap.vocabulary import SERIES_DAY_KEY

# By default the last week or two are held out, so that predictions can be scored against them.
_ONE_WEEK_BEFORE = AS_OF - timedelta(weeks=1)
_TWO_WEEKS_BEFORE = AS_OF - timedelta(weeks=2)


def demand_model_forecast(
    spark: SparkSession, data_dir: str, last_sales_dt: date = _ONE_WEEK_BEFORE
) -> DataFrame:
    """Train on sales up to ``last_sales_dt`` and forecast seven days of baselines per active series."""
    return demand.forecast_demand(
        Inputs(spark, data_dir), scratch_mart(spark), last_sales_dt
    )


def forecast_on_request(
    spark: SparkSession, data_dir: str, run_ts: datetime = WATERMARK
) -> DataFrame:
    """Run each tenant's external forecast cycle at ``run_ts`` and return the stored forecasts."""
    mart = scratch_mart(spark)
    run_forecast_cycle(Inputs(spark, data_dir).as_loaded_by(run_ts), mart, run_ts)
    forecasts_df = mart.current(EXTERNAL_BASELINE).join(
        mart.current(FORECAST_REQUESTS), "tenant"
    )
    return forecasts_df.select(*SERIES_DAY_KEY, "last_day", "baseline_qty")


def demand_model_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing historical baselines, which a new tenant needs for its initial load."""
    return demand.nowcast_demand(Inputs(spark, data_dir), scratch_mart(spark))


def zero_sale_risk(
    spark: SparkSession, data_dir: str, train_until: date = _TWO_WEEKS_BEFORE
) -> DataFrame:
    """Return the predicted risk of zero sales and the actual outcome for each day after ``train_until``."""
    return zero_sales.zero_sale_risk(
        current_rows(Inputs(spark, data_dir).pos), train_until
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into three segments by weekly sales pattern."""
    return segments.store_segments(current_rows(Inputs(spark, data_dir).pos))


def store_item_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' mean units and its expected units based on store size and item popularity."""
    return demand_factors.store_item_demand_factors(
        current_rows(Inputs(spark, data_dir).pos)
    )
