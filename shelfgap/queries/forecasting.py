"""Queries for each step of the built-in forecast and for the data exchange with the external forecaster."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelfgap.functions.dates import sales_date_in, expand_dates
from shelfgap.mart import tables, watermarks
from shelfgap.operators import alert_reports, forecast
from shelfgap.operators.forecast_replay import replay_daily_forecasts
from shelfgap.operators.incremental import loads_after, pending_sales_dates
from shelfgap.operators.versions import current_rows
from shelfgap.plans.duties import Stage, expand_loads_by_stage
from shelfgap.plans.runs import run_stages
from shelfgap.plans.stages import request_forecasts
from shelfgap.queries.common import (
    AS_OF,
    WATERMARK,
    all_shelf_days,
    builtin_baseline,
    scratch_mart,
)
from shelfgap.sources.frames import collect_distinct_dates, snapshot
from shelfgap.sources.inputs import Inputs
from shelfgap.vocabulary import EXTERNAL, LOESS, SOURCES


def _histories_since(inputs: Inputs, watermark: datetime) -> DataFrame:
    pending = pending_sales_dates(inputs.load_log, watermark)
    sales = current_rows(
        inputs.pos.filter(
            sales_date_in(
                expand_dates(
                    collect_distinct_dates(pending), *forecast.history_day_offsets()
                )
            )
        )
    )
    return forecast.weekday_histories(sales, pending)


def forecast_grid(
    spark: SparkSession, data_dir: str, watermark: datetime = WATERMARK
) -> DataFrame:
    """Return the series and dates with no external forecast, as a snapshot that later forecasts can't change."""
    inputs = Inputs(spark, data_dir)
    pending = pending_sales_dates(inputs.load_log, watermark)
    dates = collect_distinct_dates(pending)
    existing = inputs.forecasts.filter(
        sales_date_in(expand_dates(dates, 1, forecast.HORIZON_DAYS))
    )
    return snapshot(
        forecast.forecast_grid(
            inputs.pos.filter(sales_date_in(dates)), pending, existing
        ),
        "forecast-grid",
    )


def same_weekday_history(
    spark: SparkSession, data_dir: str, watermark: datetime = WATERMARK
) -> DataFrame:
    """Return the same-weekday sales history used by each forecast in the run after ``watermark``."""
    return forecast.same_weekday_history(
        _histories_since(Inputs(spark, data_dir), watermark)
    )


def tricube_weights(
    spark: SparkSession, data_dir: str, watermark: datetime = WATERMARK
) -> DataFrame:
    """Return :func:`same_weekday_history` with the tricube weight of each observation."""
    points = forecast.tricube_weights(same_weekday_history(spark, data_dir, watermark))
    return points.select(
        *forecast.TARGET, "history_dt", "n", "distance", "x", "y", "weight"
    )


def weighted_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the weekly trend line for each forecast target."""
    inputs = Inputs(spark, data_dir)
    histories = forecast.weekday_histories(
        current_rows(inputs.pos), pending_sales_dates(inputs.load_log)
    )
    return forecast.fit_trend_lines(histories)


def loess_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast stage over all dates in the load log, and return the stored baselines."""
    mart = scratch_mart(spark)
    run_stages(Inputs(spark, data_dir), mart, LOESS, Stage.FORECAST)
    return mart.current(tables.LOESS_BASELINE)


def robust_loess_baseline(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast the week after ``as_of`` with a trend that is robust to outliers from outages and bulk purchases."""
    return forecast.robust_loess_baseline(
        current_rows(Inputs(spark, data_dir).pos), as_of
    )


def daily_forecast_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the baselines the daily job would have stored, using point-in-time data for each load."""
    inputs = Inputs(spark, data_dir)
    return replay_daily_forecasts(inputs.pos, inputs.load_log)


def select_baseline(
    spark: SparkSession, data_dir: str, sources: tuple[str, ...] = SOURCES
) -> DataFrame:
    """Return the current baselines of the given ``sources`` in a common schema."""
    inputs = Inputs(spark, data_dir)
    return forecast.select_baseline(
        {LOESS: builtin_baseline(inputs), EXTERNAL: current_rows(inputs.forecasts)},
        *sources
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly error and bias for both forecast sources, to help decide which one a tenant should enable."""
    return alert_reports.forecast_accuracy(
        all_shelf_days(Inputs(spark, data_dir), *SOURCES, priced=False)
    )


def forecast_horizon(
    spark: SparkSession, data_dir: str, watermark: datetime = WATERMARK
) -> DataFrame:
    """Write an external forecast request for every configured tenant, and return the requests."""
    inputs = Inputs(spark, data_dir)
    mart = scratch_mart(spark)
    loads = expand_loads_by_stage(
        loads_after(inputs.load_log, watermark), EXTERNAL, Stage.FORECAST_REQUEST
    )
    batch = watermarks.merge_batches(spark, watermarks.snapshot_batches(loads).values())
    requested = request_forecasts(
        inputs, mart, inputs.tenant_configs.select("tenant"), batch
    )
    watermarks.advance_watermarks(mart, requested, datetime.now(UTC))
    return mart.table(tables.FORECAST_REQUESTS).read()
