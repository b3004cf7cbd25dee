"""Scheduler entry points: the initial load, the daily run, and individual stages."""

from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.money import TOTAL_TYPE
from shelfgap.mart.catalog import get_tenant_names
from shelfgap.mart.tables import (
    FORECAST_REQUESTS,
    LOW_EXPECTED_GROUPS,
    WATERMARKS,
    Layout,
    Mart,
)
from shelfgap.models.demand import answer_requests
from shelfgap.operators.forecast_requests import forecast_horizon
from shelfgap.operators.incremental import loads_after
from shelfgap.plans.duties import (
    Stage,
    Tenant,
    expand_loads_by_config,
    expand_loads_by_stage,
    read_tenants,
)
from shelfgap.plans.groups import LOW_EXPECTED, store_peer_groups
from shelfgap.plans.stages import Run, start_run
from shelfgap.session import run_concurrently
from shelfgap.sources.frames import create_literal_df
from shelfgap.sources.inputs import Inputs
from shelfgap.vocabulary import (
    AVAILABILITY_TYPE,
    CLEANUP_TYPE,
    EXTERNAL,
    LOW_EXPECTED_TYPE,
    SOURCES,
)

ALERT_STAGES = {
    Stage.AVAILABILITY: AVAILABILITY_TYPE,
    Stage.CLEANUP: CLEANUP_TYPE,
    Stage.LOW_EXPECTED: LOW_EXPECTED_TYPE,
}


def run_stages(
    inputs: Inputs,
    mart: Mart,
    source: str,
    *stages: Stage,
    run_ts: datetime | None = None,
) -> None:
    """Run ``stages`` in the given order with one forecast ``source``, for every tenant that has loads."""
    with start_run(
        inputs, mart, expand_loads_by_stage(inputs.load_log, source, *stages), run_ts
    ) as run:
        for stage in stages:
            run.execute(stage)


def run_backfill(
    inputs: Inputs,
    mart: Mart,
    run_ts: datetime | None = None,
    as_of: date | None = None,
    tenants: Collection[str] | None = None,
    since: datetime | None = None,
) -> None:
    """Run the initial load for ``tenants`` (default: all), with the sources that their configurations enable.

    The forecast runs first, because past dates have no baseline yet. Peer groups are built as of
    ``as_of``, by default each tenant's latest date. Loads up to ``since`` are used as history only.
    """
    _backfill(
        inputs, mart, read_tenants(inputs.tenant_configs, tenants), run_ts, as_of, since
    )


def run_daily(
    inputs: Inputs,
    mart: Mart,
    run_ts: datetime | None = None,
    tenants: Collection[str] | None = None,
) -> None:
    """Incrementally update the mart with newly loaded and restated dates.

    Alerts run first, because field staff wait for them. The forecast runs last and is used by later runs.
    """
    with _start_configured_run(
        inputs, mart, read_tenants(inputs.tenant_configs, tenants), run_ts
    ) as run:
        _run_alert_stages(run)
        run.execute(Stage.FORECAST, Stage.FORECAST_REQUEST)


def run_forecast_cycle(
    inputs: Inputs,
    mart: Mart,
    run_ts: datetime | None = None,
    tenants: Collection[str] | None = None,
) -> None:
    """Request and generate external forecasts for the ``tenants`` (default: all) that use them and have new loads."""
    configured_tenants = read_tenants(inputs.tenant_configs, tenants)
    loads = expand_loads_by_config(inputs.load_log, configured_tenants).filter(
        F.col("stage") == Stage.FORECAST_REQUEST.value
    )
    loads = loads.withColumn("stage", F.lit(Stage.OUTSIDE_FORECAST.value))
    with start_run(inputs, mart, loads, run_ts, configured_tenants) as run:
        run.execute(Stage.OUTSIDE_FORECAST)


def forecast_ad_hoc(
    inputs: Inputs,
    mart: Mart,
    tenant: str,
    end_date: date,
    num_days: int,
    run_ts: datetime | None = None,
) -> None:
    """Request and forecast ``num_days`` days up to ``end_date`` for one tenant, without advancing its watermark."""
    forecast_origin = create_literal_df(
        mart.spark,
        [(tenant, end_date - timedelta(num_days))],
        "tenant string, sales_dt date",
    )
    request = forecast_horizon(
        forecast_origin.select("tenant"), forecast_origin, forecast_origin, num_days
    )
    mart.table(FORECAST_REQUESTS).overwrite(request)
    answer_requests(inputs, mart, [tenant], run_ts)


def onboard_tenants(
    inputs: Inputs,
    mart: Mart,
    tenant_list: DataFrame,
    run_ts: datetime | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run the initial load for a manually entered tenant list, and report on each source and alert type.

    ``status`` is 'done', 'off' if the configuration doesn't enable it, or 'no_config'.
    """
    if mart.layout is Layout.SHARED:
        raise ValueError(
            "listed tenants are stored apart, which a shared mart can't do"
        )
    tenant_names = get_tenant_names(tenant_list)
    tenants = read_tenants(inputs.tenant_configs, tenant_names)
    _backfill(inputs, mart, tenants, run_ts, as_of)
    enabled_stages = {tenant.name: tenant.duties for tenant in tenants}

    def get_status(tenant: str, stage: Stage, source: str) -> str:
        if tenant not in enabled_stages:
            return "no_config"
        return "done" if (stage, source) in enabled_stages[tenant] else "off"

    statuses = [
        (tenant, source, alert_type, get_status(tenant, stage, source))
        for tenant in tenant_names
        for source in SOURCES
        for stage, alert_type in ALERT_STAGES.items()
    ]
    report_key = ["tenant", "source", "alert_type"]
    alert_totals = (
        mart.alerts()
        .groupBy(*report_key)
        .agg(
            F.count("*").alias("alerts"),
            F.count_distinct("store_hk").alias("stores"),
            F.sum("lost_sales_amt").cast(TOTAL_TYPE).alias("lost_sales_amt"),
        )
    )
    report = create_literal_df(
        mart.spark,
        statuses,
        "tenant string, source string, alert_type string, status string",
    )
    return report.join(alert_totals, report_key, "left").fillna(0)


def _start_configured_run(
    inputs: Inputs,
    mart: Mart,
    tenants: Sequence[Tenant],
    run_ts: datetime | None,
    since: datetime | None = None,
) -> AbstractContextManager[Run]:
    return start_run(
        inputs,
        mart,
        expand_loads_by_config(loads_after(inputs.load_log, since), tenants),
        run_ts,
        tenants,
    )


def _backfill(
    inputs: Inputs,
    mart: Mart,
    tenants: Sequence[Tenant],
    run_ts: datetime | None,
    as_of: date | None,
    since: datetime | None = None,
) -> None:
    with _start_configured_run(inputs, mart, tenants, run_ts, since) as run:
        upstream_tasks = [partial(run.execute, Stage.FORECAST, Stage.FORECAST_REQUEST)]
        if peer_group_tenants := _tenants_needing_peer_groups(run):
            build_groups = partial(
                store_peer_groups, inputs, mart, LOW_EXPECTED, keep_others=True
            )
            upstream_tasks.append(
                partial(build_groups, as_of, peer_group_tenants, run.run_ts)
            )
        run_concurrently(mart.spark, upstream_tasks)
        _run_alert_stages(run)


def _tenants_needing_peer_groups(run: Run) -> list[Tenant]:
    """Return the tenants whose low-expected stage is pending, or is enabled but has no watermark or groups yet."""
    enabled_tenants = [
        tenant
        for tenant in run.tenants
        if (Stage.LOW_EXPECTED, EXTERNAL) in tenant.duties
    ]
    pending_tenants = (
        run.batches[Stage.LOW_EXPECTED].tenants
        if Stage.LOW_EXPECTED in run.batches
        else []
    )
    tenants_with_watermark = (
        run.mart.current(WATERMARKS)
        .filter(F.col("stage") == Stage.LOW_EXPECTED.value)
        .select("tenant")
    )
    initialized_tenants = tenants_with_watermark.union(
        run.mart.current(LOW_EXPECTED_GROUPS).select("tenant")
    ).distinct()
    up_to_date_tenants = {
        row.tenant for row in initialized_tenants.collect()
    }.difference(pending_tenants)
    return [
        tenant for tenant in enabled_tenants if tenant.name not in up_to_date_tenants
    ]


def _run_alert_stages(run: Run) -> None:
    run.execute(Stage.LOST_SALES)
    run.execute(*ALERT_STAGES)
    run.execute(Stage.COMPLETION)
