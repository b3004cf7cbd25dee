"""The stages that populate the mart.

Every stage works the same way: it takes its snapshot of pending dates, writes idempotently,
and only then advances its watermark. A run interrupted at any point can therefore be completed
by rerunning it. Each stage is a single query plan for all tenants, sources and dates.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.dates import (
    sales_date_on_or_after,
    add_days_clamped,
    expand_dates,
)
from shelfgap.mart import tables, watermarks
from shelfgap.mart.catalog import announce, refresh_inputs
from shelfgap.mart.tables import Mart, TableSpec
from shelfgap.mart.watermarks import Batch
from shelfgap.models.demand import answer_requests
from shelfgap.operators import availability, forecast, inventory, peer_alerts
from shelfgap.operators.forecast_requests import IDLE_NUM_DAYS, forecast_horizon
from shelfgap.operators.lost_sales import lost_sales_value
from shelfgap.operators.manifests import completion_records
from shelfgap.operators.peer_groups import DEFAULT_RULE
from shelfgap.operators.versions import changed_rows_only, current_rows, new_rows_only
from shelfgap.plans.assessment import LOOKBACK_DAYS_BY_STAGE, assess_shelf_days
from shelfgap.plans.duties import Stage, Tenant, build_rules_df
from shelfgap.session import run_concurrently
from shelfgap.sources.folders import work_folder
from shelfgap.sources.frames import create_literal_df, snapshot
from shelfgap.sources.inputs import Inputs
from shelfgap.sources.partitioning import Volumes
from shelfgap.sources.tables import partitioned_io
from shelfgap.vocabulary import (
    EXTERNAL,
    SOURCE_TENANT_DAY_KEY,
    SOURCE_SERIES_DAY_KEY,
    TENANT_DAY_KEY,
)

logger = logging.getLogger(__name__)

# The stages whose latest batch is exposed by the published views.
STAGES_WITH_VIEWS = (Stage.AVAILABILITY, Stage.CLEANUP)
# Shelf-day columns that no stage reads after assess_shelf_days.
_INTERMEDIATE_COLUMNS = ("pos_qty", "days")


@dataclass
class Run:
    """A pipeline run over a mart: each stage's batch snapshot, and the intermediate results that stages share."""

    inputs: Inputs
    mart: Mart
    batches: Mapping[str, Batch]
    run_ts: datetime
    work: str
    """A directory for intermediate results, kept for the duration of the run."""
    tenants: Sequence[Tenant] | None = None
    """The configured tenants. If None, all tenants that have loads are run with the default rules."""
    _assessed: DataFrame | None = field(default=None, init=False)
    _assessing: Lock = field(default_factory=Lock, init=False)
    _sales_rows: dict[tuple[str, date], int] | None = field(default=None, init=False)
    _counting: Lock = field(default_factory=Lock, init=False)

    def execute(self, *stages: Stage, advance: bool = True) -> None:
        """Run independent ``stages`` concurrently, skipping those without pending dates."""

        def execute_stage(stage: Stage) -> None:
            batch = self.batches[stage]
            logger.info(
                "stage %s: %d dates of %d tenants are pending",
                stage,
                len(batch.days),
                len(batch.tenants),
            )
            completed_batch = _STAGE_HANDLERS[stage](self, batch) or batch
            if advance:
                watermarks.advance_watermarks(self.mart, completed_batch, self.run_ts)

        pending_stages = [stage for stage in stages if stage in self.batches]
        batch_date_tasks = [
            partial(self.note_dates, stage)
            for stage in pending_stages
            if advance and stage in STAGES_WITH_VIEWS
        ]
        run_concurrently(
            self.mart.spark,
            [
                *(partial(execute_stage, stage) for stage in pending_stages),
                *batch_date_tasks,
            ],
        )

    def note_dates(self, stage: Stage) -> None:
        """Store the stage's batch dates, which determine what the published rule and stock views cover."""
        if batch := self.batches.get(stage):
            self.mart.table(tables.BATCH_DATES).overwrite(
                batch.dates.withColumn("stage", F.lit(stage.value))
            )
            announce(self.mart, tables.BATCH_DATES, batch.tenants)

    def shelf_days(self, batch: Batch) -> DataFrame:
        """Return the assessed shelf days of ``batch``, materializing them once if several stages need them."""
        shelf_day_batches = {
            stage: self.batches[stage]
            for stage in LOOKBACK_DAYS_BY_STAGE
            if stage in self.batches
        }
        if len(shelf_day_batches) == 1:
            return assess_shelf_days(
                self.inputs, self.mart, shelf_day_batches, self.work
            )
        with self._assessing:
            if self._assessed is None:
                shelf_days_df = assess_shelf_days(
                    self.inputs, self.mart, shelf_day_batches, self.work
                ).drop(*_INTERMEDIATE_COLUMNS)
                self._assessed = snapshot(
                    shelf_days_df, "shelf-days", self.work, bulky=True
                )
        return self._assessed.join(batch.dates, SOURCE_TENANT_DAY_KEY, "left_semi")

    def volumes(self, batch: Batch) -> Volumes:
        """Estimate a stage's output row count for each date of ``batch`` as that date's sales row count."""
        with self._counting:
            if self._sales_rows is None:
                pending = watermarks.merge_batches(
                    self.mart.spark, self.batches.values()
                )
                counts = (
                    self.inputs.pos.filter(pending.scan_filter())
                    .groupBy(*TENANT_DAY_KEY)
                    .count()
                )
                self._sales_rows = {
                    (tenant, day): count for tenant, day, count in counts.collect()
                }
        return {
            (backlog.tenant, day, backlog.source): self._sales_rows.get(
                (backlog.tenant, day), 0
            )
            for backlog in batch.backlogs
            for day in backlog.days
        }

    def stamped(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with ``load_ts`` set to the run timestamp."""
        return df.withColumn("load_ts", F.lit(self.run_ts))


@contextmanager
def run_over(
    inputs: Inputs,
    mart: Mart,
    loads: DataFrame,
    run_ts: datetime | None = None,
    tenants: Sequence[Tenant] | None = None,
) -> Iterator[Run]:
    """Snapshot the dates of ``loads`` (log rows with a stage and source), and yield a run over them.

    ``run_ts`` (default: now) orders the versions of an alert, so it must increase with every run.
    """
    refresh_inputs(mart)
    with work_folder(mart.spark, "run") as work_dir, partitioned_io(mart.spark):
        yield Run(
            inputs,
            mart,
            watermarks.snapshot_batches(loads),
            run_ts or datetime.now(UTC),
            work_dir,
            tenants,
        )


def start_run(
    inputs: Inputs,
    mart: Mart,
    loads: DataFrame,
    run_ts: datetime | None = None,
    tenants: Sequence[Tenant] | None = None,
) -> AbstractContextManager[Run]:
    """Call :func:`run_over` with the ``loads`` that are newer than their stage's stored watermark."""
    return run_over(
        inputs, mart, watermarks.get_unprocessed_loads(mart, loads), run_ts, tenants
    )


def request_forecasts(
    inputs: Inputs, mart: Mart, tenants: DataFrame, batch: Batch
) -> Batch:
    """Overwrite each tenant's external forecast request; return the subset of ``batch`` with non-idle requests."""
    table = mart.table(tables.FORECAST_REQUESTS)
    recent_sales = inputs.pos.filter(
        sales_date_on_or_after(min(batch.days, default=date.max))
    )
    table.overwrite(forecast_horizon(tenants, batch.dates, recent_sales))
    return batch.of(
        {row.tenant for row in table.read().collect() if row.num_days != IDLE_NUM_DAYS}
    )


def _estimate_forecast_volumes(pending_volumes: Volumes) -> Volumes:
    """Estimate each target day's baseline row count as the maximum over the pending dates whose horizon covers it."""
    target_volumes = Counter()
    for (tenant, day, source), count in pending_volumes.items():
        for offset in range(1, forecast.HORIZON_DAYS + 1):
            target_key = tenant, add_days_clamped(day, offset), source
            target_volumes[target_key] = max(target_volumes[target_key], count)
    return target_volumes


def _store_forecast(run: Run, batch: Batch) -> None:
    """Append baselines for the forecast horizon of each pending date. A stored forecast is never rewritten."""
    table = run.mart.table(tables.LOESS_BASELINE)
    horizon_offsets = (1, forecast.HORIZON_DAYS)
    target_days = expand_dates(batch.days, *horizon_offsets)
    history = run.inputs.pos.filter(batch.scan_filter(*forecast.history_day_offsets()))
    if table.folders(target_days):
        stored_baselines = table.read(target_days).filter(
            batch.scan_filter(*horizon_offsets)
        )
        grid = forecast.forecast_grid(
            run.inputs.pos.filter(batch.scan_filter()), batch.dates, stored_baselines
        )
        baselines = forecast.loess_baseline_for_grid(
            grid, history, partial(snapshot, purpose="targets", within=run.work)
        )
    else:
        baselines = forecast.loess_baseline(current_rows(history), batch.dates)
    table.expecting(_estimate_forecast_volumes(run.volumes(batch))).append(
        run.stamped(baselines)
    )
    announce(run.mart, tables.LOESS_BASELINE, batch.tenants, target_days)


def _store_lost_sales(run: Run, batch: Batch) -> None:
    """Append lost sales for keys that aren't stored yet."""
    new_shelf_days = run.shelf_days(batch).filter(~F.col("booked"))
    run.mart.table(tables.LOST_SALES).expecting(run.volumes(batch)).append(
        run.stamped(lost_sales_value(new_shelf_days))
    )
    announce(run.mart, tables.LOST_SALES, batch.tenants, batch.days)


def _store_changed_alerts(
    spec: TableSpec, detect: Callable[[DataFrame], DataFrame], run: Run, batch: Batch
) -> None:
    """Append the alerts that differ from their latest stored version. Alerts are never withdrawn."""
    table = run.mart.table(spec)
    stored_alerts = table.read(batch.days).filter(batch.scan_filter())
    changed_alerts = changed_rows_only(
        detect(run.shelf_days(batch)), stored_alerts, SOURCE_SERIES_DAY_KEY
    )
    table.expecting(run.volumes(batch)).append(run.stamped(changed_alerts))
    announce(run.mart, spec, batch.tenants, batch.days)


def _store_low_expected_alerts(run: Run, batch: Batch) -> None:
    """Recompute and replace the alerts for the pending dates, using the stored peer groups."""
    member_baselines = peer_alerts.peer_baselines(
        run.shelf_days(batch), run.mart.current(tables.LOW_EXPECTED_GROUPS)
    )
    rules = (
        DEFAULT_RULE
        if run.tenants is None
        else build_rules_df(run.mart.spark, run.tenants)
    )
    outliers = peer_alerts.iqr_low_outliers(
        snapshot(member_baselines, "peer-days", run.work), rules
    )
    run.mart.table(tables.LOW_EXPECTED_ALERTS).replace(
        run.stamped(peer_alerts.low_expected_alerts(outliers)),
        batch.dates.select(*SOURCE_TENANT_DAY_KEY),
        batch.days,
    )
    announce(run.mart, tables.LOW_EXPECTED_ALERTS, batch.tenants, batch.days)


def _store_completions(run: Run, batch: Batch) -> None:
    """Record, for downstream jobs, the latest load for which each tenant's alerts are complete."""
    run.mart.table(tables.COMPLETIONS).overwrite(
        run.stamped(completion_records(run.inputs.load_log, batch.marks))
    )


def _store_forecast_requests(run: Run, batch: Batch) -> Batch:
    """Write external forecast requests for the upcoming days. Dates that yield an idle request stay pending.

    A tenant without pending dates keeps its last request, which may not have been fulfilled yet. If it
    has no previous request, it gets an idle (no-op) one.
    """

    def create_tenants_df(names: Sequence[str]) -> DataFrame:
        return create_literal_df(
            run.mart.spark, [(name,) for name in names], "tenant string"
        )

    enabled_tenants = {
        tenant.name
        for tenant in run.tenants or ()
        if (Stage.FORECAST_REQUEST, EXTERNAL) in tenant.duties
    }
    idle_tenants = create_tenants_df(sorted(enabled_tenants.difference(batch.tenants)))
    new_tenants = new_rows_only(
        idle_tenants, run.mart.table(tables.FORECAST_REQUESTS).read(), ["tenant"]
    )
    return request_forecasts(
        run.inputs, run.mart, create_tenants_df(batch.tenants).union(new_tenants), batch
    )


def _store_external_forecast(run: Run, batch: Batch) -> Batch:
    """Write the requests, and fulfill them with the demand model in place of the external forecaster."""
    requested_batch = _store_forecast_requests(run, batch)
    answer_requests(run.inputs, run.mart, requested_batch.tenants, run.run_ts)
    return requested_batch


# The handler for each stage. A handler that may leave part of its batch pending returns the completed part.
_STAGE_HANDLERS: dict[Stage, Callable[[Run, Batch], Batch | None]] = {
    Stage.FORECAST: _store_forecast,
    Stage.LOST_SALES: _store_lost_sales,
    Stage.AVAILABILITY: partial(
        _store_changed_alerts, tables.OSA_ALERTS, availability.osa_alerts
    ),
    Stage.CLEANUP: partial(
        _store_changed_alerts, tables.CLEANUP_ALERTS, inventory.inventory_cleanup_alerts
    ),
    Stage.LOW_EXPECTED: _store_low_expected_alerts,
    Stage.COMPLETION: _store_completions,
    Stage.FORECAST_REQUEST: _store_forecast_requests,
    Stage.OUTSIDE_FORECAST: _store_external_forecast,
}
