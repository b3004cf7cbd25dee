"""Watermarks that track the last processed load per tenant, stage and source."""

from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.dates import (
    sales_date_on_or_after,
    sales_date_in,
    add_days_clamped,
    expand_dates,
)
from shelfgap.mart.catalog import announce
from shelfgap.mart.tables import WATERMARKS, Mart
from shelfgap.operators.incremental import loads_after
from shelfgap.sources.frames import create_literal_df

WATERMARK_KEY = WATERMARKS.key


@dataclass(frozen=True)
class Backlog:
    """The pending dates and latest load timestamp for one tenant, stage and source."""

    tenant: str
    stage: str
    source: str
    days: frozenset[date]
    newest_load: datetime


@dataclass(frozen=True)
class Batch:
    """An immutable snapshot of pending dates, unaffected by later loads.

    This is control data: its size depends on the number of dates per tenant, not on stores or items.
    Keeping it on the driver lets a run prune its scans with literal filters.
    """

    spark: SparkSession
    backlogs: tuple[Backlog, ...]

    @cached_property
    def days(self) -> frozenset[date]:
        """The dates that are pending for any tenant."""
        return frozenset().union(*(backlog.days for backlog in self.backlogs))

    @cached_property
    def tenants(self) -> list[str]:
        """The tenants that have pending dates."""
        return sorted({backlog.tenant for backlog in self.backlogs})

    @cached_property
    def dates(self) -> DataFrame:
        """One row per pending ``tenant``, ``source`` and ``sales_dt``."""
        days_by_tenant_source = defaultdict(set)
        for backlog in self.backlogs:
            days_by_tenant_source[backlog.tenant, backlog.source] |= backlog.days
        rows = [
            (tenant, source, sorted(days))
            for (tenant, source), days in days_by_tenant_source.items()
        ]
        date_arrays_df = create_literal_df(
            self.spark, rows, "tenant string, source string, days array<date>"
        )
        return date_arrays_df.selectExpr(
            "tenant", "explode(days) AS sales_dt", "source"
        )

    @cached_property
    def marks(self) -> DataFrame:
        """The new ``watermark`` for each tenant, stage and source once this batch is processed."""
        rows = [
            (backlog.tenant, backlog.stage, backlog.source, backlog.newest_load)
            for backlog in self.backlogs
        ]
        return create_literal_df(
            self.spark,
            rows,
            "tenant string, stage string, source string, watermark timestamp",
        )

    def scan_filter(self, start_offset: int = 0, end_offset: int = 0) -> Column:
        """Build a literal filter covering at least ``start_offset`` to ``end_offset`` days after each pending date.

        Each tenant has its own lower bound, so a new tenant's long backlog doesn't force a run
        to scan the history of all other tenants.
        """
        tenants_by_start_date = defaultdict(set)
        for backlog in self.backlogs:
            tenants_by_start_date[
                add_days_clamped(min(backlog.days), start_offset)
            ].add(backlog.tenant)
        lower_bound_filter = F.lit(False)
        for start_date, tenants in sorted(tenants_by_start_date.items()):
            lower_bound_filter |= F.col("tenant").isin(
                sorted(tenants)
            ) & sales_date_on_or_after(start_date)
        return (
            sales_date_in(expand_dates(self.days, start_offset, end_offset))
            & lower_bound_filter
        )

    def on(self, days: Collection[date]) -> "Batch":
        """Return this batch filtered to ``days``."""
        filtered_backlogs = (
            replace(backlog, days=backlog.days.intersection(days))
            for backlog in self.backlogs
        )
        return Batch(
            self.spark, tuple(backlog for backlog in filtered_backlogs if backlog.days)
        )

    def of(self, tenants: Collection[str]) -> "Batch":
        """Return this batch filtered to ``tenants``."""
        return Batch(
            self.spark,
            tuple(backlog for backlog in self.backlogs if backlog.tenant in tenants),
        )


def merge_batches(spark: SparkSession, batches: Iterable[Batch]) -> Batch:
    """Combine the backlogs of ``batches`` into a single batch."""
    return Batch(
        spark, tuple(backlog for batch in batches for backlog in batch.backlogs)
    )


def get_unprocessed_loads(mart: Mart, loads_df: DataFrame) -> DataFrame:
    """Return the load log rows that are newer than the stored watermark for their tenant, stage and source."""
    return loads_after(loads_df, mart.table(WATERMARKS).read(), WATERMARK_KEY)


def snapshot_batches(loads_df: DataFrame) -> dict[str, Batch]:
    """Collect the pending dates in ``loads_df`` into one batch per stage."""
    backlogs_by_stage = defaultdict(list)
    pending_df = loads_df.groupBy(*WATERMARK_KEY).agg(
        F.collect_set("sales_dt").alias("days"), F.max("load_ts").alias("newest_load")
    )
    for row in pending_df.toArrow().to_pylist():
        backlogs_by_stage[row["stage"]].append(
            Backlog(**row | {"days": frozenset(row["days"])})
        )
    return {
        stage: Batch(loads_df.sparkSession, tuple(backlogs))
        for stage, backlogs in backlogs_by_stage.items()
    }


def advance_watermarks(mart: Mart, batch: Batch, run_ts: datetime) -> None:
    """Mark ``batch`` as processed; loads that arrived after its snapshot stay pending. Write its output first.

    Each watermark is stored in its own single-row file, so those of other tenants and stages aren't rewritten.
    """
    mart.table(WATERMARKS).overwrite(batch.marks.withColumn("create_ts", F.lit(run_ts)))
    announce(mart, WATERMARKS, batch.tenants)
