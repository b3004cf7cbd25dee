"""The single pass over the fact tables shared by a run's lost-sales and alert stages."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.dates import expand_dates
from shelfgap.mart.tables import (
    EXTERNAL_BASELINE,
    LOESS_BASELINE,
    LOST_SALES,
    LOW_EXPECTED_GROUPS,
    Mart,
)
from shelfgap.mart.watermarks import (
    Batch,
    merge_batches,
    snapshot_batches,
    get_unprocessed_loads,
)
from shelfgap.operators import availability, inventory
from shelfgap.operators.lost_sales import (
    prune_facts_by_baselines,
    shelf_days,
    with_lost_sales,
)
from shelfgap.operators.versions import union_by_name
from shelfgap.plans.duties import Stage, expand_loads_by_stage
from shelfgap.sources.inputs import Inputs
from shelfgap.sources.partitioning import sort_partitions_by_series, build_series_codes
from shelfgap.vocabulary import LOESS, SERIES_CODE, SOURCE_TENANT_DAY_KEY, source_named

# The stages that read shelf days, and the days of history each needs before a pending date.
LOOKBACK_DAYS_BY_STAGE = {
    Stage.LOST_SALES: 0,
    Stage.AVAILABILITY: availability.LOOKBACK_DAYS,
    Stage.CLEANUP: inventory.LOOKBACK_DAYS,
    Stage.LOW_EXPECTED: 0,
}


def read_baseline_versions(
    inputs: Inputs, mart: Mart, source: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read the baseline versions of ``source``, covering at least ``days``.

    External baselines may be delivered as an input table or appended to the mart; the latest takes precedence.
    """
    if source_named(source) == LOESS:
        return sort_partitions_by_series(mart.table(LOESS_BASELINE).read(days))
    return inputs.forecasts.unionByName(
        sort_partitions_by_series(mart.table(EXTERNAL_BASELINE).read(days))
    )


def _pending_lost_sales_dates(
    inputs: Inputs, mart: Mart, sources: Collection[str]
) -> DataFrame:
    """Return the dates that are pending for the lost-sales stage."""
    loads = union_by_name(
        expand_loads_by_stage(inputs.load_log, source, Stage.LOST_SALES)
        for source in sources
    )
    return merge_batches(
        mart.spark, snapshot_batches(get_unprocessed_loads(mart, loads)).values()
    ).dates


def assess_shelf_days(
    inputs: Inputs,
    mart: Mart,
    batches: Mapping[str, Batch],
    work_dir: str | None = None,
) -> DataFrame:
    """Build the shelf days for the dates in ``batches``, with the derived columns those stages need.

    Only the pending dates and their lookback window are read, and only the pending dates are returned. Lost
    sales combine the stored amounts with those computed for dates the lost-sales stage has yet to write, so
    the availability stage sees the same lookback data whether it runs before or after that stage.
    For large tables, series codes are materialized first, in ``work_dir`` or else in scratch space.
    """
    pending = merge_batches(mart.spark, batches.values())
    lookback = max(LOOKBACK_DAYS_BY_STAGE[stage] for stage in batches)
    scan_filter = pending.scan_filter(-lookback)
    baselines = {
        source: read_baseline_versions(
            inputs, mart, source, expand_dates(pending.days, -lookback, 0)
        ).filter(scan_filter)
        for source in sorted({backlog.source for backlog in pending.backlogs})
    }
    pos = inputs.pos.filter(scan_filter)
    prices = inputs.prices.filter(scan_filter)
    if set(batches) == {Stage.LOST_SALES}:
        # Only the alert stages need days for which lost sales can't be computed.
        pos, prices = prune_facts_by_baselines(pos, prices, baselines.values())

    if valuation_stages := [
        stage for stage in (Stage.LOST_SALES, Stage.AVAILABILITY) if stage in batches
    ]:
        valuation_days = merge_batches(
            mart.spark, (batches[stage] for stage in valuation_stages)
        ).days
        stored_lost_sales = mart.table(LOST_SALES).read(
            expand_dates(
                valuation_days,
                -max(LOOKBACK_DAYS_BY_STAGE[stage] for stage in valuation_stages),
                0,
            )
        )
        stored_lost_sales = stored_lost_sales.filter(scan_filter)
        series_codes = build_series_codes(
            pos, prices, *baselines.values(), stored_lost_sales, within=work_dir
        )
        shelf_days_df = shelf_days(
            pos,
            prices,
            baselines,
            booked=(
                stored_lost_sales
                if series_codes
                else sort_partitions_by_series(stored_lost_sales)
            ),
            codes=series_codes,
        )
        lost_sales_dates = (
            batches[Stage.LOST_SALES].dates
            if Stage.LOST_SALES in batches
            else _pending_lost_sales_dates(inputs, mart, baselines)
        )
        shelf_days_df = shelf_days_df.join(
            lost_sales_dates.withColumn("due", F.lit(True)),
            SOURCE_TENANT_DAY_KEY,
            "left",
        )
        shelf_days_df = with_lost_sales(shelf_days_df, F.col("due").isNotNull()).drop(
            "due", "booked_amt"
        )
    elif Stage.CLEANUP in batches:
        shelf_days_df = shelf_days(
            pos,
            prices,
            baselines,
            codes=build_series_codes(pos, prices, *baselines.values(), within=work_dir),
        )
    else:
        shelf_days_df = shelf_days(
            pos, prices, baselines, series=mart.current(LOW_EXPECTED_GROUPS)
        )

    if Stage.AVAILABILITY in batches:
        shelf_days_df = availability.with_availability(shelf_days_df)
    if Stage.CLEANUP in batches:
        shelf_days_df = inventory.with_weekly_demand(shelf_days_df)
    return shelf_days_df.join(pending.dates, SOURCE_TENANT_DAY_KEY, "left_semi").drop(
        "day", SERIES_CODE
    )
