"""Reconcile stored results with restated facts.

Daily runs keep the first amount stored for a key and never withdraw an alert, so that field staff don't get
conflicting instructions. Historical reports need the corrected values instead, which this job writes.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.mart.catalog import announce
from shelfgap.mart.tables import ALERT_CORRECTIONS, LOST_SALES, OSA_ALERTS, Mart
from shelfgap.operators import availability
from shelfgap.operators.lost_sales import lost_sales_value, shelf_days, with_lost_sales
from shelfgap.operators.versions import diff_by_key
from shelfgap.plans.assessment import read_baseline_versions
from shelfgap.sources.folders import work_folder
from shelfgap.sources.frames import collect_distinct_dates, snapshot
from shelfgap.sources.inputs import Inputs
from shelfgap.sources.partitioning import build_series_codes
from shelfgap.sources.tables import partitioned_io
from shelfgap.vocabulary import (
    SERIES_CODE,
    SOURCE_SERIES_DAY_KEY,
    TENANT_DAY_KEY,
    source_named,
)


def repair_stale_alerts(
    inputs: Inputs, mart: Mart, source: str, run_ts: datetime | None = None
) -> DataFrame:
    """Reconcile the stored lost sales and availability alerts of all logged dates with the current facts.

    Only dates with a correction are rewritten. Returns the alerts that were added, changed or withdrawn.
    These are recorded before the rewrite, so that an interrupted repair loses none of them.
    """
    source = source_named(source)
    load_ts = F.lit(run_ts or datetime.now(UTC))
    pos = inputs.pos
    prices = inputs.prices
    baseline = read_baseline_versions(inputs, mart, source)
    load_log = inputs.load_log
    source_filter = F.col("source") == source
    with work_folder(mart.spark, "repair") as work_dir, partitioned_io(mart.spark):
        facts = shelf_days(
            pos,
            prices,
            {source: baseline},
            codes=build_series_codes(pos, prices, baseline, within=work_dir),
        )
        facts_with_lost_sales = with_lost_sales(
            facts.join(load_log, TENANT_DAY_KEY, "left_semi")
        )
        shelf_days_df = availability.with_availability(facts_with_lost_sales).drop(
            SERIES_CODE, "pos_qty", "baseline_qty", "unit_price"
        )
        shelf_days_df = snapshot(shelf_days_df, "shelf-days", work_dir, bulky=True)
        for spec, recomputed_df, value_columns in (
            (LOST_SALES, lost_sales_value(shelf_days_df), ["lost_sales_amt"]),
            (
                OSA_ALERTS,
                availability.osa_alerts(shelf_days_df),
                ["alert_message", "on_hand_qty", "lost_sales_amt"],
            ),
        ):
            corrections = snapshot(
                diff_by_key(
                    mart.current(spec).filter(source_filter),
                    recomputed_df,
                    SOURCE_SERIES_DAY_KEY,
                    value_columns,
                ),
                "stale",
                work_dir,
            )
            if days := collect_distinct_dates(corrections):
                if spec is OSA_ALERTS:
                    mart.table(ALERT_CORRECTIONS).append(
                        corrections.withColumn("load_ts", load_ts)
                    )
                mart.table(spec).correct(
                    corrections.select(*SOURCE_SERIES_DAY_KEY),
                    recomputed_df.withColumn("load_ts", load_ts),
                )
                announce(
                    mart,
                    spec,
                    [
                        row.tenant
                        for row in corrections.select("tenant").distinct().collect()
                    ],
                    days,
                )
    return (
        mart.table(ALERT_CORRECTIONS)
        .read()
        .filter(source_filter & (F.col("load_ts") == load_ts))
        .drop("source", "load_ts")
    )
