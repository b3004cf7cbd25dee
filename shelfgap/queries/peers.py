"""Queries for each peer-grouping step and for alerts that compare a store with its peers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.mart import tables
from shelfgap.operators import availability, peer_alerts, peer_groups
from shelfgap.operators.lost_sales import shelf_days
from shelfgap.operators.peer_groups import DEFAULT_RULE, ITEM, MEMBER
from shelfgap.operators.ranking import approx_percentiles
from shelfgap.operators.versions import current_rows
from shelfgap.plans import groups
from shelfgap.plans.duties import Stage
from shelfgap.plans.runs import run_stages
from shelfgap.queries.common import AS_OF, scratch_mart, days_with_lost_sales
from shelfgap.sources.frames import snapshot
from shelfgap.sources.inputs import Inputs
from shelfgap.vocabulary import EXTERNAL, SERIES_DAY_KEY, TENANT_DAY_KEY

REFRESH_INTERVAL = timedelta(weeks=8)
_FENCE_TYPE = "decimal(17,2)"


def _forecast_groups(inputs: Inputs, as_of: date) -> DataFrame:
    return peer_groups.peer_groups(
        inputs.forecasts, "baseline_qty", inputs.stores, inputs.items, as_of
    )


def _member_days(inputs: Inputs, as_of: date) -> DataFrame:
    members_df = snapshot(_forecast_groups(inputs, as_of), "peer-groups")
    shelf_days_df = shelf_days(
        None, inputs.prices, {EXTERNAL: inputs.forecasts}, series=members_df
    )
    return peer_alerts.peer_baselines(
        shelf_days_df.join(inputs.load_log, TENANT_DAY_KEY, "left_semi"), members_df
    )


def grouping_input(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the twelve weeks of current, non-negative unit sales used to group stores."""
    inputs = Inputs(spark, data_dir)
    return peer_groups.grouping_input(
        inputs.pos, "pos_qty", inputs.stores, inputs.items, as_of
    )


def velocity_tiers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Assign each store-day to the slow, middle or top velocity tier for its item."""
    threshold_cols = [
        F.col(name).cast("double") for name in ("mid_threshold", "top_threshold")
    ]
    tiers_df = peer_groups.velocity_tiers(grouping_input(spark, data_dir, as_of))
    return tiers_df.select(
        *SERIES_DAY_KEY, F.col("qty").alias("pos_qty"), *threshold_cols, "tier"
    )


def tier_membership(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the stores with the most days in each of an item's :func:`velocity_tiers`."""
    members_df = peer_groups.tier_membership(
        peer_groups.velocity_tiers(grouping_input(spark, data_dir, as_of))
    )
    return members_df.select(*MEMBER, "days_in_tier", "membership_threshold")


def approx_velocity_thresholds(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each item's middle and top tier thresholds using approximate percentiles."""
    percentiles = {
        "mid_threshold": float(DEFAULT_RULE.p_mid),
        "top_threshold": float(DEFAULT_RULE.p_high),
    }
    return approx_percentiles(
        grouping_input(spark, data_dir, as_of), ITEM, "qty", percentiles
    )


def low_expected_groups(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write and return the peer groups based on forecast units, used to raise low-expected alerts."""
    mart = scratch_mart(spark)
    groups.store_peer_groups(Inputs(spark, data_dir), mart, groups.LOW_EXPECTED, as_of)
    return mart.current(tables.LOW_EXPECTED_GROUPS)


def invalid_alert_groups(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write and return the peer groups based on actual units, used to validate alerts."""
    mart = scratch_mart(spark)
    groups.store_peer_groups(Inputs(spark, data_dir), mart, groups.INVALID_ALERT, as_of)
    return mart.current(tables.INVALID_ALERT_GROUPS)


def refresh_peer_groups(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write and return both types of peer groups, built with each tenant's parameters."""
    return groups.refresh_peer_groups(
        Inputs(spark, data_dir), scratch_mart(spark), as_of
    )


def replace_table(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the stored forecast peer groups after two refreshes; the second fully overwrites the first."""
    inputs = Inputs(spark, data_dir)
    mart = scratch_mart(spark)
    for refresh_date in (as_of - REFRESH_INTERVAL, as_of):
        groups.store_peer_groups(inputs, mart, groups.LOW_EXPECTED, refresh_date)
    return mart.current(tables.LOW_EXPECTED_GROUPS)


def peer_group_changes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report which stores joined, left or stayed in each forecast peer group since the previous refresh."""
    inputs = Inputs(spark, data_dir)
    old_df, new_df = (
        _forecast_groups(inputs, refresh_date)
        for refresh_date in (as_of - REFRESH_INTERVAL, as_of)
    )
    return peer_groups.peer_group_changes(old_df, new_df)


def peer_baselines(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the baselines and prices of peer-group members on logged dates."""
    member_days_df = _member_days(Inputs(spark, data_dir), as_of)
    return member_days_df.select(
        *SERIES_DAY_KEY, "tier", "store_nbr", "item_nbr", "baseline_qty", "unit_price"
    )


def iqr_low_outliers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return members at or below the lower IQR fence, with their peer group's daily quartiles and fence."""
    outliers_df = peer_alerts.iqr_low_outliers(
        snapshot(_member_days(Inputs(spark, data_dir), as_of), "peer-days")
    )
    return outliers_df.select(
        *SERIES_DAY_KEY,
        "tier",
        "baseline_qty",
        "peers",
        *peer_alerts.QUARTILES,
        F.col("fence").cast(_FENCE_TYPE),
        "lost_sales_amt"
    )


def approx_baseline_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's daily forecast quartiles across all stores as a low-cost outlier check."""
    baselines_df = current_rows(Inputs(spark, data_dir).forecasts).filter(
        F.col("baseline_qty").isNotNull()
    )
    percentiles = {
        name: float(percentile) for name, percentile in peer_alerts.QUARTILES.items()
    }
    quartiles_df = approx_percentiles(
        baselines_df, [*ITEM, "sales_dt"], "baseline_qty", percentiles
    )
    return quartiles_df.withColumn(
        "fence", (F.col("q1") - (F.col("q3") - F.col("q1"))).cast(_FENCE_TYPE)
    )


def low_expected_alerts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build peer groups, run the low-expected stage for all logged dates, and return all stored rows."""
    inputs = Inputs(spark, data_dir)
    mart = scratch_mart(spark)
    groups.store_peer_groups(inputs, mart, groups.LOW_EXPECTED, as_of)
    run_stages(inputs, mart, EXTERNAL, Stage.LOW_EXPECTED)
    return mart.table(tables.LOW_EXPECTED_ALERTS).read().drop("load_ts")


def invalid_alert_detection(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return all availability alerts, flagging likely false positives where peers had similarly low sales."""
    inputs = Inputs(spark, data_dir)
    members_df = snapshot(
        peer_groups.peer_groups(
            inputs.pos, "pos_qty", inputs.stores, inputs.items, as_of
        ),
        "members",
    )
    shelf_days_df = days_with_lost_sales(inputs)
    return peer_alerts.validate_alerts_against_peers(
        availability.with_availability(shelf_days_df), shelf_days_df, members_df
    )
