"""Tests for the physical plan properties that keep queries fast at scale."""

import re

import pytest
from pyspark.sql import functions as F

from shelfgap.mart import watermarks
from shelfgap.mart.tables import Mart
from shelfgap.operators import peer_groups
from shelfgap.operators.hubs import filter_by_hub_keys
from shelfgap.operators.incremental import loads_after
from shelfgap.plans.assessment import assess_shelf_days
from shelfgap.plans.duties import Stage, expand_loads_by_stage
from shelfgap.queries import forecasting, inventory, lost_sales, peers, reporting
from shelfgap.queries.common import WATERMARK, availability_alerts
from shelfgap.session import default_settings
from shelfgap.sources import frames
from shelfgap.sources.inputs import Inputs


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_fact_shuffles(plan: str) -> int:
    return len(re.findall(r"hashpartitioning\([^)]*store_hk", plan))


@pytest.mark.parametrize(
    "query",
    [
        forecasting.daily_forecast_replay,
        forecasting.robust_loess_baseline,
        inventory.excess_stock_ranking,
        lost_sales.restatement_impact,
        peers.peer_group_changes,
        reporting.like_for_like_growth,
    ],
)
def test_plan_has_no_broadcast_cartesian_single_partition_or_python_udf(
    spark, sample_dir, plan_of, query
):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(query(spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Pandas", plan)


def test_skew_join_splits_hot_key_when_lookup_is_too_large_to_broadcast(spark, plan_of):
    skewed_item_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500).cast("string")
    )
    series_df = spark.range(60_000, numPartitions=8).select(
        F.lit("t").alias("tenant"),
        F.col("id").cast("string").alias("store_hk"),
        skewed_item_key.alias("item_hk"),
    )
    stores_df = spark.range(60_000).selectExpr(
        "string(id) AS store_hk", "id AS store_nbr"
    )
    items_df = spark.range(500).selectExpr(
        "string(id) AS item_hk", "string(id) AS item_nbr"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    matched_df = filter_by_hub_keys(
        series_df.withColumn("qty", F.abs(F.xxhash64("store_hk"))), stores_df, items_df
    )
    with default_settings(spark, skew_join_settings):
        tier_counts_df = (
            peer_groups.velocity_tiers(matched_df)
            .groupBy("tenant", "item_hk", "tier")
            .count()
        )
        assert sum(row["count"] for row in tier_counts_df.collect()) == 60_000
    final_plan = plan_of(tier_counts_df).split("== Initial Plan ==")[0]
    # Three skew joins: two to the item hub (one for the thresholds, one for the rows), then one to the thresholds.
    assert final_plan.count("skew=true") == 3


def test_availability_shuffles_facts_once_after_partial_aggregation(
    spark, sample_dir, plan_of
):
    plan = plan_of(availability_alerts(Inputs(spark, sample_dir)))
    assert count_fact_shuffles(plan) == 1
    assert "partial_max_by" in plan and "SortAggregate" not in plan
    assert "pos_amt" not in plan and "model_id" not in plan


def test_forecast_shuffles_facts_once_for_all_dates(spark, sample_dir, plan_of):
    assert (
        count_fact_shuffles(plan_of(forecasting.weighted_linear_fit(spark, sample_dir)))
        == 1
    )


def test_daily_run_pushes_down_filters_and_sorts_once(
    spark, sample_dir, plan_of, tmp_path
):
    inputs = Inputs(spark, sample_dir)
    stages = (Stage.LOST_SALES, Stage.AVAILABILITY, Stage.CLEANUP)
    batches = watermarks.snapshot_batches(
        expand_loads_by_stage(loads_after(inputs.load_log, WATERMARK), "drfe", *stages)
    )
    plan = plan_of(assess_shelf_days(inputs, Mart.open(spark, str(tmp_path)), batches))
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert len(pushed_filters) == 3 and all(
        "GreaterThanOrEqual(sales_dt" in scan and "In(tenant" in scan
        for scan in pushed_filters
    )
    assert (count_fact_shuffles(plan), len(re.findall(r"\) Sort\n", plan))) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [reporting.ty_ly_sales, peers.grouping_input, forecasting.robust_loess_baseline],
)
def test_date_range_is_pushed_down_to_single_sales_scan(
    spark, sample_dir, plan_of, query
):
    (scan,) = re.findall(
        r"pos_daily.parquet]\nPushedFilters: .*", plan_of(query(spark, sample_dir))
    )
    assert "GreaterThanOrEqual(sales_dt" in scan


@pytest.fixture
def plans_of_query(spark, sample_dir, plan_of, monkeypatch):
    """Return a function that concatenates the plans of a query module's intermediate snapshots and final result."""

    def explain(module, query_name: str) -> str:
        plans = []

        def spy_snapshot(df, purpose):
            plans.append(plan_of(df))
            return frames.snapshot(df, purpose)

        monkeypatch.setattr(module, "snapshot", spy_snapshot)
        result_df = getattr(module, query_name)(spark, sample_dir)
        return "".join([*plans, plan_of(result_df)])

    return explain


@pytest.mark.parametrize(("module", "name"), [(forecasting, "forecast_grid")])
def test_sales_and_forecasts_are_each_scanned_once_with_date_pushdown(
    plans_of_query, module, name
):
    scans = re.findall(
        r"(?:pos_daily|external_forecasts).parquet]\n.*", plans_of_query(module, name)
    )
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(sales_dt" in scan for scan in scans
    )


@pytest.mark.parametrize("name", ["peer_baselines", "iqr_low_outliers"])
def test_peer_baselines_do_not_scan_sales(plans_of_query, name):
    assert "pos_daily" not in plans_of_query(peers, name)
