"""Tests that query plans minimize shuffles of daily rows and keep the days of a series co-located."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from shelfgap.cli import discover_queries
from shelfgap.mart import migration, tables
from shelfgap.mart.catalog import MartCatalog
from shelfgap.operators import joins
from shelfgap.plans import upgrade
from shelfgap.queries.common import unique_catalog_name
from shelfgap.sources import partitioning
from shelfgap.sources.inputs import KEY_COLUMNS
from shelfgap.sources.tables import Table
from tests.support import day, create_df, load, collect_sorted_rows

SERIES_DAY_SHUFFLE_PATTERN = re.compile(
    r"hashpartitioning\([^()]*store_hk#\d+, item_hk#\d+, sales_dt#\d+, (?:\w+#\d+L?, )?\d+\)"
)
QUERIES = [
    "excess_stock_ranking",
    "inventory_cleanup_alerts",
    "invalid_alert_detection",
    "restatement_impact",
    "demand_model_nowcast",
    "lost_sales_value",
    "weekly_avg_units",
    "lost_sales_rollup",
    "forecast_accuracy",
    "demand_model_forecast",
    "unpriced_lost_sales",
]


@pytest.fixture
def plans(capsys, monkeypatch):
    """Return a function that reads the physical plans of all DataFrames written or explained since its last call."""

    def with_explain(write):
        def explain_and_write(writer, *args, **kwargs):
            writer._df.explain()
            write(writer, *args, **kwargs)

        return explain_and_write

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_explain(getattr(DataFrameWriter, method))
        )
    return lambda: capsys.readouterr().out


@pytest.mark.parametrize("name", QUERIES)
def test_query_does_not_hash_partition_by_series_and_date(
    spark, fortnight_dir, plans, name
):
    discover_queries()[name](spark, fortnight_dir).explain()
    plan_text = plans()
    assert "hashpartitioning" in plan_text and not SERIES_DAY_SHUFFLE_PATTERN.findall(
        plan_text
    )


@pytest.mark.parametrize("how", ["inner", "left", "full", "left_semi", "left_anti"])
def test_join_days_matches_standard_join(spark, how):
    dates = [
        None,
        date(1969, 12, 30),
        date(1969, 12, 31),
        date(1970, 1, 1),
        *map(day, range(40)),
    ]
    keys = [
        (store, sales_date) for store in ("a", "b", None) for sales_date in dates
    ] * 2
    left_df, right_df = (
        spark.createDataFrame(
            [(i, *key) for i, key in enumerate(keys) if i % skip_every],
            f"{value_column} int, id string, sales_dt date",
        )
        for value_column, skip_every in (("own", 3), ("other", 4))
    )
    actual_df = joins.join_days(left_df, right_df, ["id", "sales_dt"], how)
    expected_df = left_df.join(right_df, ["id", "sales_dt"], how)
    assert sorted(map(repr, actual_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def alerts(spark, *versions):
    rows = [
        (
            "t",
            "s",
            "i",
            day(day_offset),
            "drfe",
            load(load_offset),
            "type",
            message,
            None,
            None,
        )
        for day_offset, load_offset, message in versions
    ]
    return create_df(spark, tables.OSA_ALERTS.columns, rows)


@pytest.mark.parametrize("layout", list(tables.Layout))
def test_current_alerts_shuffle_only_when_multiple_versions_may_exist(
    spark, tmp_path, plans, layout
):
    mart = tables.Mart.open(spark, str(tmp_path), layout)
    table = mart.table(tables.OSA_ALERTS)
    table.append(alerts(spark, (0, 0, "once"), (40, 0, "old"), (80, 0, "repeated")))
    plans()
    mart.current(tables.OSA_ALERTS).explain()
    assert "Exchange" not in plans()
    table.append(
        alerts(
            spark,
            (40, 1, "new"),
            (80, 0, "repeated"),
            (120, 0, "old"),
            (120, 1, "copied"),
        )
    )
    current_rows = collect_sorted_rows(
        mart.current(tables.OSA_ALERTS), "sales_dt", "alert_message"
    )
    assert sorted(current_rows) == [
        (day(0), "once"),
        (day(40), "new"),
        (day(80), "repeated"),
        (day(120), "copied"),
    ]


def test_upgrade_copies_date_partitions_without_shuffle(spark, tmp_path, plans):
    mart = tables.Mart.open(spark, str(tmp_path))
    upgrade.single_source_table(mart, tables.OSA_ALERTS).append(
        alerts(spark, (0, 0, "first"), (1, 0, "second"))
    )
    plans()
    upgrade.upgrade_tenants(
        MartCatalog(mart, unique_catalog_name("alerts")),
        ["t"],
        create_df(spark, "load_log", []),
    )
    copy_plan = next(
        plan
        for plan in plans().split("== Physical Plan ==")
        if re.search("FileScan.*alert_message#", plan)
    )
    assert "Exchange" not in copy_plan
    assert collect_sorted_rows(mart.current(tables.OSA_ALERTS), "alert_message") == [
        ("first",),
        ("second",),
    ]


def test_migration_copies_date_partitions_without_shuffle(spark, tmp_path, plans):
    old_table = Table(spark, f"{tmp_path}/old", KEY_COLUMNS, ["sales_dt"])
    new_table = Table(
        spark,
        f"{tmp_path}/new",
        f"{KEY_COLUMNS}, source string",
        ["sales_dt", "source"],
    )
    old_table.append(
        create_df(
            spark,
            KEY_COLUMNS,
            [("t", store, "i", day(offset)) for store in "ab" for offset in range(3)],
        )
    )
    plans()
    migration.migrate_layout(old_table, new_table)
    assert "REBALANCE" not in plans()
    assert (new_table.read().count(), len(new_table.read().inputFiles())) == (6, 3)


@pytest.mark.parametrize(
    "name",
    [
        "lost_sales_value",
        "weekly_avg_units",
        "lost_sales_rollup",
        "forecast_accuracy",
        "demand_model_forecast",
        "unpriced_lost_sales",
    ],
)
def test_task_count_scales_linearly_with_input_size(
    spark, fortnight_dir, monkeypatch, name
):
    original_task_count = partitioning._task_count
    scaling_ratios = []

    def record_scaling_ratio(df):
        task_counts = []
        for size_gib in (4, 40):
            with monkeypatch.context() as patch:
                patch.setattr(
                    partitioning,
                    "estimated_bytes",
                    lambda *_, size_bytes=size_gib * 2**30: size_bytes,
                )
                task_counts.append(original_task_count(df))
        scaling_ratios.append(task_counts[1] / task_counts[0])
        return original_task_count(df)

    monkeypatch.setattr(partitioning, "_task_count", record_scaling_ratio)
    discover_queries()[name](spark, fortnight_dir)
    assert set(scaling_ratios) == {10}
