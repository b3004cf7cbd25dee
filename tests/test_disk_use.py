"""Tests that jobs keep disk usage low, and that usage per row does not increase as tables grow."""

import re
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfgap.mart import tables
from shelfgap.operators import versions
from shelfgap.plans.duties import Stage, expand_loads_by_stage
from shelfgap.plans.runs import run_stages
from shelfgap.plans.stages import start_run
from shelfgap.session import default_settings
from shelfgap.sources import partitioning
from shelfgap.sources.inputs import KEY_COLUMNS
from shelfgap.vocabulary import EXTERNAL, SERIES_DAY_KEY, LOESS
from tests.support import day, append_inputs, create_df, load, collect_sorted_rows

STORES, ITEMS, DAYS = 12, 3, 4


@pytest.fixture
def inputs(spark, tmp_path):
    """Create a few days of inputs with sales below forecast for every store and item."""
    keys = [
        ("t", f"s{store}", f"i{item}", day(offset), load(offset))
        for store in range(STORES)
        for item in range(ITEMS)
        for offset in range(DAYS)
    ]
    return append_inputs(
        spark,
        tmp_path / "inputs",
        pos_daily=[(*key, 1, 2, 5) for key in keys],
        unit_prices=[(*key, 2) for key in keys],
        external_forecasts=[(*key, EXTERNAL, 3, None) for key in keys],
        load_log=[("t", day(offset), load(offset), None) for offset in range(DAYS)],
    )


@pytest.fixture
def mart(spark, tmp_path):
    return tables.Mart.open(spark, str(tmp_path / "mart"), tables.Layout.TENANT_DAYS)


def list_shuffle_files(spark) -> set[Path]:
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        file
        for local_dir in block_manager.localDirsString()
        for file in Path(local_dir).rglob("shuffle_*.data")
    }


def test_shuffle_files_are_cleaned_up_after_write(spark, inputs, mart):
    files_before = list_shuffle_files(spark)
    mart.table(tables.EXTERNAL_BASELINE).append(inputs.forecasts)
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before


def get_shuffles(df, capsys) -> list[str]:
    """Return the keys and partition count of each shuffle in the plan of ``df``, with auto-broadcast disabled."""
    capsys.readouterr()
    with default_settings(
        df.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        df.explain()
    return re.findall(
        r"Exchange hashpartitioning\((.*)\), [A-Z_]+",
        re.sub(r"#\d+L?", "", capsys.readouterr().out),
    )


def create_store_values_df(spark, *rows):
    """Create a DataFrame for a single item and date from (store, load offset, value) tuples."""
    versioned_rows = [
        ("t", store, "i", day(0), load(load_offset), value)
        for store, load_offset, value in rows
    ]
    return create_df(
        spark, f"{KEY_COLUMNS}, load_ts timestamp, value int", versioned_rows
    )


def test_diff_by_key_shuffles_once_and_follows_join_semantics(spark, capsys):
    common_rows = [
        ("same", 0, 1),
        ("same", 0, 1),
        ("null", 0, None),
        (None, 0, 1),
        ("twice", 0, 1),
    ]
    old_df = create_store_values_df(
        spark, *common_rows, ("gone", 0, None), ("emptied", 0, 1), ("twice", 0, 2)
    )
    new_df = create_store_values_df(
        spark, *common_rows, ("fresh", 0, 1), ("emptied", 0, None), ("twice", 0, 3)
    )
    diff_df = versions.diff_by_key(old_df, new_df, SERIES_DAY_KEY, ["value"])
    assert get_shuffles(diff_df, capsys) == ["tenant, store_hk, item_hk, 8"]
    assert collect_sorted_rows(
        diff_df, "store_hk", "change", "old_value", "new_value"
    ) == [
        (None, "added", None, 1),
        (None, "withdrawn", 1, None),
        ("emptied", "changed", 1, None),
        ("fresh", "added", None, 1),
        ("gone", "withdrawn", None, None),
        ("twice", "changed", 1, 3),
        ("twice", "changed", 2, 1),
        ("twice", "changed", 2, 3),
    ]


def test_change_detection_shuffles_stored_versions_once(spark, capsys):
    stored_df = create_store_values_df(
        spark,
        ("back", 0, 1),
        ("back", 1, 2),
        ("same", 0, 2),
        ("same", 1, None),
        (None, 0, 1),
    )
    incoming_df = create_store_values_df(
        spark,
        ("back", 2, 1),
        ("same", 2, None),
        (None, 2, 1),
        ("new", 2, None),
        ("new", 2, None),
    )
    changed_df = versions.changed_rows_only(incoming_df, stored_df, SERIES_DAY_KEY)
    assert get_shuffles(changed_df, capsys) == ["tenant, store_hk, item_hk, 8"]
    assert changed_df.dtypes == incoming_df.dtypes
    assert collect_sorted_rows(changed_df, "store_hk", "value") == [
        (None, 1),
        ("back", 1),
        ("new", None),
        ("new", None),
    ]


def count_files_per_group(table, *group_cols: str) -> set[int]:
    """Count the data files each ``group_cols`` group spans, and return the distinct counts."""
    file_counts_df = (
        table.read()
        .withColumn("file", F.input_file_name())
        .groupBy(*group_cols)
        .agg(F.count_distinct("file"))
    )
    return {row[-1] for row in file_counts_df.collect()}


@pytest.mark.parametrize("layout", [tables.Layout.SHARED, tables.Layout.TENANT_DAYS])
def test_large_date_partitions_are_split_by_store(
    spark, tmp_path, inputs, monkeypatch, layout
):
    monkeypatch.setattr(partitioning, "_ROWS_PER_WRITER", 16)
    mart = tables.Mart.open(spark, str(tmp_path / "mart"), layout)
    run_stages(inputs, mart, EXTERNAL, Stage.LOST_SALES, Stage.CLEANUP)
    for table in map(mart.table, (tables.LOST_SALES, tables.CLEANUP_ALERTS)):
        assert table.read().count() == STORES * ITEMS * DAYS
        assert min(
            count_files_per_group(table, "sales_dt")
        ) > 1 and count_files_per_group(table, "sales_dt", "store_hk") == {1}


def test_append_writes_all_rows_when_expected_counts_are_wrong(inputs, mart):
    table = mart.table(tables.EXTERNAL_BASELINE)
    table.expecting(
        {("t", day(0), EXTERNAL): 1, ("other", day(90), EXTERNAL): 3_000_000}
    ).append(inputs.forecasts)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(inputs.forecasts)


def test_large_forecast_date_partitions_are_split_by_store(inputs, mart, monkeypatch):
    monkeypatch.setattr(partitioning, "_ROWS_PER_WRITER", 16)
    run_stages(inputs, mart, LOESS, Stage.FORECAST)
    table = mart.table(tables.LOESS_BASELINE)
    assert table.read().count() == STORES * ITEMS * DAYS
    assert min(count_files_per_group(table, "sales_dt")) > 1 and count_files_per_group(
        table, "sales_dt", "store_hk"
    ) == {1}


def test_shared_shelf_days_use_zstd_and_omit_unused_columns(inputs, mart):
    loads = expand_loads_by_stage(
        inputs.load_log, EXTERNAL, Stage.LOST_SALES, Stage.AVAILABILITY, Stage.CLEANUP
    )
    with start_run(inputs, mart, loads) as run:
        assert (
            run.shelf_days(run.batches[Stage.CLEANUP]).count() == STORES * ITEMS * DAYS
        )
        largest_file_metadata = max(
            map(pq.read_metadata, Path(run.work).rglob("part-*")),
            key=lambda metadata: metadata.num_rows,
        )
    assert largest_file_metadata.row_group(0).column(0).compression == "ZSTD"
    assert not {"pos_qty", "days"} & set(largest_file_metadata.schema.names)
