"""Tests for partitioned tables, file import and export, the catalog and table maintenance."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfgap.mart import migration, statistics
from shelfgap.mart.catalog import (
    MartCatalog,
    create_namespace,
    read_tenant_list,
    get_tenant_names,
)
from shelfgap.mart.tables import EXTERNAL_BASELINE, LOST_SALES, Layout, Mart
from shelfgap.plans import upkeep
from shelfgap.session import default_settings
from shelfgap.sources import exchange, folders
from shelfgap.sources.inputs import KEY_COLUMNS
from shelfgap.sources.tables import Table
from tests.shelves import ABSENT, merge_facts, make_series_facts
from tests.support import (
    day,
    append_inputs,
    create_df,
    load,
    collect_sorted_rows,
    list_data_files,
)

DATE_SCHEMA = "tenant string, sales_dt date"


def sales(spark, *rows):
    return create_df(
        spark,
        "pos_daily",
        [
            (tenant, "s", "i", day(offset), load(qty), qty, 0, 0)
            for tenant, offset, qty in rows
        ],
    )


def test_reload_overwrites_or_clears_only_requested_partitions(spark, tmp_path):
    table = upkeep.current_sales_table(spark, str(tmp_path))
    table.append(sales(spark, ("a", 0, 1), ("a", 1, 1), ("a", 2, 1), ("b", 0, 1)))
    unaffected_files = list_data_files(tmp_path / "tenant=b") | list_data_files(
        tmp_path / "tenant=a" / f"sales_dt={day(2)}"
    )
    dates_df = create_df(spark, DATE_SCHEMA, [("a", day(0)), ("a", day(1))])
    for _ in range(2):
        upkeep.reload_dates(
            table,
            sales(spark, ("a", 0, 1), ("a", 0, 2), ("a", 2, 2), ("b", 0, 2)),
            dates_df,
        )
        assert collect_sorted_rows(table.read(), "tenant", "sales_dt", "pos_qty") == [
            ("a", day(0), 2),
            ("a", day(2), 1),
            ("b", day(0), 1),
        ]
    assert unaffected_files <= list_data_files(tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_failed_replace_or_overwrite_preserves_existing_data(spark, tmp_path):
    table = upkeep.current_sales_table(spark, str(tmp_path))
    table.append(sales(spark, ("a", 0, 1)))
    files_before = list_data_files(tmp_path)
    failing_df = table.read().withColumn(
        "pos_qty", F.raise_error("made-up failure").cast("int")
    )
    for write in (table.replace, table.overwrite):
        with pytest.raises(Exception, match="made-up failure"):
            write(failing_df)
    assert list_data_files(tmp_path) == files_before


def test_append_does_not_commit_orphaned_task_output(spark, tmp_path):
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    )
    upkeep.current_sales_table(spark, str(orphaned_task_dir)).append(
        sales(spark, ("a", 0, 1))
    )
    table = upkeep.current_sales_table(spark, str(tmp_path))
    table.append(sales(spark, ("a", 0, 1)))
    assert table.read().count() == 1


def test_append_writes_one_file_per_date_and_scan_prunes_partitions(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), f"{KEY_COLUMNS}, source string", ["sales_dt", "source"]
    )
    sales_df = sales(
        spark, *(("a", offset, qty) for offset in range(3) for qty in range(20))
    ).withColumn("source", F.lit("drfe"))
    table.append(sales_df.repartition(8))
    assert len(list(tmp_path.rglob("*.parquet"))) == 3
    pruned_df = upkeep.scan_partitions(
        table, create_df(spark, DATE_SCHEMA, [("a", day(1))]), "DRFE"
    )
    assert [Path(file).parts[-3] for file in pruned_df.inputFiles()] == [
        f"sales_dt={day(1)}"
    ]


def test_csv_round_trip_preserves_nulls_empty_strings_and_microseconds(spark, tmp_path):
    schema = "note string, at timestamp, qty decimal(15,2)"
    df = create_df(
        spark,
        schema,
        [(None, None, None), ("", load(0), 0.1), (' a,"b"\n\\ ', load(0.6), -3)],
    )
    exchange.write_typed_csv(df.limit(1), str(tmp_path / "export"))
    exchange.write_typed_csv(df, str(tmp_path / "export"))
    assert collect_sorted_rows(
        exchange.read_typed_csv(spark, str(tmp_path / "export"), schema)
    ) == collect_sorted_rows(df)


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            exchange.write_typed_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_manually_edited_files_allow_whitespace_and_any_line_ending(spark, tmp_path):
    (tmp_path / "calendar.csv").write_bytes(
        b"id,day,name\r\n 1 , 01/06/2024 , Sat \r\n"
    )
    schema = "id int, day date, name string"
    calendar_df = exchange.read_typed_csv(
        spark, str(tmp_path / "calendar.csv"), schema, trim=True
    )
    assert collect_sorted_rows(calendar_df) == [(1, day(0), "Sat")]
    (tmp_path / "tenants.txt").write_text(
        "Big-Mart_Acme_UK\n\n bigmart_ac me_uk\nother_x_us"
    )
    assert get_tenant_names(read_tenant_list(spark, str(tmp_path / "tenants.txt"))) == [
        "bigmart_acme_uk",
        "other_x_us",
    ]


def test_migration_matches_columns_by_name_and_fails_on_row_count_mismatch(
    spark, tmp_path
):
    old_table = Table(
        spark,
        str(tmp_path / "old"),
        f"pos_qty decimal(15,2), {KEY_COLUMNS}",
        ["sales_dt"],
    )
    new_schema = f"{KEY_COLUMNS}, source string, pos_qty decimal(15,2)"
    new_table = Table(spark, str(tmp_path / "new"), new_schema, ["sales_dt", "source"])
    old_table.append(sales(spark, ("a", 0, 1), ("a", 0, 2)))
    files_before = list_data_files(tmp_path / "old")
    assert collect_sorted_rows(
        migration.migrate_layout(old_table, new_table, F.sum("pos_qty").alias("qty"))
    ) == [
        ("new", "a", day(0), "loess", 2, 3),
        ("old", "a", day(0), None, 2, 3),
    ]
    new_table.append(sales(spark, ("stray", 5, 1)).withColumn("source", F.lit("loess")))
    with pytest.raises(migration.MigrationError, match="has 2 rows"):
        migration.migrate_layout(old_table, new_table)
    assert list_data_files(tmp_path / "old") == files_before


def test_catalog_create_is_idempotent_and_recreate_preserves_data_files(
    spark, tmp_path
):
    mart = Mart.open(spark, str(tmp_path), Layout.TENANT_DAYS)
    catalog = MartCatalog(mart, "rebuilt")
    catalog.create(["t"])
    assert spark.table("rebuilt_t.watermarks").isEmpty()
    forecasts = merge_facts(
        make_series_facts("s", [0], baseline=1),
        make_series_facts("s", [0], baseline=2, late=1),
    )["external_forecasts"]
    mart.table(EXTERNAL_BASELINE).append(
        create_df(spark, "external_forecasts", forecasts)
    )
    files_before = list_data_files(tmp_path)
    for recreate in "ny":
        catalog.create(["t"], recreate)
        assert collect_sorted_rows(
            spark.table("rebuilt_t.external_baseline_current"), "baseline_qty"
        ) == [(2,)]
    assert list_data_files(tmp_path) == files_before


@pytest.mark.parametrize(
    ("layout", "folder"),
    [
        (Layout.SHARED, "source=drfe/sales_dt=2024-01-07"),
        (Layout.TENANT_DAYS, "tenant=t/sales_dt=2024-01-07/source=drfe"),
        (Layout.TENANT_MONTHS, "tenant=t/source=drfe/sales_month=2024-01-01"),
    ],
)
def test_mart_persists_layout_and_reads_date_from_single_partition(
    spark, tmp_path, layout, folder
):
    lost_sales_df = create_df(
        spark,
        LOST_SALES.columns,
        [
            ("t", "s", "i", day(offset), "drfe", load(0), offset)
            for offset in (0, 1, 40)
        ],
    )
    Mart.open(spark, str(tmp_path), layout).table(LOST_SALES).append(lost_sales_df)
    single_day_df = Mart.open(spark, str(tmp_path)).current(LOST_SALES, [day(1)])
    assert collect_sorted_rows(single_day_df) == [("t", "s", "i", day(1), "drfe", 1)]
    assert [file.rpartition("/")[0] for file in single_day_df.inputFiles()] == [
        f"file://{tmp_path}/lost_sales/{folder}"
    ]


def test_invalid_mart_setup_raises_value_error(spark, tmp_path):
    catalog = MartCatalog(Mart.open(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="tenant list is empty"):
        get_tenant_names(create_df(spark, "list_entry string", [(None,)]))
    with pytest.raises(ValueError, match="Y or N"):
        catalog.create(["t"], "yes")
    with pytest.raises(ValueError, match="already has the layout 'shared'"):
        Mart.open(spark, str(tmp_path), Layout.TENANT_DAYS)


def test_table_stats_include_new_files_and_persist_in_catalog(spark, tmp_path):
    inputs = append_inputs(
        spark, tmp_path / "in", pos_daily=make_series_facts("é", [1, 1])["pos_daily"]
    )
    create_namespace(spark, "measured", str(tmp_path / "catalog"))
    tables = statistics.register_fact_tables(inputs, "measured")
    assert spark.table("measured.pos_daily").count() == 2
    append_inputs(
        spark, tmp_path / "in", pos_daily=make_series_facts("ééé", [1])["pos_daily"]
    )
    assert collect_sorted_rows(
        statistics.collect_table_stats(spark, tables, ["store_hk"])
    ) == [
        ("external_forecasts", "store_hk", 0, 0, None, 0),
        ("pos_daily", "store_hk", 3, 0, 3, 2),
        ("unit_prices", "store_hk", 0, 0, None, 0),
    ]
    assert ("distinct_count", "2") in collect_sorted_rows(
        spark.sql("DESCRIBE EXTENDED measured.pos_daily store_hk")
    )


def test_audit_reports_keys_that_stages_would_drop(spark, tmp_path):
    facts = merge_facts(
        make_series_facts("fine", [1]),
        make_series_facts("bare", [1], baseline=ABSENT, price=ABSENT),
        make_series_facts("unknown", [1]),
    )
    inputs = append_inputs(
        spark,
        tmp_path / "in",
        **facts,
        store_hub=[("fine", 1), ("bare", 2)],
        item_hub=[("item", "1")],
    )
    upkeep.audit_sales(inputs, str(tmp_path))
    dropped_keys = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "dropped_keys")), "store_hk", "reasons"
    )
    assert dropped_keys == [("bare", "no_price,no_forecast"), ("unknown", "no_hub")]


def test_malformed_markers_are_quarantined(spark, tmp_path):
    markers_df = create_df(
        spark,
        "marker_path string",
        [("a-b/s_20240102_end.txt",), ("a-b/s_20240230_end.txt",), (None,)],
    )
    upkeep.publish_arrivals(markers_df, str(tmp_path))
    completed_df, malformed_df = (
        spark.read.json(str(tmp_path / name)) for name in ("completed", "malformed")
    )
    assert collect_sorted_rows(completed_df, "tenant", "batch_time") == [
        ("a_b", "01/02/2024 00:00:00")
    ]
    assert collect_sorted_rows(malformed_df, "marker_path") == [
        ("a-b/s_20240230_end.txt",)
    ]


def test_scratch_space_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    with folders.work_folder(spark, "test") as work_dir:
        assert Path(work_dir).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(work_dir).exists()
    fake_cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.new_scratch_path(fake_cluster_session, "test")


def test_default_settings_do_not_override_session_conf_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.files.maxRecordsPerFile"
    with ExitStack() as first_stack, ExitStack() as second_stack:
        for stack in (first_stack, second_stack):
            stack.enter_context(default_settings(spark, {conf_key: "5"}))
        first_stack.close()
        assert spark.conf.get(conf_key, None) == "5"
    assert spark.conf.get(conf_key, None) is None
