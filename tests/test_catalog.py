"""Tests for what the catalog exposes to SQL users as runs write to a mart, and after an upgrade."""

import pytest

from shelfgap import cli
from shelfgap.mart import tables
from shelfgap.mart.catalog import MartCatalog
from shelfgap.mart.migration import MigrationError
from shelfgap.mart.tables import Layout, Mart
from shelfgap.operators.calendars import calendar_dim
from shelfgap.operators.sales_reports import ty_ly_sales
from shelfgap.operators.versions import current_rows
from shelfgap.plans import upgrade
from shelfgap.plans.runs import run_daily
from tests.support import (
    day,
    append_inputs,
    create_df,
    load,
    collect_sorted_rows,
    list_data_files,
)


def test_upgrade_completes_for_tenant_only_when_row_counts_match(spark, tmp_path):
    mart = Mart.open(spark, str(tmp_path / "mart"))
    inputs = append_inputs(
        spark,
        tmp_path / "in",
        load_log=[("good", day(offset), load(offset), None) for offset in (0, 1)],
    )
    rows = [
        (tenant, "s", "i", day(0), "loess", load(0), 5) for tenant in ("good", "mixed")
    ]
    upgrade.single_source_table(mart, tables.LOST_SALES).append(
        create_df(spark, tables.LOST_SALES.columns, rows)
    )
    watermark_rows = [
        (load(0), load(0), tenant, "lost_sales", None) for tenant in ("good", "mixed")
    ]
    upgrade.single_source_table(mart, tables.WATERMARKS).append(
        create_df(spark, tables.WATERMARKS.columns, watermark_rows)
    )
    extra_rows = [("mixed", "other", "i", day(0), "loess", load(0), 1)]
    mart.table(tables.LOST_SALES).append(
        create_df(spark, tables.LOST_SALES.columns, extra_rows)
    )

    with pytest.raises(MigrationError, match="mixed had 1 rows"):
        upgrade.upgrade_tenants(
            MartCatalog(mart, "upgraded"), ["good", "mixed"], inputs.load_log
        )
    assert mart.current(tables.WATERMARKS).isEmpty()
    report_df = upgrade.upgrade_tenants(
        MartCatalog(mart, "upgraded"), ["good"], inputs.load_log
    )
    assert ("good", "lost_sales", 1, 1, 5, load(0), 1) in collect_sorted_rows(report_df)
    assert collect_sorted_rows(
        spark.table("upgraded_good.lost_sales_current"), "source", "load_ts"
    ) == [("loess", load(0))]
    files_before = list_data_files(tmp_path / "mart")
    cli.main(
        ["upgrade", "--input", inputs.folder, "--mart", mart.root, "--tenant", "good"]
    )
    assert list_data_files(tmp_path / "mart") == files_before
