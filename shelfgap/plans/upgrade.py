"""Migrate tenants from a legacy mart that predates forecast sources to the current schema."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfgap.functions.money import TOTAL_TYPE
from shelfgap.mart import tables
from shelfgap.mart.catalog import MartCatalog
from shelfgap.mart.migration import MigrationError
from shelfgap.mart.tables import WATERMARKS, Mart, TableSpec
from shelfgap.mart.watermarks import get_unprocessed_loads
from shelfgap.operators.versions import new_rows_only, union_by_name
from shelfgap.plans.duties import Stage, expand_loads_by_stage
from shelfgap.session import run_concurrently
from shelfgap.sources import folders
from shelfgap.sources.frames import create_literal_df, snapshot
from shelfgap.sources.tables import Table, get_partition_path
from shelfgap.vocabulary import LOESS

TABLES_TO_UPGRADE = {
    Stage.LOST_SALES: tables.LOST_SALES,
    Stage.AVAILABILITY: tables.OSA_ALERTS,
    Stage.CLEANUP: tables.CLEANUP_ALERTS,
}


def single_source_table(mart: Mart, spec: TableSpec) -> Table:
    """Return the legacy table under ``<mart>/single_source``: partitioned by tenant, with no source column."""
    partition_columns = [
        "tenant",
        *(column for column in spec.layout if column != "source"),
    ]
    path = f"{mart.root}/single_source/{spec.name}"
    schema = spec.columns.replace(", source string", "")
    return Table(mart.spark, path, schema, partition_columns, spec.format, spec.options)


def _retirement_marker_path(mart: Mart, tenant: str) -> str:
    return (
        f"{mart.root}/single_source/_retired/{get_partition_path({'tenant': tenant})}"
    )


def _copy_missing_rows(
    mart: Mart, spec: TableSpec, tenants: Sequence[str], key_columns: Sequence[str]
) -> DataFrame:
    """Append the legacy rows not copied by an earlier attempt, and return all of the tenants' legacy rows."""
    legacy_df = (
        single_source_table(mart, spec)
        .read()
        .filter(F.col("tenant").isin(tenants))
        .withColumn("source", F.lit(LOESS))
    )
    table = mart.table(spec)
    # An empty target has no keys to compare against, so rows stay grouped by date as in the legacy files.
    table.append(
        new_rows_only(legacy_df, table.read(), key_columns),
        grouped="sales_dt" in table.layout and not table.folders(),
    )
    return legacy_df


def _migrate_table(mart: Mart, stage: Stage, tenants: Sequence[str]) -> DataFrame:
    spec = TABLES_TO_UPGRADE[stage]
    legacy_df = _copy_missing_rows(mart, spec, tenants, [*spec.key, "load_ts"])
    migrated_df = (
        mart.table(spec)
        .read()
        .filter(F.col("tenant").isin(tenants) & (F.col("source") == LOESS))
    )
    union_inputs = [
        create_literal_df(
            mart.spark, [(tenant,) for tenant in tenants], "tenant string"
        ),
        legacy_df.selectExpr("tenant", "true AS is_old"),
        migrated_df.selectExpr("tenant", "true AS is_new", "lost_sales_amt"),
    ]
    totals = union_by_name(union_inputs).groupBy(
        "tenant",
        F.lit(stage.value).alias("stage"),
        F.lit(spec.name).alias("table_name"),
    )
    counts = (F.count("is_old").alias("old_rows"), F.count("is_new").alias("new_rows"))
    totals = snapshot(
        totals.agg(
            *counts, F.sum("lost_sales_amt").cast(TOTAL_TYPE).alias("lost_sales_amt")
        ),
        "upgrade",
    )
    if mismatch := totals.filter("old_rows != new_rows").first():
        raise MigrationError(
            f"{spec.name} of {mismatch.tenant} had {mismatch.old_rows} rows, but now has {mismatch.new_rows}"
        )
    return totals


def upgrade_tenants(
    catalog: MartCatalog, tenants: Sequence[str], load_log: DataFrame
) -> DataFrame:
    """Migrate the tenants' legacy lost sales, alerts and watermarks to source 'loess', so daily runs can resume.

    Watermarks are copied and the catalog is switched to the new tables only after all row counts match. The legacy
    tables are then marked as retired; their files are left for an operator to remove. An interrupted upgrade can be
    rerun, and retired tenants are skipped. Returns a report row for each migrated tenant and table.
    """
    mart = catalog.mart
    pending_tenants = [
        tenant
        for tenant in tenants
        if not folders.exists(mart.spark, _retirement_marker_path(mart, tenant))
    ]
    migration_totals = union_by_name(
        run_concurrently(
            mart.spark,
            [
                partial(_migrate_table, mart, stage, pending_tenants)
                for stage in TABLES_TO_UPGRADE
            ],
        )
    )
    _copy_missing_rows(mart, WATERMARKS, pending_tenants, WATERMARKS.key)
    catalog.create(tenants, recreate="Y")
    for tenant in pending_tenants:
        folders.make_folder(mart.spark, _retirement_marker_path(mart, tenant))

    join_keys = ["tenant", "stage"]
    watermarks = (
        mart.table(WATERMARKS)
        .read()
        .filter(F.col("source") == LOESS)
        .select(*join_keys, "watermark")
    )
    pending_loads = get_unprocessed_loads(
        mart, expand_loads_by_stage(load_log, LOESS, *TABLES_TO_UPGRADE)
    ).groupBy(*join_keys)
    report = migration_totals.join(watermarks, join_keys, "left").join(
        pending_loads.agg(F.count_distinct("sales_dt").alias("pending_dates")),
        join_keys,
        "left",
    )
    return report.fillna(0, ["pending_dates"]).drop("stage")
