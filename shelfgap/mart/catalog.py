"""Publish the mart to the SQL catalog: one namespace per tenant, with tables and latest-version views.

A marker in the mart records that it has been registered, after which every job syncs its writes to the catalog.
"""

import hashlib
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.mart import tables
from shelfgap.mart.statistics import analyze_columns
from shelfgap.mart.tables import RESULT_TABLES, Mart, TableSpec
from shelfgap.operators.tenants import listed_tenants
from shelfgap.operators.versions import union_by_name
from shelfgap.session import run_concurrently
from shelfgap.sources import folders
from shelfgap.sources.exchange import read_typed_csv
from shelfgap.sources.frames import create_literal_df
from shelfgap.sources.inputs import SCHEMAS, Inputs
from shelfgap.sources.tables import (
    SALES_MONTH,
    Table,
    get_partition_path,
    partitioned_io,
)

CATALOG_TABLES = (*RESULT_TABLES, tables.WATERMARKS, tables.BATCH_DATES)
# Tables joined on store and item. Column statistics on these join keys are computed for the optimizer.
_TABLES_TO_ANALYZE = (
    tables.LOESS_BASELINE,
    tables.EXTERNAL_BASELINE,
    tables.LOST_SALES,
)


def read_tenant_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained file with one tenant per line into a ``list_entry`` column."""
    return read_typed_csv(spark, path, "list_entry string", header=False, trim=True)


def get_tenant_names(tenant_list: DataFrame) -> list[str]:
    """Return the sorted names in a tenant list. Raises ``ValueError`` if the list is empty."""
    names = sorted(row.tenant for row in listed_tenants(tenant_list).collect())
    if not names:
        raise ValueError("the tenant list is empty")
    return names


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def create_namespace(spark: SparkSession, name: str, location: str) -> None:
    """Create the catalog namespace ``name`` if it doesn't exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_sql_string(location)}"
    )


@dataclass(frozen=True)
class MartCatalog:
    """Manages a mart's catalog entries. Tables are external, so dropping one keeps its files.

    Shared objects live in the ``prefix`` namespace. This includes any table that isn't partitioned by
    tenant, which each tenant's namespace exposes as a filtered view with the same name.
    """

    mart: Mart
    prefix: str = "alerts"

    @classmethod
    def all_of(cls, mart: Mart) -> list["MartCatalog"]:
        """Return the catalogs created for ``mart`` that are visible to this session."""
        prefixes = [
            marker.rpartition("=")[2]
            for marker in folders.glob_paths(mart.spark, f"{mart.root}/_catalog=*")
        ]
        return [
            cls(mart, prefix)
            for prefix in prefixes
            if mart.spark.catalog.databaseExists(prefix)
        ]

    def namespace(self, tenant: str) -> str:
        """Return the tenant's namespace. Invalid characters are replaced, and a hash suffix keeps it unique."""
        sanitized = re.sub("[^a-z0-9_]", "_", tenant)
        hash_suffix = (
            ""
            if sanitized == tenant
            else "_" + hashlib.sha256(tenant.encode()).hexdigest()[:8]
        )
        return f"{self.prefix}_{sanitized}{hash_suffix}"

    def create(self, tenants: Sequence[str], recreate: str = "N") -> None:
        """Create any missing catalog entries and register the partitions found in storage.

        If ``recreate`` is 'Y', existing entries are dropped first so that they pick up the current definitions.
        """
        if not tenants:
            raise ValueError("the tenant list is empty")
        if recreate.upper() not in ("Y", "N"):
            raise ValueError(f"recreate must be Y or N, not {recreate!r}")
        spark = self.mart.spark
        drop_existing = recreate.upper() == "Y"
        create_namespace(
            spark, self.prefix, f"{self.mart.root}/_namespaces/{self.prefix}"
        )
        folders.make_folder(spark, f"{self.mart.root}/_catalog={self.prefix}")
        for spec in filter(self._is_shared, CATALOG_TABLES):
            self._create_table(*self._storage(tenants[0], spec), drop_existing)
        run_concurrently(
            spark,
            [partial(self._create_tenant, tenant, drop_existing) for tenant in tenants],
        )

    def register_inputs(self, inputs: Inputs, names: Sequence[str]) -> None:
        """Register the named input tables in the shared namespace so that views can read them."""
        for name in names:
            definition = f"({SCHEMAS[name]}) USING parquet LOCATION {quote_sql_string(inputs.path(name))}"
            self.mart.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.prefix}.{name} {definition}"
            )

    def announce(
        self, spec: TableSpec, tenants: Collection[str], days: Collection[date] | None
    ) -> None:
        """Register partitions for ``tenants`` and ``days``, then refresh the tables and their join key statistics."""
        spark = self.mart.spark

        def sync_table(name: str, table: Table) -> None:
            if spark.catalog.tableExists(name):
                self._add_partitions(name, table, days)
                spark.catalog.refreshTable(name)
                if spec in _TABLES_TO_ANALYZE:
                    analyze_columns(spark, name, ["store_hk", "item_hk"])

        tables_by_name = dict(self._storage(tenant, spec) for tenant in tenants)
        with partitioned_io(spark):
            run_concurrently(
                spark,
                [
                    partial(sync_table, name, table)
                    for name, table in tables_by_name.items()
                ],
            )

    def inventory(self, tenants: Sequence[str]) -> DataFrame:
        """List each tenant's result tables with their partition layout and the row counts of the table and its view."""
        spark = self.mart.spark
        with partitioned_io(spark):
            summaries = run_concurrently(
                spark,
                [
                    partial(self._describe, tenant, spec)
                    for tenant in tenants
                    for spec in RESULT_TABLES
                ],
            )
        schema = "tenant string, table_name string, layout string, stored_rows bigint, current_rows bigint"
        return create_literal_df(spark, summaries, schema)

    def _is_shared(self, spec: TableSpec) -> bool:
        return "tenant" not in self.mart.table(spec).layout

    def _columns(self, spec: TableSpec) -> dict[str, str]:
        """Map column names to types, omitting ``tenant`` because the namespace implies it."""
        return {
            c.name: c.dataType.simpleString()
            for c in self.mart.table(spec).schema
            if c.name != "tenant"
        }

    def _storage(self, tenant: str, spec: TableSpec) -> tuple[str, Table]:
        """Return the qualified name and storage definition of the catalog table that holds the tenant's rows."""
        table = self.mart.table(spec)
        if self._is_shared(spec):
            return f"{self.prefix}.{spec.name}", table
        path = f"{table.path}/{get_partition_path({'tenant': tenant})}"
        columns = ", ".join(
            f"{name} {data_type}" for name, data_type in self._columns(spec).items()
        )
        tenant_table = replace(
            table, path=path, columns=columns, layout=table.layout[1:]
        )
        return f"{self.namespace(tenant)}.{spec.name}", tenant_table

    def _create_tenant(self, tenant: str, recreate: bool) -> None:
        spark = self.mart.spark
        namespace = self.namespace(tenant)
        create_namespace(spark, namespace, f"{self.mart.root}/_namespaces/{namespace}")
        for spec in CATALOG_TABLES:
            name = f"{namespace}.{spec.name}"
            if recreate:
                self._drop(f"{name}_current")
                self._drop(name)
            if self._is_shared(spec):
                from_clause = f"FROM {self.prefix}.{spec.name} WHERE tenant = {quote_sql_string(tenant)}"
                spark.sql(
                    f"CREATE VIEW IF NOT EXISTS {name} AS SELECT {', '.join(self._columns(spec))} {from_clause}"
                )
            else:
                self._create_table(*self._storage(tenant, spec))
            if spec in RESULT_TABLES:
                self._create_view(name, spec)

    def _drop(self, name: str) -> None:
        spark, (namespace, object_name) = self.mart.spark, name.split(".")
        is_view = (
            spark.sql(f"SHOW VIEWS IN {namespace} LIKE '{object_name}'")
            .filter("NOT isTemporary")
            .head()
        )
        spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} IF EXISTS {name}")

    def _create_table(self, name: str, table: Table, recreate: bool = False) -> None:
        if recreate:
            self._drop(name)
        columns = table.columns + f", {SALES_MONTH} date" * (
            SALES_MONTH in table.layout
        )
        options = ", ".join(
            f"{key} {quote_sql_string(value)}"
            for key, value in {**table.options, "path": table.path}.items()
        )
        self.mart.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {table.format} "
            f"OPTIONS ({options}) PARTITIONED BY ({', '.join(table.layout)})"
        )
        self._add_partitions(name, table, None)

    def _add_partitions(
        self, name: str, table: Table, days: Collection[date] | None
    ) -> None:
        """Register partitions. Values below the tenant level are dates and plain labels, which need no unescaping."""
        partitions = (
            folder.split("/")[-len(table.layout) :]
            for folder in table.partition_folders(days)
        )
        specs = [
            ", ".join("{}='{}'".format(*level.split("=")) for level in partition)
            for partition in partitions
        ]
        if specs:
            self.mart.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(f'PARTITION ({s})' for s in specs)}"
            )

    def _create_view(self, table_name: str, spec: TableSpec) -> None:
        key_cols = ", ".join(name for name in spec.key if name != "tenant")
        order_by = ", ".join(
            f"{name} DESC" for name in ("load_ts", spec.larger_wins) if name
        )
        source_sql = table_name
        if {"store_hk", "item_hk", "sales_dt"} <= set(spec.key):
            # Co-locate the daily rows of each store/item series to improve shuffle compression.
            source_sql = f"(SELECT * FROM {table_name} SORT BY store_hk, item_hk) DISTRIBUTE BY store_hk, item_hk"
            source_sql = f"(SELECT * FROM {source_sql})"
        self.mart.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {table_name}_current AS SELECT {', '.join(self._columns(spec))} FROM "
            f"(SELECT *, row_number() OVER (PARTITION BY {key_cols} ORDER BY {order_by}) AS place FROM {source_sql}) "
            "WHERE place = 1"
        )

    def _describe(self, tenant: str, spec: TableSpec) -> tuple[str, str, str, int, int]:
        spark = self.mart.spark
        table_name = f"{self.namespace(tenant)}.{spec.name}"
        counts = (0, 0)
        if folders.exists(spark, self._storage(tenant, spec)[1].path):
            stored_rows = spark.table(table_name).select(F.lit(1).alias("stored"))
            current_rows = spark.table(f"{table_name}_current").select(
                F.lit(1).alias("current")
            )
            counts = (
                union_by_name([stored_rows, current_rows])
                .agg(F.count("stored"), F.count("current"))
                .first()
            )
        return (tenant, spec.name, ",".join(spec.layout), *counts)


def announce(
    mart: Mart,
    spec: TableSpec,
    tenants: Collection[str] | None = None,
    days: Collection[date] | None = None,
) -> None:
    """Sync the mart's catalogs, if any, with the partitions written for ``tenants`` (default: all) and ``days``."""
    for catalog in MartCatalog.all_of(mart):
        catalog.announce(
            spec, mart.table(spec).tenants() if tenants is None else tenants, days
        )


def refresh_inputs(mart: Mart) -> None:
    """Refresh the registered input tables so that published views pick up newly arrived files."""
    for catalog in MartCatalog.all_of(mart):
        for name in SCHEMAS:
            if mart.spark.catalog.tableExists(f"{catalog.prefix}.{name}"):
                mart.spark.catalog.refreshTable(f"{catalog.prefix}.{name}")
