"""Table definitions and storage layouts for the alert mart."""

import re
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.dates import sales_date_in
from shelfgap.operators.versions import latest_version, union_by_name
from shelfgap.sources import folders
from shelfgap.sources.exchange import CSV_OPTIONS, JSON_OPTIONS
from shelfgap.sources.inputs import KEY_COLUMNS
from shelfgap.sources.tables import SALES_MONTH, Table
from shelfgap.vocabulary import (
    SERIES_DAY_KEY,
    SERIES_KEY,
    SOURCE_TENANT_DAY_KEY,
    SOURCE_SERIES_DAY_KEY,
)

# Spark names output files part-<task>-<write UUID>.<extensions>. Any other file is treated as a separate write.
_WRITE_UUID_PATTERN = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")


@dataclass(frozen=True)
class TableSpec:
    """The definition of a mart table. In result tables, ``load_ts`` is the timestamp of the run that wrote the row."""

    name: str
    columns: str
    layout: list[str]
    """The partition columns within a tenant's table."""
    key: list[str]
    """The columns that uniquely identify a row in the latest-version view."""
    versioned: bool = False
    """Whether a key can have multiple stored versions. If not, reads need no deduplication."""
    larger_wins: str | None = None
    """The tie-breaker column for rows with the same key and run. The row with the largest value is kept."""
    replaced: bool = False
    """Whether partitions are overwritten. If so, tenants never share files, to avoid overwriting each other's data."""
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    once_per_run: bool = False
    """Whether keys are unique within a run. If so, dates written by a single run need no deduplication."""


_RESULT_SCHEMA = f"{KEY_COLUMNS}, source string, load_ts timestamp"
_ALERT_SCHEMA = f"{_RESULT_SCHEMA}, alert_type string, alert_message string, on_hand_qty decimal(15,2), lost_sales_amt decimal(15,2)"
_GROUP_SCHEMA = (
    "tenant string, store_hk string, item_hk string, tier string, store_nbr bigint, item_nbr string, source string, "
    "load_ts timestamp, min_qty int, mid_threshold double, top_threshold double, days_in_tier int, "
    "membership_threshold int"
)
_PARTITION_BY_DATE = ["sales_dt"]
_PARTITION_BY_DATE_AND_SOURCE = ["sales_dt", "source"]


def _group_table_spec(name: str) -> TableSpec:
    partition_cols = ["source", "tier"]
    return TableSpec(
        name,
        _GROUP_SCHEMA,
        partition_cols,
        [*SERIES_KEY, *partition_cols],
        replaced=True,
    )


LOESS_BASELINE = TableSpec(
    "loess_baseline",
    f"{_RESULT_SCHEMA}, baseline_qty decimal(15,2)",
    _PARTITION_BY_DATE,
    SERIES_DAY_KEY,
)
EXTERNAL_BASELINE = TableSpec(
    "external_baseline",
    f"{KEY_COLUMNS}, load_ts timestamp, record_source string, baseline_qty decimal(15,2), model_id string",
    _PARTITION_BY_DATE,
    SERIES_DAY_KEY,
    versioned=True,
)
LOST_SALES = TableSpec(
    "lost_sales",
    f"{_RESULT_SCHEMA}, lost_sales_amt decimal(15,2)",
    _PARTITION_BY_DATE_AND_SOURCE,
    SOURCE_SERIES_DAY_KEY,
)
OSA_ALERTS = TableSpec(
    "osa_alerts",
    _ALERT_SCHEMA,
    _PARTITION_BY_DATE_AND_SOURCE,
    SOURCE_SERIES_DAY_KEY,
    versioned=True,
    once_per_run=True,
)
CLEANUP_ALERTS = TableSpec(
    "cleanup_alerts",
    f"{_ALERT_SCHEMA}, weeks_cover decimal(15,2)",
    _PARTITION_BY_DATE_AND_SOURCE,
    SOURCE_SERIES_DAY_KEY,
    versioned=True,
    once_per_run=True,
)
LOW_EXPECTED_ALERTS = TableSpec(
    "low_expected_alerts",
    f"{_ALERT_SCHEMA}, store_nbr bigint, item_nbr string",
    _PARTITION_BY_DATE_AND_SOURCE,
    SOURCE_SERIES_DAY_KEY,
    versioned=True,
    larger_wins="lost_sales_amt",
    replaced=True,
)
INTERVENTION_EFFECTS = TableSpec(
    "intervention_effects",
    f"{_RESULT_SCHEMA}, intervention_id bigint, visit_id bigint, store_nbr bigint, item_nbr string, intervention string, "
    "intervention_group string, diff_day int, pos_qty decimal(15,2), baseline_qty decimal(15,2), "
    "expected_qty decimal(15,2), effect_qty decimal(15,2), effect_amt decimal(15,2), treated boolean",
    _PARTITION_BY_DATE_AND_SOURCE,
    [*SOURCE_SERIES_DAY_KEY, "intervention_id"],
    versioned=True,
)
LOW_EXPECTED_GROUPS = _group_table_spec("low_expected_groups")
INVALID_ALERT_GROUPS = _group_table_spec("invalid_alert_groups")
ALERT_CORRECTIONS = TableSpec(
    "alert_corrections",
    f"{_RESULT_SCHEMA}, change string, old_alert_message string, new_alert_message string, old_on_hand_qty decimal(15,2), "
    "new_on_hand_qty decimal(15,2), old_lost_sales_amt decimal(15,2), new_lost_sales_amt decimal(15,2)",
    ["source"],
    SOURCE_SERIES_DAY_KEY,
    versioned=True,
)

BATCH_DATES = TableSpec(
    "batch_dates",
    "tenant string, stage string, source string, sales_dt date",
    ["stage", "source"],
    ["tenant", "stage", "source", "sales_dt"],
    replaced=True,
)
WATERMARKS = TableSpec(
    "watermarks",
    "watermark timestamp, create_ts timestamp, tenant string, stage string, source string",
    ["stage", "source"],
    ["tenant", "stage", "source"],
    replaced=True,
    format="csv",
    options=CSV_OPTIONS,
)
FORECAST_REQUESTS = TableSpec(
    "forecast_requests",
    "tenant string, retailer string, client string, last_day string, num_days string",
    [],
    ["tenant"],
    replaced=True,
    format="json",
    options=JSON_OPTIONS,
)
COMPLETIONS = TableSpec(
    "completions",
    "tenant string, layer string, batch_ts string, batch_time string, load_ts timestamp",
    ["batch_ts"],
    ["tenant", "batch_ts"],
    replaced=True,
    format="json",
    options=JSON_OPTIONS,
)

ALERT_TABLES = (OSA_ALERTS, CLEANUP_ALERTS, LOW_EXPECTED_ALERTS)
RESULT_TABLES = (
    LOESS_BASELINE,
    EXTERNAL_BASELINE,
    LOST_SALES,
    *ALERT_TABLES,
    INTERVENTION_EFFECTS,
    LOW_EXPECTED_GROUPS,
    INVALID_ALERT_GROUPS,
)
ALERT_COLUMNS = [
    *SOURCE_SERIES_DAY_KEY,
    "alert_type",
    "alert_message",
    "on_hand_qty",
    "lost_sales_amt",
    "weeks_cover",
]


def _find_revised_dates(stored_df: DataFrame) -> set[date]:
    """Return the dates with multiple runs for a tenant and source, or multiple writes to a partition."""
    write_paths = {
        _WRITE_UUID_PATTERN.sub(r"/\1", file) for file in stored_df.inputFiles()
    }
    writes_per_partition = Counter(
        write_path.rpartition("/")[0] for write_path in write_paths
    )
    multi_write_dirs = {
        dir_name
        for path, count in writes_per_partition.items()
        if count > 1
        for dir_name in path.split("/")
    }
    runs_df = stored_df.groupBy(*SOURCE_TENANT_DAY_KEY).agg(
        (F.min("load_ts") < F.max("load_ts")).alias("several")
    )
    return {
        day
        for day, has_multiple_runs in runs_df.select("sales_dt", "several")
        .distinct()
        .collect()
        if has_multiple_runs
        or multi_write_dirs & {f"sales_dt={day}", f"{SALES_MONTH}={day.replace(day=1)}"}
    }


class Layout(StrEnum):
    """The partitioning scheme for a mart's append-only tables. In every scheme, one job writes for all tenants."""

    SHARED = "shared"
    """By source and sales date. Tenants share files, which results in fewer, larger files."""
    TENANT_DAYS = "tenant-days"
    """By tenant, sales date and source. Permissions and a catalog namespace can be scoped to a tenant's directory."""
    TENANT_MONTHS = "tenant-months"
    """By tenant, source and month, for tenants that need isolation but are too small for daily partitions."""


@dataclass(frozen=True)
class Mart:
    """The mart tables under one ``root`` directory, for any number of tenants."""

    spark: SparkSession
    root: str
    layout: Layout

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        layout: Layout | None = None,
        default: Layout = Layout.SHARED,
    ) -> "Mart":
        """Open or create the mart at ``root``. A new mart's layout is fixed to ``layout``, or ``default`` if unset."""
        markers = folders.glob_paths(spark, f"{root}/_layout=*")
        resolved_layout = (
            Layout(markers[0].rpartition("=")[2]) if markers else layout or default
        )
        if layout not in (None, resolved_layout):
            raise ValueError(
                f"the mart at {root} already has the layout '{resolved_layout}'"
            )
        if not markers:
            folders.make_folder(spark, f"{root}/_layout={resolved_layout}")
        return cls(spark, root, resolved_layout)

    def table(self, spec: TableSpec) -> Table:
        """Return the stored table defined by ``spec``."""
        path = f"{self.root}/{spec.name}"
        return Table(
            self.spark,
            path,
            spec.columns,
            self._levels(spec),
            spec.format,
            spec.options,
        )

    def current(
        self, spec: TableSpec, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return the latest stored version of each key, without ``load_ts``."""
        df = self.table(spec).read(days)
        if spec.once_per_run:
            if revised_dates := _find_revised_dates(df):
                latest_df = latest_version(
                    df.filter(sales_date_in(revised_dates)), spec.key
                )
                df = df.filter(~sales_date_in(revised_dates)).unionByName(latest_df)
        elif spec.versioned:
            df = latest_version(
                df, spec.key, *([F.desc(spec.larger_wins)] if spec.larger_wins else [])
            )
        return df.drop("load_ts")

    def alerts(self, days: Collection[date] | None = None) -> DataFrame:
        """Union the current alerts of every type into a common schema."""
        return union_by_name(self.current(spec, days) for spec in ALERT_TABLES).select(
            *ALERT_COLUMNS
        )

    def _levels(self, spec: TableSpec) -> list[str]:
        if self.layout is Layout.TENANT_DAYS:
            return ["tenant", *spec.layout]
        # Partitioning by source, then date, creates half as many directories as the reverse order.
        *outer_cols, leaf_col = sorted(
            ["tenant", *spec.layout], key=lambda column: column == "sales_dt"
        )
        if spec.replaced or leaf_col != "sales_dt":
            return [*outer_cols, leaf_col]
        return (
            [*outer_cols, SALES_MONTH]
            if self.layout is Layout.TENANT_MONTHS
            else [*outer_cols[1:], leaf_col]
        )
