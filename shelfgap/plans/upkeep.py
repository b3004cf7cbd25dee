"""Feed maintenance jobs: refresh stored copies, audit sales and publish arrival manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfgap.functions.dates import sales_date_in
from shelfgap.operators import feed_quality
from shelfgap.operators.manifests import arrival_manifest
from shelfgap.operators.versions import current_rows, new_rows_only
from shelfgap.sources.exchange import export, write_json_records
from shelfgap.sources.frames import collect_distinct_dates, snapshot
from shelfgap.sources.inputs import SCHEMAS, Inputs
from shelfgap.sources.tables import Table
from shelfgap.vocabulary import TENANT_DAY_KEY, source_named


def scan_partitions(table: Table, dates: DataFrame, source: str) -> DataFrame:
    """Read one source's rows for each tenant's ``dates``. Other date partitions are neither listed nor read."""
    stored_df = table.read(collect_distinct_dates(dates)).filter(
        F.col("source") == source_named(source)
    )
    return stored_df.join(dates, TENANT_DAY_KEY, "left_semi")


def merge_new_keys(table: Table, batch: DataFrame) -> None:
    """Append the latest row for each key in ``batch`` that is not in ``table``. Existing keys are never updated."""
    stored_df = table.read(collect_distinct_dates(batch) if table.folders() else ())
    table.append(new_rows_only(current_rows(batch), stored_df))


def current_sales_table(spark: SparkSession, path: str) -> Table:
    """Return a table with one sales row per key, partitioned so that each tenant and date can be replaced separately."""
    return Table(spark, path, SCHEMAS["pos_daily"], TENANT_DAY_KEY)


def reload_dates(table: Table, versions: DataFrame, dates: DataFrame) -> None:
    """Overwrite each tenant's ``dates`` with their current rows in ``versions``; a date with no rows is cleared."""
    days = collect_distinct_dates(dates)
    matching_versions = versions.filter(sales_date_in(days)).join(
        dates, TENANT_DAY_KEY, "left_semi"
    )
    table.replace(current_rows(matching_versions), dates.select(*TENANT_DAY_KEY), days)


def audit_sales(inputs: Inputs, output_dir: str) -> DataFrame:
    """Return the sales feed's audit summary, and write the keys that stages would drop to ``output_dir``/dropped_keys."""
    findings = feed_quality.audit_findings(
        inputs.pos, inputs.prices, inputs.forecasts, inputs.stores, inputs.items
    )
    findings = snapshot(findings, "audit-findings")
    export(feed_quality.dropped_keys(findings), f"{output_dir}/dropped_keys", "parquet")
    return feed_quality.audit_summary(findings, inputs.load_log)


def publish_arrivals(markers: DataFrame, output_dir: str) -> DataFrame:
    """Write a JSON record per marker to ``output_dir``/completed, or ``output_dir``/malformed if its timestamp is invalid.

    Returns the union of both outputs, read back from storage.
    """
    manifest = arrival_manifest(markers)
    has_timestamp = F.col("batch_ts").isNotNull()
    completed_df = write_json_records(
        manifest.filter(has_timestamp), f"{output_dir}/completed"
    )
    return completed_df.unionByName(
        write_json_records(manifest.filter(~has_timestamp), f"{output_dir}/malformed")
    )
