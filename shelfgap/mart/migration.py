"""Migrate a table to a new partition layout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfgap.operators.versions import union_by_name
from shelfgap.sources.frames import snapshot
from shelfgap.sources.tables import Table
from shelfgap.vocabulary import LOESS, SOURCE_TENANT_DAY_KEY


class MigrationError(RuntimeError):
    """Raised when the row counts of the old and new tables don't match."""


def reconcile_row_counts(
    tables: Mapping[str, DataFrame], group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return ``total_rows`` and any ``extra_aggs`` for each named table, optionally grouped by ``group_cols``."""
    return union_by_name(
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("total_rows"), *extra_aggs)
        .select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def migrate_layout(
    old: Table, new: Table, *checksums: Column, source: str = LOESS
) -> DataFrame:
    """Copy ``old``, which predates forecast sources, to ``new`` and backfill ``source`` on every row.

    Columns are matched by name, and a rerun overwrites the previous attempt. Returns both stored tables'
    row counts and ``checksums`` per tenant and date, and raises :class:`MigrationError` if the total row
    counts differ. The old table is never modified; retire it once the migration succeeds.
    """
    old_df = old.read()
    write = new.overwrite if new.folders() else new.append
    write(
        old_df.withColumn("source", F.lit(source)),
        grouped=set(new.layout) <= {*old.layout, "source"},
    )
    table_dfs = {
        "old": old_df.withColumn("source", F.lit(None).cast("string")),
        "new": new.read(),
    }
    reconciliation = snapshot(
        reconcile_row_counts(table_dfs, SOURCE_TENANT_DAY_KEY, *checksums),
        "reconciliation",
    )
    totals = dict.fromkeys(table_dfs, 0) | dict(
        reconciliation.groupBy("table_name").sum("total_rows").collect()
    )
    if totals["old"] != totals["new"]:
        raise MigrationError(
            f"{old.path} has {totals['old']} rows, but {new.path} has {totals['new']}"
        )
    return reconciliation
