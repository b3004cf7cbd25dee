"""Table and column statistics, stored in the catalog for the optimizer and for monitoring."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfgap.session import run_concurrently
from shelfgap.sources.frames import create_literal_df
from shelfgap.sources.inputs import FACT_TABLES, SCHEMAS, Inputs

_STATISTICS_SCHEMA = "table_name string, column_name string, total_rows bigint, null_rows bigint, max_length int, distinct_values bigint"


def register_fact_tables(inputs: Inputs, namespace: str) -> dict[str, str]:
    """Register the fact tables as external tables in an existing ``namespace`` and return their qualified names."""
    catalog = inputs.spark.catalog
    qualified_names = {name: f"{namespace}.{name}" for name in FACT_TABLES}
    for name, table in qualified_names.items():
        if not catalog.tableExists(table):
            catalog.createTable(
                table, inputs.path(name), "parquet", StructType.fromDDL(SCHEMAS[name])
            )
    return qualified_names


def analyze_columns(spark: SparkSession, table: str, columns: Sequence[str]) -> None:
    """Recompute the catalog's row count for ``table`` and its statistics for ``columns``."""
    spark.sql(
        f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR COLUMNS {', '.join(columns)}"
    )


def collect_table_stats(
    spark: SparkSession, tables: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Analyze the string ``columns`` of ``tables`` (label to catalog name) and return the resulting statistics.

    Tables are refreshed first to pick up new files. ``distinct_values`` is approximate.
    """
    table_stats = run_concurrently(
        spark,
        [
            partial(_collect_column_stats, spark, label, table, columns)
            for label, table in tables.items()
        ],
    )
    return create_literal_df(
        spark, [row for rows in table_stats for row in rows], _STATISTICS_SCHEMA
    )


def _collect_column_stats(
    spark: SparkSession, label: str, table: str, columns: Sequence[str]
) -> list[tuple]:
    def describe(target: str) -> dict[str, str]:
        return {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {target}").collect()
        }

    spark.catalog.refreshTable(table)
    analyze_columns(spark, table, columns)
    # The catalog formats this value as "<size> bytes, <count> rows".
    total_rows = int(describe(table)["Statistics"].split()[2])
    stats_rows = []
    for column in columns:
        column_stats = describe(f"{table} {column}")
        null_count = int(column_stats["num_nulls"])
        max_length = (
            int(column_stats["max_col_len"]) if total_rows > null_count else None
        )
        stats_rows.append(
            (
                label,
                column,
                total_rows,
                null_count,
                max_length,
                int(column_stats["distinct_count"]),
            )
        )
    return stats_rows
