"""Partitioned file-based tables with partition pruning, appends and partition overwrites."""

import re
import secrets
from collections.abc import Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from shelfgap.functions.dates import sales_date_in
from shelfgap.operators.joins import join_days
from shelfgap.session import default_settings, run_concurrently
from shelfgap.sources import folders
from shelfgap.sources.frames import collect_distinct_dates, create_literal_df, snapshot
from shelfgap.sources.partitioning import Volumes, repartition_for_write, date_bucket
from shelfgap.vocabulary import SERIES_KEY

# Derived partition column, not in the declared schema: ``sales_dt`` truncated to the month.
SALES_MONTH = "sales_month"

# An append commits every finished task in its attempt directory. If all appends used the default ID of 0,
# output left by a killed process would be committed too, duplicating rows.
_ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"
# Characters that Spark escapes as %XX in partition paths, and its placeholder for an empty value.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# One task writes this many consecutive dates, so that a series' rows stay together in the shuffle.
_DATES_PER_TASK = 8


def get_partition_path(values: Mapping[str, object]) -> str:
    """Return the Hive-style path for the given partition values, relative to the table root."""
    escaped = (
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
        for value in values.values()
    )
    return "/".join(
        f"{name}={text or _DEFAULT_PARTITION_NAME}"
        for name, text in zip(values, escaped)
    )


def partitioned_io(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that applies Spark settings for heavily partitioned tables.

    By default, Spark lists each directory in a separate task, coalesces a small write into one task regardless
    of how many files it must open, and launches a task for every few dozen small input files.
    It also sizes tasks by compressed bytes, which makes partitions of daily rows too large to sort in memory,
    and retains the shuffle files of completed writes until garbage collection.
    """
    return default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "40m",
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.files.maxPartitionBytes": "32m",
            "spark.sql.files.openCostInBytes": "1m",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        },
    )


@dataclass(frozen=True)
class Table:
    """A table stored at ``path`` with the DDL schema ``columns``, partitioned by the ``layout`` columns.

    Concurrent writes are safe only when they overwrite different partitions.
    """

    spark: SparkSession
    path: str
    columns: str
    layout: Sequence[str]
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    expected: Volumes | None = None

    @cached_property
    def schema(self) -> StructType:
        """The declared schema, including partition columns."""
        return StructType.fromDDL(self.columns)

    @cached_property
    def _date_level(self) -> int | None:
        """The 1-based depth of the date partition column, or None if there is none."""
        date_cols = {
            SALES_MONTH,
            *(column.name for column in self.schema if column.dataType == DateType()),
        }
        return next(
            (depth for depth, name in enumerate(self.layout, 1) if name in date_cols),
            None,
        )

    def folders(self, days: Collection[date] | None = None) -> list[str]:
        """List the partition directories that may contain ``days`` (default: all), down to the date level."""
        partition_cols = self.layout[: self._date_level or 1]
        paths = folders.glob_paths(
            self.spark, "/".join([self.path, *(f"{name}=*" for name in partition_cols)])
        )
        if days is None or not self._date_level:
            return paths
        partition_dates = {
            (day.replace(day=1) if SALES_MONTH in self.layout else day).isoformat()
            for day in days
        }
        return [path for path in paths if path.rpartition("=")[2] in partition_dates]

    def partition_folders(self, days: Collection[date] | None = None) -> list[str]:
        """Like :meth:`folders`, but list the leaf partition directories."""
        paths = self.folders(days)
        depth = self._date_level or 1
        if not paths or depth == len(self.layout):
            return paths
        glob_segments = [f"{name}=*" for name in self.layout]
        if self._date_level:
            glob_segments[depth - 1] = (
                "{" + ",".join({path.rpartition("/")[2] for path in paths}) + "}"
            )
        return folders.glob_paths(self.spark, "/".join([self.path, *glob_segments]))

    def tenants(self) -> list[str]:
        """List the tenants that have a partition. Requires ``tenant`` to be the first partition column."""
        names = (
            path.rpartition("=")[2]
            for path in folders.glob_paths(self.spark, f"{self.path}/tenant=*")
        )
        return [
            "" if name == _DEFAULT_PARTITION_NAME else unquote(name) for name in names
        ]

    def days(self) -> list[date]:
        """List the partition dates in ascending order."""
        return sorted(
            {date.fromisoformat(path.rpartition("=")[2]) for path in self.folders()}
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``days``. Returns an empty DataFrame before the first write.

        Partitions are pruned before files are listed. Tables without daily partitions are filtered on ``sales_dt``.
        """
        df = self.read_folders(self.folders(days))
        needs_date_filter = SALES_MONTH in self.layout or not self._date_level
        return (
            df.filter(sales_date_in(days))
            if days is not None and needs_date_filter
            else df
        )

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        """Read the given partition directories."""
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = (
            self.spark.read.format(self.format)
            .schema(self.schema)
            .options(basePath=self.path, **self.options)
        )
        with partitioned_io(self.spark):
            df = reader.load(list(paths))
        # Partition paths don't distinguish empty strings from nulls, and partition columns are never null.
        return df.fillna("", list(self.layout)).select(*self.schema.names)

    def expecting(self, volumes: Volumes) -> "Table":
        """Return a copy that sizes writes from the estimated ``volumes``, splitting large dates into files by store."""
        return replace(self, expected=volumes)

    def append(self, df: DataFrame, grouped: bool = False) -> None:
        """Append ``df``, matching columns by name.

        Set ``grouped`` to skip the shuffle if ``df`` is already clustered by partition, e.g. when it was read
        from a table with the same date partitions.
        """
        self._write(self._conform(df), "append", grouped)

    def overwrite(self, df: DataFrame, grouped: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        The old files stay until all new ones are written, so a failed job changes nothing.
        """
        self._write(self._conform(df), "overwrite", grouped)

    def replace(
        self,
        df: DataFrame,
        scope: DataFrame | None = None,
        days: Collection[date] | None = None,
    ) -> None:
        """Replace the contents of the partitions in ``scope`` (default: the whole table) with ``df``.

        ``scope`` has a subset of the partition columns; ``days`` lists its dates for partition pruning.
        Dynamic overwrite replaces only partitions that receive rows. After it commits, each remaining stale
        partition is overwritten with an empty dataset, so that it is empty for any reader.
        """
        if not self.folders(days):
            self.append(df)
            return
        existing_partitions_df = self._partitions(self.read(days))
        if scope is not None:
            existing_partitions_df = existing_partitions_df.join(
                scope, scope.columns, "left_semi"
            ).select(*self.layout)
        with folders.work_folder(self.spark, "replacement") as work_dir:
            staged_df = snapshot(self._conform(df), "rows", work_dir)
            stale_partitions = existing_partitions_df.subtract(
                self._partitions(staged_df)
            ).collect()
            self._write(staged_df, "overwrite")
        run_concurrently(
            self.spark,
            [
                partial(self._empty, partition.asDict())
                for partition in stale_partitions
            ],
        )

    def correct(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching ``keys_df`` and insert any matches from ``df``, rewriting only affected partitions.

        ``keys_df`` must contain ``sales_dt`` and the other partition columns, and must not be derived from this table.
        """
        if days := collect_distinct_dates(keys_df):
            scope = self._partitions(keys_df)
            existing_df = self._with_layout(self.read(days)).join(
                scope, scope.columns, "left_semi"
            )
            unchanged_df = join_days(existing_df, keys_df, keys_df.columns, "left_anti")
            updates_df = join_days(
                df.filter(sales_date_in(days)), keys_df, keys_df.columns, "left_semi"
            )
            self.replace(
                self._conform(unchanged_df).unionByName(self._conform(updates_df)),
                scope,
                days,
            )

    def _empty(self, partition: Mapping[str, object]) -> None:
        empty_df = create_literal_df(self.spark, [], self.schema).drop(*self.layout)
        writer = empty_df.write.format(self.format).options(
            **folders.NO_CHECKSUM_FILE_OPTIONS, **self.options
        )
        writer.mode("overwrite").save(f"{self.path}/{get_partition_path(partition)}")

    def _with_layout(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(SALES_MONTH, F.trunc("sales_dt", "month"))
            if SALES_MONTH in self.layout
            else df
        )

    def _partitions(self, df: DataFrame) -> DataFrame:
        return self._with_layout(df).select(*self.layout).distinct()

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in self.schema
            )
        )

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that small partitions get one file each and large ones are split across tasks."""
        if "sales_dt" not in self.layout:
            return df.hint("rebalance", *self.layout)
        if self.expected:
            return repartition_for_write(
                df, self.layout, _DATES_PER_TASK, self.expected
            )
        rebalance_cols = [
            "_span" if name == "sales_dt" else name for name in self.layout
        ]
        return (
            df.withColumn("_span", date_bucket("sales_dt", _DATES_PER_TASK))
            .hint("rebalance", *rebalance_cols)
            .drop("_span")
        )

    def _write(self, df: DataFrame, mode: str, grouped: bool = False) -> None:
        df = self._with_layout(df)
        if not grouped:
            df = self._rebalanced(df)
        # Hash keys dominate file size. Sorting clusters repeated keys, and zstd halves the remaining size.
        series_cols = [
            name
            for name in SERIES_KEY
            if name in df.columns and name not in self.layout
        ]
        writer = (
            df.sortWithinPartitions(*self.layout, *series_cols)
            .write.format(self.format)
            .partitionBy(*self.layout)
        )
        options = {
            "partitionOverwriteMode": "dynamic",
            _ATTEMPT_ID_SETTING: secrets.randbelow(2**31),
            **folders.NO_CHECKSUM_FILE_OPTIONS,
        }
        if self.format == "parquet":
            options["compression"] = df.sparkSession.conf.get(
                "spark.sql.parquet.compression.codec", "zstd"
            )
        with partitioned_io(df.sparkSession):
            writer.options(**options).options(**self.options).mode(mode).save(self.path)
