"""Helpers for materializing intermediate results and moving small control datasets to and from the driver."""

import uuid
from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfgap.sources.folders import NO_CHECKSUM_FILE_OPTIONS, new_scratch_path


def snapshot(
    rows: DataFrame, purpose: str, within: str | None = None, bulky: bool = False
) -> DataFrame:
    """Materialize ``rows`` as Parquet on shared storage and read them back.

    The result is isolated from later input changes, survives executor loss, and has size statistics
    that Spark uses to plan broadcast joins. It is written under ``within``, or the checkpoint
    directory by default. Set ``bulky`` to use stronger (zstd) compression for data that is never broadcast.
    """
    spark = rows.sparkSession
    path = (
        f"{within}/{purpose}-{uuid.uuid4().hex}"
        if within
        else new_scratch_path(spark, purpose)
    )
    rows.write.options(**NO_CHECKSUM_FILE_OPTIONS).parquet(
        path, compression="zstd" if bulky else None
    )
    return spark.read.schema(rows.schema).parquet(path)


def collect_distinct_dates(rows: DataFrame, column: str = "sales_dt") -> set[date]:
    """Collect the distinct dates in ``rows`` for pruning. Dates have low cardinality, so this is safe on the driver."""
    return {day for (day,) in rows.select(column).distinct().collect()}


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame whose rows are embedded in the query plan, so the optimizer can detect when it is empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    if not records:
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in struct_type
        )
        return spark.sql(f"SELECT {null_columns} LIMIT 0")
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
