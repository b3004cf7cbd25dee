"""Helpers for building small inputs and comparing results."""

import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from shelfgap.sources.frames import create_literal_df
from shelfgap.sources.inputs import SCHEMAS, Inputs

SATURDAY = date(2024, 1, 6)


def day(number: int) -> date:
    """Return the date of day ``number`` in the test calendar, where day 0 is a Saturday."""
    return SATURDAY + timedelta(number)


def load(number: float) -> datetime:
    """Return the timestamp of the on-time load for day ``number``."""
    return datetime(2024, 1, 7, 0, 30, 0, 500_000, UTC) + timedelta(number)


def _coerce_rows(rows, schema: StructType) -> list[list]:
    def coerce_value(value, column):
        return (
            Decimal(str(value))
            if value is not None and isinstance(column.dataType, DecimalType)
            else value
        )

    return [
        [coerce_value(value, column) for value, column in zip(row, schema, strict=True)]
        for row in rows
    ]


def create_df(spark: SparkSession, schema_or_table: str, rows) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema or input table name. Decimals may be plain numbers."""
    schema = StructType.fromDDL(SCHEMAS.get(schema_or_table, schema_or_table))
    return create_literal_df(spark, _coerce_rows(rows, schema), schema)


def append_inputs(spark: SparkSession, input_dir: Path, **tables) -> Inputs:
    """Append a Parquet file to each given input table, and ensure every input table's directory exists."""
    for name in SCHEMAS:
        (input_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        schema = StructType.fromDDL(SCHEMAS[name])
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in _coerce_rows(rows, schema)
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            input_dir / f"{name}.parquet" / uuid4().hex,
        )
    return Inputs(spark, str(input_dir))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect the selected columns as sorted tuples, with nulls first and decimals converted to floats."""
    rows = _to_tuples(df.select(*columns or "*").toArrow())
    normalized_rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, input_dir: str | Path, **extra_tables: pa.Table) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``input_dir`` and any named ``extra_tables``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            if files := [
                str(file) for file in (path.iterdir() if path.is_dir() else [path])
            ]:
                connection.read_parquet(files).create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def _get_name_and_type_family(column: pa.Field) -> tuple[str, str]:
    """Return a column's name and type family. Scale-0 decimals count as ints, as DuckDB uses them for integer sums."""
    is_integral = pa.types.is_decimal(column.type) and column.type.scale == 0
    return column.name, (
        "int"
        if is_integral
        else re.match("[a-z]+", str(column.type).removeprefix("large_"))[0]
    )


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str | Path) -> int:
    """Assert that ``df`` matches the columns, type families and rows of ``sql``, and return the row count.

    Floating-point columns are compared with a tolerance for rounding error.
    """
    actual, expected = df.toArrow(), run_sql(sql, input_dir)
    assert actual.column_names == expected.column_names
    assert [*map(_get_name_and_type_family, actual.schema)] == [
        *map(_get_name_and_type_family, expected.schema)
    ]
    float_cols = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in exact_cols])
        for table in (actual, expected)
    )
    if any(
        not actual[name].equals(expected[name].cast(actual[name].type))
        for name in exact_cols
    ):
        actual_rows, expected_rows = (
            Counter(_to_tuples(table.select(exact_cols)))
            for table in (actual, expected)
        )
        pytest.fail(
            f"unexpected rows: {list(actual_rows - expected_rows)[:3]}; missing rows: {list(expected_rows - actual_rows)[:3]}"
        )
    for name in float_cols:
        assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            rtol=1e-9,
            atol=1e-9,
            err_msg=name,
        )
    return actual.num_rows


def list_data_files(directory: Path) -> set[tuple[Path, int]]:
    """Return the path and modification time of every data file under ``directory``."""
    return {(file, file.stat().st_mtime_ns) for file in directory.rglob("part-*")}
