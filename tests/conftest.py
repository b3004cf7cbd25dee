"""Shared fixtures for the Spark session and input data directories."""

import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfgap.session import build_session
from shelfgap.sources.inputs import SCHEMAS
from tests.odd_rows import generate_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shelfgap-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a large UTC offset to verify that results don't depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Hundreds of short queries run faster without the optimizing JIT compiler and call-site capture.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory containing the unmodified sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def _build_edge_case_inputs(sample_dir: str, output_dir: Path, start_date: date) -> str:
    edge_case_rows = generate_edge_case_rows()
    for name in SCHEMAS:
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        records = [
            dict(zip(table.column_names, row, strict=True))
            for row in edge_case_rows[name]
        ]
        table = pa.concat_tables([table, pa.Table.from_pylist(records, table.schema)])
        if "sales_dt" in table.column_names:
            table = table.filter(pc.field("sales_dt") >= start_date)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def full_dir(sample_dir, tmp_path_factory) -> str:
    """Directory containing the sample tables plus synthetic edge-case rows."""
    return _build_edge_case_inputs(
        sample_dir, tmp_path_factory.mktemp("full"), date.min
    )


@pytest.fixture(scope="session")
def recent_dir(sample_dir, tmp_path_factory) -> str:
    """The last twelve weeks of ``full_dir``, for jobs that write daily partitions."""
    return _build_edge_case_inputs(
        sample_dir, tmp_path_factory.mktemp("recent"), date(2024, 4, 6)
    )


@pytest.fixture(scope="session")
def fortnight_dir(sample_dir, tmp_path_factory) -> str:
    """The last two weeks of ``full_dir``, for inspecting the query plans of end-to-end jobs."""
    return _build_edge_case_inputs(
        sample_dir, tmp_path_factory.mktemp("fortnight"), date(2024, 6, 15)
    )
