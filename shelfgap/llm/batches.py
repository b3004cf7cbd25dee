"""Helpers for running NumPy code on size-limited Arrow batches."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfgap.llm.arrays import run_starts

BLOCK_BYTES = 1 << 18
_ROW_OVERHEAD = 64
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Add this package to the Python workers' ``PYTHONPATH`` and limit the Arrow batch size unless already set."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(8 << 20))


@lru_cache(maxsize=1)
def _get_worker_cache(step: str) -> list:
    """Return the worker-local cache shared by the tasks of ``step``. It is evicted when the worker switches steps."""
    return []


def map_batches(
    df: DataFrame,
    transform: Callable[..., Iterable[dict]],
    schema: str,
    setup: Callable | None = None,
) -> DataFrame:
    """Stream each partition's batches through ``transform``, which yields dicts of columns matching ``schema``.

    If given, ``setup`` runs once per worker and its cached result is passed to ``transform`` as a second argument.
    """
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    step = uuid.uuid4().hex

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker_cache = _get_worker_cache(step)
        if setup and not worker_cache:
            worker_cache.append(setup())
        for columns in transform(batches, *worker_cache):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices with about ``block_bytes`` of ``text`` data each. Texts are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_OVERHEAD
        )
        block_starts = np.flatnonzero(
            np.diff(cumulative_bytes // block_bytes, prepend=-1)
        )
        for start, end in pairwise([*block_starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def iter_label_aligned_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield text blocks split only at label boundaries. The input must be sorted by ``label``."""
    buffered = []
    for block in iter_text_blocks(batches):
        last_run_start = run_starts(block["label"].to_numpy())[-1]
        if last_run_start or (
            buffered and buffered[-1]["label"][-1] != block["label"][0]
        ):
            yield pa.concat_batches([*buffered, block.slice(0, last_run_start)])
            buffered = []
        buffered.append(block.slice(last_run_start))
    if buffered:
        yield pa.concat_batches(buffered)


def map_text_blocks(
    df: DataFrame, transform: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``transform`` to each text block independently."""
    return map_batches(
        df, lambda batches: map(transform, iter_text_blocks(batches)), schema
    )
