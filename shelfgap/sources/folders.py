"""Helpers for directories on Hadoop-compatible file systems and for scratch space shared by the cluster."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Stop Hadoop from writing a checksum file for every data file on mounted disks. Other file systems ignore these options.
NO_CHECKSUM_FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory ``path`` and its parents if they don't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob ``pattern``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Join the paths into one string in the JVM so that thousands can be fetched in a single Py4J call.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")


def estimated_bytes(
    spark: SparkSession, file_uris: Sequence[str], max_samples: int = 24
) -> int:
    """Estimate the total size of ``file_uris`` in bytes by sampling up to ``max_samples`` files."""
    sampled_uris = sorted(file_uris)[:: -(-len(file_uris) // max_samples)]
    resolved_paths = (
        _get_filesystem_and_path(spark, spark._jvm.java.net.URI(uri))
        for uri in sampled_uris
    )
    sizes = [
        fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved_paths
    ]
    return sum(sizes) * len(file_uris) // len(sizes)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the session's checkpoint directory, which all executors can access."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {_CHECKPOINT_SETTING} to a folder that the whole cluster shares"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfgap-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/shelfgap-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def work_folder(
    spark: SparkSession, purpose: str, within: str | None = None
) -> Iterator[str]:
    """Yield a temporary directory under ``within`` (scratch space by default) and delete it on success.

    On failure, the directory is kept for recovery or debugging.
    """
    path = (
        f"{within}/{purpose}-{uuid.uuid4().hex}"
        if within
        else new_scratch_path(spark, purpose)
    )
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
