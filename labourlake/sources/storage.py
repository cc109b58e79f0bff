"""File system helpers and shared scratch storage, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is an existing folder."""
    file_system, hadoop_path = _locate(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def list_entries(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a folder's entry names, skipping hidden ones as Spark's readers do. A missing folder yields nothing."""
    file_system, hadoop_path = _locate(spark, path)
    if file_system.exists(hadoop_path):
        names = (
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )
        yield from (name for name in names if not name.startswith(("_", ".")))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that it resolves the same way on every node."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="labourlake-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share."
        )
    return _get_local_temp_folder()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/labourlake/{purpose}-{uuid.uuid4().hex}"


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back, so that it is computed only once.

    The result survives executor loss and later writes to its source tables, and gives Spark accurate
    size statistics for join planning. The table is kept until the application exits, so use this for
    a job's return value and `ScratchSpace` for intermediate results.
    """
    path = new_scratch_path(rows.sparkSession, "scratch")
    materialized_df = _write_and_reload(rows, path)
    file_system, hadoop_path = _locate(rows.sparkSession, path)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


class ScratchSpace:
    """Context manager for scratch tables (see `materialize`), stored in a new folder that is deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, hadoop_path = _locate(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def save(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a scratch table and read it back."""
        return _write_and_reload(rows, f"{self._folder}/{uuid.uuid4().hex}")
