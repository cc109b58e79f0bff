"""Scratch tables in the shared directory, written with settings that limit disk and memory usage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from labourlake.sources import storage

LOW_RESOURCE_CONFIG = {
    # Without this, shuffle files remain until a later garbage collection and accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is held twice: off-heap and in its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Apply LOW_RESOURCE_CONFIG for the duration of a `with` block. These settings do not affect results."""
    previous_config = {
        key: current
        for key, value in LOW_RESOURCE_CONFIG.items()
        if (current := spark.conf.get(key)) != value
    }
    for key in previous_config:
        spark.conf.set(key, LOW_RESOURCE_CONFIG[key])
    try:
        yield
    finally:
        for key, value in previous_config.items():
            spark.conf.set(key, value)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to a table that persists for the lifetime of the application."""
    with frugally(rows.sparkSession):
        return storage.materialize(rows)


class ScratchTables(storage.ScratchSpace):
    """An operator's intermediate tables, deleted when the `with` block exits."""

    def save(self, rows: DataFrame) -> DataFrame:
        with frugally(rows.sparkSession):
            return super().save(rows)
