"""Repartition text data by its uncompressed size.

Spark sizes post-shuffle partitions by compressed bytes. Fixed-width text is highly compressible,
so a task sized that way can receive gigabytes of lines to hash or sort.
"""

import math

from pyspark.sql import DataFrame

# Target uncompressed bytes per task and per bucket. A bucket is never split across tasks.
TASK_BYTES = 64 << 20
BUCKET_BYTES = 16 << 20


def repartition_by_size(
    df: DataFrame, text_bytes: int, *bucket_columns: str
) -> DataFrame:
    """Repartition `df` by `bucket_columns` into enough partitions for `text_bytes` of uncompressed text."""
    if text_bytes <= TASK_BYTES:
        return df.repartition(*bucket_columns)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(text_bytes / TASK_BYTES), parallelism), *bucket_columns
    )
