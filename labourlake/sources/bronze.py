"""The Bronze table. Its rows are large, so a write must shuffle them at most once."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, expr, pmod, xxhash64

from labourlake.operators.grouping import null_safe_join
from labourlake.sources import spreading
from labourlake.sources.small import broadcast_if_small
from labourlake.sources.table import (
    FILE_PARTITION_COLUMNS,
    Table,
    file_partition_values,
)

# Number of consecutive lines of a file that are always colocated. Spark buffers up to 128 incomplete
# blocks in a task's memory while concatenating their lines, so blocks must stay small.
LINES_PER_BLOCK = 64
# Memory overhead per line, on top of its raw bytes.
ROW_BYTES = 128
# Broadcast row limit. Each row holds at most one table partition's feed IDs.
MAX_BROADCAST_FOLDERS = 20_000

BUCKET_KEY = [*FILE_PARTITION_COLUMNS, "line_run"]


def _with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict(zip(FILE_PARTITION_COLUMNS, file_partition_values())))


def _assign_buckets(lines_df: DataFrame) -> tuple[DataFrame, int]:
    """Return `lines_df` with the BUCKET_KEY columns added, and its estimated size in bytes.

    Each table partition is measured first, then hashed into as many buckets as its size requires. If
    there are too many partitions to broadcast their sizes, a bucket holds one block from each file
    in the partition.
    """
    keyed_df = _with_partition_columns(lines_df)
    sizes_df = keyed_df.groupBy(*FILE_PARTITION_COLUMNS).agg(
        expr(f"sum(coalesce(length(raw), 0) + {ROW_BYTES}) folder_bytes")
    )
    lookup_df = broadcast_if_small(sizes_df, MAX_BROADCAST_FOLDERS)
    (text_bytes,) = lookup_df.agg(F.sum("folder_bytes")).first()
    bucket = expr(f"line_no DIV {LINES_PER_BLOCK}")
    if lookup_df is not sizes_df:
        keyed_df = null_safe_join(keyed_df, lookup_df, FILE_PARTITION_COLUMNS, "left")
        bucket = pmod(
            xxhash64("feed_id", bucket),
            ceil(col("folder_bytes") / spreading.BUCKET_BYTES),
        )
    return keyed_df.withColumn("line_run", bucket).drop("folder_bytes"), text_bytes or 0


def repartition_by_bucket(lines_df: DataFrame) -> DataFrame:
    """Add the BUCKET_KEY columns and repartition by them, so that every task gets a bounded amount of text."""
    return spreading.repartition_by_size(*_assign_buckets(lines_df), *BUCKET_KEY)


def deduplicate_lines(
    lines_df: DataFrame, without: DataFrame | None = None
) -> DataFrame:
    """Deduplicate `lines_df` and repartition it for writing, excluding the files listed in `without`.

    The anti join, deduplication and write share a single shuffle by bucket. If the excluded files
    span few enough partitions to broadcast, they are filtered out during the scan, before the shuffle.
    """
    if without is None:
        return repartition_by_bucket(lines_df).distinct().select(*lines_df.columns)

    def exclude_files(
        keyed_df: DataFrame, files_df: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        keys_match = " AND ".join(f"line.{name} = gone.{name}" for name in join_keys)
        is_excluded = expr(f"{keys_match} AND array_contains(gone.feeds, line.feed_id)")
        return keyed_df.alias("line").join(
            files_df.alias("gone"), is_excluded, "left_anti"
        )

    exclusions_df = (
        _with_partition_columns(without)
        .groupBy(*FILE_PARTITION_COLUMNS)
        .agg(collect_set("feed_id").alias("feeds"))
    )
    lookup_df = broadcast_if_small(exclusions_df, MAX_BROADCAST_FOLDERS)
    if lookup_df is exclusions_df:
        keyed_df, text_bytes = _assign_buckets(lines_df)
        bucket_exclusions_df = (
            keyed_df.select(*BUCKET_KEY)
            .distinct()
            .join(exclusions_df, list(FILE_PARTITION_COLUMNS))
            .hint("shuffle_hash")
        )
        filtered_df = exclude_files(
            spreading.repartition_by_size(keyed_df, text_bytes, *BUCKET_KEY),
            bucket_exclusions_df,
            BUCKET_KEY,
        )
    else:
        filtered_df = repartition_by_bucket(
            exclude_files(
                _with_partition_columns(lines_df),
                lookup_df,
                list(FILE_PARTITION_COLUMNS),
            )
        )
    return filtered_df.distinct().select(*lines_df.columns)


@dataclass(frozen=True)
class BronzeTable(Table):
    """A table of raw lines, overwritten per source file. New lines must already be clustered by table partition."""

    def _without(self, existing_df: DataFrame, keys: DataFrame) -> DataFrame:
        return deduplicate_lines(existing_df, without=keys)
