"""A Parquet table with a declared schema and idempotent write operations."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, create_map, expr, lit, regexp_replace

from labourlake.functions.periods import Period, in_periods
from labourlake.operators.grouping import null_safe_join
from labourlake.session import MAX_CONCURRENT_JOBS, run_concurrently
from labourlake.sources import storage
from labourlake.sources.small import Schema, collect_small, to_ddl, create_local_df

# Within a period, feeds with adjacent ids share a partition. This avoids small files for small
# feeds, and caps the number of feeds that are rewritten when one source file is replaced.
FEEDS_PER_PARTITION = 256
FILE_PARTITION_COLUMNS = ("year", "quarter", "feed_block")

# Maximum number of partitions in a scan's IN filter. Above this, a range filter is used instead.
LISTED_FOLDERS = 1_000


def _partition_value(name: str) -> Column:
    return expr(f"feed_id DIV {FEEDS_PER_PARTITION}" if name == "feed_block" else name)


def file_partition_values() -> list[Column]:
    """Return the expressions that assign a source file's rows to a partition of a layer."""
    return [_partition_value(name) for name in FILE_PARTITION_COLUMNS]


def rebalance_by_partition(
    df: DataFrame, partition_by: Sequence[str] = FILE_PARTITION_COLUMNS
) -> DataFrame:
    """Rebalance rows by the partition columns. Spark splits large partitions and coalesces small ones."""
    partition_values = {name: _partition_value(name) for name in partition_by}
    return (
        df.withColumns(partition_values)
        .hint("rebalance", *partition_by)
        .selectExpr(*df.columns)
    )


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory that reads as an empty table until it is first written.

    Partitioned tables are replaced using Spark's dynamic partition overwrite: new files are staged
    first, so a failed job leaves the existing rows intact. Concurrent writers are not supported.
    Join keys must include the columns that determine a row's partition.

    Writes first rebalance rows by partition to avoid small files. Disable `gather` if the input is
    already partitioned that way, or if there are too few partitions for it to matter.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str] = ()
    gather: bool = True

    def exists(self) -> bool:
        """Return whether the table's path exists."""
        return storage.exists(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return whether the table's initial write has completed, by Spark or by any other tool."""
        if storage.exists(self.spark, f"{self.path}/_SUCCESS"):
            return True
        return any(storage.list_entries(self.spark, self.path)) and not storage.exists(
            self.spark, f"{self.path}/_temporary"
        )

    def is_same(self, other: Table) -> bool:
        """Return whether both tables resolve to the same path."""
        return storage.qualify_path(self.spark, self.path) == storage.qualify_path(
            self.spark, other.path
        )

    def starts_from(self, source: Table) -> bool:
        """Return whether this table still needs its initial load from `source`, a table at another path."""
        return not self.is_same(source) and not self.is_complete()

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        if not self.exists():
            return create_local_df(self.spark, self.schema)
        return self._scan(lit(True))

    def read_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that picks up every new file."""
        reader = self.spark.readStream.schema(to_ddl(self.schema))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = self.path
        if not storage.is_folder(self.spark, path):
            # The file stream source rejects a single file or a missing directory, but accepts a glob for either.
            parent, name = path.rsplit("/", 1)
            path = f"{parent}/{{{name}}}"
        return reader.parquet(path).selectExpr(*self.schema)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the partitions that can contain the keys in `keys_df`. Other partitions may be included."""
        return (
            self._scan(self._near(keys_df))
            if self._has_folders()
            else create_local_df(self.spark, self.schema)
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows that match a key in `keys_df`."""
        return null_safe_join(
            self.read_around(keys_df), keys_df, keys_df.columns, "left_semi"
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which must not be derived from this table."""
        if self.is_complete() and self._is_partitioned():
            self.rewrite(df)
        else:
            self._write(df, "overwrite")

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._write(df, "append")

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose `key` is not in the table yet. `df` must already be deduplicated."""
        self.append(
            null_safe_join(df, self.read_around(df).select(*key), key, "left_anti")
        )

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert `df`, replacing any existing rows with the same `key`."""
        self.replace(df.select(*key), df)

    def replace(
        self, keys_df: DataFrame, df: DataFrame, initial_df: DataFrame | None = None
    ) -> None:
        """Delete the rows that match a key in `keys_df` and insert `df`, which may be empty.

        Only the partitions left after pruning by `keys_df` are rewritten. If given, `initial_df` is used
        as the table's current content, so an initial load can copy and replace in a single write.
        """
        df = df.selectExpr(*self.schema)
        if initial_df is not None:
            self.overwrite(self._without(initial_df, keys_df).unionByName(df))
        elif self._has_folders():
            partition_filter = self._near(keys_df)
            self._swap_folders(
                partition_filter,
                self._without(self._scan(partition_filter), keys_df).unionByName(df),
            )
        else:
            self._write(df, "overwrite")

    def replace_periods(self, periods: Iterable[Period], df: DataFrame) -> None:
        """Overwrite `periods` with `df`, without reading or modifying other periods."""
        self._swap_folders(in_periods(periods), df)

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite a whole partitioned table with `df`, which may be derived from this table."""
        self._swap_folders(lit(True), df)

    def _without(self, existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return null_safe_join(existing_df, keys_df, keys_df.columns, "left_anti")

    def _scan(self, partition_filter: Column, *columns: str) -> DataFrame:
        df = self.spark.read.schema(to_ddl(self.schema)).parquet(self.path)
        # A table that was written empty has no partition directories to infer these columns from.
        missing_columns = {
            name: lit(None) for name in self.partition_by if name not in df.columns
        }
        return (
            df.withColumns(missing_columns)
            .filter(partition_filter)
            .selectExpr(*columns or self.schema)
        )

    def _is_partitioned(self) -> bool:
        """Return whether the table declares partition columns and its directory layout matches them."""
        directory = self.path
        for column in self.partition_by:
            entry = next(storage.list_entries(self.spark, directory), None)
            if entry is None:
                break
            if not entry.startswith(f"{column}="):
                return False
            directory = f"{directory}/{entry}"
        return bool(self.partition_by)

    def _has_folders(self) -> bool:
        if not self._is_partitioned():
            raise ValueError(
                f"{self.path} is not partitioned for partial writes; write to a new lake first."
            )
        return any(storage.list_entries(self.spark, self.path))

    def _near(self, keys_df: DataFrame) -> Column:
        """Build a partition filter of bounded size that covers every key in `keys_df`."""
        partitions_df = keys_df.select(
            *[_partition_value(name).alias(name) for name in self.partition_by]
        )
        partition_key = concat_ws("/", *self.partition_by)
        distinct_keys = (
            partitions_df.select(partition_key).distinct().take(LISTED_FOLDERS + 1)
        )
        if len(distinct_keys) <= LISTED_FOLDERS:
            return partition_key.isin([key for (key,) in distinct_keys])
        *parent_columns, leaf_column = self.partition_by
        parent_key = concat_ws("/", *parent_columns)
        ranges = collect_small(
            partitions_df.groupBy(parent_key).agg(
                F.min(leaf_column), F.max(leaf_column)
            ),
            "periods",
        )
        bounds = create_map(
            *[lit(value) for key, *min_max in ranges for value in (key, min_max)]
        )[parent_key]
        return col(leaf_column).between(bounds[0], bounds[1])

    def _swap_folders(self, partition_filter: Column, df: DataFrame) -> None:
        """Overwrite all partitions that match `partition_filter` with `df`."""
        if not self._has_folders():
            self._write(df, "overwrite")
            return

        def list_data_files() -> DataFrame:
            return self._scan(partition_filter, "_metadata.file_path").distinct()

        with storage.ScratchSpace(self.spark) as scratch:
            old_files_df = scratch.save(list_data_files())
            self._write(df, "overwrite", overwrite_mode="dynamic")
            # Dynamic overwrite skips partitions that receive no rows. Detect them by their remaining old files.
            stale_partitions_df = (
                list_data_files()
                .intersect(old_files_df)
                .select(regexp_replace("file_path", "/[^/]*$", ""))
                .distinct()
            )
            empty_df = create_local_df(self.spark, self.schema).drop(*self.partition_by)
            for batch in batched(
                stale_partitions_df.toLocalIterator(), MAX_CONCURRENT_JOBS
            ):
                run_concurrently(
                    self.spark,
                    [
                        partial(empty_df.write.parquet, unquote(uri), "overwrite")
                        for (uri,) in batch
                    ],
                )

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str = "static") -> None:
        df = df.selectExpr(
            *[
                f"CAST({name} AS {data_type}) {name}"
                for name, data_type in self.schema.items()
            ]
        )
        if self.partition_by and self.gather:
            df = rebalance_by_partition(df, self.partition_by)
        options = {
            "partitionOverwriteMode": overwrite_mode,
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
            # With the default attempt id of 0, a job would also commit files left behind by a killed job.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        df = df.withColumns(
            {name: _partition_value(name) for name in self.partition_by}
        )
        df.write.options(**options).parquet(
            self.path, mode=mode, partitionBy=list(self.partition_by)
        )
