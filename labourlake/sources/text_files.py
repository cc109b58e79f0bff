"""Read, write and checksum Bronze data as the publisher's text files, named `<feed>/<year>/<name>.txt`.

Each file is assembled from blocks with a bounded line count, which are built in parallel. The task
that hashes or writes a file then streams its blocks one at a time, in constant memory.
"""

import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple, Self
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    decode,
    expr,
    greatest,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    try_validate_utf8,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from labourlake.functions.file_names import get_file_prefix
from labourlake.session import configured
from labourlake.sources import blocks, schemas, storage
from labourlake.sources.bronze import LINES_PER_BLOCK, BUCKET_KEY, repartition_by_bucket
from labourlake.sources.small import create_local_df
from labourlake.variables import FILE_KEY

TEXT, MANIFEST = ".txt", ".manifest.json"
EMPTY_TEXT_SHA256 = hashlib.sha256().hexdigest()

# Spark's text reader strips the UTF-8 BOM from the start of a file, although these three bytes are
# ordinary characters in Latin-1. A stripped BOM can be detected from the file size.
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_BLOCK_SCHEMA = pa.schema({"block": pa.binary()})
_FILE_FIELDS = {"feed_id": pa.int64(), "year": pa.int32(), "quarter": pa.int32()}
_CHECKSUMS_SCHEMA = pa.schema(
    {
        **_FILE_FIELDS,
        "line_count": pa.int64(),
        "sha256": pa.string(),
        "unterminated_sha256": pa.string(),
    }
)
_WRITTEN_FILES_SCHEMA = pa.schema(_FILE_FIELDS)
_SPLIT_KEY = [*FILE_KEY, "split_start"]
_SCAN_SCHEMA = {
    **schemas.FILE,
    "modified_at": "timestamp",
    "file_bytes": "bigint",
    "split_start": "bigint",
    "read_order": "bigint",
    "raw": "binary",
}


class _TextChunk(NamedTuple):
    """Consecutive lines of one file, without the trailing newline."""

    file: tuple[int, int, int]
    line_count: int
    text: bytes


def _compress_block(text: bytes) -> Iterator[list]:
    yield [[blocks.compress(text)]]


def _to_ordered_blocks(lines_df: DataFrame) -> DataFrame:
    """Deduplicate lines into compressed blocks, partitioned by file and sorted by block number."""
    # Spark concatenates strings as raw bytes, so the cast is safe for any encoding.
    text = array_join(sort_array("lines")["raw"].cast("array<string>"), "\n").cast(
        "binary"
    )
    blocks_df = (
        repartition_by_bucket(lines_df.select(*FILE_KEY, "line_no", "raw"))
        .groupBy(
            *BUCKET_KEY,
            "feed_id",
            expr(f"line_no DIV {LINES_PER_BLOCK}").alias("block_no"),
        )
        .agg(collect_set(struct("line_no", "raw")).alias("lines"))
        .select(
            *FILE_KEY, "block_no", size("lines").alias("line_count"), text.alias("text")
        )
    )
    compressed_df = blocks.flat_map_rows(
        blocks_df, ["text"], _compress_block, _BLOCK_SCHEMA
    )
    return compressed_df.repartition(*FILE_KEY).sortWithinPartitions(
        *FILE_KEY, "block_no"
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[_TextChunk]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _TextChunk(
                tuple(row[name] for name in FILE_KEY),
                row["line_count"],
                blocks.decompress(row["block"]),
            )


def _checksum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_key, chunks in groupby(_iter_chunks(batches), attrgetter("file")):
        checksum, line_count = hashlib.sha256(), 0
        for chunk in chunks:
            checksum.update(chunk.text)
            unterminated_sha256 = (
                None if chunk.text[-1:] in (b"", b"\n") else checksum.hexdigest()
            )
            checksum.update(b"\n")
            line_count += chunk.line_count
        row = (*file_key, line_count, checksum.hexdigest(), unterminated_sha256)
        yield pa.record_batch([[value] for value in row], schema=_CHECKSUMS_SCHEMA)


def _write_batches(
    uri: str, prefix: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(uri)
    for (feed_id, year, quarter), chunks in groupby(
        _iter_chunks(batches), attrgetter("file")
    ):
        directory = f"{root}/{feed_id}/{year}"
        file_system.create_dir(directory)
        # Readers skip hidden files, so a failed task attempt never exposes a partial file.
        temp_path = f"{directory}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            for chunk in chunks:
                stream.writelines([chunk.text, b"\n"])
        file_system.move(temp_path, f"{directory}/{prefix}_0{quarter}{year}.txt")
        yield pa.record_batch(
            [[feed_id], [year], [quarter]], schema=_WRITTEN_FILES_SCHEMA
        )


def compute_text_checksums(lines_df: DataFrame) -> DataFrame:
    """Compute each file's `line_count` and `sha256` from its deduplicated Bronze lines.

    Bronze does not record whether a file had a trailing newline. `sha256` assumes that it did
    and `unterminated_sha256` that it did not; the latter is null if the last line is empty.
    """
    return _to_ordered_blocks(lines_df).mapInArrow(
        _checksum_batches, from_arrow_schema(_CHECKSUMS_SCHEMA)
    )


def write_text_files(lines_df: DataFrame, directory: str) -> None:
    """Write each file's deduplicated Bronze lines, byte for byte, as one text file under `directory`."""
    location = storage.qualify_path(lines_df.sparkSession, directory).replace(
        "s3a://", "s3://", 1
    )
    write_partition = partial(
        _write_batches, quote(location, safe="/:@"), get_file_prefix()
    )
    written_df = _to_ordered_blocks(lines_df).mapInArrow(
        write_partition, from_arrow_schema(_WRITTEN_FILES_SCHEMA)
    )
    written_df.write.format("noop").mode("append").save()


def _parse_file_path(
    spark: SparkSession, directory: str, extension: str, path_column: str
) -> list[Column]:
    """Extract the feed and period from a path under `directory`, or nulls if its name or location does not match."""
    depth = len(
        [
            segment
            for segment in urlsplit(
                quote(storage.qualify_path(spark, directory), "/:@")
            ).path.split("/")
            if segment
        ]
    )
    name_pattern = (
        rf"{re.escape(get_file_prefix())}_0(0|[1-9][0-9]*)\2{re.escape(extension)}"
    )
    path_pattern = rf"\A[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}/(0|-?[1-9][0-9]*)/([0-9]+)/{name_pattern}\z"
    return [
        regexp_extract(path_column, path_pattern, group)
        .try_cast(schemas.FILE[column])
        .alias(column)
        for group, column in enumerate(FILE_KEY, 1)
    ]


@dataclass(frozen=True)
class FileListing:
    """A reusable `scan` of the files under `folder` with a given `extension`. `scan` is None if `folder` is missing.

    Spark collects every file's status on the driver each time it loads a directory, so callers share one listing.
    """

    spark: SparkSession
    folder: str
    extension: str
    scan: DataFrame | None

    @classmethod
    def of(cls, spark: SparkSession, directory: str, extension: str) -> Self:
        """List either text files, which are read line by line, or manifests, which are read whole."""
        if not storage.exists(spark, directory):
            return cls(spark, directory, extension, None)
        reader = spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"*{extension}"
        )
        # Fetching block locations and running one task per feed account for much of the listing cost.
        listing_conf = {
            "spark.sql.sources.ignoreDataLocality": "true",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                4 * spark.sparkContext.defaultParallelism
            ),
        }
        with configured(spark, listing_conf):
            scan_df = (
                reader.text(directory, lineSep="\n")
                if extension == TEXT
                else reader.load(directory, "binaryFile")
            )
        return cls(spark, directory, extension, scan_df)

    def file_of_path(self, path_column: str = "_metadata.file_path") -> list[Column]:
        """Extract the feed and period from a listed file's path."""
        return _parse_file_path(self.spark, self.folder, self.extension, path_column)


def list_files(listing: FileListing) -> DataFrame:
    """Return the feed, period and `file_name` of files named with a quarter from 1 to 4 and a four-digit year.

    Paths come from Spark's file index, because the scan itself skips empty files.
    """
    paths = [] if listing.scan is None else listing.scan.inputFiles()
    return (
        create_local_df(listing.spark, {"path": "string"}, [(path,) for path in paths])
        .where(col("path").rlike("/[0-9]{4}/[^/]*$"))
        .select(
            *listing.file_of_path("path"),
            substring_index("path", "/", -1).alias("file_name"),
        )
        .where("feed_id IS NOT NULL AND quarter BETWEEN 1 AND 4")
    )


def scan_text_files(listing: FileListing) -> DataFrame:
    """Read the lines of all listed text files. `read_order` is consecutive within each input split."""
    if listing.scan is None:
        return create_local_df(listing.spark, _SCAN_SCHEMA)
    return listing.scan.select(
        *listing.file_of_path(),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_size").alias("file_bytes"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").cast("binary").alias("raw"),
    ).where(col("feed_id").isNotNull())


def measure_splits(scan_df: DataFrame) -> DataFrame:
    """Compute the offset (`shift`) from `read_order` to line number for each split of a materialised scan.

    `lost_mark` flags files whose BOM was stripped, and `is_open` flags files with no trailing newline.
    """
    file_window = Window.partitionBy(*FILE_KEY)
    preceding_lines = F.sum("lines").over(file_window.orderBy("split_start")) - col(
        "lines"
    )
    unread_bytes = col("file_bytes") - F.sum("bytes").over(file_window)
    return (
        scan_df.groupBy(*_SPLIT_KEY, "file_bytes")
        .agg(
            *map(
                expr,
                [
                    "count(*) lines",
                    "sum(length(raw) + 1) bytes",
                    "min(read_order) first",
                ],
            )
        )
        .select(
            *_SPLIT_KEY,
            (preceding_lines + 1 - col("first")).alias("shift"),
            (unread_bytes > 0).alias("lost_mark"),
            unread_bytes.isin(-1, len(BYTE_ORDER_MARK) - 1).alias("is_open"),
        )
    )


def number_lines(scan_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Join lines to their split metadata, add `line_no` and restore any stripped BOM."""
    needs_bom = col("lost_mark") & (col("line_no") == 1)
    return (
        scan_df.join(splits_df, _SPLIT_KEY)
        .withColumn("line_no", col("read_order") + col("shift"))
        .withColumn(
            "raw",
            when(needs_bom, concat(lit(BYTE_ORDER_MARK), "raw")).otherwise(col("raw")),
        )
    )


def read_manifest_files(listing: FileListing) -> DataFrame:
    """The `<name>.manifest.json` files as rows of the manifests table. One that is not UTF-8 has a null body."""
    if listing.scan is None:
        return create_local_df(listing.spark, schemas.MANIFESTS)
    contents_df = listing.scan.select(*listing.file_of_path(), "content")
    body = try_validate_utf8(coalesce(col("content").cast("string"), lit(""))).alias(
        "body"
    )
    return (
        list_files(listing).join(contents_df, FILE_KEY, "left").select(*FILE_KEY, body)
    )


def profile_text_files(spark: SparkSession, directory: str) -> DataFrame:
    """Profile each text file under `directory` in one pass: line counts, lengths and non-ASCII Latin-1 characters."""
    non_ascii_chars = regexp_replace(decode("raw", "ISO-8859-1"), r"[\x00-\x7F]+", "")
    # Each line explodes to one row per distinct non-ASCII character, at least one. Only the first has `length` set.
    exploded_df = (
        scan_text_files(FileListing.of(spark, directory, TEXT))
        .select(
            "*",
            posexplode(array_distinct(split(non_ascii_chars, ""))).alias(
                "position", "accent"
            ),
        )
        .withColumn("length", when(col("position") == 0, length("raw")))
    )
    file_stats_df = exploded_df.groupBy(*FILE_KEY, "file_bytes").agg(
        count("length").alias("line_count"),
        count_if(col("length") == 0).alias("empty_lines"),
        F.sum("length").alias("characters"),
        F.max("length").alias("longest_line"),
        min_by("length", struct("split_start", "read_order", "position")).alias(
            "first_line"
        ),
        collect_set("accent").alias("accents"),
    )
    bom_stripped = col("file_bytes") > col("characters") + col("line_count")
    bom = when(bom_stripped, BYTE_ORDER_MARK.decode("latin-1")).otherwise("")
    return file_stats_df.select(
        *FILE_KEY,
        "line_count",
        (
            col("empty_lines") - (bom_stripped & (col("first_line") == 0)).cast("int")
        ).alias("empty_lines"),
        (col("characters") + length(bom)).alias("characters"),
        greatest("longest_line", col("first_line") + length(bom)).alias("longest_line"),
        array_join(sort_array(array_union("accents", split(bom, ""))), "").alias(
            "non_ascii"
        ),
    )
