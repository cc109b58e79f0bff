"""Releases: valid archives, each an original or revised publication for one feed and period."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, when

from labourlake.functions.file_names import parse_archive_period
from labourlake.sources import schemas
from labourlake.sources.archives import ExtractedArchives, extract_archives
from labourlake.sources.small import prefilter_by_keys
from labourlake.sources.table import file_partition_values
from labourlake.variables import FILE_KEY


def with_period(archives: DataFrame) -> DataFrame:
    """Rename `file_name` to `source_file` and add the period parsed from it, or null if it has none."""
    return archives.withColumnRenamed("file_name", "source_file").withColumns(
        parse_archive_period("source_file")
    )


def unpack_releases(
    archives: DataFrame,
    save: Callable[[DataFrame], DataFrame],
    files: DataFrame | None = None,
) -> tuple[DataFrame, ExtractedArchives]:
    """Return the valid archives with a period in their name, limited to `files` if given, and their contents."""
    candidates = with_period(archives).filter("year IS NOT NULL")
    extracted = extract_archives(
        (
            candidates
            if files is None
            else prefilter_by_keys(candidates, files.select(*FILE_KEY))
        ),
        save,
    )
    releases = extracted.findings.filter("error IS NULL").drop("error")
    return (
        releases if files is None else releases.join(files, FILE_KEY, "left_semi")
    ), extracted


def get_latest_releases(releases: DataFrame) -> DataFrame:
    """Return the most recently fetched release of each file, breaking ties by descending `url`."""
    window = Window.partitionBy(*FILE_KEY).orderBy(desc("fetched_at"), desc("url"))
    return (
        releases.withColumn("age", row_number().over(window))
        .filter("age = 1")
        .drop("age")
    )


def revision_status() -> Column:
    """Classify a release by comparing its `sha256` with the `manifest_sha256` of the file's last load."""
    return (
        when(col("sha256").isNull(), "error")
        .when(col("manifest_sha256").isNull(), "new")
        .when(col("manifest_sha256") == col("sha256"), "unchanged")
        .otherwise("replaced")
    )


def extract_release_lines(
    extracted: ExtractedArchives, releases: DataFrame
) -> DataFrame:
    """Return the Bronze lines of `releases`, which must include FILE_KEY, `url`, `source_file` and `loaded_at`."""
    metadata = releases.select(*FILE_KEY, "url", "source_file", "loaded_at")
    return extracted.lines(metadata, file_partition_values()).selectExpr(
        *schemas.BRONZE
    )
