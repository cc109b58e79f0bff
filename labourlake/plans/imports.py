"""Import raw files into a lake."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from labourlake.operators.listings import resolve_links
from labourlake.operators.manifests import parse_manifests
from labourlake.sources.lake import Lake
from labourlake.sources.mirror import (
    MAX_COPIED_BYTES,
    read_mirrored_archives,
    read_mirrored_pages,
)
from labourlake.sources.small import prefilter_by_keys
from labourlake.sources.storage import ScratchSpace
from labourlake.sources.table import rebalance_by_partition
from labourlake.sources.text_files import (
    EMPTY_TEXT_SHA256,
    MANIFEST,
    TEXT,
    FileListing,
    list_files,
    measure_splits,
    number_lines,
    read_manifest_files,
    scan_text_files,
    compute_text_checksums,
)
from labourlake.variables import FILE_KEY, LINE_KEY

logger = logging.getLogger(__name__)


def import_mirror(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    max_copied_bytes: int = MAX_COPIED_BYTES,
) -> DataFrame:
    """Overwrite the lake's index pages and archives with those from a site mirror, ready for ingestion.

    `data_dir` contains `<feed>/<year>/index.html` alongside the zip files. Returns the resolved links.
    Archives larger than `max_copied_bytes` are not copied and must remain in place to be loaded.
    """
    target = Lake(spark, output_dir)
    target.archives.overwrite(read_mirrored_archives(spark, data_dir, max_copied_bytes))
    target.listing_pages.overwrite(read_mirrored_pages(spark, data_dir))
    return resolve_links(target.listing_pages.read())


def _validate_imported_files(
    text_files: DataFrame, manifests: DataFrame, splits: DataFrame, lines: DataFrame
) -> DataFrame:
    """Validate stored `lines` against the manifests, reporting each file's mismatch or missing input as `problem`."""
    line_endings = splits.select(*FILE_KEY, "is_open").distinct()
    checksum = "IF(is_open, unterminated_sha256, sha256) actual_sha256"
    actual = (
        compute_text_checksums(lines)
        .join(line_endings, FILE_KEY)
        .selectExpr(*FILE_KEY, "line_count actual_lines", checksum)
    )
    problem = (
        when(col("file_name").isNull(), "no_text")
        .when(col("parsed").isNull(), "no_manifest")
        .when(col("line_count").isNull() | col("sha256").isNull(), "bad_manifest")
        .when(col("line_count") != coalesce("actual_lines", lit(0)), "count_differs")
        .when(
            col("sha256") != coalesce("actual_sha256", lit(EMPTY_TEXT_SHA256)),
            "checksum_differs",
        )
    )
    joined = text_files.join(manifests, FILE_KEY, "full").join(actual, FILE_KEY, "left")
    return joined.select(
        *FILE_KEY,
        "load_timestamp",
        problem.isNull().alias("verified"),
        problem.alias("problem"),
    )


def import_text_files(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Load extracted text files and their manifests into the lake, replacing any existing versions.

    `data_dir` contains `<feed>/<year>/<name>.txt` and `<name>.manifest.json`; other files are ignored. Every
    text file is loaded, even if empty, followed by its unmodified manifest if it has one. The `import_report`
    table flags files whose line count or checksum does not match their manifest, and manifests without
    a text file. Returns the hash of every line written, with its file's validation result.
    """
    target = Lake(spark, output_dir)
    with ScratchSpace(spark) as scratch:
        listing = FileListing.of(spark, data_dir, TEXT)
        text_files = scratch.save(list_files(listing))
        raw_manifests = scratch.save(
            read_manifest_files(FileListing.of(spark, data_dir, MANIFEST))
        )
        scanned = scratch.save(scan_text_files(listing))
        file_keys = text_files.select(*FILE_KEY)
        manifests = parse_manifests(raw_manifests)
        splits = scratch.save(
            measure_splits(scanned)
            .join(text_files, FILE_KEY)
            .join(manifests, FILE_KEY, "left")
        )

        lineage = [
            "coalesce(source_file, file_name) source_file",
            "coalesce(load_timestamp, modified_at) loaded_at",
        ]
        target.bronze.replace(
            file_keys,
            rebalance_by_partition(
                number_lines(scanned, splits).selectExpr(*LINE_KEY, "raw", *lineage)
            ),
        )
        target.manifests.replace(
            file_keys, raw_manifests.join(file_keys, FILE_KEY, "left_semi")
        )
        stored_lines = prefilter_by_keys(
            target.bronze.read_around(file_keys), file_keys
        )
        report = target.publish(
            "import_report",
            _validate_imported_files(text_files, manifests, splits, stored_lines),
        )
    if problem_counts := dict(
        report.filter("NOT verified").groupBy("problem").count().collect()
    ):
        logger.warning(
            "Some files could not be verified: %s. The import report lists them.",
            problem_counts,
        )

    line_hashes = target.bronze.read_around(report).selectExpr(
        *LINE_KEY, "sha2(raw, 256) raw_sha256", "source_file"
    )
    return line_hashes.join(
        report.filter("problem IS DISTINCT FROM 'no_text'").drop("problem"), FILE_KEY
    )
