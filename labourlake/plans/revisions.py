"""Process revised releases and repair corrupt Bronze files."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    struct,
    when,
)

from labourlake.functions.labour import is_worker
from labourlake.inputs import read_codebook, read_layouts
from labourlake.operators.curation import (
    validate_lines,
    to_gold,
    to_respondents,
    to_quarantine,
    to_silver,
)
from labourlake.operators.line_audits import count_lines
from labourlake.operators.manifests import get_manifest_expectations
from labourlake.operators.releases import (
    get_latest_releases,
    extract_release_lines,
    revision_status,
    unpack_releases,
)
from labourlake.operators.revisions import diff_lines, compute_rate_impact
from labourlake.plans.ingestion import get_current_manifests, record_manifests
from labourlake.session import cached, run_concurrently
from labourlake.sources.bronze import deduplicate_lines
from labourlake.sources.lake import Lake
from labourlake.sources.small import prefilter_by_keys
from labourlake.sources.storage import ScratchSpace, materialize
from labourlake.sources.table import Table
from labourlake.sources.text_files import EMPTY_TEXT_SHA256, compute_text_checksums
from labourlake.variables import FILE_KEY, TARGET


class RepairError(RuntimeError):
    """Raised when a restored file's checksum still does not match its manifest."""


def _prepare_latest_releases(releases: DataFrame) -> DataFrame:
    return get_latest_releases(releases).withColumn("loaded_at", current_timestamp())


def _count(table: Table, **count_exprs: Column) -> DataFrame:
    return (
        table.read()
        .groupBy(*FILE_KEY)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )


def _find_unprocessed_files(lake: Lake) -> DataFrame:
    """Return the Bronze files that have no Silver rows, or whose worker counts differ between Silver and Gold."""
    return (
        lake.bronze.read()
        .select(*FILE_KEY)
        .distinct()
        .join(_count(lake.silver, workers=count_if(is_worker())), FILE_KEY, "left")
        .join(_count(lake.gold, in_gold=count("record_id")), FILE_KEY, "left")
        .filter("workers IS DISTINCT FROM coalesce(in_gold, 0)")
        .select(*FILE_KEY)
    )


def _rebuild_downstream_layers(
    lake: Lake, files: DataFrame, screened: DataFrame, codebook: DataFrame
) -> None:
    """Overwrite the rows for `files` in the layers downstream of Bronze.

    The quarantine table is written first, so a file's Silver rows imply that its quarantine write completed.
    """
    if not (files.isEmpty() and lake.gold.exists()):
        with cached(screened):
            lake.quarantine.replace(files, to_quarantine(screened))
            layers = [
                (lake.silver, to_silver(screened, codebook)),
                (lake.gold, to_gold(to_respondents(screened))),
            ]
            run_concurrently(
                lake.spark, [partial(table.replace, files, df) for table, df in layers]
            )


def refresh_revised_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each file's latest release into Bronze, Silver and Gold if its checksum differs from the manifest.

    A new lake is seeded with the input's deduplicated Bronze rows. Unprocessed Bronze files are
    first backfilled into Silver and Gold, regardless of what else those layers contain. Manifests
    are updated last, so the next run completes an interrupted one, and later runs find nothing to
    refresh. Returns each file's `status`, its Gold row counts before and after the refresh, and its
    Bronze line count after it.
    """
    source = Lake(spark, data_dir)
    target = Lake.for_output(spark, output_dir)
    layouts = read_layouts(source)
    codebook = read_codebook(source)
    with ScratchSpace(spark) as scratch:

        def backfill_from_bronze() -> DataFrame:
            if target.bronze.starts_from(source.bronze):
                target.bronze.overwrite(deduplicate_lines(source.bronze.read()))
            unprocessed = scratch.save(_find_unprocessed_files(target))
            validated = validate_lines(
                target.bronze.read_around(unprocessed), layouts
            ).join(unprocessed, FILE_KEY, "left_semi")
            _rebuild_downstream_layers(target, unprocessed, validated, codebook)
            return materialize(_count(target.gold, gold_before=count("record_id")))

        extract_releases = partial(
            unpack_releases, source.archives.read(), scratch.save
        )
        gold_counts_before, (releases, extracted) = run_concurrently(
            spark, [backfill_from_bronze, extract_releases]
        )
        releases_with_manifests = _prepare_latest_releases(releases).join(
            get_manifest_expectations(get_current_manifests(source, target)),
            FILE_KEY,
            "left",
        )
        releases = materialize(
            releases_with_manifests.withColumn("status", revision_status())
        )
        changed_releases = releases.filter("status != 'unchanged'")
        files = changed_releases.select(*FILE_KEY)
        lines = extract_release_lines(extracted, changed_releases)
        rebuild_layers = partial(
            _rebuild_downstream_layers,
            target,
            files,
            validate_lines(lines, layouts),
            codebook,
        )
        run_concurrently(
            spark, [partial(target.bronze.replace, files, lines), rebuild_layers]
        )
    record_manifests(source, target, changed_releases)

    informal_count = count(when(col(TARGET) == 1, col("record_id")))
    return (
        _count(target.bronze, bronze_after=count("*"))
        .join(
            releases.selectExpr(*FILE_KEY, "nullif(status, 'unchanged') status"),
            FILE_KEY,
            "full",
        )
        .join(gold_counts_before, FILE_KEY, "left")
        .join(
            _count(
                target.gold,
                gold_after=count("record_id"),
                informal_after=informal_count,
            ),
            FILE_KEY,
            "left",
        )
        .select(
            *FILE_KEY,
            "status",
            "gold_before",
            "gold_after",
            "informal_after",
            "bronze_after",
        )
        .fillna("kept")
        .fillna(0)
    )


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records kept, removed and added by each loaded file's latest release.

    Records have no respondent key, so an update counts as one removal and one addition. Files whose
    set of lines is unchanged are omitted.
    """
    lake = Lake(spark, data_dir)
    lines = lake.bronze.read()
    releases, extracted = unpack_releases(
        lake.archives.read(), materialize, lines.select(*FILE_KEY).distinct()
    )
    releases = _prepare_latest_releases(releases)
    return (
        diff_lines(lines, extract_release_lines(extracted, releases))
        .filter("removed > 0 OR added > 0")
        .join(releases, FILE_KEY)
        .select(*FILE_KEY, "url", "kept", "removed", "added")
    )


def revision_rate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how loading every file's latest release would change each quarter's informality rate."""
    lake = Lake(spark, data_dir)
    releases, extracted = unpack_releases(lake.archives.read(), materialize)
    releases = _prepare_latest_releases(releases)
    return compute_rate_impact(
        lake.bronze.read(),
        extract_release_lines(extracted, releases),
        releases,
        read_layouts(lake),
    )


def _find_corrupt_files(expectations: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the files whose text fails the manifest checksum both with and without a trailing newline."""
    expected_sha256 = col("manifest_sha256")
    return expectations.join(compute_text_checksums(lines), FILE_KEY, "left").filter(
        (expected_sha256 != coalesce("sha256", lit(EMPTY_TEXT_SHA256)))
        & ~expected_sha256.eqNullSafe(col("unterminated_sha256"))
    )


def _verify_restored(bronze: Table, restored: DataFrame) -> None:
    files = restored.select(*FILE_KEY)
    if mismatch_count := _find_corrupt_files(
        restored, prefilter_by_keys(bronze.read_around(files), files)
    ).count():
        raise RepairError(
            f"{mismatch_count} restored files in {bronze.path} disagree with their manifests."
        )


def repair_bronze(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore each Bronze file that fails its manifest checksum from an archive that matches it.

    A corrupt file with no matching archive is left unchanged and reported as 'unrecoverable'.
    Restored lines use the archive's fetch time as `loaded_at`, which keeps the repair idempotent.
    """
    source = Lake(spark, data_dir)
    target = Lake.for_output(spark, output_dir)
    is_new_target = target.bronze.starts_from(source.bronze)
    lines = (source if is_new_target else target).bronze.read()
    with ScratchSpace(spark) as scratch:
        corrupt_files = _find_corrupt_files(
            get_manifest_expectations(get_current_manifests(source, target)), lines
        )
        corrupt_files = scratch.save(
            corrupt_files.selectExpr(
                *FILE_KEY, "manifest_sha256", "coalesce(line_count, 0) lines_before"
            )
        )
        releases, extracted = unpack_releases(
            source.archives.read(), scratch.save, corrupt_files
        )
        restore_sources = releases.groupBy(
            *FILE_KEY, col("sha256").alias("manifest_sha256")
        ).agg(
            F.min(
                struct("url", "source_file", col("fetched_at").alias("loaded_at"))
            ).alias("donor")
        )
        repairs = corrupt_files.join(
            restore_sources, [*FILE_KEY, "manifest_sha256"], "left"
        ).select(*corrupt_files.columns, "donor.*")
        repairs = materialize(repairs)
        restored = repairs.filter("url IS NOT NULL")
        target.bronze.replace(
            restored.select(*FILE_KEY),
            extract_release_lines(extracted, restored),
            lines if is_new_target else None,
        )
    _verify_restored(target.bronze, restored)

    return repairs.join(count_lines(target.bronze.read()), FILE_KEY, "left").selectExpr(
        *FILE_KEY,
        "IF(url IS NULL, 'unrecoverable', 'restored') outcome",
        "url donor_url",
        "lines_before",
        "coalesce(line_count, 0) lines_after",
    )
