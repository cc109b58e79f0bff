"""Ingest published archives into Bronze and inspect the ingested data."""

import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    current_timestamp,
    decode,
    length,
    sort_array,
    substring,
    transform,
    try_subtract,
    when,
)

from labourlake.functions.periods import (
    Period,
    in_periods,
    period,
    period_label,
    build_periods,
)
from labourlake.operators.line_audits import get_first_lines
from labourlake.operators.listings import (
    find_missing_files,
    select_links,
    build_file_requests,
    resolve_links,
)
from labourlake.operators.manifests import (
    JSON_WRITE_OPTIONS,
    build_manifests,
    get_manifest_expectations,
    manifest_columns,
    parse_manifests,
)
from labourlake.operators.releases import (
    extract_release_lines,
    revision_status,
    with_period,
)
from labourlake.operators.run_logs import new_launch_id, run_id_columns
from labourlake.session import run_concurrently
from labourlake.sources.archives import inspect_archives, extract_archives
from labourlake.sources.lake import Lake
from labourlake.sources.small import prefilter_by_keys
from labourlake.sources.storage import ScratchSpace, materialize
from labourlake.sources.text_files import profile_text_files, write_text_files
from labourlake.variables import DEFAULT_QUARTERS, DEFAULT_YEARS, FILE_KEY

logger = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when some requested files fail to load, after all others have been loaded."""


def get_current_manifests(source: Lake, target: Lake) -> DataFrame:
    """Return the target's manifests, or the source's if the target has yet to be seeded from them."""
    return (
        source if target.manifests.starts_from(source.manifests) else target
    ).manifests.read()


def record_manifests(source: Lake, target: Lake, releases: DataFrame) -> None:
    """Upsert the manifest of each loaded release's file. Call this only after its data is written."""
    seed_manifests = (
        source.manifests.read()
        if target.manifests.starts_from(source.manifests)
        else None
    )
    target.manifests.replace(
        releases.select(*FILE_KEY), build_manifests(releases), seed_manifests
    )


def _resolve_requests(
    lake: Lake, periods: Sequence[Period], pick: str
) -> tuple[DataFrame, DataFrame]:
    """Return the requested files joined to their links, and the archives needed to load them."""
    pages = lake.listing_pages.read()
    links = select_links(pages, pick).filter(in_periods(periods))
    archives = prefilter_by_keys(
        lake.archives.read().select("url", "content", "location"), links.select("url")
    )
    return build_file_requests(pages, periods).join(links, FILE_KEY, "left"), archives


def _plan_loads(
    requests: DataFrame, inspection_results: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Join each requested file to its archive inspection result and manifest, and derive its load `status`."""
    missing_reason = when(col("url").isNull(), "not_listed").when(
        col("sha256").isNull(), "not_landed"
    )
    return (
        requests.join(inspection_results, "url", "left")
        .join(get_manifest_expectations(manifests), FILE_KEY, "left")
        .withColumns(
            {"status": revision_status(), "error": coalesce("error", missing_reason)}
        )
    )


def _report_failures(loads: DataFrame, strict: bool) -> None:
    period_labels = transform(sort_array(collect_set(period())), period_label)
    failed_count, failed_periods = (
        loads.filter("status = 'error'").agg(count("*"), period_labels).first()
    )
    if failed_count:
        message = f"{failed_count} files failed to load, in {', '.join(failed_periods)}. The load log lists them."
        if strict:
            raise LoadError(message)
        logger.warning(message)


def ingest_releases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = DEFAULT_YEARS,
    quarters: Sequence[int] = DEFAULT_QUARTERS,
    pick: str = "first",
    strict: bool = False,
    launch_id: int | None = None,
) -> DataFrame:
    """Load each feed's requested quarters from their published archives into Bronze.

    Each file is loaded from its first link on the index page, or from its highest revision with
    `pick="latest"`. Every archive is fully validated before anything is replaced, so a file that
    fails keeps its existing lines and manifest. Data is written before manifests, and the job is
    safe to rerun. A new output lake is seeded with the input's deduplicated Bronze rows and its
    manifests.

    Returns each requested file's `status`: 'new', 'unchanged', 'replaced' or 'error'. With
    `strict`, errors raise LoadError, but only after all other files are loaded and logged.
    """
    source = Lake(spark, data_dir)
    target = Lake.for_output(spark, output_dir)
    requests, archives = _resolve_requests(source, build_periods(years, quarters), pick)
    with ScratchSpace(spark) as scratch:
        extracted = extract_archives(archives, scratch.save)
        load_plan = _plan_loads(
            requests, extracted.findings, get_current_manifests(source, target)
        )
        loads = materialize(load_plan.withColumn("loaded_at", current_timestamp()))
        valid_loads = loads.filter("status != 'error'")
        seed_lines = (
            source.bronze.read() if target.bronze.starts_from(source.bronze) else None
        )
        target.bronze.replace(
            valid_loads.select(*FILE_KEY),
            extract_release_lines(extracted, valid_loads),
            seed_lines,
        )
    log_rows = loads.withColumns(run_id_columns(launch_id or new_launch_id()))
    run_concurrently(
        spark,
        [
            partial(record_manifests, source, target, valid_loads),
            partial(target.load_log.append, log_rows),
        ],
    )
    _report_failures(loads, strict)

    bronze_counts = (
        target.bronze.read().groupBy(*FILE_KEY).agg(count("*").alias("bronze_rows"))
    )
    return (
        loads.join(bronze_counts, FILE_KEY, "left")
        .select(
            *FILE_KEY, "source_file", "status", "line_count", "sha256", "bronze_rows"
        )
        .fillna({"bronze_rows": 0})
    )


def detect_revisions(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = DEFAULT_YEARS,
    quarters: Sequence[int] = DEFAULT_QUARTERS,
    pick: str = "first",
) -> DataFrame:
    """Dry-run `ingest_releases` and return each file's status and failure reason, if any.

    `line_change` is the file's new line count minus the count in its manifest.
    """
    lake = Lake(spark, data_dir)
    line_change = try_subtract("line_count", "manifest_lines").alias("line_change")
    requests, archives = _resolve_requests(lake, build_periods(years, quarters), pick)
    loads = _plan_loads(requests, inspect_archives(archives), lake.manifests.read())
    return loads.select(*FILE_KEY, "url", "status", "error", "line_count", line_change)


def resolve_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period's archive and each feed's data dictionary on the index pages.

    If `latest_file` differs from `source_file`, a later revision than the first link is available.
    """
    return resolve_links(Lake(spark, data_dir).listing_pages.read())


def missing_periods(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = DEFAULT_YEARS,
    quarters: Sequence[int] = DEFAULT_QUARTERS,
) -> DataFrame:
    """List the requested quarters of any known feed that are not listed, not downloaded or not loaded."""
    lake = Lake(spark, data_dir)
    periods = build_periods(years, quarters)
    return find_missing_files(
        lake.listing_pages.read(), lake.archives.read(), lake.bronze.read(), periods
    )


def unpack_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract every landed archive into `archive_lines`, routing invalid ones to `rejected_archives`.

    Returns the length and hash of each written line, plus one row with the `error` of each rejected archive.
    """
    archives = (
        Lake(spark, data_dir).archives.read().select("url", "content", "location")
    )
    target = Lake.for_output(spark, output_dir)
    with ScratchSpace(spark) as scratch:
        extracted = extract_archives(archives, scratch.save)
        rejected = target.publish(
            "rejected_archives", extracted.findings.select("url", "error").dropna()
        )
        lines = target.publish(
            "archive_lines", extracted.lines(archives.select("url"), ["url"])
        )
    summary = lines.selectExpr(
        "url", "line_no", "length(raw) line_bytes", "sha2(raw, 256) line_sha256"
    )
    return summary.unionByName(rejected, allowMissingColumns=True)


def archive_manifests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON manifest for every valid archive, then read the manifests back and return them.

    The checksum is computed on the extracted text, so recompressing an archive does not change it.
    """
    valid_archives = inspect_archives(
        with_period(Lake(spark, data_dir).archives.read())
    ).filter("error IS NULL")
    manifests = valid_archives.withColumn("loaded_at", current_timestamp()).select(
        *manifest_columns(), *FILE_KEY, "text_bytes"
    )
    path = Lake.for_output(spark, output_dir).path("archive_manifests.json")
    manifests.write.options(**JSON_WRITE_OPTIONS).json(path, mode="overwrite")
    return (
        spark.read.schema(manifests.schema)
        .json(path)
        .selectExpr(
            "source_url",
            "source_file",
            *FILE_KEY,
            "linhas line_count",
            "text_bytes",
            "sha256",
        )
    )


def read_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored manifests into typed columns; `parsed` is false for invalid manifests."""
    return parse_manifests(Lake(spark, data_dir).manifests.read())


def scan_bronze_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export Bronze as Latin-1 text files and profile the output.

    Each export goes to a new timestamped directory under `bronze_text` to isolate it from other exports.
    """
    export_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    export_dir = Lake.for_output(spark, output_dir).path(f"bronze_text/{export_id}")
    write_text_files(Lake(spark, data_dir).bronze.read(), export_dir)
    logger.info("Exported Bronze to %s", export_dir)
    return profile_text_files(spark, export_dir)


def preview_raw(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = DEFAULT_YEARS,
    quarters: Sequence[int] = DEFAULT_QUARTERS,
    lines: int = 10,
    characters: int = 200,
) -> DataFrame:
    """Return each feed's first records in the latest requested quarter, truncated, with its manifest line count."""
    lake = Lake(spark, data_dir)
    is_latest_period = in_periods(build_periods(years, quarters)[-1:])
    previews = get_first_lines(
        lake.bronze.read().filter(is_latest_period), lines
    ).select(
        "feed_id",
        "line_no",
        length("raw").alias("line_length"),
        decode(substring("raw", 1, characters), "ISO-8859-1").alias("preview"),
    )
    expectations = get_manifest_expectations(
        lake.manifests.read().filter(is_latest_period)
    )
    return previews.join(
        expectations.select("feed_id", "manifest_lines"), "feed_id", "left"
    )
