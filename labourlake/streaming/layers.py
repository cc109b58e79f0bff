"""Streaming jobs that incrementally update the Bronze, Silver and Gold layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, current_timestamp, when

from labourlake.functions.weights import population
from labourlake.inputs import read_codebook, read_layouts
from labourlake.operators.curation import (
    validate_lines,
    to_gold,
    to_respondents,
    to_quarantine,
    to_silver,
)
from labourlake.operators.manifests import build_manifests
from labourlake.operators.releases import (
    get_latest_releases,
    extract_release_lines,
    with_period,
)
from labourlake.session import run_concurrently
from labourlake.sources import schemas
from labourlake.sources.archives import extract_archives
from labourlake.sources.lake import Lake
from labourlake.sources.storage import ScratchSpace
from labourlake.streaming.runner import process_available_batches
from labourlake.variables import FILE_KEY, LINE_KEY, RECORD_KEY, TARGET

_RELEASES_SCHEMA = {
    **schemas.FILE,
    "url": "string",
    "fetched_at": "timestamp",
    "sha256": "string",
}
_REJECTED_SCHEMA = {
    "url": "string",
    "feed_id": "bigint",
    "fetched_at": "timestamp",
    "error": "string",
}


def stream_release_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each file's most recently fetched release into Bronze as archives arrive.

    Every release is recorded in `releases`, so one that arrives after a newer one is detected as
    stale. Invalid and misnamed archives go to `rejected_releases`. Returns each file's current release.
    """
    target = Lake.for_output(spark, output_dir)
    releases_table = target.table("releases", _RELEASES_SCHEMA, ["year"])
    rejected_table = target.table("rejected_releases", _REJECTED_SCHEMA, ["error"])

    def process_batch(
        archives_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        error = coalesce("error", when(col("year").isNull(), "bad_name"))
        extracted = extract_archives(with_period(archives_df), scratch.save)
        incoming_df = extracted.findings.withColumns(
            {"error": error, "loaded_at": current_timestamp()}
        )
        valid_df = incoming_df.filter("error IS NULL")
        invalid_df = incoming_df.filter("error IS NOT NULL")
        releases_table.append_new(valid_df, [*FILE_KEY, "url"])
        rejected_table.append_new(invalid_df, ["error", "url"])
        latest_df = scratch.save(
            valid_df.join(
                get_latest_releases(
                    releases_table.read_matching(valid_df.select(*FILE_KEY))
                ),
                "url",
                "left_semi",
            )
        )
        target.bronze.replace(
            latest_df.select(*FILE_KEY), extract_release_lines(extracted, latest_df)
        )
        target.manifests.upsert(build_manifests(latest_df), FILE_KEY)

    process_available_batches(
        Lake(spark, data_dir).archives.read_stream(files_per_batch),
        process_batch,
        target,
        "releases",
    )

    releases_df = releases_table.read()
    return (
        get_latest_releases(releases_df)
        .join(
            target.bronze.read().groupBy(*FILE_KEY).agg(count("*").alias("line_count")),
            FILE_KEY,
            "left",
        )
        .join(
            releases_df.groupBy(*FILE_KEY).agg(count("*").alias("releases")), FILE_KEY
        )
        .fillna({"line_count": 0})
    )


def stream_bronze_to_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load new Bronze lines into Silver, Gold and the quarantine table, and return per-file totals.

    Records are deduplicated within each file, no matter how late a duplicate arrives.
    """
    source = Lake(spark, data_dir)
    target = Lake.for_output(spark, output_dir)
    layouts = read_layouts(source)
    codebook = read_codebook(source)

    def process_batch(
        lines_df: DataFrame, batch_id: int, scratch: ScratchSpace
    ) -> None:
        validated_df = scratch.save(validate_lines(lines_df, layouts))
        append_jobs = [
            partial(
                target.silver.append_new, to_silver(validated_df, codebook), RECORD_KEY
            ),
            partial(
                target.gold.append_new,
                to_gold(to_respondents(validated_df)),
                RECORD_KEY,
            ),
            partial(
                target.quarantine.append_new, to_quarantine(validated_df), LINE_KEY
            ),
        ]
        run_concurrently(spark, append_jobs)

    process_available_batches(
        source.bronze.read_stream(files_per_batch), process_batch, target, "layers"
    )

    gold_totals_df = (
        target.gold.read()
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("gold_rows"),
            F.sum(TARGET).alias("informal_rows"),
            population(),
        )
    )
    silver_totals_df = (
        target.silver.read().groupBy(*FILE_KEY).agg(count("*").alias("silver_rows"))
    )
    return silver_totals_df.join(gold_totals_df, FILE_KEY, "left").fillna(0)
