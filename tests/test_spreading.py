"""Tests that highly compressible text does not cause partition skew. All records are synthetic."""

import hashlib

import pytest
from pyspark.sql.functions import col, count_if, length, spark_partition_id

from labourlake.operators.releases import extract_release_lines, unpack_releases
from labourlake.sources import schemas
from labourlake.sources.bronze import deduplicate_lines
from labourlake.sources.small import create_local_df
from labourlake.sources.storage import materialize
from labourlake.sources.text_files import compute_text_checksums
from tests.support.build import make_release, setting
from tests.support.compare import assert_rows_equal, get_physical_plan

LINE_WIDTH = 3_500


def make_single_quarter_lines(spark, num_feeds, lines_per_feed):
    """Generate `lines_per_feed` lines for each feed in one quarter, plus a duplicate of each feed's first line."""
    ids_df = spark.range(num_feeds * lines_per_feed).union(spark.range(num_feeds))
    key_exprs = [
        f"id % {num_feeds} feed_id",
        "2024 + int(id < 0) year",
        "1 + int(id < 0) quarter",
    ]
    return ids_df.selectExpr(
        *key_exprs,
        f"id DIV {num_feeds} + 1 line_no",
        f"binary(rpad(string(id), {LINE_WIDTH})) raw",
    )


def count_lines_per_task(lines_df):
    tasks_df = lines_df.select(spark_partition_id().alias("task"), "raw")
    return [
        count
        for _, count in tasks_df.groupBy("task")
        .agg(count_if(length("raw") > 0))
        .collect()
    ]


def test_large_partition_is_deduplicated_across_multiple_tasks(spark):
    counts = count_lines_per_task(
        deduplicate_lines(make_single_quarter_lines(spark, 200, 400))
    )
    assert sum(counts) == 80_000 and max(counts) < 40_000


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_retained_files_in_large_partition_are_rewritten_across_multiple_tasks(
    spark, broadcast_rows
):
    replaced_df = create_local_df(spark, schemas.FILE, [(7, 2024, 1)])
    with setting(spark, "spark.labourlake.max.broadcast_rows", broadcast_rows):
        counts = count_lines_per_task(
            deduplicate_lines(
                make_single_quarter_lines(spark, 41, 2_000), without=replaced_df
            )
        )
    assert sum(counts) == 80_000 and max(counts) < 40_000


def test_checksum_repartitions_lines_before_concatenating(spark):
    checksums_df = compute_text_checksums(make_single_quarter_lines(spark, 1, 150))
    text = b"\n".join(str(i).ljust(LINE_WIDTH).encode() for i in range(150))
    assert_rows_equal(
        checksums_df,
        [
            (
                0,
                2024,
                1,
                150,
                *[hashlib.sha256(text + suffix).hexdigest() for suffix in (b"\n", b"")],
            )
        ],
    )
    pre_aggregation_plan = get_physical_plan(
        compute_text_checksums(make_single_quarter_lines(spark, 1, 150))
    ).partition("partial_collect_set")[0]
    assert (
        "line_run" in pre_aggregation_plan
        and "hashpartitioning" in pre_aggregation_plan
    )


def test_releases_in_large_partition_are_unpacked_across_multiple_tasks(spark):
    text = (b"x" * LINE_WIDTH + b"\n") * 400
    archive_rows = [make_release((feed_id, 2024, 1), text) for feed_id in range(200)]
    archives_df = create_local_df(
        spark,
        schemas.ARCHIVES,
        [[row.get(name) for name in schemas.ARCHIVES] for row in archive_rows],
    )
    releases_df, unpacked = unpack_releases(archives_df, materialize)
    counts = count_lines_per_task(
        extract_release_lines(
            unpacked, releases_df.withColumn("loaded_at", col("fetched_at"))
        )
    )
    assert sum(counts) == 80_000 and max(counts) < 40_000
