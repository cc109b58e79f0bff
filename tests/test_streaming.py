"""Tests that streaming jobs produce the same tables regardless of micro-batching, restarts and replays."""

import random
from pathlib import Path

import pytest

from labourlake.cli import find_jobs
from labourlake.equivalent_sql import get_equivalent_sql
from labourlake.plans.ingestion import read_manifests
from labourlake.plans.layers import deduplicate_bronze
from labourlake.sources.lake import Lake
from labourlake.streaming.layers import stream_bronze_to_gold, stream_release_upserts
from labourlake.variables import FILE_KEY, LINE_KEY
from tests.support import by_hand
from tests.support.build import make_layout_rows, make_release, write_lake
from tests.support.by_hand import split_lines, sha256
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.odd_tables import generate_edge_case_tables


def delete_last_commit(output):
    """Delete the latest checkpoint commit to simulate a crash between a micro-batch's writes and its commit."""
    commits_dir = next(Path(output, "_checkpoints").glob("*/commits"))
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        ("stream_bronze_to_gold", "bronze"),
        ("stream_informality_rates", "respondents"),
        ("stream_run_health", "run_log"),
        ("stream_fairness_monitor", "model_scores"),
    ],
)
def test_out_of_order_input_with_replay_matches_batch_result(
    spark, tmp_path, output, job, streamed
):
    tables = generate_edge_case_tables()
    run_job = find_jobs()[job]
    rows = tables.pop(streamed)
    random.Random(3).shuffle(rows)
    lake = write_lake(spark, tmp_path / "in", **tables, **{streamed: rows[0::3]})
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "labourlake")
    paths_before = set(scratch_dir.glob("*"))
    run_job(spark, lake, output)
    assert set(scratch_dir.glob("*")) == paths_before
    delete_last_commit(output)
    for offset in (1, 2):
        write_lake(spark, lake, **{streamed: rows[offset::3]})
    assert_matches_sql(
        run_job(spark, lake, output, files_per_batch=1), get_equivalent_sql(job), lake
    )

    quarantine_df = Lake(spark, output).quarantine.read()
    assert (
        quarantine_df.count()
        == quarantine_df.select(*LINE_KEY).distinct().count()
        == (11 if streamed == "bronze" else 0)
    )


def test_stream_reads_from_partitioned_layer(spark, odd_lake, output):
    deduplicate_bronze(
        spark, odd_lake, write_lake(spark, output, layouts=make_layout_rows())
    )
    result_df = stream_bronze_to_gold(spark, output, output)
    assert_matches_sql(result_df, get_equivalent_sql("stream_bronze_to_gold"), odd_lake)


def assert_current_releases(spark, result_df, lake, output):
    latest = {
        file_key: (rows[-1], len(rows))
        for file_key, rows in by_hand.releases(lake).items()
    }
    expected = [
        (
            *file_key,
            row["url"],
            row["fetched_at"],
            sha256(row["text"]),
            len(split_lines(row["text"])),
            release_count,
        )
        for file_key, (row, release_count) in latest.items()
    ]
    assert_rows_equal(result_df, expected)
    assert by_hand.bronze(output) == {
        file_key: split_lines(row["text"])
        for file_key, (row, _) in latest.items()
        if row["text"]
    }
    manifests_df = read_manifests(spark, output).select(
        *FILE_KEY, "source_url", "sha256", "line_count"
    )
    assert_rows_equal(manifests_df, [(*row[:4], *row[5:7]) for row in expected])
    invalid_archives = [
        row for row in by_hand.archives(lake) if row["error"] or not row["file"]
    ]
    rejected = [(row["url"], row["error"] or "bad_name") for row in invalid_archives]
    assert_rows_equal(
        spark.read.parquet(f"{output}/rejected_releases.parquet").select(
            "url", "error"
        ),
        rejected,
    )


def test_upsert_keeps_latest_release_per_file(spark, small_lake, output):
    assert_current_releases(
        spark, stream_release_upserts(spark, small_lake, output), small_lake, output
    )


def test_upsert_ignores_late_stale_releases_and_applies_newer_empty_ones(
    spark, tmp_path, output
):
    lake = write_lake(
        spark, tmp_path / "in", archives=generate_edge_case_tables()["archives"]
    )
    stream_release_upserts(spark, lake, output)
    delete_last_commit(output)
    stale = make_release((1, 2024, 1), b"stale\n", "_1", hours=-1)
    tied = make_release((3, 2024, 4), b"same time, greater address\n", "_5")
    write_lake(
        spark,
        lake,
        archives=[stale, tied, make_release((700, 2024, 1), b"", "_3", hours=1)],
    )
    assert_current_releases(
        spark, stream_release_upserts(spark, lake, output), lake, output
    )
