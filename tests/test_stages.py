"""Tests for running pipeline stages in sequence, individually, and from the CLI."""

import math

import pytest

from labourlake.cli import find_jobs, main
from labourlake.plans import stages
from labourlake.plans.analysis import informality_report
from labourlake.plans.ingestion import LoadError
from labourlake.plans.operations import data_freshness, run_health
from labourlake.plans.stages import audit_quality_rules, run_all_stages
from labourlake.sources.lake import Lake
from tests.support import by_hand
from tests.support.compare import assert_rows_equal, collect_rows


def test_strict_run_stops_after_ingestion(spark, odd_lake, output):
    with pytest.raises(LoadError):
        run_all_stages(spark, odd_lake, output, strict=True)
    output_lake = Lake(spark, output)
    assert output_lake.bronze.exists() and not output_lake.silver.exists()
    feed_ids = {row["feed_id"] for row in by_hand.table(odd_lake, "listing_pages")}
    run_log_df = output_lake.run_log.read().select("feed_id", "stage", "succeeded")
    assert_rows_equal(run_log_df, [(feed_id, "ingest", False) for feed_id in feed_ids])


def test_single_stage_run_appends_its_audit_to_existing_history(
    spark, odd_lake, output
):
    full_audit = collect_rows(audit_quality_rules(spark, odd_lake, output))
    transform_audit = [row for row in full_audit if row[2] == "transform"]
    assert_rows_equal(
        audit_quality_rules(spark, odd_lake, output, stages=["transform"]),
        transform_audit,
    )
    assert_rows_equal(
        Lake(spark, output).quality_audit.read().drop("launch_id"),
        full_audit + transform_audit,
    )


def test_rejects_unknown_stage(spark, odd_lake):
    with pytest.raises(ValueError, match="deploy"):
        run_all_stages(spark, odd_lake, stages=["deploy"])


def test_cli_passes_options_to_job(spark, odd_lake, output):
    main(
        [
            "missing_periods",
            odd_lake,
            "--years",
            "2023",
            "2026",
            "--quarters",
            "1",
            "--save",
            output,
        ]
    )
    expected_df = find_jobs()["missing_periods"](
        spark, odd_lake, years=[2023, 2026], quarters=[1]
    )
    assert_rows_equal(spark.read.parquet(output), collect_rows(expected_df))
