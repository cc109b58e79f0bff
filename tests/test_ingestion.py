"""Tests for ingesting published archives into Bronze."""

import pytest

from labourlake.plans import ingestion
from labourlake.plans.ingestion import (
    LoadError,
    detect_revisions,
    ingest_releases,
    read_manifests,
)
from labourlake.plans.operations import load_summary
from labourlake.sources.lake import Lake
from labourlake.variables import FILE_KEY, LINE_KEY
from tests.support import by_hand
from tests.support.build import (
    archive_name,
    bronze_rows,
    manifest,
    page,
    make_release,
    write_lake,
)
from tests.support.compare import assert_rows_equal, collect_rows


def assert_bronze_matches(spark, lake, lines_by_file):
    expected = [
        (*file, *line)
        for file, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    assert_rows_equal(
        Lake(spark, lake).bronze.read().select(*LINE_KEY, "raw"), expected
    )


def test_ingestion_overwrites_valid_files_and_preserves_others(spark, any_lake, output):
    report, lines_by_file = by_hand.compute_expected_ingestion(any_lake)
    assert_rows_equal(ingest_releases(spark, any_lake, output), report)
    assert by_hand.bronze(output) == {
        file: lines for file, lines in lines_by_file.items() if lines
    }

    successful_loads = {row[:3]: row for row in report if row[4] != "error"}
    old_manifests, new_manifests = (
        {row[:3]: row for row in collect_rows(read_manifests(spark, lake))}
        for lake in (any_lake, output)
    )
    assert set(new_manifests) == set(old_manifests) | set(successful_loads)
    for file, manifest_row in new_manifests.items():
        if file in successful_loads:
            _, _, _, source_file, _, line_count, checksum, _ = successful_loads[file]
            assert (
                manifest_row[5:8] == (source_file, line_count, checksum)
                and manifest_row[8] is not None
            )
        else:
            assert manifest_row == old_manifests[file]
    error_counts = [
        sum(row[0] == feed and row[4] == "error" for row in report)
        for feed in {row[0] for row in report}
    ]
    assert_rows_equal(
        load_summary(spark, output).select("periods", "error_periods"),
        [(12, count) for count in error_counts],
    )


def test_rerun_recovers_from_failure_before_manifest_write(
    spark, odd_lake, output, monkeypatch
):
    report, lines_by_file = by_hand.compute_expected_ingestion(odd_lake)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingestion, "record_manifests", lambda *_: 1 / 0)
        ingest_releases(spark, odd_lake, output)
    assert_rows_equal(ingest_releases(spark, odd_lake, output), report)

    rerun_df = ingest_releases(spark, odd_lake, output)
    assert {row.status for row in rerun_df.collect()} == {"unchanged", "error"}
    assert_bronze_matches(spark, output, lines_by_file)


def test_strict_ingestion_raises_only_after_loading_valid_files(
    spark, odd_lake, output
):
    with pytest.raises(LoadError, match="2024Q2"):
        ingest_releases(spark, odd_lake, output, strict=True)
    assert_bronze_matches(
        spark, output, by_hand.compute_expected_ingestion(odd_lake)[1]
    )


def test_unrequested_periods_are_unchanged(spark, odd_lake, output):
    ingest_releases(spark, odd_lake, output, years=[2024], quarters=[3])
    assert_bronze_matches(spark, output, by_hand.bronze(odd_lake) | {(2, 2024, 3): []})


def test_unpartitioned_bronze_table_is_not_overwritten(spark, odd_lake, output):
    write_lake(spark, output, bronze=bronze_rows((9, 2020, 1), [b"theirs"]))
    with pytest.raises(ValueError, match="not partitioned"):
        ingest_releases(spark, odd_lake, output)
    assert by_hand.bronze(output) == {(9, 2020, 1): [b"theirs"]}


def test_dry_run_reports_expected_statuses_and_error_codes(spark, odd_lake):
    dry_run_df = detect_revisions(spark, odd_lake)
    assert_rows_equal(
        dry_run_df.select(*FILE_KEY, "status"),
        [(*row[:3], row[4]) for row in by_hand.compute_expected_ingestion(odd_lake)[0]],
    )
    actual_errors = {
        row[:3]: row[3] for row in collect_rows(dry_run_df.select(*FILE_KEY, "error"))
    }
    expected_errors = {
        (1, 2024, 4): "not_listed",
        (2, 2024, 4): "not_landed",
        (1, 2025, 4): "unreadable",
    }
    expected_errors |= {
        (2, 2024, 2): "many_texts",
        (3, 2025, 3): "no_text",
        (1, 2023, 1): None,
    }
    assert {file: actual_errors[file] for file in expected_errors} == expected_errors


def test_dry_run_counts_lines_added_by_revision(spark, tmp_path):
    file = (1, 2024, 1)
    lake = write_lake(
        spark,
        tmp_path,
        listing_pages=[page(1, 2024, archive_name(file))],
        archives=[make_release(file, b"a\nb\nc")],
        manifests=[manifest(file, b"a\n")],
    )
    assert_rows_equal(
        detect_revisions(spark, lake, [2024], [1]).select("status", "line_change"),
        [("replaced", 2)],
    )


def test_pick_latest_selects_latest_revision_instead_of_first_link(spark, odd_lake):
    report_df = ingest_releases(
        spark, odd_lake, years=[2024], quarters=[1], pick="latest"
    ).filter("feed_id = 1")
    assert_rows_equal(
        report_df.select("source_file", "status", "bronze_rows"),
        [("MICRO_012024_20250101.zip", "replaced", 58)],
    )
