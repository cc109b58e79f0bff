"""Tests for handling revised releases and repairing corrupt Bronze files."""

from collections import defaultdict

import pytest

from labourlake.inputs import read_layouts
from labourlake.operators.curation import validate_lines, to_respondents
from labourlake.plans import revisions
from labourlake.plans.audits import verify_manifests
from labourlake.plans.ingestion import ingest_releases
from labourlake.plans.layers import build_gold
from labourlake.plans.revisions import (
    refresh_revised_periods,
    repair_bronze,
    revision_diff,
    revision_rate_impact,
)
from labourlake.sources.lake import Lake
from labourlake.variables import RECORD_KEY
from tests.support import by_hand
from tests.support.build import join_lines
from tests.support.by_hand import split_lines, sha256
from tests.support.compare import assert_rows_equal, collect_rows


def get_latest_releases(lake):
    return {
        file_key: releases[-1] for file_key, releases in by_hand.releases(lake).items()
    }


def compute_expected_refresh(lake):
    files = by_hand.bronze(lake)
    latest_releases = get_latest_releases(lake)
    checksums = by_hand.get_manifest_checksums(lake)
    parse_workers = by_hand.RawWorkerParser(lake)
    for file_key in {*files, *latest_releases}:
        status, lines = "kept", files.get(file_key, [])
        before = parse_workers(file_key, lines)
        if file_key in latest_releases and sha256(
            latest_releases[file_key]["text"]
        ) != checksums.get(file_key):
            status = "replaced" if file_key in checksums else "new"
            lines = split_lines(latest_releases[file_key]["text"])
        after = parse_workers(file_key, lines)
        yield *file_key, status, len(before), len(after), sum(
            informal for _, informal in after
        ), len(lines)


def test_revision_diff(spark, any_lake):
    files, expected = by_hand.bronze(any_lake), []
    for file_key, release in get_latest_releases(any_lake).items():
        old = set(files.get(file_key, []))
        new = set(split_lines(release["text"]))
        if old and old != new:
            expected.append(
                (
                    *file_key,
                    release["url"],
                    len(old & new),
                    len(old - new),
                    len(new - old),
                )
            )
    assert expected
    assert_rows_equal(revision_diff(spark, any_lake), expected)


def test_revision_rate_impact(spark, any_lake):
    before = by_hand.bronze(any_lake)
    parse_workers = by_hand.RawWorkerParser(any_lake)
    after = before | {
        file_key: split_lines(release["text"])
        for file_key, release in get_latest_releases(any_lake).items()
    }
    workers_by_period = defaultdict(lambda: ([], []))
    for version, files in enumerate([before, after]):
        for file_key, lines in files.items():
            workers_by_period[file_key[1:]][version].extend(
                parse_workers(file_key, lines)
            )

    def compute_weighted_rate(workers):
        total_weight = sum(weight for weight, _ in workers)
        return (
            float(sum(weight * informal for weight, informal in workers) / total_weight)
            if total_weight
            else None
        )

    expected = [
        (
            *period,
            len(old),
            len(new),
            *rates,
            None if None in rates else rates[1] - rates[0],
        )
        for period, (old, new) in workers_by_period.items()
        for rates in [(compute_weighted_rate(old), compute_weighted_rate(new))]
        if old or new
    ]
    assert_rows_equal(revision_rate_impact(spark, any_lake), expected)


def test_refresh_rebuilds_new_and_revised_files(spark, small_lake):
    assert_rows_equal(
        refresh_revised_periods(spark, small_lake), compute_expected_refresh(small_lake)
    )


def test_refresh_loads_bronze_regardless_of_existing_gold_rows(
    spark, small_lake, output
):
    existing_ids = collect_rows(
        build_gold(spark, small_lake, output).select("respondent_id")
    )
    assert_rows_equal(
        refresh_revised_periods(spark, small_lake, output),
        compute_expected_refresh(small_lake),
    )
    output_lake = Lake(spark, output)
    assert_rows_equal(
        output_lake.gold.read().select("respondent_id").dropna(), existing_ids
    )
    validated_df = validate_lines(
        output_lake.bronze.read(), read_layouts(Lake(spark, small_lake))
    )
    assert_rows_equal(
        output_lake.silver.read().select(*RECORD_KEY),
        collect_rows(to_respondents(validated_df).select(*RECORD_KEY)),
    )


def test_refresh_recovers_from_failure_and_is_idempotent(
    spark, odd_lake, output, monkeypatch
):
    expected = list(compute_expected_refresh(odd_lake))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(revisions, "record_manifests", lambda *_: 1 / 0)
        refresh_revised_periods(spark, odd_lake, output)
    silver_rows = collect_rows(Lake(spark, output).silver.read())

    retry_df = refresh_revised_periods(spark, odd_lake, output)
    assert_rows_equal(
        retry_df.drop("gold_before"), [(*row[:4], *row[5:]) for row in expected]
    )
    rerun_df = refresh_revised_periods(spark, odd_lake, output)
    assert_rows_equal(
        rerun_df, [(*row[:3], "kept", row[5], *row[5:]) for row in expected]
    )
    assert_rows_equal(Lake(spark, output).silver.read(), silver_rows)


def test_refresh_keeps_output_bronze_consistent_with_manifests(spark, odd_lake, output):
    ingest_releases(spark, odd_lake, output)
    revised_filter = "feed_id = 1 AND year = 2024 AND quarter = 1"
    assert (
        refresh_revised_periods(spark, odd_lake, output)
        .filter(revised_filter)
        .first()
        .status
        == "replaced"
    )
    assert_rows_equal(
        verify_manifests(spark, output)
        .filter(revised_filter)
        .select("actual_lines", "verdict"),
        [(58, "ok")],
    )


def test_repair_restores_recoverable_files_and_is_idempotent(spark, any_lake, output):
    files = by_hand.bronze(any_lake)
    releases = by_hand.releases(any_lake)
    expected = []
    for file_key, checksum in by_hand.get_manifest_checksums(any_lake).items():
        lines = files.get(file_key, [])
        unterminated_text = (
            join_lines(lines)[:-1] if any(lines[-1:]) else join_lines(lines)
        )
        if checksum not in (sha256(join_lines(lines)), sha256(unterminated_text)):
            matches = {
                row["url"]: row["text"]
                for row in releases.get(file_key, [])
                if sha256(row["text"]) == checksum
            }
            url = min(matches, default=None)
            files[file_key] = split_lines(matches[url]) if url else lines
            expected.append(
                (
                    *file_key,
                    "restored" if url else "unrecoverable",
                    url,
                    len(lines),
                    len(files[file_key]),
                )
            )
    assert_rows_equal(repair_bronze(spark, any_lake, output), expected)
    assert by_hand.bronze(output) == {
        file_key: lines for file_key, lines in files.items() if lines
    }

    repaired_rows = collect_rows(Lake(spark, output).bronze.read())
    assert (
        repair_bronze(spark, any_lake, output).filter("outcome = 'restored'").isEmpty()
    )
    assert_rows_equal(Lake(spark, output).bronze.read(), repaired_rows)
