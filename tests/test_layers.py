"""Tests for the output and rerun behavior of the Silver and Gold jobs."""

import shutil
from collections import Counter

import pytest

from labourlake.plans.analysis import informality_trend
from labourlake.plans.layers import (
    LayerMismatchError,
    backfill_periods,
    build_gold,
    build_silver,
    check_layers,
    deduplicate_bronze,
    measure_layer_duplicates,
    reconcile_layers,
    trace_gold_lineage,
)
from labourlake.plans.training import train_test_split
from labourlake.sources.lake import Lake
from labourlake.variables import RECORD_KEY
from tests.support.build import (
    make_archive_row,
    bronze_rows,
    make_layout_rows,
    manifest,
    make_record,
    make_release,
    make_respondent,
    join_lines,
    make_worker_record,
    write_lake,
)
from tests.support.compare import assert_rows_equal, collect_rows


def test_silver_writes_valid_rows_quarantine_orphan_codes_and_row_counts(
    spark, tmp_path, output
):
    period = (2024, 1)
    record = make_record(period, sex=1, race=9)
    near_duplicate = make_record(period, sex=1, race=9, place="else")
    # The short line and sex code 3 are intentionally invalid.
    lines = bronze_rows(
        (1, *period),
        [b"short", record, record, near_duplicate, make_record(period, sex=3)],
    )
    lake = write_lake(
        spark,
        tmp_path / "in",
        bronze=lines + lines[:2] + bronze_rows((1, 2026, 1), [record]),
        layouts=make_layout_rows(),
        codebook=[{"variable": "sex", "code": 1, "label": "Man"}],
    )
    silver_df = build_silver(spark, lake, output).select(
        "line_no", "sex", "sex_label", "race"
    )
    assert_rows_equal(
        silver_df, [(2, 1, "Man", None), (4, 1, "Man", None), (5, 3, None, None)]
    )

    output_lake = Lake(spark, output)
    quarantine_df = output_lake.quarantine.read().select(
        "year", "line_no", "reason", "raw"
    )
    assert_rows_equal(
        quarantine_df,
        [(2024, 1, "bad_length", b"short"), (2026, 1, "no_layout", record)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/silver_orphan_codes.parquet"),
        [("sex", 3, 1, 1, "2024Q1", "2024Q1")],
    )
    (counts,) = output_lake.row_counts.read().collect()
    assert (counts.rows_in, counts.rows_out) == (8, 3)
    assert counts.dropped == {"no_layout": 1, "bad_length": 2, "duplicate": 2}


def test_silver_rerun_overwrites_only_input_periods(spark, tmp_path, output):
    def load_silver(name, lines_by_quarter):
        rows = [
            row
            for quarter, lines in lines_by_quarter.items()
            for row in bronze_rows((1, 2024, quarter), lines)
        ]
        return build_silver(
            spark,
            write_lake(spark, tmp_path / name, bronze=rows, layouts=make_layout_rows()),
            output,
        )

    load_silver(
        "first",
        {
            quarter: [make_record((2024, quarter), age=20), b"short"]
            for quarter in (1, 2, 3)
        },
    )
    rerun_df = load_silver(
        "second", {1: [make_record((2024, 1), age=21)], 2: [b"now short"]}
    )
    assert_rows_equal(rerun_df.select("quarter", "age"), [(1, 21)])
    output_lake = Lake(spark, output)
    assert_rows_equal(
        output_lake.silver.read().select("quarter", "age"), [(1, 21), (3, 20)]
    )
    assert_rows_equal(
        output_lake.quarantine.read().select("quarter", "raw"),
        [(2, b"now short"), (3, b"short")],
    )


def test_gold_overwrites_previous_build_and_is_usable_as_analysis_source(
    spark, small_lake, odd_lake, output
):
    build_gold(spark, small_lake, output)
    worker_count = build_gold(spark, odd_lake, output).count()
    counts = Lake(spark, output).row_counts.read().orderBy("logged_at").collect()[-1]
    assert counts.rows_in == Lake(spark, odd_lake).respondents.read().count()
    assert (
        counts.rows_out
        == worker_count
        == counts.rows_in - Counter(counts.dropped).total()
    )

    expected = collect_rows(informality_trend(spark, odd_lake))
    assert_rows_equal(informality_trend(spark, output, source="gold"), expected)
    assert_rows_equal(informality_trend(spark, f"{output}/gold.parquet"), expected)


def test_gold_built_from_silver_preserves_record_keys(spark, odd_lake, output):
    silver_df = build_silver(spark, odd_lake, output)
    expected = collect_rows(
        silver_df.filter("employment = 1 AND job_category BETWEEN 1 AND 10").select(
            *RECORD_KEY
        )
    )
    assert_rows_equal(
        build_gold(spark, output, output, sources=["silver"]).select(*RECORD_KEY),
        expected,
    )
    assert_rows_equal(
        train_test_split(spark, output, source="gold").select(*RECORD_KEY), expected
    )


def test_in_place_bronze_deduplication_is_idempotent(spark, odd_lake, output):
    expected = collect_rows(deduplicate_bronze(spark, odd_lake, output))
    assert_rows_equal(deduplicate_bronze(spark, output, output), expected)


def test_backfill_overwrites_selected_periods_even_when_empty(spark, tmp_path, output):
    old_rows = [make_respondent(quarter, quarter=quarter) for quarter in (1, 2, 3)]
    build_gold(
        spark, write_lake(spark, tmp_path / "earlier", respondents=old_rows), output
    )
    new_rows = [
        make_respondent(5, job_category=2, weight=3),
        make_respondent(6, feed_id=900),
        make_respondent(7, quarter=4),
    ]
    lake = write_lake(spark, tmp_path / "now", respondents=new_rows)
    for _ in range(2):
        series_df = backfill_periods(spark, lake, output, years=[2021], quarters=[1, 2])
        assert_rows_equal(
            series_df, [(2021, 1, True, 2, 4.0, 0.75), (2021, 3, False, 1, 1.0, 0.0)]
        )


def test_reconciliation_detects_rows_missing_from_a_layer(spark, odd_lake, output):
    audit_df = reconcile_layers(spark, odd_lake, output)
    output_lake = Lake(spark, output)
    output_lake.gold.replace_periods([(2023, 1)], output_lake.gold.read().limit(0))
    with pytest.raises(LayerMismatchError, match="in 1 files"):
        check_layers(audit_df, output_lake)


def test_writing_layers_to_source_lake_does_not_change_results(spark, odd_lake, output):
    shutil.copytree(odd_lake, output)
    reconcile_layers(spark, output, output)
    for job in (informality_trend, build_gold):
        assert_rows_equal(job(spark, output), collect_rows(job(spark, odd_lake)))


def test_reconciling_one_year_preserves_other_years(spark, tmp_path, output):
    def reconcile(name, ages):
        lines = [
            row
            for year, age in ages.items()
            for row in bronze_rows((1, year, 1), [make_worker_record((year, 1), age)])
        ]
        reconcile_layers(
            spark,
            write_lake(
                spark, tmp_path / name, bronze=lines, layouts=make_layout_rows()
            ),
            output,
        )

    reconcile("both", {2024: 30, 2025: 40})
    reconcile("one", {2025: 41})
    for layer in (Lake(spark, output).silver, Lake(spark, output).gold):
        assert_rows_equal(layer.read().select("year", "age"), [(2024, 30), (2025, 41)])


def test_duplicate_metrics_distinguish_exact_from_near_duplicates(spark, tmp_path):
    records = [
        make_worker_record((2024, 1), 30, place=place)
        for place in ("here", "there", "here")
    ]
    lake = Lake(
        spark,
        write_lake(
            spark,
            tmp_path,
            bronze=bronze_rows((1, 2024, 1), records),
            layouts=make_layout_rows(),
        ),
    )
    reconcile_layers(spark, lake.root, lake.root)
    lake.gold.append(lake.gold.read())
    assert_rows_equal(
        measure_layer_duplicates(spark, lake.root).drop("year", "quarter"),
        [
            ("bronze", 3, 1, 1 / 3, False, None),
            ("silver", 2, 0, 0.0, True, 1),
            ("gold", 4, 2, 0.5, False, 1),
        ],
    )


def test_gold_lineage_reports_every_verdict(spark, tmp_path):
    a, b, c = (make_worker_record((2024, 1), age) for age in (20, 30, 40))
    valid, corrupt, no_archive, no_manifest = (
        (feed_id, 2024, 1) for feed_id in (1, 2, 3, 4)
    )
    lines = bronze_rows(valid, [a, b, c, a, make_record((2024, 1))]) * 2
    lake = write_lake(
        spark,
        tmp_path,
        layouts=make_layout_rows(),
        bronze=lines
        + [
            row
            for file_key in (corrupt, no_archive, no_manifest)
            for row in bronze_rows(file_key, [a])
        ],
        manifests=[
            manifest(file_key, b"") for file_key in (valid, corrupt, no_archive)
        ],
        archives=[
            make_release(valid, join_lines([a, b"", b, a, b])),
            make_release(valid, c, "_2"),
            make_archive_row(corrupt, b"no zip"),
        ],
    )
    expected = [(1, 1, 1, "confirmed"), (1, 2, 3, "moved"), (1, 3, None, "not_found")]
    expected += [
        (2, 1, None, "no_archive"),
        (3, 1, None, "no_archive"),
        (4, 1, None, "no_source"),
    ]
    assert_rows_equal(
        trace_gold_lineage(spark, lake).select(
            "feed_id", "line_no", "archive_line_no", "verdict"
        ),
        expected,
    )
