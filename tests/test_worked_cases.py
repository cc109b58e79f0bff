"""Tests on small synthetic datasets with manually calculated expected results."""

import math

import pytest

from labourlake.plans import analysis, audits, evaluation, operations
from tests.support.build import (
    START_TIME,
    at,
    bronze_rows,
    make_layout_rows,
    manifest,
    make_record,
    make_respondent,
    write_lake,
)
from tests.support.compare import assert_rows_equal

PERIOD = (2024, 1)


def make_layout(**widths: int) -> list[dict]:
    start_positions = [
        1 + sum(list(widths.values())[:index]) for index in range(len(widths))
    ]
    fields = zip(widths, start_positions, widths.values())
    return [
        {
            "year": 2024,
            "quarter": 1,
            "variable": name,
            "start_pos": start_pos,
            "width": width,
        }
        for name, start_pos, width in fields
    ]


@pytest.fixture(scope="module")
def scored_lake(spark, tmp_path_factory) -> str:
    # Each tuple is (sex, informal label, score).
    samples = [
        (1, 1, 0.9),
        (1, 1, 0.5),
        (1, 0, 0.2),
        (2, 1, 1.0),
        (2, 0, 0.95),
        (2, 0, 0.25),
        (3, 1, 0.0),
        (1, 1, -1.0),
    ]
    respondents = [
        make_respondent(n, sex=sex, race=9, job_category=1 + informal)
        for n, (sex, informal, _) in enumerate(samples)
    ]
    scores = [
        {"respondent_id": n, "model": "m", "score": row[2], "scored_at": START_TIME}
        for n, row in enumerate(samples)
    ]
    return write_lake(
        spark,
        tmp_path_factory.mktemp("scored"),
        respondents=respondents,
        model_scores=scores + scores[:2],
    )


def test_fairness_gaps(spark, scored_lake):
    expected = [
        ("sex", 1, 2, 1, 0.5, 0.0, 0.5, 0.5),
        ("sex", 2, 1, 2, 1.0, 0.5, 0.5, 0.5),
        ("sex", 3, 1, 0, 0.0, None, 0.5, 0.5),
        ("race", None, 4, 3, 0.5, 1 / 3, None, None),
    ]
    assert_rows_equal(
        evaluation.fairness_gaps(spark, scored_lake).drop("model"), expected
    )


def test_threshold_sweep(spark, scored_lake):
    result_df = (
        evaluation.threshold_sweep(spark, scored_lake)
        .filter("best OR threshold_pct IN (0, 50, 100)")
        .drop("model")
    )
    expected = [
        (0, 3, 3, 1, 0, 0.5, 0.75, 1.0, 0.6, False),
        (25, 3, 1, 1, 2, 0.75, 0.75, 1 / 3, 0.75, True),
        (50, 2, 1, 2, 2, 2 / 3, 0.5, 1 / 3, 4 / 7, False),
        (100, 0, 0, 4, 3, None, 0.0, 0.0, 0.0, False),
    ]
    assert_rows_equal(result_df, expected)


def test_calibration_by_group(spark, scored_lake):
    result_df = evaluation.calibration_by_group(spark, scored_lake).filter(
        "attribute = 'sex' AND code = 2"
    )
    assert_rows_equal(
        result_df.drop("model", "attribute", "code"),
        [(2, 1, 0.25, 0.0, 0.0625), (9, 2, 0.975, 0.5, 0.45125)],
    )


def test_code_drift(spark, tmp_path):
    sex_codes_by_period = {
        (2020, 4): [1, 1, 2, 2],
        (2021, 1): [1, 3, 3, None],
        (2021, 3): [1],
    }
    samples = [
        (*period, sex) for period, codes in sex_codes_by_period.items() for sex in codes
    ]
    rows = [
        make_respondent(n, year=year, quarter=quarter, sex=sex)
        for n, (year, quarter, sex) in enumerate(samples)
    ]
    result_df = audits.code_drift(
        spark, write_lake(spark, tmp_path, respondents=rows)
    ).filter("variable IN ('sex', 'race')")
    assert_rows_equal(
        result_df,
        [("sex", 2021, 1, 0.75, 1, 1, 0.25), ("race", 2021, 1, 0.0, 0, 0, 1.0)],
    )


def test_feature_association_and_adjusted_group_gaps(spark, tmp_path):
    # Each tuple is (sex, education, job category, weight). Informality depends only on education.
    samples = [(1, 1, 2, 1), (2, 1, 2, 3), (1, 7, 1, 3), (2, 7, 1, 1), (2, 7, 2, 0)]
    rows = [
        make_respondent(
            n, **dict(zip(["sex", "education", "job_category", "weight"], row))
        )
        for n, row in enumerate(samples)
    ]
    lake = write_lake(spark, tmp_path, respondents=rows)
    association_df = analysis.feature_association(spark, lake).filter(
        "variable IN ('education', 'sex', 'age')"
    )
    sex_mutual_info = 0.75 * math.log(1.5) + 0.25 * math.log(0.5)
    assert_rows_equal(
        association_df,
        [
            ("education", 2, math.log(2), 1.0),
            ("sex", 2, sex_mutual_info, 0.5),
            ("age", 1, 0.0, 0.0),
        ],
    )
    expected_gaps = [
        (1, None, 2, 4.0, 0.25, 0.25, 0.0),
        (2, None, 2, 4.0, 0.75, 0.75, 0.0),
    ]
    assert_rows_equal(analysis.adjusted_group_gaps(spark, lake), expected_gaps)


def test_record_conformance_and_null_audit(spark, tmp_path):
    valid_record = make_record(PERIOD, race=9)
    lines = [valid_record, valid_record + b"\r", b"", valid_record + b"x"]
    lines += [
        make_record(PERIOD, race="?", year=2023),
        make_record(PERIOD),
        make_record(PERIOD, race=7),
    ]
    rows = (
        bronze_rows((1, *PERIOD), lines) * 2
        + bronze_rows((2, *PERIOD), [valid_record])
        + bronze_rows((1, 2026, 1), [valid_record])
    )
    lake = write_lake(spark, tmp_path, bronze=rows, layouts=make_layout_rows())
    expected = [
        (1, *PERIOD, 7, len(valid_record), 1, 1, 1, 1, False),
        (2, *PERIOD, 1, len(valid_record), 0, 0, 0, 0, True),
    ]
    assert_rows_equal(
        audits.record_conformance(spark, lake),
        [*expected, (1, 2026, 1, 1, *[None] * 5, False)],
    )
    null_causes_df = (
        audits.null_audit(spark, lake).filter("variable = 'race'").drop("variable")
    )
    assert_rows_equal(
        null_causes_df, [(*PERIOD, 8, 1, 1, 1, 4, 1), (2026, 1, 1, 1, 0, 0, 0, 0)]
    )


def test_detect_column_shift(spark, tmp_path):
    lines_by_feed = {
        1: [b"..12..", b"..17.."],
        2: [b"...12.", b"short"],
        3: [b"12..12"],
        4: [b"......"],
    }
    lake = write_lake(
        spark,
        tmp_path,
        bronze=[
            row
            for feed_id, lines in lines_by_feed.items()
            for row in bronze_rows((feed_id, *PERIOD), lines)
        ],
        layouts=make_layout(before=2, sex=1, race=1, after=2),
        codebook=[
            {"variable": "sex", "code": 1, "label": "a"},
            {"variable": "race", "code": 2, "label": "b"},
        ],
    )
    expected = [
        (1, 2, 3, 0, 3, False),
        (2, 1, 0, 1, 2, True),
        (3, 1, 0, -2, 2, True),
        (4, 1, 0, 0, 0, False),
    ]
    assert_rows_equal(
        audits.detect_column_shift(spark, lake).drop("year", "quarter"), expected
    )


def test_service_level_report(spark, tmp_path):
    rows = bronze_rows((1, *PERIOD), [b"a", b"a", b"b"])
    # Each tuple is (run ID, duration in hours, success flag, quarters loaded).
    runs = [(1, 0.125, True, [1]), (2, 5, True, [1, 2]), (3, 9, None, [1])]
    stage_fields = {"feed_id": 1, "stage": "ingest", "started_at": at(0)}
    lake = write_lake(
        spark,
        tmp_path,
        bronze=rows + rows[2:],
        manifests=[
            manifest((1, *PERIOD), b"a\na\nb\n"),
            manifest((2, *PERIOD), b"lost\nlost\n"),
        ],
        run_log=[
            {
                **stage_fields,
                "run_id": run_id,
                "ended_at": at(hours),
                "succeeded": succeeded,
            }
            for run_id, hours, succeeded, _ in runs
        ],
        load_log=[
            {"run_id": run_id, "year": 2024, "quarter": quarter, "status": "new"}
            for run_id, *_, quarters in runs
            for quarter in quarters
        ],
    )
    expected = [
        (1, "duplicate_rate", 0.5, False),
        (1, "unexplained_lines", 0.0, True),
        (1, "success_share", 2 / 3, False),
        (1, "quarter_run_seconds", 450.0, True),
        (2, "unexplained_lines", 2.0, False),
    ]
    assert_rows_equal(operations.service_level_report(spark, lake), expected)


def test_standard_errors(spark, tmp_path):
    replicate_widths = {f"replicate_weight_00{number}": 1 for number in (1, 2, 3, 4)}
    layout = make_layout(
        employment=1, job_category=1, sex=1, weight=1, **replicate_widths
    )
    lines = [b"121113x0", b"11113100", b"11113100", b"12 2 4 0", b"21199999"]
    lake = write_lake(
        spark, tmp_path, bronze=bronze_rows((1, *PERIOD), lines), layouts=layout
    )
    expected = [
        ("all", None, None, 3, 0.75, 2, math.hypot(0.75 - 1 / 4, 0.75 - 7 / 8)),
        ("group", 1, None, 2, 0.5, 2, math.hypot(0.25, 0.25)),
        ("group", None, None, 1, 1.0, 1, None),
    ]
    assert_rows_equal(
        analysis.rate_standard_errors(spark, lake).drop("year", "quarter"), expected
    )
