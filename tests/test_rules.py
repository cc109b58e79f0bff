"""Tests for individual business and parsing rules."""

from datetime import UTC, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labourlake.operators.curation import to_gold
from labourlake.operators.decoding import Layouts, parse_fields
from labourlake.operators.manifests import parse_manifests
from labourlake.plans.analysis import informality_by_sex_race
from labourlake.plans.ingestion import resolve_archives
from labourlake.sources import schemas
from labourlake.sources.lake import Lake
from labourlake.sources.small import create_local_df
from tests.support.build import (
    bronze_rows,
    make_layout_rows,
    page,
    make_record,
    make_respondent,
    setting,
    make_worker_record,
    write_lake,
)
from tests.support.compare import assert_rows_equal

PERIOD = (2024, 1)
FILE_KEY = (1, *PERIOD)


def create_dataframe(spark, schema, rows):
    return create_local_df(
        spark, schema, [[row[name] for name in schema] for row in rows]
    )


@pytest.fixture(scope="module")
def decode(spark):
    layouts = Layouts.from_table(
        create_dataframe(spark, schemas.LAYOUTS, make_layout_rows())
    )

    def decode_lines(file_key, lines, *columns):
        fields_df = layouts.cut_distinct(
            create_dataframe(spark, schemas.BRONZE, bronze_rows(file_key, lines)),
            columns,
        )
        return [
            tuple(row)
            for row in parse_fields(fields_df, columns)
            .orderBy("line_no")
            .select(*columns)
            .collect()
        ]

    return decode_lines


def test_classifies_informality_for_every_job_category(spark, tmp_path):
    cases = product([1, 2, None], [None, *range(12)], [1, 2, None])
    respondents = [
        make_respondent(
            respondent_id,
            employment=employment,
            job_category=category,
            registered=registered,
        )
        for respondent_id, (employment, category, registered) in enumerate(cases)
    ]
    workers = to_gold(
        Lake(
            spark, write_lake(spark, tmp_path, respondents=respondents)
        ).respondents.read()
    ).collect()
    assert len(workers) == 30
    informal_cases = {
        (row.job_category, row.registered) for row in workers if row.informal
    }
    assert informal_cases == {
        *product([2, 4, 6, 10], [1, 2, None]),
        *product([8, 9], [2, None]),
    }


def test_informality_rate_uses_survey_weights(spark, tmp_path):
    lines = [
        make_worker_record(PERIOD, 30, 2, weight=300, sex=1, race=9),
        make_worker_record(PERIOD, 30, 1, weight=100, sex=1),
    ]
    lake = write_lake(
        spark,
        tmp_path,
        bronze=bronze_rows(FILE_KEY, lines * 2),
        layouts=make_layout_rows(),
    )
    assert_rows_equal(
        informality_by_sex_race(spark, lake), [(1, None, 2, 400.0, 0.75, 0.5)]
    )


def test_parses_only_well_formed_in_range_numbers(decode):
    ages = {"007": 7, "7   ": 7, "2147483647": 2**31 - 1, "00000000001": 1}
    ages |= dict.fromkeys(
        ["", "+7", "-7", "7 7", "7.0", "7\r", "\t7", "7\x85", "\xb2", "2147483648"]
    )
    assert decode(
        FILE_KEY, [make_record(PERIOD, age=text) for text in ages], "age"
    ) == [(age,) for age in ages.values()]

    weights = {"12": Decimal(12), "009999999.99999999": Decimal("9999999.99999999")}
    weights |= dict.fromkeys(["1.", ".5", "1,5", "1e2", "0.123456789", "10000000"])
    lines = [make_record(PERIOD, weight=text) for text in weights]
    assert decode(FILE_KEY, lines, "weight") == [
        (weight,) for weight in weights.values()
    ]


def test_truncated_field_decodes_to_null(decode):
    line = make_record(PERIOD, state=35, weekly_hours=44)
    assert decode(FILE_KEY, [line, line[:-1], b""], "state", "weekly_hours") == [
        (35, 44),
        (35, None),
        (None, None),
    ]
    assert decode((1, 2026, 1), [line], "state") == [(None,)]


@settings(max_examples=8, deadline=None, database=None)
@given(
    year=st.sampled_from([2023, 2024]),
    people=st.lists(
        st.tuples(
            st.text(st.characters(max_codepoint=255), max_size=6),
            st.none() | st.integers(0, 2**31 - 1),
            st.none() | st.integers(0, 2**63 - 1),
            st.none() | st.decimals(1, Decimal("9999999.99999999"), places=8),
        ),
        max_size=30,
    ),
)
def test_encoding_round_trips_regardless_of_unused_bytes(decode, year, people):
    lines = [
        make_record((year, 1), place=place, age=age, income_usual=income, weight=weight)
        for place, age, income, weight in people
    ]
    assert decode((1, year, 1), lines, "age", "income_usual", "weight") == [
        person[1:] for person in people
    ]


def parse(spark, bodies):
    rows = [(feed_id, *PERIOD, body) for feed_id, body in enumerate(bodies)]
    return (
        parse_manifests(create_local_df(spark, schemas.MANIFESTS, rows))
        .orderBy("feed_id")
        .toArrow()
        .to_pydict()
    )


def test_manifest_must_be_single_valid_json_object(spark):
    # The invalid bodies below are intentionally malformed.
    valid = '{"linhas": 1}'
    invalid = [
        None,
        "",
        "null",
        "5",
        "[]",
        f"[{valid}]",
        valid[:-1],
        "{'linhas': 1}",
        '{"linhas": 1, "x": NaN}',
    ]
    invalid += [valid + suffix for suffix in (" x", valid, f",{valid}", "]", "}")]
    manifests = parse(spark, [f" {valid}\n", "{}", *invalid])
    assert manifests["parsed"] == [True, True] + [False] * len(invalid)
    assert manifests["line_count"] == [1, None] + [None] * len(invalid)


def test_manifest_type_mismatch_nulls_only_affected_field(spark):
    invalid_counts = [
        '"5"',
        "5.0",
        "5e0",
        "true",
        "null",
        "[5]",
        '{"linhas": 5}',
        str(2**63),
    ]
    bodies = [
        f'{{"linhas": {count}, "sha256": "ab", "source_url": 1, "SOURCE_FILE": "a"}}'
        for count in invalid_counts
    ]
    manifests = parse(spark, bodies)
    assert set(
        manifests["line_count"] + manifests["source_url"] + manifests["source_file"]
    ) == {None}
    assert set(manifests["sha256"]) == {"ab"}


def test_load_timestamp_requires_utc_offset(spark):
    noon = datetime(2025, 3, 1, 12, tzinfo=UTC)
    timestamps = dict.fromkeys(
        ["2025-03-01T12:00:00Z", "2025-03-01T09:00:00-03:00", "2025-03-01T17:30+0530"],
        noon,
    )
    timestamps["2025-03-01T12:00:00.25+00:00"] = noon.replace(microsecond=250_000)
    timestamps |= dict.fromkeys(
        ["2025-03-01T12:00:00", "2025-03-01", "2025-02-30T12:00:00Z", "now", ""]
    )
    manifests = parse(spark, [f'{{"load_timestamp": "{text}"}}' for text in timestamps])
    assert manifests["load_timestamp"] == list(timestamps.values())


def test_file_prefix_is_configurable(spark, tmp_path):
    lake = write_lake(
        spark,
        tmp_path,
        listing_pages=[page(1, 2024, "MICRO_012024.zip", "LFS.X_022024.zip")],
    )
    with setting(spark, "spark.labourlake.filePrefix", "LFS.X"):
        assert_rows_equal(
            resolve_archives(spark, lake).select("quarter", "source_file"),
            [(2, "LFS.X_022024.zip")],
        )
