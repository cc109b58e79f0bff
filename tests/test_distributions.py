"""Tests for exact quantiles across range partitions and for sketch error bounds."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from labourlake.cli import find_jobs
from labourlake.equivalent_sql import get_equivalent_sql
from labourlake.operators.distributions import describe
from labourlake.plans.analysis import (
    approx_describe,
    approx_weighted_income_quantiles,
    describe_table,
    weighted_describe,
)
from labourlake.plans.audits import PROFILES, approx_distinct_profiles
from labourlake.sources.small import create_local_df
from labourlake.variables import MEASURES
from tests.support import by_hand
from tests.support.build import make_respondent, setting, write_lake
from tests.support.compare import assert_matches_sql, assert_rows_equal


@pytest.fixture(params=["odd_lake", "medium_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


def test_describe_interpolates_quartiles_and_breaks_mode_ties_by_lowest_code(spark):
    df = create_local_df(
        spark,
        {"value": "int", "kind": "int"},
        zip([1, 2, 3, 10, None], [7, 4, 7, 4, None]),
    )
    assert_rows_equal(
        describe(df, ["value"], []).select("n", "mean", "p25", "p50", "p75"),
        [(4, 4.0, 1.75, 2.5, 4.75)],
    )
    assert_rows_equal(
        describe(df, [], ["kind"]).select(
            "n", "distinct_codes", "top_code", "top_count"
        ),
        [(4, 2, 4, 2)],
    )


def test_describe_table_handles_special_column_names(spark, tmp_path):
    pd.DataFrame(
        {"unit price": [1, 3], "a.b`c": ["x", "x"], "all": [True, None]}
    ).to_parquet(tmp_path / "goods.parquet")
    actual_df = describe_table(spark, str(tmp_path), "goods").select(
        "variable", "n", "mean", "top_code"
    )
    assert_rows_equal(
        actual_df,
        [
            ("unit price", 2, 2.0, None),
            ("a.b`c", 2, None, "x"),
            ("all", 1, None, "true"),
        ],
    )


@pytest.mark.parametrize(
    ("folder", "table"),
    [("odd_lake", name) for name in ("respondents", "run_log", "model_scores")]
    + [("small_lake", name) for name in ("orders", "events", "run_log")],
)
def test_describe_table_matches_pandas(spark, request, folder, table):
    folder = request.getfixturevalue(folder)
    source_df = pd.read_parquet(f"{folder}/{table}.parquet")
    actual_rows = describe_table(spark, folder, table).collect()
    assert sorted(row.variable for row in actual_rows) == sorted(source_df.columns)
    for row in actual_rows:
        values = source_df[row.variable].dropna()
        assert row.n == len(values)
        if row.n and row.kind == "numeric":
            numeric_values = values.map(
                pd.Timestamp.timestamp if values.dtype.kind == "M" else float
            )
            assert row[2:10] == pytest.approx(
                tuple(numeric_values.describe()), rel=1e-9
            )
        elif row.n:
            assert (row.distinct_codes, row.top_count) == (
                values.nunique(),
                values.value_counts().max(),
            )
            assert row.top_code.lower() == str(values.mode().min()).lower()


@pytest.mark.parametrize(
    "job",
    [
        "describe_gold",
        "weighted_describe",
        "informality_by_income_decile",
        "stage_durations",
        "roc_auc",
    ],
)
def test_running_totals_accumulate_across_range_partitions(spark, odd_lake, job):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        assert_matches_sql(
            find_jobs()[job](spark, odd_lake), get_equivalent_sql(job), odd_lake
        )


def test_weighted_quartile_threshold_is_inclusive(spark, tmp_path):
    weights = {20: "0.1", 30: "0.7", 40: "0.4", 50: "0.4"}
    respondents = [
        make_respondent(age, age=age, weight=Decimal(weight))
        for age, weight in weights.items()
    ]
    actual_df = weighted_describe(
        spark, write_lake(spark, tmp_path, respondents=respondents)
    )
    assert_rows_equal(
        actual_df.where("scope = 'all'").select("p25", "p50", "p75"), [(30, 30, 40)]
    )


def test_approx_quartiles_are_within_rank_error_bound(spark, lake):
    measures_df = (
        pd.read_parquet(f"{lake}/respondents.parquet")
        .melt("feed_id", MEASURES)
        .dropna()
    )
    groups = {
        key: group.value.to_numpy(float)
        for key, group in measures_df.groupby(["feed_id", "variable"])
    }
    actual_rows = approx_describe(spark, lake).collect()
    assert sorted(row[:2] for row in actual_rows) == sorted(groups)
    for row in actual_rows:
        values = groups[row.feed_id, row.variable]
        assert row[2:6] == pytest.approx(
            (len(values), values.min(), values.max(), values.mean())
        )
        for probability, quartile in zip((0.25, 0.5, 0.75), row[6:], strict=True):
            assert quartile in values
            assert (values < quartile).sum() <= (probability + 0.001) * row.n + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * row.n - 1


def test_approx_income_quantiles_are_within_half_a_percent(spark, lake):
    earners_df = (
        by_hand.workers(lake)
        .query("income_usual > 0 and weight > 0")
        .sort_values("income_usual")
    )
    groups = dict(
        list(
            earners_df.fillna({"state": np.inf}).groupby(
                ["year", "quarter", "state", "informal"]
            )
        )
    )
    actual_rows = approx_weighted_income_quantiles(spark, lake).collect()
    assert len(actual_rows) == len(groups)
    for row in actual_rows:
        group = groups[
            row.year,
            row.quarter,
            np.inf if row.state is None else row.state,
            row.informal,
        ]
        assert (row.workers, row.population) == pytest.approx(
            (len(group), group.weight.sum())
        )
        cum_weights = np.cumsum([Decimal(f"{weight:.8f}") for weight in group.weight])
        expected = [
            group.income_usual[cum_weights * 100 >= cum_weights[-1] * percent].min()
            for percent in (10, 50, 90, 99)
        ]
        assert list(row[-4:]) == pytest.approx(expected, rel=0.005)


def test_approx_distinct_profiles_are_close_to_exact_counts(spark, lake):
    workers_df = by_hand.workers(lake)
    groups = {
        (None, None): workers_df,
        **dict(list(workers_df.groupby(["year", "quarter"]))),
    }
    actual_rows = approx_distinct_profiles(spark, lake).collect()
    assert len(actual_rows) == len(PROFILES) * len(groups)
    for row in actual_rows:
        group = groups[row.year, row.quarter]
        assert row.workers == len(group)
        assert row.profiles == pytest.approx(
            len(group.drop_duplicates(PROFILES[row.column_set])), rel=0.03
        )
        assert row.distinct_share == row.profiles / row.workers <= 1
