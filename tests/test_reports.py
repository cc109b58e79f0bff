"""Tests for the published report and dashboard tables."""

from pathlib import Path

import pandas as pd

from labourlake.plans.analysis import informality_report, publishable_rates
from labourlake.plans.dashboard import publish_dashboard_tables
from tests.support.build import make_respondent, write_lake
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.odd_tables import generate_edge_case_tables


def test_report_rates_are_invariant_to_weight_scaling(spark, tmp_path, output):
    respondents = [
        row
        for row in generate_edge_case_tables()["respondents"]
        if (row["weight"] or 0) < 1000
    ]
    scaled_respondents = [
        row | {"weight": row["weight"] and row["weight"] * 7} for row in respondents
    ]
    report_df = informality_report(
        spark, write_lake(spark, tmp_path / "light", respondents=respondents), output
    )
    expected = [(*row[:4], row[4] * 7, row[5]) for row in collect_rows(report_df)]
    informality_report(
        spark,
        write_lake(spark, tmp_path / "heavy", respondents=scaled_respondents),
        output,
    )
    assert_rows_equal(
        spark.read.parquet(f"{output}/informality_report.parquet"), expected
    )


def test_publishable_rates_exclude_microdata_and_suppressed_values(
    spark, tmp_path, output
):
    respondents = [
        make_respondent(100 * size + i, state=size)
        for size in (4, 5, 29, 30)
        for i in range(size)
    ]
    publishable_rates(
        spark, write_lake(spark, tmp_path / "in", respondents=respondents), output
    )
    rates_pdf = pd.read_parquet(f"{output}/publishable_rates.parquet").set_index(
        "state"
    )
    assert rates_pdf.flag.to_dict() == {
        4: "suppressed",
        5: "unstable",
        29: "unstable",
        30: "ok",
    }
    assert sorted(rates_pdf.loc[4].dropna().index) == ["flag", "quarter", "year"]


def test_publishing_dashboard_overwrites_every_panel(
    spark, small_lake, odd_lake, output
):
    publish_dashboard_tables(spark, small_lake, output)
    assert_rows_equal(
        publish_dashboard_tables(spark, odd_lake, output),
        collect_rows(publish_dashboard_tables(spark, odd_lake)),
    )
    panels = ("rate", "factor", "fairness", "health", "coverage")
    assert {path.stem for path in Path(output).iterdir()} == {
        f"dashboard_{panel}" for panel in panels
    }
