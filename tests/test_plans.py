"""Tests for the physical plan properties that let jobs scale to a very large lake."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from labourlake.cli import find_jobs
from labourlake.operators.quantiles import add_running_totals
from labourlake.sources import archives
from labourlake.sources.small import create_local_df
from labourlake.sources.storage import materialize
from tests.support import by_hand
from tests.support.build import setting, make_zip
from tests.support.compare import get_physical_plan

JOBS = find_jobs()


def get_plan_nodes(df, node_type):
    """Return the detailed description of each physical plan node of the given type."""
    return [
        node
        for node in get_physical_plan(df).split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_type}", node)
    ]


@pytest.mark.parametrize(
    "job",
    [
        "decode_fixed_width",
        "detect_column_shift",
        "duplicate_rate",
        "informality_by_sex_race",
        "null_audit",
        "record_conformance",
        "revision_diff",
        "revision_rate_impact",
        "service_level_report",
    ],
)
def test_raw_lines_are_scanned_once_and_never_shuffled(spark, odd_lake, job):
    result_df = JOBS[job](spark, odd_lake)
    assert (
        sum("raw#" in scan for scan in get_plan_nodes(result_df, "Scan parquet")) == 1
    )
    shuffles = get_plan_nodes(result_df, "Exchange")
    assert shuffles and not any("raw#" in shuffle for shuffle in shuffles)


@pytest.mark.parametrize("job", ["data_freshness", "missing_periods"])
def test_coverage_reports_do_not_read_raw_lines(spark, odd_lake, job):
    assert "raw#" not in get_physical_plan(JOBS[job](spark, odd_lake))


@pytest.mark.parametrize(
    "job",
    [
        "group_balance",
        "informality_crosstab",
        "informality_trend",
        "adjusted_group_gaps",
    ],
)
def test_analyses_scan_once_with_predicate_pushdown_and_column_pruning(
    spark, odd_lake, job
):
    (scan,) = get_plan_nodes(JOBS[job](spark, odd_lake), "Scan parquet")
    assert "EqualTo(employment,1)" in scan
    assert "income" not in scan and "source_file" not in scan


def test_running_totals_split_skewed_key_across_range_partitions(spark):
    skewed_df = spark.range(9_000).selectExpr(
        "IF(id < 6000, 0, 1 + id % 5) AS key", "0.5 + id / 1e12 AS value", "1L AS n"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        totals_df = add_running_totals(skewed_df, ["key"], "value", "n")
    range_counts_df = (
        spark.read.parquet(*totals_df.inputFiles()).groupBy("range_no").count()
    )
    assert range_counts_df.agg(F.max("count")).first()[0] < 2_000
    assert [
        row.n_before for row in totals_df.filter("key = 0").orderBy("value").collect()
    ] == list(range(6_000))


def test_large_archive_lines_are_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(archives, "PIECE_BYTES", 100)
    archive_df = create_local_df(
        spark,
        {"url": "string", "content": "binary"},
        [("a", make_zip({"a.txt": b"a line\n" * 9_000}))],
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        extracted = archives.extract_archives(archive_df, materialize).lines(
            archive_df.select("url"), ["url"]
        )
        lines = extracted.select("line_no", spark_partition_id()).collect()
    line_numbers, partition_ids = zip(*lines)
    assert sorted(line_numbers) == list(range(1, 9_001))
    assert len(set(partition_ids)) > 4


@pytest.mark.parametrize(
    "job",
    [
        "ingest_releases",
        "repair_bronze",
        "deduplicate_bronze",
        "unpack_archives",
        "detect_revisions",
    ],
)
def test_without_broadcast_archives_are_never_shuffled_and_raw_lines_at_most_once(
    spark, odd_lake, monkeypatch, job
):
    writes = []
    original_parquet = DataFrameWriter.parquet

    def spy(writer, path, *args, **kwargs):
        writes.append(
            (
                path,
                get_plan_nodes(writer._df, "Exchange"),
                get_plan_nodes(writer._df, "MapInArrow"),
            )
        )
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1), setting(
        spark, "spark.labourlake.max.broadcast_rows", 0
    ):
        result_df = JOBS[job](spark, odd_lake)
        writes.append(
            (
                "",
                get_plan_nodes(result_df, "Exchange"),
                get_plan_nodes(result_df, "MapInArrow"),
            )
        )
    assert sum(
        "content#" in node for *_, arrow_nodes in writes for node in arrow_nodes
    ) == (job != "deduplicate_bronze")
    for path, shuffles, _ in writes:
        assert not any("content#" in shuffle for shuffle in shuffles)
        raw_shuffles = [shuffle for shuffle in shuffles if "raw#" in shuffle]
        assert len(raw_shuffles) <= 1 and all(
            re.search(r"hashpartitioning\(.*line_run", shuffle)
            for shuffle in raw_shuffles
        )
        if job == "ingest_releases" and path.endswith("/bronze_lines.parquet"):
            expected = {
                file_key: lines
                for file_key, lines in by_hand.compute_expected_ingestion(odd_lake)[
                    1
                ].items()
                if lines
            }
            assert raw_shuffles and by_hand.bronze(path.rpartition("/")[0]) == expected
