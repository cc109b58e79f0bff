"""Tests for idempotent table writes and the row limits on broadcast and collect."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from labourlake.sources import storage
from labourlake.sources import table as tables
from labourlake.sources.lake import Lake
from labourlake.sources.schemas import FILE
from labourlake.sources.small import broadcast_if_small, collect_small, create_local_df
from labourlake.sources.table import FILE_PARTITION_COLUMNS
from tests.support.build import setting
from tests.support.compare import assert_rows_equal

SCHEMA = {**FILE, "code": "int", "note": "string"}
FIRST = (1, 2024, 1, 1, "a")
NEIGHBOUR = (2, 2024, 1, None, "b")
FAR_FEED = (9000, 2024, 1, 1, "c")
NEXT_QUARTER = (1, 2024, 2, 1, "d")
STORED_FILES = [FIRST, NEIGHBOUR, FAR_FEED, NEXT_QUARTER]


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path, rows):
    notes_table = Lake(spark, tmp_path / "a lake").table(
        "notes", SCHEMA, FILE_PARTITION_COLUMNS
    )
    notes_table.overwrite(rows(*STORED_FILES))
    return notes_table


def test_missing_table_reads_as_empty_with_its_schema(spark, output):
    df = Lake(spark, output).table("notes", SCHEMA).read()
    assert df.dtypes == list(SCHEMA.items())
    assert df.isEmpty()


def test_replacing_file_rewrites_only_its_partition(table, rows):
    files_before = set(table.read().inputFiles())
    new_rows = [(1, 2024, 1, 7, "x"), (1, 2024, 1, 8, "y")]
    for _ in range(2):
        table.replace(rows(FIRST).select(*FILE), rows(*new_rows))
    assert_rows_equal(table.read(), STORED_FILES[1:] + new_rows)
    assert len(files_before - set(table.read().inputFiles())) == 1


def test_filesystem_call_count_does_not_grow_with_replaced_partitions(
    table, rows, monkeypatch
):
    existing = [(256 * block, 2024, 1, 1, "old") for block in range(12)]
    table.overwrite(rows(*existing, NEXT_QUARTER))
    calls, original_locate = [], storage._locate
    monkeypatch.setattr(
        storage,
        "_locate",
        lambda *args: calls[-1].append(args) or original_locate(*args),
    )
    monkeypatch.setattr(tables, "LISTED_FOLDERS", 2)
    for to_update in (existing[1:2], existing[1:11:2]):
        calls.append([])
        table.upsert(rows(*[(*row[:4], "new") for row in to_update]), list(FILE))
    assert len(calls[0]) == len(calls[1])
    assert_rows_equal(
        table.read(),
        [
            NEXT_QUARTER,
            *[(*row[:4], "new") if row in to_update else row for row in existing],
        ],
    )


def test_replacing_files_with_empty_df_deletes_their_rows(table, rows):
    table.replace(rows(FIRST, FAR_FEED).select(*FILE), rows())
    assert_rows_equal(table.read(), [NEIGHBOUR, NEXT_QUARTER])


def test_replace_periods_clears_periods_without_new_rows(table, rows):
    table.replace_periods([(2024, 1), (2025, 1)], rows((5, 2025, 1, 1, "x")))
    assert_rows_equal(table.read(), [NEXT_QUARTER, (5, 2025, 1, 1, "x")])


def test_failed_overwrite_preserves_existing_rows(table):
    failing_df = table.read().withColumn(
        "note", when(col("quarter") == 2, raise_error("lost")).otherwise("x")
    )
    for write in (
        partial(table.replace_periods, [(2024, 1), (2024, 2)]),
        table.overwrite,
    ):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
        assert_rows_equal(table.read(), STORED_FILES)


def test_upsert_and_append_new_match_null_keys(table, rows):
    key_columns = [*FILE, "code"]
    table.upsert(rows((2, 2024, 1, None, "changed")), key_columns)
    table.append_new(
        rows((2, 2024, 1, None, "ignored"), (2, 2024, 1, 5, "added")), key_columns
    )
    assert_rows_equal(
        table.read().filter("feed_id = 2").select("code", "note"),
        [(None, "changed"), (5, "added")],
    )


def test_append_does_not_commit_orphaned_files_from_killed_append(table, rows):
    new_row = (1, 2024, 1, 7, "x")
    # A completed task's output stays in this staging path if the application dies before the job commit.
    staging_path = f"{table.path}/_temporary/0/task_1_0000_m_000000/year=2024/quarter=1/feed_block=0"
    rows(new_row).drop("year", "quarter").write.parquet(staging_path)
    table.append_new(rows(new_row), [*FILE, "code"])
    assert_rows_equal(table.read(), [*STORED_FILES, new_row])


def test_partial_write_rejects_table_with_different_partitioning(table, rows):
    rows(*STORED_FILES).write.parquet(table.path, mode="overwrite")
    with pytest.raises(ValueError, match="not partitioned"):
        table.upsert(rows(FIRST), list(FILE))
    assert_rows_equal(table.read(), STORED_FILES)


def test_only_small_tables_are_broadcast_or_collected(table):
    df = table.read()
    assert broadcast_if_small(df, max_rows=3) is df
    assert_rows_equal(broadcast_if_small(df, max_rows=4), STORED_FILES)
    with pytest.raises(ValueError, match="at most 3 notes"):
        collect_small(df, "notes", max_rows=3)
    with setting(table.spark, "spark.labourlake.max.notes", 4):
        assert len(collect_small(df, "notes", max_rows=3)) == 4


def test_materialized_df_is_stored_in_checkpoint_dir_and_survives_source_overwrite(
    spark, table, rows
):
    materialized_df = storage.materialize(table.read())
    table.overwrite(rows())
    assert_rows_equal(materialized_df, STORED_FILES)
    assert all(
        uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for uri in materialized_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(mock_spark)
