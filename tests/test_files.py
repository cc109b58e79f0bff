"""Tests for byte-exact handling of zip archives and text files. All corrupt content is synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameReader

from labourlake.plans.imports import import_mirror, import_text_files
from labourlake.plans.ingestion import (
    archive_manifests,
    ingest_releases,
    scan_bronze_files,
    unpack_archives,
)
from labourlake.sources.archives import (
    PIECE_BYTES,
    inspect_archives,
    extract_archives,
    align_chunks_to_lines,
)
from labourlake.sources.lake import Lake
from labourlake.sources.small import create_local_df
from labourlake.sources.storage import materialize
from labourlake.sources.text_files import (
    profile_text_files,
    compute_text_checksums,
    write_text_files,
)
from tests.support import by_hand
from tests.support.build import (
    bronze_rows,
    manifest,
    setting,
    join_lines,
    write_lake,
    make_zip,
)
from tests.support.by_hand import split_lines, sha256
from tests.support.compare import assert_rows_equal


@settings(database=None)
@given(st.lists(st.text("a\r\n", max_size=5).map(str.encode)))
def test_line_splitting_is_independent_of_chunk_boundaries(chunks):
    assert [
        line for block in align_chunks_to_lines(chunks) for line in block.split(b"\n")
    ] == split_lines(b"".join(chunks))


def test_multi_chunk_text_is_extracted_intact(spark):
    text = (
        b"a\r\nb\rc\n\n"
        + b"\xe9" * (2 * PIECE_BYTES)
        + b"\n"
        + (b"x" * 9_999 + b"\n") * 900
        + b"last"
    )
    archives_df = create_local_df(
        spark,
        {"url": "string", "content": "binary"},
        [("a", make_zip({"a.txt": text}))],
    )
    assert_rows_equal(
        inspect_archives(archives_df).drop("url", "seconds"),
        [(None, 905, len(text), sha256(text))],
    )
    lines_df = extract_archives(archives_df, materialize).lines(
        archives_df.select("url"), ["url"]
    )
    assert_rows_equal(lines_df.drop("url"), enumerate(split_lines(text), 1))


def test_crc_error_at_end_of_large_file_discards_all_lines(spark):
    content = make_zip({"a.txt": (b"x" * 9_999 + b"\n") * 900 + b"last"}, 0).replace(
        b"last", b"lost"
    )
    archives_df = create_local_df(
        spark, {"url": "string", "content": "binary"}, [("a", content)]
    )
    extracted = extract_archives(archives_df, materialize)
    assert (
        extracted.findings.first().error == "unreadable"
        and not extracted.blocks.isEmpty()
    )
    assert extracted.lines(archives_df.select("url"), ["url"]).isEmpty()


def test_corrupt_archives_never_fail_job_or_yield_wrong_text(spark):
    text = b"".join(b"line %d\n" % line_no for line_no in range(40))
    rng, corrupt_rows = random.Random(1), []
    for compression in (0, 8, 12, 14):
        content = make_zip({"a.txt": text}, compression)
        for offset in range(len(content)):
            corrupt_rows += [
                [content[:offset]],
                [content[:offset] + rng.randbytes(1) + content[offset + 1 :]],
            ]
    actual_df = (
        inspect_archives(create_local_df(spark, {"content": "binary"}, corrupt_rows))
        .select("error", "sha256")
        .distinct()
    )
    assert_rows_equal(
        actual_df, [(None, sha256(text)), ("unreadable", None), ("no_text", None)]
    )


def test_unpack_archives(spark, any_lake, output):
    archives = by_hand.archives(any_lake)
    lines = [
        (row["url"], *line)
        for row in archives
        for line in enumerate(split_lines(row["text"] or b""), 1)
    ]
    expected = [
        (url, line_no, len(raw), sha256(raw), None) for url, line_no, raw in lines
    ]
    expected += [
        (row["url"], None, None, None, row["error"]) for row in archives if row["error"]
    ]
    assert_rows_equal(unpack_archives(spark, any_lake, output), expected)
    assert_rows_equal(spark.read.parquet(f"{output}/archive_lines.parquet"), lines)


def test_archive_manifests(spark, any_lake, output):
    expected = [
        (
            row["url"],
            row["file_name"],
            row["feed_id"],
            *period,
            len(split_lines(text)),
            len(text),
            sha256(text),
        )
        for row in by_hand.archives(any_lake)
        if (text := row["text"]) is not None
        for period in [row["file"][1:] if row["file"] else (None, None)]
    ]
    assert_rows_equal(archive_manifests(spark, any_lake, output), expected)
    manifest_json = json.loads(
        next(Path(output, "archive_manifests.json").glob("*.json"))
        .read_text()
        .splitlines()[0]
    )
    assert {"source_url", "source_file", "linhas", "sha256"} <= set(manifest_json)
    assert datetime.fromisoformat(
        manifest_json["load_timestamp"]
    ).utcoffset() == timedelta(0)


def test_checksums_span_blocks_and_batches(spark, tmp_path):
    rng = random.Random(2)
    lines_by_file = {
        (feed_id, 2024, 1): [rng.randbytes(n % 9) for n in range(size)]
        for feed_id, size in [(1, 3000), (2, 1)]
    }
    rows = [
        row
        for file, lines in lines_by_file.items()
        for row in bronze_rows(file, lines, first_line=-300)
    ]
    rows += rows[::7] + rows[:1] * 1500
    rng.shuffle(rows)
    for batch in (rows[::2], rows[1::2]):
        write_lake(spark, tmp_path, bronze=batch)
    expected = [
        (
            *file,
            len(lines),
            sha256(join_lines(lines)),
            sha256(join_lines(lines)[:-1]) if lines[-1] else None,
        )
        for file, lines in lines_by_file.items()
    ]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 5):
        assert_rows_equal(
            compute_text_checksums(Lake(spark, tmp_path).bronze.read()), expected
        )


def test_text_files_round_trip_across_input_splits(spark, odd_lake, tmp_path, output):
    lines_by_file = by_hand.bronze(odd_lake)
    folder = tmp_path / "the texts"
    write_text_files(Lake(spark, odd_lake).bronze.read(), str(folder))
    for (feed_id, year, quarter), lines in lines_by_file.items():
        assert (
            folder / f"{feed_id}/{year}/MICRO_0{quarter}{year}.txt"
        ).read_bytes() == join_lines(lines)

    manifest_row = manifest((1, 2024, 1), join_lines(lines_by_file[1, 2024, 1]))
    (folder / "1/2024/MICRO_012024.manifest.json").write_text(manifest_row["body"])
    (folder / "1/2024/readme.txt").write_text("no data\n")
    with setting(spark, "spark.sql.files.maxPartitionBytes", 1000):
        imported_df = import_text_files(spark, str(folder), output)
    assert_rows_equal(
        imported_df.filter("verified").groupBy("feed_id", "year", "quarter").count(),
        [(1, 2024, 1, 60)],
    )
    expected = [
        (*file, *line)
        for file, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    assert_rows_equal(
        Lake(spark, output).bronze.read().drop("source_file", "loaded_at"), expected
    )


def test_import_lists_folder_once_for_text_files_and_once_for_manifests(
    spark, tmp_path, output, monkeypatch
):
    folder, read_paths = tmp_path / "texts", []
    (folder / "1/2024").mkdir(parents=True)
    (folder / "1/2024/MICRO_012024.txt").write_bytes(b"a\n")
    (folder / "1/2024/MICRO_012024.manifest.json").write_text(
        manifest((1, 2024, 1), b"a\n")["body"]
    )

    def make_spy(read_fn):
        return lambda reader, path, *args, **kwargs: read_paths.append(path) or read_fn(
            reader, path, *args, **kwargs
        )

    for name in ("text", "load"):
        monkeypatch.setattr(
            DataFrameReader, name, make_spy(getattr(DataFrameReader, name))
        )
    assert [
        row.verified for row in import_text_files(spark, str(folder), output).collect()
    ] == [True]
    assert read_paths == [str(folder)] * 2
    assert spark.conf.get("spark.sql.sources.ignoreDataLocality") == "false"


def test_import_overwrites_matching_files_and_reports_verification_failures(
    spark, tmp_path, output
):
    def write_and_import(folder, files):
        for path, content in files.items():
            (tmp_path / folder / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / folder / path).write_bytes(content)
        return import_text_files(spark, str(tmp_path / folder), output)

    manifest_bytes = manifest((1, 2024, 1), b"a\nb")["body"].encode()
    write_and_import(
        "old",
        {
            f"{feed}/2024/MICRO_012024{suffix}": manifest_bytes
            for feed in (1, 2, 9)
            for suffix in (".txt", ".manifest.json")
        },
    )
    invalid_paths = [
        "1/7/2024/MICRO_012024.txt",
        "1/2024/MICRO_052024.txt",
        "1/2025/MICRO_012024.txt",
        "01/2024/MICRO_012024.txt",
    ]
    files = dict.fromkeys(invalid_paths, b"ignored\n") | {
        "1/2024/MICRO_012024.txt": b"a\nb",
        "2/2024/MICRO_012024.txt": b"",
        "3/2024/MICRO_012024.txt": b"a\nb\n",
        "4/2024/MICRO_012024.txt": b"a\nb",
        "4/2024/MICRO_012024.manifest.json": manifest_bytes.replace(
            b"publisher", b"\xff"
        ),
        **{
            f"{feed}/2024/MICRO_012024.manifest.json": manifest_bytes
            for feed in (1, 3, 5)
        },
    }
    imported_df = (
        write_and_import("new", files)
        .select("feed_id", "source_file", "verified")
        .distinct()
    )
    assert_rows_equal(
        imported_df,
        [
            (1, "MICRO_012024.zip", True),
            (3, "MICRO_012024.zip", False),
            (4, "MICRO_012024.txt", False),
        ],
    )
    assert by_hand.bronze(output) == {
        (feed, 2024, 1): [b"a", b"b"] for feed in (1, 3, 4)
    } | {(9, 2024, 1): split_lines(manifest_bytes)}
    output_lake = Lake(spark, output)
    assert_rows_equal(
        output_lake.manifests.read().select("feed_id"), [(1,), (3,), (4,), (9,)]
    )
    problems = [None, "no_manifest", "checksum_differs", "bad_manifest", "no_text"]
    assert_rows_equal(
        output_lake.read("import_report").select("feed_id", "problem"),
        enumerate(problems, 1),
    )


def test_second_export_excludes_stale_files(spark, odd_lake, tmp_path, output):
    scan_bronze_files(spark, odd_lake, output)
    single_file_lake = write_lake(
        spark, tmp_path / "in", bronze=bronze_rows((5, 2024, 1), [b"only"])
    )
    assert_rows_equal(
        scan_bronze_files(spark, single_file_lake, output).select(
            "feed_id", "line_count"
        ),
        [(5, 1)],
    )


def test_archive_over_copy_limit_is_streamed_from_mirror(spark, tmp_path, output):
    folder = tmp_path / "the site+1/7/2024"
    folder.mkdir(parents=True)
    (folder / "index.html").write_text('<a href="MICRO_022024.zip">')
    (folder / "MICRO_022024.zip").write_bytes(make_zip({"a.txt": b"a\nb\n"}))
    import_mirror(spark, str(tmp_path / "the site+1"), output, max_copied_bytes=10)
    assert Lake(spark, output).archives.read().first().content is None
    ingest_releases(spark, output, output, years=[2024], quarters=[2], strict=True)
    assert by_hand.bronze(output) == {(7, 2024, 2): [b"a", b"b"]}


def test_missing_text_folder_has_an_empty_profile(spark, tmp_path, output):
    profile_df = profile_text_files(spark, output)
    assert profile_df.isEmpty()
    assert profile_df.dtypes == profile_text_files(spark, str(tmp_path)).dtypes


def test_mirrored_site_can_be_ingested_in_place(spark, tmp_path, output):
    folder = tmp_path / "site/7/2024"
    folder.mkdir(parents=True)
    (folder / "index.html").write_bytes(b'\xcdndice <a href="MICRO_022024.zip">')
    for text, status in [
        (b"a\nb\n", "new"),
        (b"a\nb\n", "unchanged"),
        (b"c\n", "replaced"),
    ]:
        (folder / "MICRO_022024.zip").write_bytes(make_zip({"a.txt": text}))
        import_mirror(spark, str(tmp_path / "site"), output)
        report_df = ingest_releases(
            spark, output, output, years=[2024], quarters=[2], strict=True
        )
        assert_rows_equal(
            report_df.select("feed_id", "status", "bronze_rows"),
            [(7, status, text.count(b"\n"))],
        )
