"""Tests for deduplicating repeated runs of lines against a brute-force reference."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from labourlake.llm import frames
from labourlake.llm.jobs import deduplicate_lines
from labourlake.llm.line_dedup import (
    MIN_CHARS,
    remove_repeated_runs,
    find_repeated_runs,
)
from labourlake.llm.scratch import ScratchTables
from labourlake.llm.suffix_array import (
    with_sparse_rank,
    with_common_prefixes,
    with_sort_keys,
)
from labourlake.llm.tables import read_documents
from labourlake.sources.small import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python,
    collect_by_id,
    documents,
    make_edge_case_documents,
)


def common_prefix(a: list, b: list) -> int:
    return next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )


def chars(lines: list[str]) -> int:
    return sum(len(line) + 1 for line in lines)


def brute_force_deduplicate(texts: list[str], min_chars: int) -> list[str]:
    """Remove every run of lines that has at least `min_chars` characters and also occurs at an earlier position."""
    seen, result = set(), []
    for lines in (text.split("\n") for text in texts):
        duplicate_indices = set()
        for start, stop in combinations(range(len(lines) + 1), 2):
            if (
                tuple(lines[start:stop]) in seen
                and chars(lines[start:stop]) >= min_chars
            ):
                duplicate_indices.update(range(start, stop))
            seen.add(tuple(lines[start:stop]))
        result.append(
            "\n".join(
                line
                for index, line in enumerate(lines)
                if index not in duplicate_indices
            )
        )
    return result


def compute_expected(
    texts: dict[int, str], min_chars: int
) -> dict[int, tuple[str, list[tuple]]]:
    first_seen, result = {}, {}
    lines_by_id = {doc_id: texts[doc_id].split("\n") for doc_id in sorted(texts)}
    for doc_id, lines in lines_by_id.items():
        runs, last_run_end, retained_lines = [], 0, []
        for start, line in enumerate(lines):
            candidate_runs = [
                lines[start:stop] for stop in range(start + 1, len(lines) + 1)
            ]
            prefixes = [tuple(run) for run in candidate_runs if chars(run) >= min_chars]
            prefixes = prefixes[:1] + [
                prefix for prefix in prefixes if chars(prefix[1:]) < min_chars
            ]
            sources = sorted(
                {first_seen.setdefault(prefix, (doc_id, start)) for prefix in prefixes}
                - {(doc_id, start)}
            )
            match_lengths = [
                common_prefix(lines[start:], lines_by_id[source_id][source_line:])
                for source_id, source_line in sources
            ]
            if sources and start + max(match_lengths) > last_run_end:
                runs.append(
                    (
                        start,
                        max(match_lengths),
                        *sources[match_lengths.index(max(match_lengths))],
                    )
                )
                last_run_end = start + max(match_lengths)
            if start >= last_run_end:
                retained_lines.append(line)
        result[doc_id] = ("\n".join(retained_lines), runs)
    return result


def found(result_df) -> dict[int, tuple[str, list[tuple]]]:
    return {
        doc_id: (row.text, [tuple(run) for run in row.removed_runs])
        for doc_id, row in collect_by_id(result_df).items()
    }


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(frames, "BLOCK_BITS", 2)


def test_suffix_array_is_sorted_with_exact_lcp_values(spark, tiny_blocks):
    rng = random.Random(1)
    sequences = [rng.choices([0, 0, 0, 1], k=rng.randint(1, 16)) for _ in range(40)] + [
        [2] * 15,
        [2] * 13 + [1],
    ]
    rows = [
        (n, pos, symbol, len(seq), len(seq) - pos)
        for n, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    schema = {
        "doc_id": "bigint",
        "position": "int",
        "symbol": "bigint",
        "length": "int",
        "remaining": "int",
    }
    symbols_df = create_local_df(spark, schema, rows)
    with ScratchTables(spark) as scratch:
        suffixes_df = scratch.save(
            with_sparse_rank(
                with_sort_keys(symbols_df, scratch).dropDuplicates(["key"]),
                "rank",
                "key",
            )
        )
        suffix_array = (
            with_common_prefixes(suffixes_df, symbols_df, scratch)
            .orderBy("rank")
            .collect()
        )
    expected = sorted(
        {tuple(seq[pos:]) for seq in sequences for pos in range(len(seq))}
    )
    assert [
        tuple(sequences[row.doc_id][row.position :]) for row in suffix_array
    ] == expected
    assert [row.lcp for row in suffix_array] == [
        0,
        *map(common_prefix, expected, expected[1:]),
    ]


def test_removes_overlapping_nested_and_periodic_repeats(spark, tiny_blocks):
    rng = random.Random(2)
    choices = ["", "a", "a", "a", "bb", "cccc", "a line that is long enough alone"]
    texts = [
        "\n".join(
            f"once {n} {k}" if rng.random() < 0.05 else rng.choice(choices)
            for k in range(rng.randint(1, 30))
        )
        for n in range(120)
    ]
    texts += [texts[7]] * 60 + ["\n".join(["again"] * 32)]
    result_df = remove_repeated_runs(documents(spark, texts), min_chars=12)
    assert found(result_df) == compute_expected(dict(enumerate(texts)), 12)
    assert [
        row.text for row in result_df.orderBy("doc_id").collect()
    ] == brute_force_deduplicate(texts, 12)
    assert collect_by_id(result_df)[len(texts) - 1].n_removed_lines == 31


def test_removes_entire_run_when_its_prefix_first_occurred_alone(spark):
    notice = "a line that is long enough to count as a repeat all by itself"
    texts = [notice, f"{notice}\nShare\nPrint", f"{notice}\nShare\nPrint\nown words"]
    assert found(remove_repeated_runs(documents(spark, texts))) == {
        0: (notice, []),
        1: ("Share\nPrint", [(0, 1, 0, 0)]),
        2: ("own words", [(0, 3, 1, 0)]),
    }


def test_removes_short_phrases_with_high_document_frequency(spark):
    # The footers are synthetic test data.
    frequent_phrase = "Go to the top"
    rarer_phrase = "Tell us your view"
    incidental_lines = "Yes.\n| --- | --- |"
    bodies = [
        f"{incidental_lines}\nfirst {n}"
        + f"\n{rarer_phrase}\nsecond {n}\n{rarer_phrase}\nthird {n}" * (n > 0)
        for n in range(20)
    ]
    texts = [
        f"title {n}\n{frequent_phrase}\nby {n}\n{body}" for n, body in enumerate(bodies)
    ]
    result = found(remove_repeated_runs(documents(spark, texts)))
    assert result.pop(0) == (texts[0], [])
    assert result == {
        n: (f"title {n}\nby {n}\n{bodies[n]}", [(1, 1, 0, 1)]) for n in range(1, 20)
    }


def test_sample_corpus_matches_reference(spark, small_lake):
    texts = dict(read_documents(spark, small_lake).select("doc_id", "text").collect())
    result_df = deduplicate_lines(spark, small_lake)
    assert_no_python(result_df)
    assert found(result_df) == compute_expected(texts, MIN_CHARS)
    assert result_df.agg(F.sum("n_removed_lines")).first()[0] > 0


def test_handles_edge_case_rows(spark):
    rows_by_id = collect_by_id(
        remove_repeated_runs(
            make_edge_case_documents(spark, "removed_runs", "position", "key", "chosen")
        )
    )
    assert {
        doc_id: row.text for doc_id, row in rows_by_id.items()
    } == EDGE_CASE_TEXTS | {4: ""}
    assert [tuple(run) for run in rows_by_id[4].removed_runs] == [(0, 1, -9, 0)]
    assert (
        rows_by_id[1].removed_runs,
        rows_by_id[1].n_removed_lines,
        rows_by_id[1].key,
    ) == ([], 0, "extra")


def test_handles_empty_input(spark):
    result_df = find_repeated_runs(documents(spark, []))
    assert result_df.columns == [
        "doc_id",
        "first_line",
        "n_lines",
        "source_id",
        "source_line",
    ]
    assert result_df.isEmpty()
