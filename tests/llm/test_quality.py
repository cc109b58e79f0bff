"""Tests for repetition measures and per-host boilerplate removal."""

from pyspark.sql.functions import lit

from labourlake.llm.equivalent_sql import TEXT_MEASURES_SQL
from labourlake.llm.jobs import assess_quality
from labourlake.llm.quality import (
    MEASURES,
    QualityThresholds,
    apply_quality_rules,
    text_measures,
)
from labourlake.sources.small import create_local_df
from tests.llm.support import (
    LONG_TEXT_WORD_COUNT,
    EDGE_CASE_TEXTS,
    assert_no_python,
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support.compare import assert_matches_sql

SOURCE_DOCS_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
NAV_MENU_TEXT = (
    "Home | News | About this site | Write to the editors | Sign in or register now"
)


def test_text_measures_match_hand_computed_values(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "é#\t😀<>\x0b\xa0": (3, 6, 3, 0, 0),
        "a\na\na \n\n\na": (4, 4, 0, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e f x a b c\nd e f y A b c d e": (19, 19, 0, 0, 12),
    }
    assert [
        tuple(row[0])
        for row in documents(spark, cases).select(text_measures("text")).collect()
    ] == [*cases.values()]


def test_removes_frequent_lines_and_rejects_mostly_boilerplate_documents(spark):
    rows = [
        (
            f"{NAV_MENU_TEXT.upper()}\n{make_random_text(0, 40)}\n\n  page 77 of 90!",
            "a",
        ),
        (f"{NAV_MENU_TEXT}\nshort rest", "a"),
        (f"{NAV_MENU_TEXT}\n{make_random_text(2, 40)}", "b"),
        ("\n".join(f"chorus\n{make_random_text(n, 9)}" for n in range(20)), "a"),
        *[
            (f"{NAV_MENU_TEXT}\n{make_random_text(10 + n, 40)}\nPage {n} of 12", "a")
            for n in range(6)
        ],
        *[
            (
                f"{make_random_text(20 + n, 40)}"
                + "\nrare for so large a host" * (n < 6),
                "c",
            )
            for n in range(70)
        ],
    ]
    input_df = create_local_df(
        spark, SOURCE_DOCS_SCHEMA, [(n, *row) for n, row in enumerate(rows)]
    )
    rows_by_id = collect_by_id(
        apply_quality_rules(input_df, limits=QualityThresholds(max_line_share=0.1))
    )
    assert (rows_by_id[0].text, rows_by_id[0].removed_lines, rows_by_id[0].kept) == (
        f"{make_random_text(0, 40)}\n",
        [0, 3],
        True,
    )
    assert (
        rows_by_id[1].text,
        rows_by_id[1].base_failed,
        rows_by_id[1].depleted,
        rows_by_id[1].kept,
    ) == ("short rest", False, True, False)
    assert all(
        (rows_by_id[n].text, rows_by_id[n].kept) == (rows[n][0], True)
        for n in (2, 3, 10)
    )


def test_removes_boilerplate_from_both_small_and_large_hosts(spark):
    # The footers are synthetic test data.
    cjk_footer = "本网站所有内容均受版权保护未经许可不得转载或复制"
    short_footer = "Go to the top"
    footers = (
        [cjk_footer] * 6
        + [short_footer] * 21
        + ["Yes."] * 21
        + [make_random_text(99, 12)] * 5
    )
    texts = [NAV_MENU_TEXT] * 6 + [
        f"{make_random_text(n, 20)}\n{footer}" for n, footer in enumerate(footers)
    ]
    rows = [(text, host) for host in ("small", "large") for text in texts]
    filler_df = spark.range(1_000, 13_000).selectExpr(
        "id AS doc_id", "string(id) AS text", "'large' AS source"
    )
    input_df = create_local_df(
        spark, SOURCE_DOCS_SCHEMA, [(n, *row) for n, row in enumerate(rows)]
    ).unionByName(filler_df)
    rows_by_id = collect_by_id(apply_quality_rules(input_df).filter("doc_id < 1000"))
    outcomes = [
        (rows_by_id[n].removed_lines, rows_by_id[n].kept) for n in range(len(rows))
    ]
    rejected = [([0], False)]
    trimmed = [([1], True)]
    unchanged = [([], True)]
    assert (
        outcomes[: len(texts)]
        == rejected * 6 + trimmed * 27 + trimmed * 21 + unchanged * 5
    )
    assert (
        outcomes[len(texts) :]
        == rejected * 6 + trimmed * 27 + unchanged * 21 + unchanged * 5
    )


def test_preserves_numeric_lines_unless_duplicated(spark):
    bodies = [
        f"{make_random_text(n, 20)}\n| {2000 + n} | {7 * n}.5 € |\n{n} + {n} = {2 * n}"
        for n in range(8)
    ]
    input_df = create_local_df(
        spark,
        SOURCE_DOCS_SCHEMA,
        [(n, f"{body}\n*{' ' * n}**", "a") for n, body in enumerate(bodies)],
    )
    rows_by_id = collect_by_id(apply_quality_rules(input_df))
    assert [(rows_by_id[n].text, rows_by_id[n].removed_lines) for n in range(8)] == [
        (body, [3]) for body in bodies
    ]


def test_sample_corpus_measures_match_sql(spark, medium_lake):
    result_df = assess_quality(spark, medium_lake)
    assert_no_python(result_df)
    assert_matches_sql(
        result_df.select("doc_id", *MEASURES, "base_failed"),
        TEXT_MEASURES_SQL,
        medium_lake,
    )
    assert (
        result_df.filter("kept").count()
        > 0.98 * result_df.filter("NOT base_failed").count()
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(
        spark, "kept", "n_words", "host", "pos", "removed_lines"
    )
    rows_by_id = collect_by_id(
        apply_quality_rules(edge_case_df.withColumn("source", lit(None).cast("string")))
    )
    assert {n: row.text for n, row in rows_by_id.items()} == EDGE_CASE_TEXTS
    assert {n for n, row in rows_by_id.items() if row.kept} == {-9, 4, 5, 6}
    assert (rows_by_id[1].n_words, rows_by_id[6].n_words, rows_by_id[6].host) == (
        0,
        LONG_TEXT_WORD_COUNT,
        "extra",
    )
    assert apply_quality_rules(create_local_df(spark, SOURCE_DOCS_SCHEMA)).isEmpty()
