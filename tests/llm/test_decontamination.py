"""Decontamination tests for copied, re-parameterised and merely similar benchmark items. The questions are synthetic."""

import re

import pytest

from labourlake.llm.decontamination import (
    canonicalise,
    drop_contaminated,
    flag_contaminated,
)
from labourlake.llm.jobs import find_benchmark_leaks
from labourlake.llm.tables import BENCHMARK_SCHEMA, read_benchmark, read_documents
from labourlake.sources.small import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python,
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = "{0} walks {4} {6} to school and {1} walks {5} {6} to work. How much further than {2} does {3} have to walk?"
QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", "Tom", "Ann", 3, 7.5, "km")
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (2, "Which planet spins the fastest?"),
    (3, "12 + 30 = 42, 5 + 6 = 11, 7 + 1 = 8"),
    (4, "Yes."),
]


def test_canonicalise_masks_names_numbers_and_units(spark):
    row = canonicalise(
        documents(spark, ["The bus took Zoë 1,250.5 miles for $ten, OK?"])
    ).first()
    assert (
        row.template
        == "the bus took <name> <number> <unit> for <unit> <number> ok".split()
    )


@pytest.mark.parametrize("max_broadcast_hashes", [0, 1000])
def test_flags_copies_and_consistent_reparameterisations(spark, max_broadcast_hashes):
    cases = {
        f"{make_random_text(1, 50)} {QUESTION} {make_random_text(2, 50)}": (1, False),
        QUESTION.upper().replace(" ", "!!\n"): (1, False),
        QUESTION.lower(): (1, False),
        QUESTION.title(): (1, False),
        " ".join(
            word.title() if i % 3 else word.lower()
            for i, word in enumerate(QUESTION.split())
        ): (1, False),
        QUESTION_TEMPLATE.format("Tom", "Ann", "Tom", "Ann", 9, 11, "miles").lower(): (
            1,
            True,
        ),
        QUESTION[:75]: (1, False),
        QUESTION_TEMPLATE.format(
            "Priya", "Luis", "Priya", "Luis", "twelve", "1,400", "miles"
        ): (1, True),
        QUESTION_TEMPLATE.format("Priya", "Luis", "Omar", "Mei", 3, 7.5, "km"): (
            None,
            None,
        ),
        QUESTION_TEMPLATE.format("Mei", "Mei", "Mei", "Mei", 4, 4, "km"): (None, None),
        "Tom walks 3 km to school and Ann walks home.": (None, None),
        "Quiz: which planet spins the fastest? Yes.": (2, False),
        "So 12 + 30 = 42, 5 + 6 = 11, 7 + 1 = 8": (3, False),
        "1 2 3 4 5 6 7 8 9 10": (None, None),
    }
    benchmark_df = create_local_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    rows_by_id = collect_by_id(
        flag_contaminated(
            documents(spark, cases),
            benchmark_df,
            max_broadcast_hashes=max_broadcast_hashes,
        )
    )
    assert [
        (rows_by_id[doc_id].item_id, rows_by_id[doc_id].reparameterised)
        for doc_id in range(len(cases))
    ] == list(cases.values())
    assert [row.contaminated for row in rows_by_id.values()] == [
        row.item_id is not None for row in rows_by_id.values()
    ]
    assert (rows_by_id[0].matched_tokens, rows_by_id[0].coverage) == (23, 1.0)


@pytest.mark.parametrize("max_broadcast_hashes", [0, 1000])
def test_flags_reparameterised_items_with_mostly_placeholders(
    spark, max_broadcast_hashes
):
    def format_number_range(start: int, stop: int) -> str:
        return ", ".join(map(str, range(start, stop)))

    items = [
        (1, "Convert 3 hours 20 minutes to seconds."),
        (2, "Add 2 kg 300 g, 4 kg 150 g and 7 kg 25 g."),
        (3, f"What is the median of {format_number_range(100, 120)}?"),
        (4, format_number_range(500, 520)),
    ]
    cases = {
        "Convert 5 hours 45 minutes to seconds.": (1, 7, True),
        f"{make_random_text(1, 20)} convert 5 hours 45 minutes to seconds {make_random_text(2, 20)}": (
            1,
            7,
            True,
        ),
        "Convert 3 hours 20 minutes to seconds.": (1, 7, False),
        "It took 5 hours 45 minutes to finish.": None,
        "Add 9 lb 3 oz, 5 lb 11 oz and 6 lb 8 oz.": (2, 14, True),
        "We sold 9 lb 3 oz, 5 lb 11 oz and 6 lb of it.": None,
        f"What is the median of {format_number_range(200, 220)}?": (3, 25, True),
        f"What is the median of {format_number_range(200, 210)}?": (3, 15, True),
        f"What is the median of {'7, ' * 20}": None,
        f"What is the median of {format_number_range(100, 110)}, {'0, ' * 10}": (
            3,
            15,
            False,
        ),
        format_number_range(300, 330): None,
        f"{format_number_range(500, 508)}, {format_number_range(700, 712)}": None,
    }
    benchmark_df = create_local_df(spark, BENCHMARK_SCHEMA, items)
    rows_by_id = collect_by_id(
        flag_contaminated(
            documents(spark, cases),
            benchmark_df,
            max_broadcast_hashes=max_broadcast_hashes,
        )
    )
    matches = {
        doc_id: (row.item_id, row.matched_tokens, row.reparameterised)
        for doc_id, row in rows_by_id.items()
        if row.contaminated
    }
    assert [matches.get(doc_id) for doc_id in range(len(cases))] == list(cases.values())


def test_matches_naive_substring_search_on_sample_corpus(spark, medium_lake):
    def normalise(text: str) -> str:
        return " " + " ".join(re.findall(r"\w+", text.upper())) + " "

    items = [
        normalise(row.text) for row in read_benchmark(spark, medium_lake).collect()
    ]
    texts = {
        row.doc_id: normalise(row.text)
        for row in read_documents(spark, medium_lake).collect()
    }
    result_df = find_benchmark_leaks(spark, medium_lake)
    assert_no_python(result_df)
    contaminated_by_id = {
        doc_id: row.contaminated for doc_id, row in collect_by_id(result_df).items()
    }
    assert contaminated_by_id == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(contaminated_by_id.values())


def test_handles_edge_case_rows(spark):
    suffix = EDGE_CASE_TEXTS[6][-150:]
    items = [
        (8, suffix),
        (7, suffix),
        (7, suffix),
        (None, EDGE_CASE_TEXTS[5]),
        (9, None),
        (10, ""),
    ]
    benchmark_df = with_conflicting_columns(
        create_local_df(spark, BENCHMARK_SCHEMA, items), "doc_id", "hash"
    )
    edge_case_df = make_edge_case_documents(spark, "item_id", "values", "template")
    rows_by_id = collect_by_id(flag_contaminated(edge_case_df, benchmark_df))
    assert {
        doc_id: (row.n_items, row.item_id) for doc_id, row in rows_by_id.items()
    } == dict.fromkeys(EDGE_CASE_TEXTS, (0, None)) | {6: (2, 7)}
    assert collect_by_id(
        drop_contaminated(edge_case_df, benchmark_df)
    ).keys() == EDGE_CASE_TEXTS.keys() - {6}


def test_handles_empty_tables(spark):
    assert flag_contaminated(
        documents(spark, []), create_local_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [QUESTION]), create_local_df(spark, BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
