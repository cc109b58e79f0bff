"""Tests for the licence classifier on held-out paragraphs."""

import pytest

from labourlake.llm import jobs
from labourlake.llm.licence_texts import (
    UNKNOWN,
    templates,
    generate_training_paragraphs,
)
from labourlake.llm.licences import PARAGRAPHS_SCHEMA, LicenceModel, scan_licences
from labourlake.llm.tables import read_documents
from labourlake.sources.small import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python,
    collect_by_id,
    documents,
    make_edge_case_documents,
    make_random_text,
)


@pytest.fixture(scope="module")
def model(spark) -> LicenceModel:
    return LicenceModel.standard(spark)


def test_classifies_held_out_paragraphs_with_calibrated_probabilities(spark, model):
    held_out = sorted(
        set(generate_training_paragraphs(60, seed=1))
        - set(generate_training_paragraphs())
    )
    rows_by_id = collect_by_id(
        scan_licences(documents(spark, [text for _, text in held_out]), model)
    )
    assert sum(
        rows_by_id[n].licence == family for n, (family, _) in enumerate(held_out)
    ) > 0.97 * len(held_out)
    notices = [
        (notice, held_out[n][0])
        for n, row in rows_by_id.items()
        for notice in row.notices
    ]
    assert sum(notice.probability for notice, _ in notices) == pytest.approx(
        sum(notice.family == family for notice, family in notices), rel=0.03
    )


def test_classifies_handwritten_notices(spark, model):
    cases = {
        "Our photos are licensed under CC BY-SA 2.5, so share them!": ["CC-BY-SA"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL"],
        "# Redistribution and use in source and binary forms, with or\n# without modification, are permitted provided"
        "\n# that the following conditions are met:": ["BSD"],
        f"{make_random_text(1, 400)} RELEASED UNDER THE MIT LICENSE {make_random_text(2, 400)}": [
            "MIT"
        ],
        "© 2021 Nobody Ltd. All rights reserved.\nThe code is available under the GPL.": [
            "proprietary",
            "GPL",
        ],
        "Map data: https://creativecommons.org/licenses/by-nd/3.0/de/": ["CC-BY-ND"],
        "Licensed under the Banana Peel License, Version 2.0.": [],
        "I renewed my license at the public office near MIT.": [],
        "The Apache helicopter is not for the general public.": [],
    }
    rows_by_id = collect_by_id(scan_licences(documents(spark, cases), model))
    assert [rows_by_id[n].licences for n in range(len(cases))] == list(cases.values())
    assert (
        rows_by_id[4].licence,
        [notice.paragraph for notice in rows_by_id[4].notices],
    ) == ("GPL", [0, 1])


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    row = scan_licences(
        documents(spark, ["Is the MIT License a good idea?"]), model
    ).first()
    assert (
        row.licence,
        [(notice.family, notice.confirmed) for notice in row.notices],
    ) == (UNKNOWN, [("MIT", False)])


def test_detects_licences_in_sample_corpus(spark, medium_lake):
    family_by_keyword = {
        "apache": "Apache",
        "by-nc": "CC-BY-NC",
        "gnu ": "GPL",
        "released": "MIT",
        "reserved": "proprietary",
    }
    texts = dict(read_documents(spark, medium_lake).select("doc_id", "text").collect())
    result_df = jobs.scan_licences(spark, medium_lake)
    assert_no_python(result_df)
    assert {
        doc_id: set(row.licences) for doc_id, row in collect_by_id(result_df).items()
    } == {
        doc_id: {
            family
            for keyword, family in family_by_keyword.items()
            if keyword in text.lower()
        }
        for doc_id, text in texts.items()
    }


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows_by_id = collect_by_id(
        scan_licences(
            make_edge_case_documents(spark, "family", "paragraph", "licence"), model
        )
    )
    assert {doc_id: row[1:] for doc_id, row in rows_by_id.items()} == dict.fromkeys(
        EDGE_CASE_TEXTS, (UNKNOWN, [], [])
    )
    assert scan_licences(documents(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="every family"):
        LicenceModel.fit(create_local_df(spark, PARAGRAPHS_SCHEMA), templates())
