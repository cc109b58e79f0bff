"""Tests for PII detection and redaction. All addresses, numbers and credentials here are synthetic."""

import hashlib
import re
from itertools import product

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from labourlake.llm.jobs import detect_pii
from labourlake.llm.pii import ANNOTATED_SCHEMA, PiiModel, find_spans, redact
from labourlake.llm.pii_candidates import LOOSE_PATTERNS, candidates, find_strict_spans
from labourlake.llm.pii_examples import generate_annotated_texts
from labourlake.llm.tables import read_documents
from labourlake.sources.small import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_edge_case_documents,
)


def find_pii_with_reference_regex(text: str) -> list[tuple[str, int, int]]:
    def get_reversed_digits(value: str) -> list[int]:
        return [int(char) for char in reversed(value) if char.isdigit()]

    def is_valid_card_number(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(get_reversed_digits(value))
        )
        return 16 <= len(get_reversed_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(get_reversed_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return PiiModel.standard(spark)


@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (😀1",
                "a@b.c",
                "0255.",
                "256",
                "1.2.",
                "4111",
                "4111111111111111",
            ]
        )
    ).map("".join)
)
@example("a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 +1 (234) 567-8901")
@settings(max_examples=500, deadline=None)
def test_strict_spans_match_reference_regex(text):
    assert list(find_strict_spans(text)) == find_pii_with_reference_regex(text)


def test_prefilter_patterns_do_not_drop_candidates(spark):
    at_variants = [" at ", "[at]", " [at] ", "(at)", " (at)", "(at] "]
    dot_variants = [".", " dot ", "[dot]", " [dot] ", "(dot)", " (dot)", "(dot] "]
    texts = [
        f"john{at}{host}{dot}com"
        for at, host, dot in product(at_variants, ["example", "bücher-x"], dot_variants)
    ]
    texts += [text for _, text, _ in generate_annotated_texts(200, seed=3)]
    loose_spans = {
        (n, kind, *match.span(pattern.groups))
        for n, text in enumerate(texts)
        for patterns in LOOSE_PATTERNS.values()
        for kind, pattern in patterns
        for match in pattern.finditer(text)
    }
    strict_spans = {
        (n, *span) for n, text in enumerate(texts) for span in find_strict_spans(text)
    }
    assert {
        row[:4] for row in candidates(documents(spark, texts)).collect()
    } == loose_spans | strict_spans


def test_redacts_obfuscated_emails_but_not_websites(spark, model):
    emails = [
        "john at example.com",
        "john at example(dot)com",
        "john at example [dot] com",
    ]
    website_mentions = [
        "read more at example.com today",
        "it is hosted at example.org",
        "tickets at www.example.com",
    ]
    rows_by_id = collect_by_id(
        redact(documents(spark, emails + website_mentions), model)
    )
    assert [rows_by_id[n].text for n in range(6)] == ["[EMAIL]"] * 3 + website_mentions


def test_held_out_precision_and_recall(spark, model):
    rows = generate_annotated_texts(600, seed=7)
    true_spans = {(doc_id, *span) for doc_id, _, spans in rows for span in spans}
    predictions = find_spans(
        create_local_df(spark, ANNOTATED_SCHEMA, rows), model
    ).collect()
    model_spans = {row[:4] for row in predictions if not row.is_certain}
    assert len(true_spans & {row[:4] for row in predictions}) > 0.93 * len(true_spans)
    assert len(true_spans & model_spans) > 0.93 * len(model_spans)


def test_redaction_depends_on_context(spark, model):
    cases = {
        "😀 write to jo.1@mail.example.com from 10.0.0.255": "😀 write to [EMAIL] from [IP]",
        "jo [at] example [dot] com or (212) 555-0143": "[EMAIL] or [PHONE]",
        "ring +1 (212) 555-0143 10.20.30.40 today": "ring [PHONE] [IP] today",
        "it was 9807915762804491 0759539412582377 then": "it was [CARD] [CARD] then",
        "see order 9807915762804491 of 2021-03-14": None,
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" here': 'token = "[SECRET]" here',
        "in commit 04dbebab91ab85687d33eeaaf9ac699e1188f962 here": None,
        "1" * 200_000 + " " + "a" * 200_000 + "@": None,
    }
    rows_by_id = collect_by_id(redact(documents(spark, cases), model))
    assert [rows_by_id[n].text for n in range(len(cases))] == [
        redacted or original for original, redacted in cases.items()
    ]


def test_redacts_text_with_invalid_utf8(spark, model):
    # The email address and the invalid byte are synthetic test data.
    malformed_df = create_local_df(
        spark,
        {"doc_id": "bigint", "text": "binary"},
        [(0, b"caf\xff jo@example.com ok")],
    )
    redacted_df = redact(
        malformed_df.selectExpr("doc_id", "CAST(text AS STRING) AS text"), model
    )
    assert redacted_df.first().text == "caf\ufffd [EMAIL] ok"


def test_detects_pii_in_sample_corpus(spark, medium_lake):
    rows_by_id = collect_by_id(detect_pii(spark, medium_lake))
    for doc_id, text in (
        read_documents(spark, medium_lake).select("doc_id", "text").collect()
    ):
        strict_spans = [
            ":".join(map(str, span)) for span in find_pii_with_reference_regex(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in strict_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(strict_spans).encode()).hexdigest(),
        )
        card_spans = [
            f"card:{m.start()}:{m.end()}" for m in re.finditer(r"\b[0-9]{16}\b", text)
        ]
        secret_spans = [
            f"secret:{m.start()}:{m.end()}"
            for m in re.finditer(r'(?<=")\w{40}(?=")', text)
        ]
        assert {*strict_spans, *card_spans, *secret_spans} <= set(
            rows_by_id[doc_id].spans.split(",")
        )
        assert re.search("[0-9]{2}|@", text) or not rows_by_id[doc_id].spans


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows_by_id = collect_by_id(
        redact(make_edge_case_documents(spark, "spans", "kind", "features"), model)
    )
    assert {n: (row.text, row.spans) for n, row in rows_by_id.items()} == {
        n: (text, []) for n, text in EDGE_CASE_TEXTS.items()
    }
    assert redact(documents(spark, []), model).isEmpty()
    with pytest.raises(ValueError, match="more texts"):
        PiiModel.fit(create_local_df(spark, ANNOTATED_SCHEMA))
