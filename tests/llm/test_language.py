"""Tests for language identification: held-out accuracy and the contribution of each signal."""

import pytest
from pyspark.sql.functions import avg, expr, lit

from labourlake.llm import language
from labourlake.llm.jobs import identify_document_languages, identify_page_languages
from labourlake.llm.language import UNKNOWN, TextModel
from labourlake.llm.tables import PAGES_SCHEMA, read_documents, read_pages
from labourlake.llm.text import extract_declared_language
from labourlake.sources.small import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_edge_case_documents

LABELLED_SCHEMA = {"doc_id": "bigint", "text": "string", "lang": "string"}
ENGLISH = "the weather was lovely which they thought"
GERMAN = "schönes Zeug für kleine Mädchen und Jungs"
AMBIGUOUS_TEXT = "taxi"


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    rows = [
        (1, f"{ENGLISH} {AMBIGUOUS_TEXT}", "en-GB"),
        (2, f"{GERMAN} {AMBIGUOUS_TEXT}", "DE"),
        (3, None, "en"),
        (4, "x", None),
    ]
    return TextModel.fit(create_local_df(spark, LABELLED_SCHEMA, rows))


def test_classifies_held_out_documents_from_text_alone(spark, medium_lake):
    documents_df = read_documents(spark, medium_lake)
    trained_model = TextModel.fit(documents_df.filter("doc_id % 2 = 0"), max_rows=300)
    held_out_df = documents_df.filter("doc_id % 2 = 1")
    text_only_df = held_out_df.selectExpr(
        "doc_id", "text", "string(NULL) AS declared", "string(NULL) AS host"
    )
    predictions_df = language.identify_languages(text_only_df, trained_model).join(
        held_out_df, "doc_id"
    )
    assert (
        predictions_df.agg(avg(expr("int(language = lang AND accepted)"))).first()[0]
        > 0.97
    )


def test_learns_and_retains_rare_languages_in_large_corpus(spark):
    rare_rows = [
        (-1, "совсем другой язык, который встречается редко", "ru"),
        (-2, "μια γλώσσα που είναι πολύ σπάνια", "el"),
    ]
    common_df = spark.range(50_000).selectExpr(
        "id AS doc_id",
        f"IF(id % 2 = 0, '{ENGLISH}', '{GERMAN}') AS text",
        "IF(id % 2 = 0, 'en', 'de') AS lang",
    )
    corpus_df = common_df.unionByName(
        create_local_df(spark, LABELLED_SCHEMA, rare_rows)
    ).withColumn("source", lit("site"))
    trained_model = TextModel.fit(corpus_df)
    assert trained_model.languages == ("de", "el", "en", "ru", UNKNOWN)
    language_counts_df = (
        language.filter_by_language(corpus_df, trained_model).groupBy("lang").count()
    )
    assert dict(language_counts_df.collect()) == {
        "de": 25_000,
        "el": 1,
        "en": 25_000,
        "ru": 1,
    }


def test_each_signal_resolves_ambiguous_text(spark, model):
    cases = [
        ("http://en.mixed.com/", AMBIGUOUS_TEXT, "en"),
        ("http://DE.mixed.com:8080/", AMBIGUOUS_TEXT, "de"),
        ("http://new.berlin.com/", AMBIGUOUS_TEXT, "de"),
        ("http://never-seen.de/", AMBIGUOUS_TEXT, "de"),
        ("http://never-seen.co.uk/", AMBIGUOUS_TEXT, "en"),
        ("http://one.info/", f"<html lang='de-AT'>{AMBIGUOUS_TEXT}", "de"),
        (
            "http://two.biz/",
            f"<HTML class=x LANG=en>{AMBIGUOUS_TEXT}<script>{GERMAN}</script><!-- {GERMAN}",
            "en",
        ),
        ("http://de.mixed.com/", f'<html lang="de">{ENGLISH}', "en"),
        (
            "http://en.mixed.com/",
            "<html lang=ru>совсем другой язык, которого модель не знает",
            UNKNOWN,
        ),
    ]
    host_languages = {
        "en.mixed.com": "en",
        "de.mixed.com": "de",
        "www.berlin.com": "de",
        "a.com": "en",
        "b.de": "de",
        "c.co.uk": "en",
    }
    unambiguous_pages = [
        (f"http://{host}/", f"<html lang={lang}>{GERMAN if lang == 'de' else ENGLISH}")
        for host, lang in host_languages.items()
    ]
    pages_df = create_local_df(
        spark,
        PAGES_SCHEMA,
        [
            (n, url, html)
            for n, (url, html, *_) in enumerate(cases + unambiguous_pages * 40)
        ],
    )
    rows_by_id = collect_by_id(
        language.identify_languages(
            language.extract_page_features(pages_df), model, "page_id"
        )
    )
    assert [
        (rows_by_id[n].language, rows_by_id[n].accepted) for n in range(len(cases))
    ] == [(expected, expected != UNKNOWN) for *_, expected in cases]


def test_identifies_languages_in_sample_tables(spark, small_lake):
    declared_languages = dict(
        read_pages(spark, small_lake)
        .select("page_id", extract_declared_language("html"))
        .collect()
    )
    pages_by_id = collect_by_id(identify_page_languages(spark, small_lake))
    assert pages_by_id.keys() == declared_languages.keys()
    assert sum(
        pages_by_id[n].language == declared_languages[n] for n in pages_by_id
    ) >= 0.95 * len(pages_by_id)
    documents_df = identify_document_languages(spark, small_lake)
    assert (
        documents_df.filter("accepted").count()
        >= 0.99 * read_documents(spark, small_lake).count()
    )


def test_handles_edge_case_rows(spark, model):
    edge_case_df = make_edge_case_documents(
        spark, "language", "accepted", "id", "vote", "given"
    ).withColumns(
        {
            "text": expr(
                f"CASE doc_id WHEN 4 THEN '{GERMAN}' WHEN 6 THEN repeat('{ENGLISH} ', 9000) ELSE text END"
            ),
            "lang": expr("IF(doc_id = 2, 'de', NULL)"),
            "source": lit(None).cast("string"),
        }
    )
    rows_by_id = collect_by_id(
        language.identify_languages(
            language.extract_document_features(edge_case_df), model
        )
    )
    assert rows_by_id.keys() == EDGE_CASE_TEXTS.keys()
    assert (
        rows_by_id[2].language,
        rows_by_id[2].text_language,
        rows_by_id[2].accepted,
    ) == ("de", None, False)
    filtered_df = language.filter_by_language(edge_case_df, model)
    assert filtered_df.columns == edge_case_df.columns
    assert {
        n: (row.lang, row.language) for n, row in collect_by_id(filtered_df).items()
    } == {4: ("de", "extra"), 6: ("en", "extra")}


def test_handles_empty_input(spark):
    untrained_model = TextModel.fit(create_local_df(spark, LABELLED_SCHEMA))
    assert untrained_model.languages == (UNKNOWN,)
    assert language.identify_languages(
        language.extract_page_features(create_local_df(spark, PAGES_SCHEMA)),
        untrained_model,
        "page_id",
    ).isEmpty()
