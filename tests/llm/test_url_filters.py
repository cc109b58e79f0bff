"""Tests for URL filtering rules and the path-template tree."""

from labourlake.llm.equivalent_sql import URL_RULES_SQL
from labourlake.llm.jobs import URL_RULES, filter_urls
from labourlake.llm.tables import PAGES_SCHEMA
from labourlake.llm.url_filters import TreeSettings, classify_urls, generate_weak_labels
from labourlake.sources.small import create_local_df
from tests.llm.support import (
    assert_no_python,
    collect_by_id,
    make_random_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql

LABELLED_SCHEMA = {"page_id": "bigint", "url": "string", "is_bad": "boolean"}


def test_template_tree_generalises_merges_and_blocks_paths(spark):
    def make_labelled_urls(
        path: str, is_bad: bool, host: str = "site.org", n_pages: int = 30
    ) -> list[tuple]:
        return [
            (f"http://{host}/{path}".format(n=n, name=make_random_text(n, 1)), is_bad)
            for n in range(n_pages)
        ]

    unlabelled_cases = {
        "http://site.org/tag/unheard": ("block", "/{search,+1}/{var}"),
        "http://site.org/search/unseen?x=1": ("block", "/{search,+1}/{var}"),
        "http://site.org/news/987.html": ("allow", "/{blog,+1}/{n}.html"),
        "http://site.org/user/newcomer/ads": ("block", "/user/{var}/ads"),
        "http://site.org/user/newcomer/posts": ("allow", "/user/{var}/posts"),
        "http://other.org/tag/3f2a9c81d4e5b607": ("allow", "/*/{id}"),
        "http://tiny.org/tag/x": ("allow", "/{var}/{var}"),
    }
    rows = [(url, None) for url in unlabelled_cases]
    rows += (
        make_labelled_urls("tag/{name}", True)
        + make_labelled_urls("search/{name}", True)
        + make_labelled_urls("user/{name}/ads", True)
    )
    rows += (
        make_labelled_urls("news/{n}.html", False)
        + make_labelled_urls("blog/{n}.html", False)
        + make_labelled_urls("user/{name}/posts", False)
    )
    rows += make_labelled_urls(
        "tag/0badc0ffee00{n}", False, "other.org"
    ) + make_labelled_urls("item/0badc0ffee00{n}", False, "other.org")
    rows += make_labelled_urls("tag/{name}", True, "tiny.org", n_pages=2)
    urls_df = create_local_df(
        spark, LABELLED_SCHEMA, [(n, *row) for n, row in enumerate(rows)]
    )
    rows_by_id = collect_by_id(classify_urls(urls_df, urls_df))
    assert [
        (rows_by_id[n].verdict, rows_by_id[n].template)
        for n in range(len(unlabelled_cases))
    ] == list(unlabelled_cases.values())
    assert rows_by_id[0].n_labelled == 60 and 0.95 < rows_by_id[0].purity < 1


def test_applies_url_rules_and_handles_edge_case_rows(spark):
    expected = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/en/1": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "ftp://É.NET/fr/x://y\n": ("É.net", "/fr/x://y\n", "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://deep.org" + "/a" * 20_000: ("deep.org", "/a" * 20_000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(n, url, None) for n, url in enumerate(expected)]
    urls_df = create_local_df(
        spark,
        LABELLED_SCHEMA,
        [*rows, rows[0], (1, "a://smaller", True), (None, "http://x.org/", False)],
    )
    urls_df = with_conflicting_columns(urls_df, "host", "path", "verdict", "shape")
    rows_by_id = collect_by_id(
        classify_urls(urls_df, urls_df, URL_RULES, TreeSettings(levels=2))
    )
    assert {n: row[1:5] for n, row in rows_by_id.items()} == dict(
        enumerate(expected.values())
    )


def test_generates_weak_labels(spark):
    htmls = [
        "<p>plain words &amp; more</p>",
        "<p>BUY!! NOW!! $$$</p>",
        "<script>a || b</script>",
        None,
    ]
    pages = [(n, "http://a.org/", html) for n, html in enumerate(htmls)] + [
        (4, "http://a.net/es/", "fine")
    ]
    labels = dict(
        generate_weak_labels(
            create_local_df(spark, PAGES_SCHEMA, pages), URL_RULES
        ).collect()
    )
    assert labels == {0: False, 1: True, 2: None, 3: None, 4: True}


def test_sample_page_rule_results_match_sql(spark, small_lake):
    result_df = filter_urls(spark, small_lake)
    assert_no_python(result_df)
    rule_results_df = result_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_matches_sql(rule_results_df, URL_RULES_SQL, small_lake)


def test_handles_empty_input(spark):
    assert classify_urls(
        create_local_df(spark, LABELLED_SCHEMA), create_local_df(spark, LABELLED_SCHEMA)
    ).isEmpty()
