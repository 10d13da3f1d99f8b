"""Tests for boilerplate line removal and web page parsing."""

from __future__ import annotations

from collections import Counter

from ledgerwatch.llm import queries
from ledgerwatch.llm.line_dedup import drop_boilerplate_lines
from ledgerwatch.llm.markup import declared_language, url_host, visible_text
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_df, texts

PAGE_SCHEMA = "doc_id long, host string, text string"


def test_drops_only_lines_above_max_ratio_per_host(spark, no_broadcast):
    cases = [
        ((1, "a", "menu\none\n\n menu\r\nhalf"), "one\n\nhalf", 2),
        ((2, "a", "menu\n\nhalf\nhalf\nhalf"), "\nhalf\nhalf\nhalf", 1),
        ((3, "a", "menu"), "", 1),
        ((4, "a", "Menu\n"), "Menu\n", 0),
        ((5, "b", "menu"), "menu", 0),
        *(((doc_id, None, "menu"), "menu", 0) for doc_id in (6, 7)),
        *(((None, "c", f"ad\n{body}"), body, 1) for body in ("x", "y")),
        ((None, "c", "z\nad"), "z", 1),
    ]
    input_df = make_df(spark, [page for page, *_ in cases], PAGE_SCHEMA)
    result = drop_boilerplate_lines(input_df, max_ratio=0.5, min_pages=2)
    assert_same_rows(result, [(*page[:2], *expected) for page, *expected in cases])


def test_drops_all_lines_from_long_duplicate_pages(spark):
    page = (1, "a", "\n".join(map(str, range(60_000))))
    result = drop_boilerplate_lines(make_df(spark, [page] * 3, PAGE_SCHEMA))
    assert_same_rows(result, [(1, "a", "", 60_000)] * 3)


def test_query_matches_reference_implementation(spark, sample_dir):
    pages_df = queries.read_corpus_table(spark, sample_dir, "pages")
    pages = collect_rows(
        pages_df.select("page_id", url_host("url"), visible_text("html").alias("text"))
    )
    pages_per_host = Counter(host for _, host, _ in pages)
    pages_per_line = Counter(
        (host, line) for _, host, text in pages for line in set(text.split("\n"))
    )
    boilerplate = {
        key
        for key, count in pages_per_line.items()
        if count >= 3 and count / pages_per_host[key[0]] > 0.1
    }
    expected = []
    for page_id, host, text in pages:
        content_lines = [
            line for line in text.split("\n") if (host, line) not in boilerplate
        ]
        expected.append(
            (
                page_id,
                host,
                "\n".join(content_lines),
                text.count("\n") + 1 - len(content_lines),
            )
        )
    assert boilerplate
    assert_same_rows(queries.pages_without_boilerplate(spark, sample_dir), expected)


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = drop_boilerplate_lines(odd_docs, host_col="source")
    assert result.columns == odd_docs.columns
    assert_same_rows(result.drop("lines_dropped"), odd_docs.drop("lines_dropped"))
    assert result.filter("lines_dropped = 0").count() == 8
    assert drop_boilerplate_lines(no_docs, host_col="source").count() == 0


def assert_expression_results(spark, expression, cases: dict) -> None:
    result = texts(spark, list(cases)).select(
        "doc_id", expression("text").alias("read")
    )
    assert_same_rows(result, enumerate(cases.values()))


def test_extracts_visible_text(spark):
    cases = {
        '<P>a <b>b</b><br>c</p><script>x = "</p>"</script ><!-- <p>d -->e': "a b\nc\ne",
        "1 < 2 &amp;lt; &copy;&#65;&#x1F600;": "1 < 2 &lt; ©A😀",
        "&bogus; &#xD800; R&D &": "&bogus; &#xD800; R&D &",
        "shown" + "<script>" * 50_000: "shown",
        "": "",
        None: None,
    }
    assert_expression_results(spark, visible_text, cases)


def test_extracts_url_host_and_declared_language(spark):
    host_cases = {
        "HTTPS://user@WWW.Example.org.:8080/a?b=http://c": "www.example.org",
        "example.net/path@x": "example.net",
        "http://[::1]/": "[::1]",
        "/relative": None,
        None: None,
    }
    assert_expression_results(spark, url_host, host_cases)
    language_cases = {
        "<HTML dir=ltr LANG='pt-BR'>": "pt",
        '<html><p lang="de">': None,
        None: None,
    }
    assert_expression_results(spark, declared_language, language_cases)
