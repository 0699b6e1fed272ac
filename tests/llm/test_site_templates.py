"""Tests for main text extraction and site template removal. All pages and sites are synthetic."""

from collections import Counter

import pytest

from meterlake.llm.article import extract_article
from meterlake.llm.outline import parse_outline
from meterlake.llm.site_templates import extract_main_text
from tests.building import values
from tests.llm.corpora import make_sentence, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>a &amp;\n b&#233;<p><b>un</b>closed<br>line", "a & bé unclosed line"),
        (
            '<title>t</title><script>x = "</p>"</script><!-- <p>no --><p title="a > b">1 < 2',
            "1 < 2",
        ),
        (
            "<nav>Home</nav><article><h1>Title</h1><div class=ad>Buy</div><p>Body</article><footer>End",
            "Title Body",
        ),
        (
            "<main><h1>Title</h1><p>Body</p><section><h2>Comments</h2><p>First!</section></main>",
            "Title Body",
        ),
        (
            "<p>Shown</p><p hidden>not</p><form><p>Sign up</form><aside>More</aside>",
            "Shown",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deeply nested"),
    ],
)
def test_extracts_article_using_markup_only(html, text):
    assert extract_article(parse_outline(html), (), ()).text == text


def test_removes_unmarked_boilerplate_only_on_host_where_it_repeats(spark):
    boilerplate = make_sentence(100, 12)
    hosts = ["a.example"] * 5 + ["A.example:8080", "b.example"]
    pages = [
        (
            n,
            f"https://{host}/{n}",
            f"<div>{boilerplate}</div><div>{make_sentence(n, 40)}</div>",
        )
        for n, host in enumerate(hosts)
    ]
    actual = values(
        extract_main_text(spark.createDataFrame(pages, PAGE_SCHEMA)),
        "page_id",
        "text",
        "template_chars",
    )
    assert sorted(actual) == [
        *((n, make_sentence(n, 40), len(boilerplate)) for n in range(6)),
        (6, f"{boilerplate} {make_sentence(6, 40)}", 0),
    ]


@pytest.mark.parametrize("blocks", [1, 1200], ids=["small template", "large template"])
def test_removes_section_boilerplate_regardless_of_host_size(spark, blocks):
    block_texts = [make_sentence(-1 - n, 3).upper() for n in range(blocks)]
    section = "".join(f"<div>{text}</div>" for text in block_texts)
    pages = [
        (
            n,
            f"https://a.example/{n}",
            f"{section * (n < 25)}<div>{make_sentence(n, 40)}</div>",
        )
        for n in range(2000)
    ]
    pages += [
        pages[0],
        (2000, "https://b.example/", f"<div>{block_texts[0]}</div>"),
        (2001, None, "<p>no host"),
    ]
    expected = [
        (n, make_sentence(n, 40), sum(map(len, block_texts)) * (n < 25))
        for n in (0, *range(2000))
    ]
    actual = values(
        extract_main_text(spark.createDataFrame(pages, PAGE_SCHEMA)),
        "page_id",
        "text",
        "template_chars",
    )
    assert sorted(actual) == [
        *expected,
        (2000, block_texts[0], 0),
        (2001, "no host", 0),
    ]


def test_republished_article_is_not_treated_as_template(spark):
    article = f"<article><h1>Title</h1><p>{make_sentence(0, 40)}</p></article>"
    pages = [
        (n, f"https://a.example/{n}", f"<div class=ad>{n}</div>{article}")
        for n in range(8)
    ]
    assert (
        values(extract_main_text(spark.createDataFrame(pages, PAGE_SCHEMA)), "text")
        == [f"Title {make_sentence(0, 40)}"] * 8
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = make_sentence(0, 50_000)
    duplicate_page = (3, "https://a.example/", "<p>same")
    pages = [
        (1, None, None),
        (None, "no address", ""),
        (2, None, f"<p>{long_text}"),
        *[duplicate_page] * 6,
    ]
    result_df = extract_main_text(
        with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    )
    assert Counter(values(result_df, "page_id", "text")) == {
        (1, ""): 1,
        (None, ""): 1,
        (2, long_text): 1,
        (3, "same"): 6,
    }
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).isEmpty()
