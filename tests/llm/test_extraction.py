"""Tests for main text extraction, using synthetic HTML pages."""

import time

import pytest

from odowatch.llm.containers import Layout
from odowatch.llm.extraction import extract_main_text
from tests.llm.corpus import (
    TextGenerator,
    collect_by_id,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"

HTML_WITH_BOILERPLATE = """<!DOCTYPE html><html><head><title>Tab</title><style>p {color: red}</style>
<script>var end = "</p>"; if (a < b) go()</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div id="cookie-notice">We use cookies for many things that take long to explain.</div>
<div class="page with-sidebar"><main><article class="post post-17 category-ads">
  <header><h1>The &amp; title</h1><span>by someone</span></header>
  <p>One   <b>bo</b>ld
     line&nbsp;&#233;&#x41; &lt;p&gt;<p>Second<br>third
  <div class="ad-slot">Buy this</div><!-- <p>gone</p> -->
  <ul><li>first item<li><a href="x>y">linked item</a></ul>
  <p hidden>unseen</p><form><label>Mail</label><input name=a></form>
  <h2 id="related-work">Related work</h2><table><tr><td>cell<td>other</table>
  <ul><li><a href=/a/>Mail it</a><li><a href=/b/>Print it</a><li><a href=/c/>Post it</a></ul>
  <section id="comments"><article><p>{comment}</p></article></section>
</article></main><aside>More to read</aside></div><footer>&copy; Site</footer></body></html>"""


def extract_single_page(html):
    layout = Layout(html)
    return layout.text(layout.main_containers())


def test_removes_boilerplate_and_keeps_article():
    assert extract_single_page(
        HTML_WITH_BOILERPLATE.replace("{comment}", "I disagree at length. " * 200)
    ).split("\n") == [
        "The & title",
        "One bold line éA <p>",
        "Second",
        "third",
        "first item",
        "linked item",
        "Related work",
        "cell",
        "other",
    ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain < text & more", "plain < text & more"),
        ("<nav>menu</nav><article></article><footer>end</footer>", ""),
        ("</div></p><P>one</b><DIV>two", "one\ntwo"),
        ("<p>cut off <a href='x", "cut off"),
        ("<p>kept</p><script>never closed <p>gone", "kept"),
        (
            "<form><div id=menu>m</div><div id=content><h1>T</h1><p>all</p></div></form>",
            "T\nall",
        ),
        (
            "<div><section><p>a long first part</section><section><p>b</section>",
            "a long first part\nb",
        ),
        ("<p>a&#" + "9" * 5000 + ";b", "a\ufffdb"),
    ],
)
def test_handles_edge_case_markup(html, text):
    assert extract_single_page(html) == text


@pytest.mark.parametrize(
    "piece", ["<div>", "<b></i>", "<a x='", "<!--", "<script ", "<li><ul>"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_single_page("<p>text" + piece * 50_000)
    assert time.process_time() - start_time < 5


@pytest.mark.usefixtures("without_broadcasts")
def test_host_statistics_correct_single_page_extraction_errors(spark):
    generator = TextGenerator(1)
    articles = [generator.text(5 if page_id < 2 else 200) for page_id in range(12)]

    def build_page(page_id):
        sidebar = f"<p>{generator.text(60)}"
        article = f"<p>{articles[page_id]}"
        if page_id >= 9:
            return f"<table><tr><td class=l>{sidebar}<td class=r>{article}</table>"
        notice = "<div class=k3>Our terms have changed.</div>"
        return f"<div class=k1>{sidebar}</div><div class='k2 item-{page_id}'>{article}{notice}</div>"

    rows = [
        (page_id, f"https://News.example/{page_id}", build_page(page_id))
        for page_id in range(12)
    ]
    assert extract_single_page(rows[0][2]) != articles[0]
    actual = collect_by_id(
        extract_main_text(table(spark, PAGE_SCHEMA, rows)), "page_id"
    )
    assert [actual[page_id]["text"] for page_id in range(12)] == articles


@pytest.mark.usefixtures("without_broadcasts")
def test_detects_main_container_and_template_for_every_host_layout(spark):
    generator = TextGenerator(2)
    rows, articles = [], []
    for layout_id in range(50):
        for length in (0, 5, 200, 200, 200, 200):
            articles.append(generator.text(length))
            notice = "<div class=k3>Our terms have changed.</div>" if length else ""
            sidebar = f"<div class=k1><p>{generator.text(60)}</div>"
            html = f"{sidebar}<div class=v{layout_id}><p>{articles[-1]}{notice}</div>"
            rows.append(
                (
                    len(rows),
                    "https://news.example/",
                    f"<div class=w{layout_id}>{html}</div>",
                )
            )
    short_article_html = rows[1][2]
    rows.append((-1, "https://other.example/", short_article_html))
    actual = collect_by_id(
        extract_main_text(table(spark, PAGE_SCHEMA, rows)), "page_id"
    )
    assert [
        n for n, article in enumerate(articles) if actual[n]["text"] != article
    ] == []
    assert actual[-1]["text"] == extract_single_page(short_article_html) != articles[1]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, None),
        (2, "no scheme", "<p>alone"),
        (3, "http://a.example", f"<article>{long_text}</article>"),
        *[(None, "http://b.example", "<div class=x><p>copied</div>")] * 9,
    ]
    pages = with_conflicting_columns(
        table(spark, PAGE_SCHEMA, rows), "TEXT", "paths", "host", "path", "paths_key"
    )
    result = extract_main_text(pages)
    texts = {
        page_id: row["text"]
        for page_id, row in collect_by_id(result, "page_id").items()
    }
    assert texts == {1: "", 2: "alone", 3: long_text.strip(), None: "copied"}
    assert result.count() == 12 and preserves_conflicting_columns(
        result, "paths", "host", "path", "paths_key"
    )
