"""Tests for main text extraction from synthetic pages, with and without semantic markup."""

import html
import math
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rationcast.llm import queries
from rationcast.llm.dom import parse
from rationcast.llm.main_text import extract_main_text, main_text, measure
from tests.llm.corpus import collect_sorted_tuples, sort_null_safe, generate_prose

PARAGRAPHS = [" ".join(generate_prose(seed, 60).split()) for seed in range(6)]
ARTICLE_HTML = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{index}">Section {index}</a>' for index in range(12)
)


def blocks(page):
    return main_text(page).split("\n\n")


def test_density_and_density_sum_match_formula():
    nodes, _ = parse("<div><p>0123456789<a>link</a></p><p>012345</p></div>")
    body, div, link_paragraph, _, plain_paragraph = measure(nodes)
    assert (div.chars, div.tags, div.link_chars, div.link_tags) == (20, 3, 4, 1)
    base = math.log(20 / 16 * 4 + 4 / 20 * 20 + math.e)
    assert div.density == pytest.approx(20 / 3 * math.log(20 / 4 * 3 / 1, base))
    assert div.density_sum == pytest.approx(
        link_paragraph.density + plain_paragraph.density
    )
    assert body.peak is div


def test_density_finds_article_without_semantic_markup():
    page = f"""<div><ul>{NAV_LINKS_HTML}</ul></div><div>We use biscuits to improve this site.</div>
        <div><h1>Title</h1><div>{ARTICLE_HTML}<div><a href=x>Post</a> <a href=y>Print</a></div></div></div>
        <div><h3>More</h3><ul>{NAV_LINKS_HTML}</ul></div><div>All rights reserved by somebody.</div>"""
    assert blocks(page) == ["Title", *PARAGRAPHS]


def test_density_threshold_keeps_both_parts_of_split_article():
    first, second = (
        "".join(f"<p>{t}" for t in section)
        for section in (PARAGRAPHS[:4], PARAGRAPHS[4:])
    )
    page = f"<div>{first}</div><div><ul>{NAV_LINKS_HTML}</ul></div><div><div>{second}</div></div>"
    assert blocks(page) == PARAGRAPHS


def test_removes_marked_boilerplate_even_when_longer_than_article():
    page = f"""<!DOCTYPE html><head><title>Tab</title><style>p{{}}</style></head>
        <header><h1>Site</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><script>x="</p><p>"</script>
        <article><header><h1>Title</h1></header><p>Short.<div class="inlineAd">{ARTICLE_HTML}</div>
        <form><label>Name</label><input></form><p hidden>Unseen<p>End.
        <footer>Tags</footer></article>
        <section id="reader-comments"><article>{ARTICLE_HTML}</article></section><aside>{ARTICLE_HTML}</aside>
        <div role="dialog">{ARTICLE_HTML}</div><!-- <p>{ARTICLE_HTML} --><footer>{ARTICLE_HTML}</footer>"""
    assert blocks(page) == ["Title", "Short.", "End."]


def test_full_page_wrapper_is_not_boilerplate():
    page = f'<form><div class="sidebar-left"><h1>Title</h1>{ARTICLE_HTML}<p class=sidebar>x</div></form>'
    assert blocks(page) == ["Title", *PARAGRAPHS]


def test_descriptive_classes_and_ids_do_not_mark_content_as_boilerplate():
    page = f"""<main class="post has-comments"><header><h2 id="social-life">Life</h2></header>
        {ARTICLE_HTML}<pre>x = 1 <span class="comment"># one</span></pre></main>"""
    assert blocks(page) == ["Life", *PARAGRAPHS, "x = 1 # one"]


def test_preserves_block_order_and_strips_only_markup():
    page = """<article><h2>A &amp; B</h2><p><b>un</b>closed\n <i>tags<br>here<p>1 < 2&nbsp;&#x263A;
        <ul><li>one<li><a href="a>b">two</a></ul>loose text<blockquote><p>&lt;p&gt;</blockquote>
        <table><tr><td>left<td>right</table><p><a href=x>only a link</a></article>"""
    assert blocks(page) == [
        *("A & B", "unclosed tags here", "1 < 2 ☺", "one", "two", "loose text", "<p>"),
        *("left", "right", "only a link"),
    ]


def test_parses_pathological_pages_without_truncation():
    assert main_text("<div>" * 20_000 + "deep") == "deep"
    assert blocks("<article>" + "<p>same" * 20_000) == ["same"] * 20_000
    assert main_text("text" + '<a href="' * 20_001) == "text"
    assert main_text(f"&#{'9' * 5000};") == "\N{REPLACEMENT CHARACTER}"


TAGS = "p div a li ul td table b br article nav h1 script form body".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")] + [
    "x",
    " ",
    "<!--",
    "<![",
    "&",
]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25).map("".join))
def test_malformed_html_yields_trimmed_blocks_without_error(page):
    text = main_text(page)
    assert text == text.strip() and "<" not in text and "\n\n\n" not in text


def test_populates_text_for_every_row(spark):
    pages = [(1, None), (2, ""), (3, "plain"), (3, "plain"), (None, "<nav>menu</nav>")]
    pages_df = spark.createDataFrame(pages, "page_id long, html string").selectExpr(
        "*", "1 AS TEXT"
    )
    expected = [(*page, "plain" if page[0] == 3 else "") for page in pages]
    assert collect_sorted_tuples(extract_main_text(pages_df)) == sort_null_safe(
        expected
    )
    assert extract_main_text(pages_df.filter("page_id > 9")).collect() == []


def test_query_extracts_article_from_each_page(spark, sample_dir):
    expected = []
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        parts = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, parts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_tuples(
        queries.page_main_text(spark, sample_dir)
    ) == sort_null_safe(expected)
