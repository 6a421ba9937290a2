"""Tests for extracting the main content from HTML pages."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from batchyard.llm import queries
from batchyard.llm.html_text import find_dense_spans, extract_page_text
from batchyard.sources.tables import load_table
from tests.llm.corpus import random_prose
from tests.support import to_multiset, collect_rows

BLOCKS = [
    "A title",
    random_prose(1, 60),
    "Short.",
    "Yes.",
    "No.",
    "Well.",
    random_prose(2, 40),
    "The end.",
]
STORY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>\n" for block in BLOCKS[1:])
NAV_LINKS = "<ul>" + '<li><a href="/x">Elsewhere</a>' * 6 + "</ul>"
BOILERPLATE = f"<p>{random_prose(3, 200)}</p>"
TEASER = f"<section><article><p>{random_prose(4, 15)}</p></article></section>"
ADVERT = "<div class=ad><p>Buy</p></div>"
GAPS = {
    "advert": ADVERT,
    "wrapped adverts": f"<div>{ADVERT}</div>" * 3,
    "layout": "</div></div><div><div>",
}

LAYOUTS = {
    "elements": f"<header>Site</header><nav>{NAV_LINKS}</nav><article>{STORY}</article>"
    f"<aside>{BOILERPLATE}</aside><form>{BOILERPLATE}</form><footer>{BOILERPLATE}</footer>",
    "classes": f'<div class="cookie-notice">{BOILERPLATE}</div><div class="page has-sidebar">{STORY}'
    f'<div id="readerComments"><article>{BOILERPLATE}</article></div></div>',
    "no hints": f"<div><div>Our site</div>{NAV_LINKS}</div><div><div>{STORY}</div></div>"
    f"<div><div>Buy our socks, they are warm.</div></div><div>{NAV_LINKS}<p>Imprint</p></div>",
    "main part": f"<div>{BOILERPLATE}</div><div role=main>{STORY}<p hidden>Unseen</div>",
    "inside a form": f"<form action=/><nav>{NAV_LINKS}</nav><main>{STORY}</main></form>",
    "advert within": "<article>"
    + STORY.replace("<p>No.", '<div><div><div class="ad">Buy</div></div></div><p>No.')
    + "<footer>Posted in Socks</footer></article>",
    "wrapped main": f'<h1>Site</h1><div class="content-sidebar header-fixed"><main>{STORY}'
    f'<div class="ad">{BOILERPLATE}</div></main><div>{BOILERPLATE}</div></div>',
    "wrapped article": f'<div class="sidebar-right"><article class="post social">{STORY}'
    f'</article><div class="comments"><article><h1>Reply</h1>{BOILERPLATE}</article></div></div>',
    "teaser first": f'<div class="related"><article><h1>Also</h1>{BOILERPLATE}</article></div>'
    f"<div>{STORY}</div>",
    "state in a class": f'<div class="menu-open"><div class="menu">{BOILERPLATE}</div>{STORY}</div>',
    "never closed": f"<title>Tab</title><style>p>a{{}}</style><article>{STORY}<!-- <p>draft",
    "teaser beside main": f"<main>{STORY}</main>{TEASER}",
    "teaser in main": f"<main>{TEASER}{STORY}{TEASER}</main>",
    "teaser beside an unmarked story": f"<div>{STORY}</div>{TEASER}",
    "teaser beside an article": f"<article>{STORY}</article>{TEASER}",
    "teaser with a headline": f"<article><h1>Also</h1><p>Read this</article><div>{STORY}</div>",
    "links in main": f"<main>{NAV_LINKS}{STORY}<h2>More</h2>{NAV_LINKS}</main>",
    "links within": "<article>"
    + STORY.replace("<p>The end", f"{NAV_LINKS}<p>The end")
    + "</article>",
    "main without the story": f"<main><p>Welcome</p></main><div>{STORY}</div>",
    "headline above the article": STORY.replace("</h1>", "</h1><article>")
    + "</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(
        f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}"
    ) == "\n".join(BLOCKS)


def test_text_density_also_applies_to_pages_with_semantic_tags():
    assert extract_page_text(f"<main>{LAYOUTS['no hints']}</main>") == "\n".join(BLOCKS)
    assert "Elsewhere" in extract_page_text(LAYOUTS["links within"], window=7)
    assert extract_page_text(LAYOUTS["teaser beside main"], surge_chars=20).endswith(
        random_prose(4, 15)
    )


def test_keeps_short_entries_and_linked_table_cells_in_articles():
    entries = [random_prose(5, 200), "Half time.", random_prose(6, 20)]
    page = "".join(f"<article><p>{entry}</p></article>" for entry in entries)
    assert extract_page_text(page).splitlines() == entries
    cells = "".join(f'<td><a href="/x">{cell}</a>' for cell in "abc")
    assert extract_page_text(f"<article>{STORY}<table><tr>{cells}").splitlines() == [
        *BLOCKS,
        *"abc",
    ]


def test_removes_inline_ad_from_content_without_article_tag():
    assert extract_page_text(
        LAYOUTS["advert within"].replace("article>", "div>")
    ) == "\n".join(BLOCKS)


@pytest.mark.parametrize("gap", GAPS)
@pytest.mark.parametrize("wrapper", ["div", "main", "article"])
def test_keeps_paragraphs_separated_by_markup(wrapper, gap):
    paragraphs = ["A lead.", random_prose(5, 200), random_prose(6, 50), "The end."]
    content = GAPS[gap].join(
        ["<h1>Title</h1>", *(f"<p>{text}</p>" for text in paragraphs)]
    )
    assert extract_page_text(f"<{wrapper}><div><div>{content}").splitlines() == [
        "Title",
        *paragraphs,
    ]


@pytest.mark.parametrize("gap", [*GAPS.values(), NAV_LINKS], ids=[*GAPS, "links"])
def test_keeps_lower_density_spans_on_both_sides_of_dense_span(gap):
    texts = [
        random_prose(5, 15),
        random_prose(6, 200),
        random_prose(7, 50),
        random_prose(8, 15),
    ]
    content = gap.join(["<h1>Title</h1>", *(f"<div>{text}</div>" for text in texts)])
    assert extract_page_text(f"<div><div>{content}").splitlines() == ["Title", *texts]


def test_keeps_short_span_within_main_content():
    texts = [random_prose(5, 200), "Yes.", random_prose(6, 15)]
    page = "".join(f"<div><div>{text}</div></div>" for text in texts)
    assert extract_page_text(page).splitlines() == texts


def test_dense_spans_are_bounded_by_density_rises_and_drops():
    lengths = [9, 0, 0, 0, 5, 80, 0, 0, 60, 2, 0, 0, 0, 12, 0, 0, 0, 70]
    assert list(find_dense_spans(lengths, 3, 400)) == [range(4, 10), range(17, 18)]


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("plain", "plain"),
        (f"<nav>{NAV_LINKS}</nav>{NAV_LINKS}", ""),
        (
            "<p> a \n\t b&nbsp;&amp;lt; &#233;&#x41; &lt;b&gt; 1 < 2</p>",
            "a b &lt; éA <b> 1 < 2",
        ),
        ("<P>in<b>line</b><BR/>next<li>item", "inline\nnext\nitem"),
        ('<p title="a>b">x<script>var t="</p><p>no";</script>y</span></p>', "xy"),
        ("<article><header><h1>Head</h1><p>By me</p></header>Body", "Head\nBody"),
        ('<article><p>See</p><p><a href="/">this</a></p></article>', "See\nthis"),
        ("<aside><article><h1>Also</h1>Read this</article></aside>", ""),
        ("<div hidden><main>Unseen</main></div>", ""),
        ("<article class=social><header><h1>Head</h1>By me</header>Body", "Head\nBody"),
        (
            "<main><h1>T</h1><p>long story</p></main><article><p>Teaser</article>",
            "T\nlong story",
        ),
        ("<p class=ad>Buy<p>Read<svg/> on", "Read on"),
    ],
)
def test_extracts_text_from_small_pages(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize(
    "unit", ["<div>", "<a b='", "<!--", "</p>", "<", '<i x="y', "<script>"]
)
def test_parses_pathological_markup_in_linear_time(unit):
    assert extract_page_text("<p>Kept</p>" + unit * 100_000).startswith("Kept")


def test_handles_long_pages_and_long_character_references():
    assert extract_page_text("<p>word</p>" * 100_000).count("word") == 100_000
    assert extract_page_text(f"&#{'0' * 5_000}65;&#{'9' * 5_000};") == "A�"


@given(
    st.lists(
        st.sampled_from([*"<>/ \n\"'=&;!-x", "p", "div", "nav", "article", "script"])
    )
)
def test_output_lines_are_nonempty_and_whitespace_normalized(fragments):
    for line in extract_page_text("".join(fragments)).splitlines():
        assert line == " ".join(line.split()) != ""


def test_page_texts_query_returns_article_text(spark, larger_sample):
    def build_expected_row(page_id, url, page):
        blocks = re.split(
            "</?(?:h1|p|b|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = [" ".join(html.unescape(block).split()) for block in blocks]
        text = "\n".join(filter(None, lines))
        return page_id, url, text, len(text)

    pages = collect_rows(load_table(spark, larger_sample.path, "pages"))
    result_df = queries.page_texts(spark, larger_sample.path)
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(*row) for row in pages
    )
