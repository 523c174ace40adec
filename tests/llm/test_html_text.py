from __future__ import annotations

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import explain_plan, rows
from tests.llm.corpus import LONG_TEXT, read_sample_rows, table, with_clashes
from tillhouse.llm import jobs
from tillhouse.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    gaussian_smooth,
    extract_text_from_html,
)

# All pages here are synthetic test data.
PAGE_SCHEMA = "page_id bigint, url string, html string"
FIRST_PARAGRAPH = (
    "The river rose through the night and covered the lower meadows. " * 5
    + "Nobody slept."
)
SECOND_PARAGRAPH = (
    "By noon the water had gone back and the bridge was open again. " * 4
    + "All was well."
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>Then rain.</p><p>{SECOND_PARAGRAPH}</p><p>The end.</p>"
EXPECTED_TEXT = f"Flood\n{FIRST_PARAGRAPH}\nThen rain.\n{SECOND_PARAGRAPH}\nThe end."
NAV_LINKS_HTML = "<ul>" + "<li><a href='/x'>Another section</a></li>" * 8 + "</ul>"
COMMENT_TEXT = (
    "I live nearby and I can tell you that it was a good deal worse than that. " * 6
)
COMMENT_HTML = f"<article><p>A reader</p><p>{COMMENT_TEXT}</p></article>"
COMMENT_THREAD_HTML = f"<div id='comments'>{COMMENT_HTML * 5}</div>"
HTML_FRAGMENTS = "< > </ <![ <!-- <? &# ; <p> </p> <a> <div> </div> <nav> x".split()

LAYOUTS = {
    "semantic": f"<header><h1>Gazette</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"</article></main><aside><p>{COMMENT_TEXT}</p></aside><footer>All rights reserved</footer>",
    "named_divs": f"<body class='has-sidebar'><div id='cookieNotice'>{COMMENT_TEXT}</div><div>{ARTICLE_HTML}"
    f"</div><div class='post-comments'><article><p>{COMMENT_TEXT * 3}</p></article></div>",
    "no_hints": f"<div>{NAV_LINKS_HTML}</div><div><span>Buy two, pay for one</span></div><div>{ARTICLE_HTML}</div>"
    f"<div><div>Read more</div>{NAV_LINKS_HTML}</div><div><b>2024</b> <i>Gazette</i></div>",
    "meaningless_classes": f"<body><div class='x1'>{COMMENT_TEXT}</div><div class='x2'>"
    + ARTICLE_HTML.replace("</h1>", "</h1><div class='x3'>")
    + f"</div></div><div class='x4'>{f'<p>{COMMENT_TEXT}</p>' * 3}</div><div class='x5'>{COMMENT_TEXT}</div>",
    "cut_in_two": "<div class='part'>"
    + ARTICLE_HTML.replace(
        "rain.</p>", "rain.</p></div><div>Buy now</div><div class='part'>"
    ),
    "layout_table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td><b>Weather</b><br>Fair</table>",
    "one_form": f"<form><div class='menu'>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form>",
    "only_divs": f"<div>{NAV_LINKS_HTML}</div><div>{re.sub('h1>|p>', 'div>', ARTICLE_HTML)}</div><div>Legal</div>",
    "furniture_inside": "<article><header>"
    + ARTICLE_HTML.replace(
        "</h1>",
        f"</h1></header><div class='ad-slot'>{COMMENT_TEXT}</div>{NAV_LINKS_HTML}",
    )
    + f"<form><p>{COMMENT_TEXT}</p></form><p hidden>unseen<p style='display: none'>unseen</article>",
    "nested_replies": f"<article>{ARTICLE_HTML}<section>{COMMENT_HTML * 3}</section></article>",
    "replies_beside": f"<main><article>{ARTICLE_HTML}</article>{COMMENT_HTML * 3}</main>",
    "long_thread_in_main": f"<main><div>{ARTICLE_HTML}</div>{COMMENT_THREAD_HTML}</main>",
    "joined_names": f"<div><div id='cookiebar'>{COMMENT_TEXT}</div>{ARTICLE_HTML}"
    f"<ol class='commentlist'><li>{COMMENT_TEXT}</ol><div class='werbung'>{COMMENT_TEXT}</div></div>",
    "commentary": f"<div>{NAV_LINKS_HTML}</div><div class='commentary'>{ARTICLE_HTML}</div>{COMMENT_THREAD_HTML}",
    "topic_classes": f"<div class='post category-social tag-cookies'>{ARTICLE_HTML}</div>{COMMENT_THREAD_HTML}",
    "misleading_wrapper": f"<div class='content-sidebar-wrap'><article>{ARTICLE_HTML}</article></div>"
    + COMMENT_THREAD_HTML,
    "title_in_a_header": "<div class='site-header'>Gazette</div><div><div class='entry-header'>"
    + ARTICLE_HTML.replace("</h1>", "</h1></div>"),
    "header_of_main": "<main><header>"
    + ARTICLE_HTML.replace("</h1>", "</h1></header>"),
    "inline_advert": ARTICLE_HTML.replace(
        "rain.", "rain.<span class='ad'> Buy an umbrella</span>"
    ),
    "never_closed": "<title>Gazette</title><script>let end = '</p>';</script><style>p {}</style>"
    + ARTICLE_HTML.replace("</p>", "<!-- <p>unseen</p> -->"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_text_from_html(LAYOUTS[layout]) == EXPECTED_TEXT


def test_decodes_entities_and_collapses_whitespace():
    page = "<p> a&amp;b &lt;p&gt;\n\t caf&#233; <b>bo</b>ld&nbsp;&#x1F642; </p>"
    assert extract_text_from_html(page) == "a&b <p> café bold 🙂"


def test_smoothing_preserves_sum_and_threshold_separates_clusters():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 9.0, 0, 0, 0]), 1)
    assert smoothed.sum() == pytest.approx(9) and (smoothed == smoothed[::-1]).all()
    assert 3 < cluster_threshold(np.array([0, 1, 3, 80, 100, 2, 120.0])) < 80


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert "\n\n" not in extract_text_from_html("".join(fragments))


def test_handles_deep_nesting_and_oversized_character_references():
    assert (
        extract_text_from_html(
            "<div><b>" * 50_000 + FIRST_PARAGRAPH + "&#" + "9" * 5_000 + ";"
        )
        == FIRST_PARAGRAPH + "\ufffd"
    )


def test_extracts_exact_article_text_from_sample_pages(spark, folders):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read_sample_rows(folders["large_sample"], "pages", "page_id", "url", "html")
    result_df = jobs.extract_page_texts(spark, folders["large_sample"])
    articles = sorted(
        (page_id, url, extract_article(page)) for page_id, url, page in pages
    )
    assert rows(result_df) == [(*row, len(row[2])) for row in articles]
    assert "Exchange" not in explain_plan(result_df)


def test_returns_one_row_per_edge_case_page(spark):
    pages = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", f"<nav>{NAV_LINKS_HTML}</nav><footer>x</footer>"),
    ]
    pages += [(3, "u", "bare 🙂")] * 2 + [(4, "u", f"<p>{LONG_TEXT}")]
    result_df = extract_main_text(with_clashes(table(spark, pages, PAGE_SCHEMA)))
    expected_texts = ["", "", "", "bare 🙂", "bare 🙂", LONG_TEXT]
    assert rows(result_df) == [
        (*page[:2], text, len(text)) for page, text in zip(pages, expected_texts)
    ]
    assert extract_main_text(table(spark, [], PAGE_SCHEMA)).isEmpty()
