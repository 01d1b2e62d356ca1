"""Tests for main text extraction from HTML, using synthetic pages."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import queries
from forecourt.llm.extraction import extract_main_text, extract_page_text
from forecourt.sources.tables import create_local_dataframe
from tests.llm.support import read_table_rows
from tests.support import assert_same_rows

FIRST_PARAGRAPH = "The harbour opened in spring, and the boats came back. Nobody had expected so many."
SECOND_PARAGRAPH = (
    "By summer, the market had doubled; prices fell, and the town was glad of it."
)
BODY_HTML = f"""<p>{FIRST_PARAGRAPH}<h2><a href=#later>Later</a></h2><ul><li>cod<li>herring</ul><p>{SECOND_PARAGRAPH}</p>
    <blockquote><p>Fine</p></blockquote><table><tr><td>May<td>12<tr><td>June<td>31</table>"""
EXPECTED_TEXT = f"Harbour\n{FIRST_PARAGRAPH}\nLater\ncod\nherring\n{SECOND_PARAGRAPH}\nFine\nMay\n12\nJune\n31"
MENU_HTML = (
    "<ul>"
    + "<li><a href='/'>A long and wordy link, with commas.</a></li>" * 9
    + "</ul>"
)
COMMENT_HTML = f"<p>I disagree, strongly. {SECOND_PARAGRAPH} {FIRST_PARAGRAPH}</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>
        <header><h1>Harbour</h1></header>
        <div class="text">{BODY_HTML}<div class="ad">{COMMENT_HTML}</div></div>
        <footer>Filed under fish.</footer></article>
        <section id="comments"><article>{COMMENT_HTML * 5}</article></section></main>
        <aside>{COMMENT_HTML}</aside><footer>{COMMENT_HTML}</footer>""",
    "named divs": f"""<div class="page has-sidebar"><div id="header"><h1>Site</h1></div>
        <div class="cookie-notice">{COMMENT_HTML}</div>
        <div class="post"><h1>Harbour</h1><div class="entry">{BODY_HTML}</div></div>
        <div class="sidebar">{COMMENT_HTML * 4}</div><form>{COMMENT_HTML}<button>Send</button></form></div>""",
    "nameless divs": f"""<div class="a">{MENU_HTML}</div><div class="b"><h1>Harbour</h1>{BODY_HTML}</div>
        <div class="c">{"<div class='d'><p>Nice one, thanks a lot.</p></div>" * 30}</div>
        <div class="e">Made in 2020. All rights kept.</div>""",
    "nameless remarks beside an article": f"""<article><h1>Harbour</h1>{BODY_HTML}</article>
        <div>{COMMENT_HTML * 9}</div>""",
    "layout table": f"""<table><tr><td class="l">{MENU_HTML}</td><td class="m"><h1>Harbour</h1>{BODY_HTML}
        </td></tr></table><div>Made by hand.</div>""",
    "one big form": f"<form><div>{MENU_HTML}</div><div class='x'><h1>Harbour</h1>{BODY_HTML}</div></form>",
    "hidden parts": f"""<head><title>Tab</title><style>p>b{{}}</style></head>
        <ARTICLE><H1>Harbour</H1>
        <script>a = "</p><p>no, no."</script><!-- <p>no</p> --><p hidden>no</p><svg/>
        <div style="display: none">{COMMENT_HTML}</div><svg><text>no</text></svg>{BODY_HTML}""",
    "title in a named header": f"""<div class="x"><div class="post-header"><h1>Harbour</h1></div>
        <div class="post-body">{BODY_HTML}</div></div><div class="footer">{COMMENT_HTML}</div>""",
    "header element in a post": f"""<header><h1>Site</h1></header>
        <div class="post"><header><hgroup><h1>Harbour</h1></hgroup></header>{BODY_HTML}</div>""",
    "main by its role": f"<div>{COMMENT_HTML * 6}</div><div role='main'><h1>Harbour</h1>{BODY_HTML}</div>",
    "title of the second level": f"""<div><h1>Site</h1></div>
        <article><h2>Harbour</h2>{BODY_HTML}</article><section><h3>Views</h3>{COMMENT_HTML * 9}</section>""",
    "remarks as inner articles": f"""<article><h1>Harbour</h1>{BODY_HTML}
        <section>{f"<article>{COMMENT_HTML}</article>" * 3}</section></article>""",
    "teasers around the article": f"""<main><article><h2>Before</h2>{COMMENT_HTML}</article>
        <article><h1>Harbour</h1>{BODY_HTML}</article><article><h2>Next</h2>{COMMENT_HTML}</article></main>""",
    "inline adverts and hidden text": f"""<article><span class="ad"/>
        <h1>Har<span style="display:none">no <span>no</span> no</span>bour</h1>
        <a class="sponsored" href=x>Buy.</a><ins class="adsbygoogle">Buy.</ins><img class="ad">
        <p><span hidden>left open</p>{BODY_HTML}<video>This cannot be played.</video></article>""",
    "camel-case names": f"""<article><h1>Harbour</h1>{BODY_HTML}<div class="commentList">{COMMENT_HTML}</div>
        <div id="cookieBanner">{COMMENT_HTML}</div><div aria-hidden="true">{COMMENT_HTML}</div></article>""",
    "an article named like furniture": f"""<div class="layout-sidebar" aria-hidden="true">
        <article class="post comments-open"><h1>Harbour</h1>{BODY_HTML}</article>
        <div class="comments">{COMMENT_HTML * 9}</div></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == EXPECTED_TEXT


def test_handles_html_entities_whitespace_and_inline_tags():
    page = "<p title='a>b'> 1 < 2 &amp;\n\t<b>x</b>y&#33; &lt;p&gt; <a href=z>caf&eacute;</a>"
    assert extract_page_text(f"{page} <br>end") == "1 < 2 & xy! <p> café\nend"
    assert extract_page_text(f"&#{'9' * 5000}; &#xD800;") == "\ufffd \ufffd"


def test_preserves_comments_in_highlighted_code():
    assert (
        extract_page_text("<pre>x = 1 <span class='comment'># one</span></pre>")
        == "x = 1 # one"
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<a ",
        "<!--",
        "<p a='",
        "</p>",
        "<style",
        "<",
        "<li>",
        "<article>",
        "<span hidden>",
    ]
    + ["<header><h1>x</h1>"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert extract_page_text(
        f"<article><p>{FIRST_PARAGRAPH}</p>" + piece * 50_000
    ).startswith(FIRST_PARAGRAPH)


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(re.findall(r"<[^>]*>|[^<]+", "".join(LAYOUTS.values()))))
)
def test_malformed_html_produces_non_empty_normalized_lines(fragments):
    text = extract_page_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_preserves_edge_case_rows(spark):
    rows = [(1, None, "x"), (None, "", "x"), (2, MENU_HTML, "x")]
    rows += [(3, f"<p>{FIRST_PARAGRAPH}" * 20_000, "x")] * 2
    pages = create_local_dataframe(
        spark, rows, "page_id long, html string, text string"
    )
    expected = [
        (1, ""),
        (None, ""),
        (2, ""),
        *[(3, "\n".join([FIRST_PARAGRAPH] * 20_000))] * 2,
    ]
    assert_same_rows(extract_main_text(pages).drop("html"), expected)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_article_element_from_crawled_pages(spark, dealer_dir):
    expected = []
    for page in read_table_rows(dealer_dir, "pages"):
        fragments = re.split(
            "<[^>]+>", re.search("(?s)<article>.*</article>", page["html"])[0]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.extract_page_texts(spark, dealer_dir), expected)
