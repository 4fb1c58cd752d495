"""Tests for HTML main text extraction. All pages are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.html_extraction import extract_main_text, main_text
from tests.llm.samples import with_clashing_columns
from tests.support import collect_rows

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower fields, the road and the old mill were under water."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, while the council, which had been warned twice, met in the school."
COMMENT_TEXT = (
    "I disagree, strongly, with this, that, and everything else, as I have said, again and again, for years. "
    * 3
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS = "".join(
    f'<li><a href="/{n}">Another story that you may like, number {n}</a></li>'
    for n in range(8)
)
FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a\thref> </a> <form> <nav> <h1> <![ <!-- < & x, y".split(
    " "
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><header><h1>Flood</h1></header>{BODY}"
    f"<footer>Filed under weather</footer></article><aside><p>{COMMENT_TEXT}</p></aside><footer>Imprint</footer>",
    "classes": f'<div id="header">Site</div><div class="cookie-notice"><p>{COMMENT_TEXT}</p></div>'
    f'<div class="wrap has-sidebar"><div class="post tag-ads"><h1>Flood</h1>{BODY}</div>'
    f'<div class="sideBar sidebar"><p>{COMMENT_TEXT}</p></div></div>',
    "long_comments": f"<div><h1>Flood</h1>{BODY}</div>"
    f'<section id="comments">{f"<div><p>{COMMENT_TEXT}</p></div>" * 90}</section>',
    "nested_comments": f'<article><h1>Flood</h1>{BODY}<div class="comment-list">'
    f"<article><p>{COMMENT_TEXT}</article></div></article>",
    "no_hints": f"<div><ul>{LINKS}</ul></div><div><h1>Flood</h1>{BODY}</div><div>Imprint and contact</div>",
    "siblings": f"<div><h1>Flood</h1><div><p>{FIRST_PARAGRAPH}</p></div><div>{LINKS}</div><div><p>{SECOND_PARAGRAPH}</p></div></div>",
    "sections": f"<article><h1>Flood</h1><section><div><p>{FIRST_PARAGRAPH}</div></section><section>{SECOND_PARAGRAPH}</section></article>",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td><h1>Flood</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
    "wrapped_in_a_form": f'<form><div class="menu">Home</div><div><h1>Flood</h1>{BODY}</div></form>',
    "inserts": f'<main><h1>Flood</h1><p>{FIRST_PARAGRAPH}<div class="ad">Buy, buy, buy</div><form><p>Your address, please</form>'
    f'<script>document.write("</p><p>no")</script><style>p{{}}</style><!-- <p>no</p> --><p hidden>no</p>'
    f'<p style="display: none">no</p><ul>{LINKS}</ul><p>{SECOND_PARAGRAPH}<span class="share">Share</span></main>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    page = f'<html><head><title>Flood - Site</title></head><body class="sidebar">{LAYOUTS[layout]}</body></html>'
    assert main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_handles_entities_inline_markup_lists_and_whitespace():
    page = "<article><p> Fish &amp;\n\tchips, &lt;b&gt; <b>caf</b>&#xE9; <a href=x>here</a>.<ul><li>One<li>Two</ul>End"
    assert main_text(page) == "Fish & chips, <b> café here.\nOne\nTwo\nEnd"


def test_selects_first_container_on_tie():
    assert (
        main_text(
            "<article><p>First, equally.</article><article><p>Other, equally.</article>"
        )
        == "First, equally."
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert main_text(f"<div>{f'<p>{FIRST_PARAGRAPH}' * 20_000}").count("\n") == 19_999
    assert (
        main_text("<div><b>" * 20_000 + FIRST_PARAGRAPH + "</i>" * 20_000)
        == FIRST_PARAGRAPH
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_returns_trimmed_non_empty_lines(parts):
    text = main_text("".join(parts))
    assert not text or all(line == line.strip() != "" for line in text.split("\n"))


def test_returns_non_null_text_for_every_row(spark):
    rows = [
        (1, BODY),
        (1, BODY),
        (2, None),
        (3, ""),
        (None, '<nav>Home</nav><div class="ad">Buy</div>'),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, "page_id int, html string")
    ).selectExpr("*", "0 AS text")
    extracted_df = extract_main_text(pages_df)
    assert (
        collect_rows(extracted_df.select("text"))
        == [(f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",)] * 2 + [("",)] * 3
    )
    assert (
        extracted_df.columns == pages_df.columns
        and extract_main_text(pages_df.filter("page_id < 0")).collect() == []
    )
