"""Test main-text extraction on synthetic HTML pages with known article content."""

import pytest

from tenura.llm.html_text import TextDensityConfig, with_main_text
from tenura.llm.tables import PAGES
from tenura.operators.relations import local_table
from tests.llm.corpus import (
    collect_sorted,
    sort_rows,
    random_text,
    with_conflicting_columns,
)

BLOCKS = [
    "A title",
    random_text(60, 1),
    "Ok.",
    "No.",
    "So.",
    "Hm.",
    random_text(70, 2),
    "The end.",
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(30)) + "</ul>"
)
BOILERPLATE_TEXT = random_text(25, 3)
HEAD = f'<!DOCTYPE html><html><head><title>{BOILERPLATE_TEXT}</title><style>p{{}}</style><script>var t="</p>";</script></head>'


def article_with_markup(markup):
    return ARTICLE_HTML.replace("<p>Ok.", f"{markup}<p>Ok.")


LAYOUTS = {
    "elements": f"""{HEAD}<body><header>{BOILERPLATE_TEXT}</header><nav>{LINKS}</nav><!-- <p>{BOILERPLATE_TEXT} --><article>{ARTICLE_HTML}
        <footer>{BOILERPLATE_TEXT}</footer></article><aside><article>{BOILERPLATE_TEXT}</article></aside><form><p>{BOILERPLATE_TEXT}</form>""",
    "names": f"""<body class="sidebar"><div class="layout has-sidebar"><div id="cookieNotice">{BOILERPLATE_TEXT}</div>
        <div class="entry">{article_with_markup(f'<div class="ad-slot">{BOILERPLATE_TEXT}</div><p hidden>{BOILERPLATE_TEXT}')}</div>
        <div id="comments"><article><p>{random_text(900, 4)}</p></article></div></div>""",
    "no hints": f"""<div><div>{LINKS}</div></div><div><div>{ARTICLE_HTML}</div></div>
        <div class="x"><div><div>{BOILERPLATE_TEXT}</div></div><div><div>Imprint</div></div></div>""",
    "parted": f"<div>{LINKS}</div><div>{article_with_markup('<div><div><div><img src=x></div></div></div>')}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>(c) Someone</table>",
    "wrapped in a form": f"<form><p>{BOILERPLATE_TEXT}</p><main>{ARTICLE_HTML}</main><button>Send</button></form>",
    "teasers": f"<main><article>{ARTICLE_HTML}</article><article><p>{BOILERPLATE_TEXT}</article><div>{BOILERPLATE_TEXT}</div></main>",
    "a teaser is the only article": f"<div><div>{ARTICLE_HTML}</div></div><div><article><p>{BOILERPLATE_TEXT}</article></div>",
    "unclosed": f"<div class=ad>{BOILERPLATE_TEXT}</div><article>{ARTICLE_HTML.replace('</p>', '<br>').replace('<p>', '<p><b>')}",
    "line breaks": f"<div>{LINKS}</div><div>{'<br> <BR/>'.join(BLOCKS)}</div>",
    "anchored sections": f"<div><section id=one>{article_with_markup('</section><section id=two>')}</section></div>",
    "nested replies": f"<article>{ARTICLE_HTML}<section><article><p>{BOILERPLATE_TEXT}</article></section></article>",
    "wrapped in an article": f"<article>{ARTICLE_HTML.replace('</h1>', '</h1><article>')}</article></article>",
    "nameless comments": f"""<div>{ARTICLE_HTML.replace("</h1>", "</h1><div>")}</div></div><div><div>{BOILERPLATE_TEXT}</div></div>""",
    "links in the article": f"<article>{article_with_markup(LINKS)}</article>",
    "tagged article": f'<article class="post category-social tag-advertising">{ARTICLE_HTML}</article>',
    "titled": f'<div class="post"><div class="post-header">{ARTICLE_HTML.replace("</h1>", "</h1></div>")}</div><p class=nav>x',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert TextDensityConfig().main_text(LAYOUTS[layout]) == "\n\n".join(BLOCKS)


def test_decodes_html_entities_once_and_collapses_whitespace():
    page = """<P title="a > b">caf&eacute;&nbsp; &amp;lt; <i>in</i>line\n 1 < 2<br>and <a href=x>a link</a> &#x1F600;"""
    assert TextDensityConfig().main_text(page) == "café &lt; inline 1 < 2 and a link 😀"


def test_extraction_handles_edge_case_pages(spark):
    long_blocks = [f"Block {n}." for n in range(50_000)]
    cases = [
        *[
            (None, ""),
            ("", ""),
            ("plain text", "plain text"),
            ("plain text", "plain text"),
        ],
        (
            f"{HEAD}<nav>{LINKS}</nav><div class=ad>{BOILERPLATE_TEXT}</div><article></article><footer>{BOILERPLATE_TEXT}</footer>",
            "",
        ),
        ("<div>" * 50_000 + "deep" + "</span>" * 50_000 + '<a b="' * 50_000, "deep"),
        ("<p>before<script>never closed <p>text", "before"),
        ("<p>".join(long_blocks), "\n\n".join(long_blocks)),
    ]
    pages_df = local_table(
        spark, [(None, None, html) for html, _ in cases], PAGES.ddl
    ).selectExpr("*", "1 AS text")
    assert collect_sorted(
        with_main_text(with_conflicting_columns(pages_df)), "html", "text"
    ) == sort_rows(cases)
    assert with_main_text(pages_df.limit(0)).collect() == []
