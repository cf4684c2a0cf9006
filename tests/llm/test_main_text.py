import html
import re

import pytest

from tests.llm.samples import table
from tests.support import assert_same_rows
from touchledger.llm.main_text import extract_main_text, main_text
from touchledger.llm.queries import page_main_texts, read_corpus

# The pages defined in this module are synthetic.
PROSE = (
    "The ferry to the island was late, and it is said that the fog had kept it. " * 3
).strip()
KEYWORDS = " ".join(["cheap ferry tickets island deals"] * 8)
LINKS = '<ul><li><a href="/a">Home</a><li><a href="/b">Timetable</a></ul>'


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"{LINKS}<p>{PROSE}<div>Or not.</div><p>{PROSE}{LINKS}",
            f"{PROSE} Or not. {PROSE}",
        ),
        (f"{LINKS}<div>Sign in</div>{LINKS}<p>{PROSE}", PROSE),
        (
            f"<div><p>{PROSE}<p>The end.</div><div>Print</div>{LINKS}",
            f"{PROSE} The end.",
        ),
        (f"{LINKS}<h2>Fog</h2><div><p>{PROSE}</div>", f"Fog {PROSE}"),
        (f"<p>{PROSE}<p>{KEYWORDS}<p>© {PROSE}", PROSE),
        (f'<p>{PROSE}<p><a href="/more">{PROSE}</a>', PROSE),
        (f"{LINKS}<p>{PROSE[:80]}</p>{LINKS}", PROSE[:80]),
        (
            f"<div><h1>Fog</h1><p>{PROSE}<p>{PROSE}</div><div>{PROSE}</div>",
            f"Fog {PROSE} {PROSE}",
        ),
        (f"<div><h1>Fog</h1></div><div><p>{PROSE}</div>", f"Fog {PROSE}"),
        (
            f"{LINKS}<div><h1>Deals</h1><p>{KEYWORDS}</div><div>Print</div>",
            f"Deals {KEYWORDS}",
        ),
        (LINKS, ""),
    ],
)
def test_classifies_blocks_without_semantic_markup(page, expected):
    assert main_text(page) == expected


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{PROSE}</{tag}>"
            for tag in ("aside", "footer", "form", "header", "nav")
        ),
        *(
            f'<div class="{name}">{PROSE}</div>'
            for name in ("ad", "cookie-notice", "mainSidebar")
        ),
        f'<section id="comments"><article><p>{PROSE}</article></section>',
        f'<div role="dialog">{PROSE}</div><p hidden>{PROSE}</p><!-- {PROSE} -->',
        f'<script>write("</p>{PROSE}")</script><style>p {{}}</style>',
        f'<video>{PROSE}</video><p style="DISPLAY: none">{PROSE}<p style=visibility:hidden>No</p>',
        f"<div><h3>3 Comments</h3><div><p>{PROSE}</div>{PROSE}</div>",
        LINKS,
    ],
)
def test_removes_boilerplate_inside_and_outside_article(furniture):
    page = f"{furniture}<article><p>First.{furniture}<p>{KEYWORDS}</article>{furniture}"
    wrappers = '<body class="nav-open"><div class="has-sidebar">'
    assert main_text(wrappers + page) == f"First. {KEYWORDS}"


@pytest.mark.parametrize(
    "story", ["article", "div", 'article class="post comments-open"']
)
@pytest.mark.parametrize(
    "wrapper", ["<form>", '<div class="content-sidebar-wrap"><form>']
)
def test_headline_ancestors_are_not_boilerplate(wrapper, story):
    boilerplate = f'<div class="sidebar"><p>{PROSE}</div><form><p>{PROSE}</form>'
    page = f"{wrapper}{LINKS}{boilerplate}<{story}><h1>Fog</h1><p>{PROSE}{boilerplate}"
    assert main_text(page) == f"Fog {PROSE}"


@pytest.mark.parametrize(
    "titled", ["<header>", '<div id="header">', '<div class="cookie-notice">']
)
def test_boilerplate_with_title_is_not_an_article(titled):
    assert main_text(f"{titled}<h1>Island News</h1><p>{PROSE}") == ""


def test_prefers_article_containing_headline():
    page = f"<main><article>{PROSE}</article><article><h1>Fog</h1>Late.</article><p>{PROSE}</main>"
    assert main_text(page) == "Fog Late."


@pytest.mark.parametrize(
    "page",
    [
        f"<table><tr><td class=menu>{LINKS}<td><h1>Fog</h1><p>{PROSE}</table>",
        f"<table><tr class=ad><td>{PROSE}<tr><td><h1>Fog</h1><p>{PROSE}</table>",
        f"<article><ul><li class=ad>Buy<ul><li>now</ul><li>Fog<li>{PROSE}</ul></article>",
        f"<article><header><div><h1>Fog</h1>By me</div></header><p>{PROSE}</article>",
        f"<main><h1>Fog</h1><p>{PROSE}<h2>Leave a Reply</h2><p>{PROSE}</main>",
        f"<h1>Fog</h1><p>{PROSE}<h2>Kommentare (2)</h2><p>{PROSE}",
    ],
)
def test_extracts_text_from_other_layouts(page):
    assert main_text(page) == f"Fog {PROSE}"


def test_keeps_headings_that_only_mention_comments():
    page = f"<article><h1>Comments</h1><h2>Comments on the fog</h2><p>{PROSE}</article>"
    assert main_text(page) == f"Comments Comments on the fog {PROSE}"


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = """<title>No</title></div>
        <article><header><h1> Caf&eacute;\n&amp; b<b>ar</h1>By me</header>
        <p><i>one<br>two&nbsp;&#128512;<span class="ad">Buy</span><p>1 &lt; 2 < 3</b></p><hr>end"""
    assert main_text(page) == "Café & bar one two 😀 1 < 2 < 3 end"


def test_handles_edge_case_rows(spark):
    deeply_nested_page = f"<article>{'<div><b>word ' * 30_000}"
    pages = [
        (1, None),
        (2, ""),
        (None, f"<p>{PROSE}"),
        (4, "<"),
        (4, "<"),
        (5, deeply_nested_page),
    ]
    expected = [
        (1, ""),
        (2, ""),
        (None, PROSE),
        (4, ""),
        (4, ""),
        (5, " ".join(["word"] * 30_000)),
    ]
    pages_df = table(spark, pages, "page_id long, html string, text string")
    assert_same_rows(extract_main_text(pages_df).select("page_id", "text"), expected)
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_exact_article_text_from_pages_table(spark, large_shop):
    expected = []
    for page_id, url, page in read_corpus(spark, large_shop, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_main_texts(spark, large_shop), expected)
