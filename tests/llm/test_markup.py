import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from touchledger.llm.main_text import main_text
from touchledger.llm.markup import EndTag, StartTag, tokenize_html

# Deliberately malformed HTML fragments for fuzzing.
FRAGMENTS = [
    *"<![ <![if <![foo]> <![CDATA[ ]]> <!-- --> <? <! </ < > ' \" = / &# &#x ; \0".split(
        " "
    ),
    *"<p> </p> <h1> </h2> <li> <td> <header> <article> <svg/> <script> </script>".split(),
    *("<a href=", "<div class=", " word ", "9" * 5000),
]


@pytest.mark.parametrize(
    ("html", "tokens"),
    [
        ("a < b <3 &lt;&#233;&#xE9;", ["a < b <3 <éé"]),
        ("<P ID=a id=b hidden>x</P >", [("p", {"id": "a", "hidden": ""}), "x", ("p",)]),
        (
            "<a title = 'x > \"y' href=/z/>t",
            [("a", {"title": 'x > "y', "href": "/z/"}), "t"],
        ),
        ("<i don't>x", [("i", {"don't": ""}), "x"]),
        ('<svg id="a"/>', [StartTag("svg", {"id": "a"}), EndTag("svg")]),
        ("<script>'<p></scripts>'</SCRIPT>x", [("script", {}), ("script",), "x"]),
        ("a<!-- <p> -->b<!-->c<![foo]>d<?xml?>e</>f", [*"abcdef"]),
        ("a<!-- never closed <p>b", ["a"]),
        ("<style>never closed", [("style", {})]),
        pytest.param(f"&#{'9' * 5000};&#{'0' * 5000}65;", ["�A"], id="long references"),
    ],
)
def test_tokenizes_html(html, tokens):
    assert list(tokenize_html(html)) == tokens


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=10).map("".join))
def test_trailing_malformed_markup_does_not_affect_article(malformed_html):
    assert (
        main_text(f"<article><h1>The story</h1></article>{malformed_html}")
        == "The story"
    )


@pytest.mark.parametrize(
    "unit", ["<a ", "<a b='", "<!--", "<![CDATA[", "</", "<", "<div>", "<li>"]
)
def test_unclosed_markup_takes_linear_time(unit):
    start_time = time.process_time()
    assert main_text(f"<article>The story</article>{unit * 100_000}") == "The story"
    assert time.process_time() - start_time < 10
