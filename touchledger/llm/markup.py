"""Single-pass HTML tokenizer that never fails on malformed input.

Malformed markup is handled as the HTML standard specifies: an unknown declaration is a comment up
to the next ``>``, and an unclosed tag, comment or script runs to the end of the page. The patterns
avoid backtracking, so runtime is linear in the size of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?:
        (?P<closing>/?) (?P<tag>[A-Za-z][^\s/>]*+)
        (?P<attributes>(?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )?+ )*+) >?
      | !-- (?: -?> | .*? (?: --!?> | \Z ) )
      | [!?/] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
# Truncate to eight digits, already outside the Unicode range, as int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")


class StartTag(NamedTuple):
    name: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    name: str


def tokenize_html(html: str) -> Iterator[StartTag | EndTag | str]:
    """Yield the page's tags, with lowercased names, and the decoded text between them.

    ``<tag/>`` yields both a start and an end tag. Comments, declarations and the content of
    ``script``, ``style`` and ``textarea`` elements are skipped.
    """
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield _decode_entities(html[position : markup.start()])
        position = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        if markup["closing"]:
            yield EndTag(tag)
            continue
        attributes, is_self_closing = _parse_attributes(markup["attributes"])
        yield StartTag(tag, attributes)
        if is_self_closing:
            yield EndTag(tag)
        elif tag in _RAW_TEXT_END:
            end = _RAW_TEXT_END[tag].search(html, position)
            position = end.start() if end else len(html)
    if position < len(html):
        yield _decode_entities(html[position:])


def _parse_attributes(text: str) -> tuple[dict[str, str], bool]:
    """Return the first value of each attribute and whether the tag is self-closing.

    A trailing slash that belongs to an attribute value does not close the tag.
    """
    attributes: dict[str, str] = {}
    end = 0
    for attribute in _ATTRIBUTE.finditer(text):
        name, *value_groups = attribute.groups("")
        attributes.setdefault(name.lower(), "".join(value_groups))
        end = attribute.end()
    return attributes, text.endswith("/", end)


def _decode_entities(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
