"""Extract the main text of web pages with two-pass, rule-based block classification.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first
pass classifies each block independently by length, link density and stop-word density. The second
pass labels the undecided blocks from their nearest decided neighbours.

Semantic markup is used where available. Navigation, adverts, comments and the like are boilerplate
even when they read like prose. If a page marks up its article, everything outside it is dropped,
and blocks inside it with few stop words (tables, listings, other languages) are left undecided
rather than rejected. Otherwise the headline determines which part of the page to keep. If no text
remains because a form or a class like "content-sidebar-wrap" encloses the headline, the page is
parsed again with that element treated as a layout wrapper. A subheading like "3 Comments" marks
the rest of its parent element as boilerplate.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from touchledger.llm.batches import map_texts
from touchledger.llm.markup import EndTag, StartTag, tokenize_html

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all an and are as at be been but by can for from had has have he her his i if in
    is it its not of on or our she so that the their there they this to was we were when which who
    will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat im ist
    mit nach nicht sich sie sind und von war wie wir wird zu
    au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas pour que qui se
    son sont sur un une vous
    al como con del el las lo los más no para pero por su sus una y
    """.split())

# HTML tags grouped by their role in extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article div main section".split())
_BLOCK_TAGS = (
    _BOILERPLATE_TAGS
    | _HEADING_TAGS
    | _CONTAINER_TAGS
    | frozenset(
        "address blockquote body caption center dd details dl dt fieldset figcaption figure hr li ol p "
        "pre summary table td th tr ul".split()
    )
)
# Start tags that implicitly close an open sibling, and the list and table tags that scope this.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "tr": ("tr",),
    **dict.fromkeys(["dd", "dt"], ("dd", "dt")),
    **dict.fromkeys(["td", "th"], ("td", "th")),
}
_SCOPE_TAGS = frozenset("dl menu ol table ul".split())
# ARIA roles, and words in class names and ids, that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog navigation search".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related share sidebar social sponsor sponsored subscribe widget
    """.split())
# Classes like "has-sidebar" or "tag-social" are modifiers and do not indicate boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# A heading inside these elements is a site or message title, so they never count as wrappers.
_TITLED_BOILERPLATE_WORDS = frozenset(
    "banner consent cookie cookies header masthead modal popup".split()
)
# Headings that start a comments section in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader |readers' )?(?:comments?|kommentare?|commentaires?|comentarios?)"
    r"(?: \(\d+\))?:?|\d+ (?:replies|responses)|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.IGNORECASE
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    max_link_density: float = 0.33
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    rules: BlockThresholds = BlockThresholds(),
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add each page's main text as ``text_col``, replacing any existing column of that name.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with a single space. Null or empty HTML and pages with no main text produce an empty string.
    Malformed markup is parsed as in a browser (see ``markup``). Rows are processed independently
    with no shuffle, so duplicate rows and nulls in other columns pass through.
    """
    extract_batch = partial(map, partial(main_text, rules=rules))
    return pages.withColumn(text_col, map_texts(extract_batch, "string", html_col))


def main_text(html: str, rules: BlockThresholds = BlockThresholds()) -> str:
    """Extract the main text of a single page."""
    page = _ParsedPage(html)
    text = _extract_page_text(page, rules)
    return (
        _extract_page_text(_ParsedPage(html, page.wrappers), rules)
        if not text and page.wrappers
        else text
    )


def _extract_page_text(page: _ParsedPage, rules: BlockThresholds) -> str:
    blocks = [block for block in page.blocks if block.element.zone is _Zone.ARTICLE]
    if headline_article := next(
        (b.element.article for b in blocks if b.element.block == "h1"), 0
    ):
        blocks = [
            block for block in blocks if block.element.article == headline_article
        ]
    labels = [_classify_block(block, rules, in_article=True) for block in blocks]
    if not (has_article := any(label is not _Label.BAD for label in labels)):
        blocks, labels = page.blocks, _classify_unmarked_page(page, rules)
    keep_mask = _select_blocks_by_context(blocks, labels, has_article)
    return " ".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


class _Zone(Enum):
    PAGE = auto()
    ARTICLE = auto()
    FURNITURE = auto()
    UNSEEN = auto()


class _Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    SHORT = auto()


class _Element(NamedTuple):
    """An open element with its innermost block tag.

    ``container`` is the id of the innermost container and ``article`` that of the outermost
    article. ``suspect`` is the id of the innermost candidate wrapper: an element that looks like
    boilerplate but might wrap the article. An id of 0 means none.
    """

    tag: str
    zone: _Zone
    block: str
    container: int
    article: int
    in_link: bool
    suspect: int


class _Block(NamedTuple):
    text: str
    link_density: float
    element: _Element


def _classify_block(block: _Block, rules: BlockThresholds, in_article: bool) -> _Label:
    if block.element.zone is _Zone.FURNITURE:
        return _Label.BAD
    if block.link_density > rules.max_link_density:
        is_prose = block.element.block in ("p", "h1")
        return _Label.SHORT if in_article and is_prose else _Label.BAD
    if "©" in block.text and not in_article:
        return _Label.BAD
    if len(block.text) < rules.short_length:
        return _Label.SHORT
    words = _WORD.findall(block.text.lower())
    density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if density >= rules.many_stop_words and len(block.text) >= rules.long_length:
        return _Label.GOOD
    return (
        _Label.NEARLY_GOOD
        if in_article or density >= rules.few_stop_words
        else _Label.BAD
    )


def _classify_unmarked_page(page: _ParsedPage, rules: BlockThresholds) -> list[_Label]:
    """Label the blocks of a page that has no article markup.

    Paragraphs in the headline's container are classified as article content. Blocks outside the
    smallest container holding the headline and at least half of the page's prose are labelled bad.
    """
    elements = [block.element for block in page.blocks]
    h1_container = next(
        (e.container for e in elements if e.block == "h1" and e.zone is _Zone.PAGE), 0
    )
    labels = [
        _classify_block(
            block,
            rules,
            element.block == "p" and element.container == h1_container != 0,
        )
        for block, element in zip(page.blocks, elements)
    ]
    prose_chars = [0] * len(page.parents)
    for block, label in zip(page.blocks, labels):
        if label in (_Label.GOOD, _Label.NEARLY_GOOD):
            prose_chars[block.element.container] += len(block.text)
    for container in range(len(prose_chars) - 1, 0, -1):
        prose_chars[page.parents[container]] += prose_chars[container]

    root = h1_container
    while 2 * prose_chars[root] < prose_chars[0]:
        root = page.parents[root]
    # Containers are numbered in pre-order, so the subtree under root has contiguous ids.
    end = next(
        (c for c in range(root + 1, len(prose_chars)) if page.parents[c] < root),
        len(prose_chars),
    )
    in_subtree = (root <= element.container < end for element in elements)
    return [
        label if is_inside else _Label.BAD
        for label, is_inside in zip(labels, in_subtree)
    ]


def _select_blocks_by_context(
    blocks: Sequence[_Block], labels: Sequence[_Label], has_article: bool
) -> list[bool]:
    """Return a mask of blocks to keep, resolving undecided blocks from their neighbours.

    The boundaries of a marked-up article count as good neighbours, and page boundaries as bad. One
    good neighbour is enough if the block is nearly good, is inside an article, shares a container
    with that neighbour, or is a heading that precedes it. Any other short block needs two.
    """
    if _Label.GOOD not in labels:
        labels = [
            _Label.GOOD if label is _Label.NEARLY_GOOD else label for label in labels
        ]
    decided = [
        i if label in (_Label.GOOD, _Label.BAD) else None
        for i, label in enumerate(labels)
    ]

    def forward_fill(indices: list[int | None]) -> list[int | None]:
        return list(
            accumulate(indices, lambda last, index: last if index is None else index)
        )

    def is_good(index: int | None) -> bool:
        return has_article if index is None else labels[index] is _Label.GOOD

    def should_keep(
        block: _Block, label: _Label, prev_index: int | None, next_index: int | None
    ) -> bool:
        good_neighbours = [
            index for index in (prev_index, next_index) if is_good(index)
        ]
        if len(good_neighbours) != 1:
            return bool(good_neighbours)
        return (
            has_article
            or label is _Label.NEARLY_GOOD
            or blocks[good_neighbours[0]].element.container == block.element.container
            or (
                good_neighbours == [next_index] and block.element.block in _HEADING_TAGS
            )
        )

    return list(
        map(
            should_keep,
            blocks,
            labels,
            forward_fill(decided),
            forward_fill(decided[::-1])[::-1],
        )
    )


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: _Zone) -> _Zone:
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
        attributes.get("style", "")
    )
    if parent_zone is _Zone.UNSEEN or tag in _HIDDEN_TAGS or is_hidden:
        return _Zone.UNSEEN
    if (
        "main" in (tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    ):
        return _Zone.ARTICLE
    if tag in ("html", "body"):
        return parent_zone
    if tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES:
        return _Zone.FURNITURE
    if _find_boilerplate_words(attributes):
        return _Zone.FURNITURE
    return _default_zone(tag, parent_zone)


def _default_zone(tag: str, parent_zone: _Zone) -> _Zone:
    return (
        _Zone.ARTICLE if tag == "article" and parent_zone is _Zone.PAGE else parent_zone
    )


def _find_boilerplate_words(attributes: dict[str, str]) -> set[str]:
    """Return the boilerplate keywords in an element's class names and id."""
    matches: set[str] = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {word.lower() for word in _NAME_WORD.findall(name)}
        if not words & _MODIFIER_WORDS:
            matches |= words & _BOILERPLATE_WORDS
    return matches


def _is_possible_wrapper(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element classified as boilerplate could be a layout wrapper instead."""
    words = _find_boilerplate_words(attributes)
    if (
        attributes.get("role") in _BOILERPLATE_ROLES
        or words & _TITLED_BOILERPLATE_WORDS
    ):
        return False
    return tag == "form" or (tag in _CONTAINER_TAGS and bool(words))


class _ParsedPage:
    """A page split into ``blocks`` at block-level tags, with the ``parents`` of its containers.

    ``wrappers`` holds the ids of candidate wrappers that enclose a headline. Candidates listed in
    ``known_wrappers`` are not treated as boilerplate.
    """

    def __init__(self, html: str, known_wrappers: Collection[int] = ()):
        self.cleared = known_wrappers
        self.wrappers: set[int] = set()
        self.outer_suspects = [0]
        self.blocks: list[_Block] = []
        self.parents = [0]
        self.open = [_Element("", _Zone.PAGE, "", 0, 0, False, 0)]
        self.depths: defaultdict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.linked = 0
        for token in tokenize_html(html):
            match token:
                case StartTag(tag, attributes):
                    self._start(tag, attributes)
                case EndTag(tag):
                    self._end(tag)
                case text:
                    self._add_text(text)
        self._end_block()

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCK_TAGS:
            self._end("p")
            self._end_sibling(tag)
        elif tag == "a":
            self._end("a")
        elif tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS:
            return
        parent = self.open[-1]
        zone = _classify_zone(tag, attributes, parent.zone)
        candidate_id = parent.suspect
        if zone is _Zone.FURNITURE and _is_possible_wrapper(tag, attributes):
            candidate_id = len(self.outer_suspects)
            self.outer_suspects.append(parent.suspect)
            if candidate_id in self.cleared:
                zone = _default_zone(tag, parent.zone)
        if tag == "h1":
            self._note_wrappers(candidate_id)
        if tag == "h1" and zone is _Zone.FURNITURE and self._in_article_header():
            zone = _Zone.ARTICLE
        if zone not in (parent.zone, _Zone.UNSEEN):
            self._end_block()
        container = parent.container
        if tag in _CONTAINER_TAGS:
            container = len(self.parents)
            self.parents.append(parent.container)
        article = parent.article or (container if tag == "article" else 0)
        block = tag if tag in _BLOCK_TAGS else parent.block
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        self.depths[tag].append(len(self.open))
        self.open.append(
            _Element(tag, zone, block, container, article, in_link, candidate_id)
        )

    def _end(self, tag: str) -> None:
        is_subheading = tag in _HEADING_TAGS and tag != "h1"
        is_comments_heading = is_subheading and _COMMENTS_HEADING.fullmatch(
            self._block_text()
        )
        if tag in _BLOCK_TAGS:
            self._end_block()
        depth = self._depth(tag)
        while 0 < depth < len(self.open):
            if self.open[-1].zone not in (self.open[-2].zone, _Zone.UNSEEN):
                self._end_block()
            self.depths[self.open.pop().tag].pop()
        if is_comments_heading:
            self.open[-1] = self.open[-1]._replace(zone=_Zone.FURNITURE)
            self.blocks[-1] = self.blocks[-1]._replace(element=self.open[-1])

    def _depth(self, tag: str) -> int:
        """Return the index in ``open`` of the innermost element with this tag, or 0 if none."""
        return depths[-1] if (depths := self.depths[tag]) else 0

    def _end_sibling(self, tag: str) -> None:
        """Close the previous list item, row or cell, since its end tag is optional."""
        for sibling in _IMPLIED_END_TAGS.get(tag, ()):
            if (depth := self._depth(sibling)) and depth > max(
                map(self._depth, _SCOPE_TAGS)
            ):
                self._end(sibling)

    def _in_article_header(self) -> bool:
        depth = self._depth("header")
        return depth > 0 and self.open[depth - 1].zone is _Zone.ARTICLE

    def _add_text(self, data: str) -> None:
        if self.open[-1].zone is not _Zone.UNSEEN:
            self.pieces.append(data)
            self.linked += len(data.strip()) if self.open[-1].in_link else 0

    def _note_wrappers(self, candidate_id: int) -> None:
        while candidate_id and candidate_id not in self.wrappers:
            self.wrappers.add(candidate_id)
            candidate_id = self.outer_suspects[candidate_id]

    def _block_text(self) -> str:
        return " ".join("".join(self.pieces).split())

    def _end_block(self) -> None:
        if text := self._block_text():
            self.blocks.append(_Block(text, self.linked / len(text), self.open[-1]))
        self.pieces, self.linked = [], 0
