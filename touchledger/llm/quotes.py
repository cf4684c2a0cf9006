"""Separate a message's body from text quoted with a leading ``>``."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import xxhash

PARSED_MESSAGE_SCHEMA = "struct<body: string, passages: array<struct<level: int, passage: long, size: int>>>"

_QUOTE_PREFIX = re.compile(r"(?:[ \t]*>)+")
_CODE_FENCE = re.compile(r"\s*(?:```|~~~)")
# Attribution lines that email clients put before a quote, in English, German, French and Spanish.
_QUOTE_HEADER = re.compile(
    r"\b(?:wrote|writes|schrieb\b[^:]{0,100}|a écrit|escribió) ?:\s*$"
)
_SENTENCE_END = re.compile(r"[.!?]\s|\n\n")
_WORD = re.compile(r"\w+")


def parse_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return the body without quoted text, and the quote level, hash and length of each passage.

    Level 0 is the message's own text. A passage is a sentence, or the part of one on a single line.
    Case, punctuation and line breaks are ignored so that trimmed or rewrapped quotes still match.
    """
    lines = _lines_with_quote_depth(text)
    passages = {
        (level, xxhash.xxh3_64_intdigest(passage) - (1 << 63), len(passage))
        for level, group in groupby(lines, itemgetter(0))
        for passage in _split_passages("\n".join(line.strip() for _, line in group))
    }
    return "\n".join(line for level, line in lines if not level).strip(), sorted(
        passages
    )


def _lines_with_quote_depth(text: str) -> list[tuple[int, str]]:
    """Return (quote depth, line) pairs, treating ``>`` inside fenced code as literal text."""
    lines: list[tuple[int, str]] = []
    in_code, last_nonblank_index = False, None
    for line in text.replace("\r\n", "\n").split("\n"):
        in_code ^= bool(_CODE_FENCE.match(line))
        prefix = None if in_code else _QUOTE_PREFIX.match(line)
        level, content = (
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
        if content.strip():
            if last_nonblank_index is not None:
                prev_level, prev_content = lines[last_nonblank_index]
                if prev_level < level and _QUOTE_HEADER.search(prev_content):
                    del lines[last_nonblank_index:]
            last_nonblank_index = len(lines)
        lines.append((level, content))
    return lines


def _split_passages(text: str) -> Iterator[str]:
    for sentence in _SENTENCE_END.split(unicodedata.normalize("NFKC", text).casefold()):
        lines = [
            " ".join(words)
            for line in sentence.split("\n")
            if (words := _WORD.findall(line))
        ]
        yield from lines
        if len(lines) > 1:
            yield " ".join(lines)
