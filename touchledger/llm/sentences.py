"""Sentence splitting and word feature hashing for batches of texts."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from touchledger.llm.batches import chunk_ranges

# A word's prefix of this length is an additional feature, shared by its inflected forms.
STEM_LENGTH = 5

_CHUNK_CHARS = 1 << 18
_SENTENCE_END = re.compile(r"[.!?](?= )|[\n。！？]")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def _fold_case(character: str) -> int:
    is_word_char = unicodedata.category(character)[0] in "LMN"
    return ord(character.lower()[0]) if is_word_char else 0


# Maps Basic Multilingual Plane letters and digits to lowercase, and word separators to 0.
_CASE_FOLD_TABLE = np.array(
    [_fold_case(chr(code_point)) for code_point in range(1 << 16)], np.uint16
)


class SentenceBatch(NamedTuple):
    """Each sentence's ``text`` index and offsets, and each ``feature``'s ``sentence`` index."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray


def iter_sentence_batches(texts: list[str]) -> Iterator[SentenceBatch]:
    """Yield all sentences in batches, splitting very long texts at sentence boundaries."""
    chunks = [
        (index, *chunk)
        for index, text in enumerate(texts)
        for chunk in _split_into_chunks(text)
    ]
    offsets = np.cumsum([0, *(len(chunk) + 1 for _, _, chunk in chunks)])
    for first, stop in chunk_ranges(offsets, _CHUNK_CHARS):
        text_indices, text_offsets, contents = zip(*chunks[first:stop])
        joined = "\n".join([*contents, ""])
        ends = np.array([match.end() for match in _SENTENCE_END.finditer(joined)])
        starts = np.append(0, ends[:-1])
        batch_offsets = offsets[first:stop] - offsets[first]
        chunk_indices = np.searchsorted(batch_offsets, starts, side="right") - 1
        shift = (np.array(text_offsets) - batch_offsets)[chunk_indices]
        positions, features = _word_features(joined)
        sentence_indices = np.searchsorted(ends, positions, side="right")
        yield SentenceBatch(
            np.array(text_indices)[chunk_indices],
            starts + shift,
            ends + shift,
            sentence_indices,
            features,
        )


def _split_into_chunks(text: str) -> Iterator[tuple[int, str]]:
    start = 0
    while start < len(text):
        boundary = _SENTENCE_END.search(text, start + _CHUNK_CHARS)
        end = boundary.end() if boundary else sys.maxsize
        yield start, text[start:end]
        start = end


def _word_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and polynomial hash of every word and stem, using one prefix sum."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    case_folded = np.where(
        code_points < len(_CASE_FOLD_TABLE),
        _CASE_FOLD_TABLE.take(code_points, mode="clip"),
        code_points,
    )
    boundaries = np.flatnonzero(np.diff(case_folded != 0, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    powers = np.cumprod(np.full(len(case_folded), _HASH_MULTIPLIER, np.uint64))
    prefix_sums = np.append(np.uint64(0), np.cumsum(case_folded * powers))
    # Make each hash position-independent: scale it up to the highest power, then multiply by
    # that power's modular inverse.
    inverses = powers[::-1][starts] * np.uint64(pow(int(powers[-1]), -1, 1 << 64))
    word_hashes = (prefix_sums[ends] - prefix_sums[starts]) * inverses
    long_words = np.flatnonzero(ends - starts >= STEM_LENGTH)
    stem_hashes = ~(
        (
            prefix_sums[starts[long_words] + STEM_LENGTH]
            - prefix_sums[starts[long_words]]
        )
        * inverses[long_words]
    )
    return np.append(starts, starts[long_words]), np.append(
        word_hashes, stem_hashes
    ).view(np.int64)
