"""Anchors (minimizers) for co-locating identical byte windows without shuffling every window.

A window's anchor is its fixed-length substring with the smallest hash, with ties going to the
leftmost (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). It depends only on the window's
content, so identical windows have the same anchor, and adjacent windows usually share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from touchledger.llm.batches import run_starts

# A position within a chunk is packed into the low 16 bits of a uint32, its hash into the high 16.
_WINDOWS_PER_CHUNK = LONGEST_WINDOW = 1 << 15
_POSITION_BITS = np.uint32(0xFFFF)
# Periodic text repeats one anchor indefinitely, so runs are split after about this many windows.
_PERIODIC_RUN = 256
_ODD_32, _ODD_64 = 0x9E3779B1, 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, stored as parallel arrays.

    Each run spans ``windows`` windows from ``start`` and has ``sightings`` anchor occurrences.
    """

    text: np.ndarray
    anchor: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    sightings: np.ndarray


def anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, slack: int
) -> Iterator[AnchorRuns]:
    """Yield runs that cover every window of every text exactly once.

    Anchors are ``window_size - slack`` bytes long.
    """
    last_starts = offsets[1:] - window_size
    boundaries = np.union1d(offsets, last_starts + 1)
    for base in range(0, len(data) - window_size + 1, _WINDOWS_PER_CHUNK):
        chunk = data[base : base + _WINDOWS_PER_CHUNK + window_size - 1]
        positions = _anchor_positions(chunk, window_size, slack)
        local_boundaries = (
            boundaries[
                slice(*np.searchsorted(boundaries, [base, base + len(positions)]))
            ]
            - base
        )
        starts = np.union1d(run_starts(positions), local_boundaries)
        window_counts = np.diff(starts, append=len(positions))
        text_indices = np.searchsorted(offsets, base + starts, side="right") - 1
        in_bounds = base + starts <= last_starts[text_indices]
        starts = starts[in_bounds]
        window_counts = window_counts[in_bounds]
        text_indices = text_indices[in_bounds]

        powers = np.cumprod(np.full(window_size - slack, _ODD_64, np.uint64))
        anchor_bytes = sliding_window_view(chunk, window_size - slack)[
            positions[starts]
        ]
        anchor_hashes = (anchor_bytes @ powers).view(np.int64)
        group_starts = run_starts(text_indices, anchor_hashes, starts // _PERIODIC_RUN)
        yield AnchorRuns(
            text_indices[group_starts],
            anchor_hashes[group_starts],
            (base + starts - offsets[text_indices])[group_starts],
            np.add.reduceat(window_counts, group_starts),
            np.diff(group_starts, append=len(starts)),
        )


def _anchor_positions(chunk: np.ndarray, window_size: int, slack: int) -> np.ndarray:
    """Return the start position of each window's anchor within the chunk."""
    hashes = chunk.astype(np.uint32)
    for step, shift in enumerate(_doubling_shifts(window_size - slack)):
        hashes = (
            hashes[:-shift] * np.uint32(pow(_ODD_32, 1 << step, 1 << 32))
            + hashes[shift:]
        )
    ranks = hashes * np.uint32(_ODD_32) & ~_POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint32
    )
    for shift in _doubling_shifts(slack + 1):
        ranks = np.minimum(ranks[:-shift], ranks[shift:])
    return ranks & _POSITION_BITS


def _doubling_shifts(length: int) -> Iterator[int]:
    """Yield shifts for combining an array with itself until each element spans ``length`` inputs."""
    covered = 1
    while covered < length:
        yield min(covered, length - covered)
        covered *= 2
