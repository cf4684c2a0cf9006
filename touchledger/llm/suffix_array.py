"""Two-stage suffix array construction for a block of text within a single task.

Based on Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999).
Only S-type suffixes (those smaller than their successors) are sorted by comparing bytes. The order
of the remaining L-type suffixes is induced in one scan over the first-byte buckets. Suffixes are
ordered by their first ``depth`` bytes, as if the text were right-padded with zeros.
"""

from __future__ import annotations

import numpy as np

_BYTE_LIMITS = 1 << np.arange(0, 64, 8, dtype=np.uint64)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of the sorted suffixes of the non-empty byte array ``text``."""
    is_s_type = _s_type_mask(text)
    return _induced_sort(
        text, is_s_type, _radix_sort_suffixes(text, np.flatnonzero(is_s_type), depth)
    )


def build_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix lengths of adjacent ``suffixes``, up to ``depth`` bytes."""
    words = _words(text, depth)
    lcp = np.zeros(len(suffixes[1:]), np.int64)
    active_pairs = np.arange(len(lcp))
    for offset in range(0, depth, 8):
        left = suffixes[active_pairs] + offset
        right = suffixes[active_pairs + 1] + offset
        difference = words[left] ^ words[right]
        lcp[active_pairs] += 8 - np.searchsorted(_BYTE_LIMITS, difference, side="right")
        active_pairs = active_pairs[difference == 0]
    return np.minimum(lcp, depth)


def _words(text: np.ndarray, depth: int) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian uint64, preserving their sort order."""
    padded = np.concatenate([text, np.zeros(depth + 8, np.uint8)])
    return np.ndarray(len(text) + depth, ">u8", padded, strides=1).astype(np.uint64)


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the S-type suffixes.

    Within a run of equal bytes, the next different byte determines the type. The last run is
    L-type.
    """
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _radix_sort_suffixes(
    text: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes with an MSD radix sort, refining only the remaining ties on each pass.

    Each sort key packs a tie group id with as many of the next bytes as fit.
    """
    step = (63 - len(suffixes).bit_length()) // 8
    digits = _words(text, depth) >> np.uint64(64 - 8 * step)
    tied_indices = np.arange(len(suffixes))
    group_ids = np.zeros(len(suffixes), np.uint64)
    for offset in range(0, depth, step):
        if not len(tied_indices):
            break
        tied_suffixes = suffixes[tied_indices]
        keys = group_ids << np.uint64(8 * step) | digits[tied_suffixes + offset]
        order = np.argsort(keys, kind="stable")
        suffixes[tied_indices], keys = tied_suffixes[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied_indices = tied_indices[is_tied]
        group_ids = np.cumsum(is_boundary[:-1][is_tied], dtype=np.uint64)
    return suffixes


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_s_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted S-type suffixes.

    S-type suffixes fill the tail of their buckets. An L-type suffix sorts after its successor, so
    the scan visits the successor first and writes the suffix to the next free slot in its bucket.
    """
    suffixes = np.empty(len(text), np.int64)
    bucket_sizes = np.bincount(text, minlength=256)
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_heads = bucket_ends - bucket_sizes
    follows_l_type = np.concatenate([[False], ~is_s_type])

    def append_to_buckets(
        bucketed_suffixes: np.ndarray, write_offsets: np.ndarray
    ) -> None:
        counts = np.bincount(text[bucketed_suffixes], minlength=256)
        write_offsets += counts
        shifts = np.repeat(write_offsets - np.cumsum(counts), counts)
        suffixes[np.arange(len(bucketed_suffixes)) + shifts] = bucketed_suffixes

    def induce_l_type(successors: np.ndarray) -> None:
        l_suffixes = successors[follows_l_type[successors]] - 1
        append_to_buckets(
            l_suffixes[np.argsort(text[l_suffixes], kind="stable")], bucket_heads
        )

    append_to_buckets(
        sorted_s_suffixes,
        bucket_ends - np.bincount(text[sorted_s_suffixes], minlength=256),
    )
    induce_l_type(np.array([len(text)]))
    for byte in np.flatnonzero(bucket_sizes):
        cursor = bucket_ends[byte] - bucket_sizes[byte]
        while cursor < bucket_heads[byte]:
            successors, cursor = (
                suffixes[cursor : bucket_heads[byte]],
                bucket_heads[byte],
            )
            induce_l_type(successors)
        induce_l_type(suffixes[cursor : bucket_ends[byte]])
    return suffixes
