"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

Trie nodes are traversed in pairs, and a pair is pruned once its prefixes differ in more bits than
the error budget allows. Allowing all ``radius`` errors from the root would prune almost nothing in
the upper levels. However, if the bits are split into a ring of ``radius + 1`` blocks, any pair
within the radius has a starting block such that its first j blocks contain fewer than j errors,
for every j (the cycle lemma). The join therefore uses one trie per starting block, with a budget
that starts at 0 and grows with depth.

Spark expands large node pairs a few levels per pass. Once a pair is small enough, it is processed
within a single task, which returns a spanning forest instead of every matching edge.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.batches import run_starts, rebatch_by_group
from touchledger.operators.skew import with_group_totals
from touchledger.workspace import stored

_PAIR_KEY = ("rotation", "low", "high")
_LEVELS_PER_PASS = 4
_PAIRS_PER_STEP = 1 << 15


def hamming_edges(
    fingerprints: DataFrame, radius: int, task_rows: int = 4096
) -> DataFrame:
    """Return edges that connect ``fingerprint`` values within Hamming distance ``radius``.

    The edges yield the same connected components as the full set of matching pairs. A node pair is
    processed in a single task once it has at most ``task_rows`` fingerprints.
    """
    if not 0 <= radius < 64 or task_rows < 2:
        raise ValueError("radius must be from 0 to 63, and task_rows at least 2")
    depth = 64 // (radius + 1)
    rotations = ", ".join(
        str(64 * block // (radius + 1)) for block in range(radius + 1)
    )
    path_sql = "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation)"
    members = (
        fingerprints.select("fingerprint")
        .distinct()
        .selectExpr("fingerprint", f"explode(array({rotations})) AS rotation")
        .selectExpr("rotation", f"{path_sql} AS path")
        .selectExpr(
            "*", f"{_prefix_sql(depth)} AS low", f"{_prefix_sql(depth)} AS high"
        )
    )
    edges = []
    while True:
        pairs = stored(_prune_node_pairs(members, depth))
        edges.append(
            _build_spanning_forests(
                pairs.where(F.col("size") <= task_rows), depth, radius
            )
        )
        large_pairs = pairs.where(F.col("size") > task_rows)
        if large_pairs.isEmpty():
            return reduce(DataFrame.union, edges)
        next_depth = min(depth + _LEVELS_PER_PASS, 64)
        members = _expand_node_pairs(large_pairs, depth, next_depth, radius)
        depth = next_depth


def _max_prefix_distance(depth: int, radius: int) -> int:
    """Return the maximum Hamming distance allowed between two prefixes of ``depth`` bits."""
    return math.ceil(depth * (radius + 1) / 64) - 1


def _prefix_sql(depth: int) -> str:
    return f"shiftrightunsigned(path, {64 - depth})"


def _prune_node_pairs(members: DataFrame, depth: int) -> DataFrame:
    """Keep the members of node pairs that can produce an edge, and add each pair's ``size``."""
    return with_group_totals(
        members,
        _PAIR_KEY,
        "path",
        having="if(low = high, size > 1, on_both_sides)",
        size="count(*)",
        on_both_sides=f"min({_prefix_sql(depth)}) != max({_prefix_sql(depth)})",
    )


def _expand_node_pairs(
    members: DataFrame, depth: int, next_depth: int, radius: int
) -> DataFrame:
    """Expand node pairs into the descendant pairs at ``next_depth`` within the error budget."""
    levels = next_depth - depth
    other_sql = (
        f"shiftleft(if({_prefix_sql(depth)} = low, high, low), {levels}) | branch"
    )
    return (
        members.selectExpr("*", f"explode(sequence(0L, {2**levels - 1}L)) AS branch")
        .selectExpr(
            "rotation",
            "path",
            f"{_prefix_sql(next_depth)} AS own",
            f"{other_sql} AS other",
        )
        .where(f"bit_count(own ^ other) <= {_max_prefix_distance(next_depth, radius)}")
        .selectExpr(
            "rotation",
            "path",
            "least(own, other) AS low",
            "greatest(own, other) AS high",
        )
    )


def _build_spanning_forests(members: DataFrame, depth: int, radius: int) -> DataFrame:
    def build_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, _PAIR_KEY):
            paths = batch["path"].to_numpy().view(np.uint64)
            pair_keys = [batch[column].to_numpy() for column in _PAIR_KEY]
            roots = np.arange(len(paths))
            for left, right in _traverse_node_pairs(
                paths, _node_ranges(pair_keys, paths, depth), depth, radius
            ):
                _union_sets(roots, left, right)
            rotation = batch["rotation"].to_numpy().astype(np.uint64)
            fingerprints = (paths >> rotation | paths << (64 - rotation) % 64).view(
                np.int64
            )
            non_roots = np.flatnonzero(roots != np.arange(len(paths)))
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints[non_roots],
                    "other": fingerprints[roots[non_roots]],
                }
            )

    unsigned_order = F.expr("path ^ shiftleft(1L, 63)")
    return (
        members.select(*_PAIR_KEY, "path")
        .repartition(*_PAIR_KEY)
        .sortWithinPartitions(*_PAIR_KEY, unsigned_order)
        .mapInArrow(build_forests, "fingerprint long, other long")
    )


def _node_ranges(
    pair_keys: list[np.ndarray], paths: np.ndarray, depth: int
) -> np.ndarray:
    """Return both nodes' start and stop indices in the sorted ``paths``, one column per pair."""
    starts = run_starts(*pair_keys)
    stops = np.append(starts[1:], len(paths))
    node_offsets = np.append(
        run_starts(*pair_keys, paths >> np.uint64(64 - depth)), len(paths)
    )
    left_stops = node_offsets[np.searchsorted(node_offsets, starts) + 1]
    right_starts = node_offsets[np.searchsorted(node_offsets, stops) - 1]
    return np.array([starts, left_stops, right_starts, stops])


def _traverse_node_pairs(
    paths: np.ndarray, pairs: np.ndarray, depth: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs depth first and yield the indices of leaf pairs within ``radius``."""
    bits = paths >> np.arange(63, -1, -1, dtype=np.uint64)[:, None] & np.uint64(1)
    cumulative_ones = np.pad(np.cumsum(bits, axis=1, dtype=np.int32), ((0, 0), (1, 0)))

    def split_node(start: np.ndarray, stop: np.ndarray, level: int) -> list[tuple]:
        split_idx = stop - (
            cumulative_ones[level][stop] - cumulative_ones[level][start]
        )
        return [(start, split_idx), (split_idx, stop)]

    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        left, left_stop, right, right_stop = pairs
        diff_bits = paths[left] ^ paths[right]
        is_leaf_pair = (left_stop - left == 1) & (right_stop - right == 1)
        is_match = is_leaf_pair & (np.bitwise_count(diff_bits) <= radius)
        yield left[is_match], right[is_match]

        prefix_distance = np.bitwise_count(diff_bits >> np.uint64(64 - depth))
        pairs = pairs[
            :, ~is_leaf_pair & (prefix_distance <= _max_prefix_distance(depth, radius))
        ]
        if pairs.size:
            left_children, right_children = split_node(*pairs[:2], depth), split_node(
                *pairs[2:], depth
            )
            children = np.hstack(
                [[*lhs, *rhs] for lhs in left_children for rhs in right_children]
            )
            children = children[
                :,
                (children[0] < children[1])
                & (children[2] < children[3])
                & (children[0] <= children[2]),
            ]
            batch_starts = range(0, children.shape[1], _PAIRS_PER_STEP)
            stack += [
                (depth + 1, children[:, start : start + _PAIRS_PER_STEP])
                for start in batch_starts
            ]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of ``left`` and ``right`` in place; each set's root is its smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
