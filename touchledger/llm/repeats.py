"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A single suffix array would be many times the size of the corpus, so it is built in independent
blocks. Texts are split into segments, each covering the windows that share an anchor (see
``anchors``). Equal windows have equal anchors, so a block of complete anchor groups misses no
match, and a segment whose anchor occurs once can be skipped. Identical segments are deduplicated
and counted before being added to a block. In each block's suffix array, adjacent suffixes with a
long common prefix identify the repeats.

Blocks output the *unique* windows (the ``lone`` column) rather than the repeats. Each has exactly
one location, so results never need to be joined back to a segment's duplicates: any window in a
text's segments that is not unique is repeated.

A frequent phrase can skew an anchor so that its segments exceed the block size. Those segments are
processed recursively as texts with longer anchors, until the anchor spans the whole window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.anchors import LONGEST_WINDOW, anchor_runs
from touchledger.llm.batches import (
    byte_view,
    chunk_ranges,
    run_starts,
    rebatch_by_group,
)
from touchledger.llm.rows import row_key, text_or_empty
from touchledger.llm.suffix_array import build_lcp_array, build_suffix_array
from touchledger.operators.skew import broadcast_or_salt, with_group_totals
from touchledger.workspace import releasing_shuffles, stored

_FIRST_ANCHOR_BYTES = 32
_SLACK_DIVISOR = 8
_SWEEPS_PER_BATCH = 16
_PIECES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 1 << 22
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RUN_COLUMNS = "anchor long, start long, windows long"
_FIRST_OCCURRENCE_EXPR = "min(struct(key, start, windows)) AS place"

Batches = Iterable[pa.RecordBatch]
Ranges = Iterable[Sequence[int]]


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 1 << 17,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Substrings are compared as UTF-8 bytes. They may overlap or repeat within one text, but never
    span texts. All occurrences are removed. For each input row, the result has its id, ``n_bytes``,
    the maximal removed ``spans`` (``start``, exclusive ``end``) and ``kept``, which is binary
    because a span may end inside a multi-byte character.

    Null text is treated as empty, and null ids are preserved. Duplicate rows count as repeats of
    each other. Other columns are ignored, and empty input returns no rows. Each suffix array covers
    at most about twice ``block_bytes``, regardless of text length.
    """
    if not 0 < min_bytes <= LONGEST_WINDOW:
        raise ValueError(f"min_bytes must be from 1 to {LONGEST_WINDOW}")
    texts = documents.select(
        row_key(documents, id_col, text_col).alias("key"),
        text_or_empty(text_col).cast("binary").alias("text"),
        F.lit(1).cast("long").alias("copies"),
    )
    with releasing_shuffles(documents.sparkSession):
        slack = max(min_bytes - _FIRST_ANCHOR_BYTES, min_bytes // 2)
        shared_runs = _shared_runs(_compute_anchor_runs(texts, min_bytes, slack))
        unique_runs = _find_unique_windows(
            _extract_segments(texts, shared_runs, min_bytes),
            min_bytes,
            slack,
            block_bytes,
        )
        unique_ranges_expr = F.expr(
            "sort_array(collect_list(array(start, start + windows))) AS lone"
        )
        shared_ranges_expr = "sort_array(transform(runs, r -> array(r.start, r.start + r.windows))) AS shared"
        ranges_by_key = stored(
            shared_runs.selectExpr("key", shared_ranges_expr).join(
                unique_runs.groupBy("key").agg(unique_ranges_expr), "key", "left"
            )
        )
    columns = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return (
        texts.join(ranges_by_key, "key", "left")
        .mapInArrow(
            lambda batches: _remove_repeated_spans(batches, min_bytes),
            _schema_with_key(texts, columns),
        )
        .select(F.col("key.id").alias(id_col), "n_bytes", "spans", "kept")
    )


def _schema_with_key(texts: DataFrame, columns: str) -> str:
    return f"key {texts.schema['key'].dataType.simpleString()}, {columns}"


def _find_unique_windows(
    segments: DataFrame, window: int, slack: int, block_bytes: int
) -> DataFrame:
    """Return runs (``key``, ``start``, ``windows``) of windows that occur once in the segments."""
    skewed_anchors = stored(
        segments.select("anchor", "digest", "windows")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum(F.col("windows") + window - 1).alias("bytes"))
        .where(F.col("bytes") > block_bytes)
        .select("anchor")
    )
    if slack == 0 or skewed_anchors.isEmpty():
        unique_runs = _search_with_suffix_arrays(
            _deduplicate_segments(segments), window, block_bytes
        )
    else:
        regular_segments, skewed_segments = (
            _deduplicate_segments(
                broadcast_or_salt(segments, skewed_anchors, "anchor", "key", how)
            )
            for how in ("left_anti", "left_semi")
        )
        texts = stored(skewed_segments)
        slack = slack // _SLACK_DIVISOR
        runs = _compute_anchor_runs(texts, window, slack)
        subsegments = _extract_segments(texts, _shared_runs(runs), window)
        skewed_unique_runs = _unshared_runs(runs).union(
            _find_unique_windows(subsegments, window, slack, block_bytes)
        )
        unique_runs = _search_with_suffix_arrays(
            regular_segments, window, block_bytes
        ).union(skewed_unique_runs)
    return stored(
        unique_runs.selectExpr(
            "key.key AS key", "key.start + start AS start", "windows"
        )
    )


def _compute_anchor_runs(texts: DataFrame, window: int, slack: int) -> DataFrame:
    """Group each text's consecutive windows into runs with the same ``anchor``."""

    def find_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = anchor_runs(*byte_view(batch["text"]), window, slack)
            for chunks in batched(runs, _SWEEPS_PER_BATCH):
                text_indices, anchor, start, windows, occurrences = map(
                    np.concatenate, zip(*chunks)
                )
                run_columns = {"anchor": anchor, "start": start, "windows": windows}
                total_occurrences = (
                    occurrences * batch["copies"].to_numpy()[text_indices]
                )
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(text_indices),
                        **run_columns,
                        "sightings": total_occurrences,
                    }
                )

    return stored(
        texts.mapInArrow(
            find_runs, _schema_with_key(texts, f"{_RUN_COLUMNS}, sightings long")
        )
    )


def _shared_runs(runs: DataFrame) -> DataFrame:
    """Collect each text's ``runs`` whose anchor occurs more than once."""
    shared = with_group_totals(
        runs, ["anchor"], "key", "seen > 1", seen="sum(sightings)"
    )
    runs_expr = F.expr("collect_set(struct(anchor, start, windows)) AS runs")
    return stored(shared.groupBy("key").agg(runs_expr))


def _unshared_runs(runs: DataFrame) -> DataFrame:
    """Return the runs whose anchor occurs only once, which makes all their windows unique."""
    anchors = runs.groupBy("anchor").agg(
        F.sum("sightings").alias("seen"), F.expr(_FIRST_OCCURRENCE_EXPR)
    )
    return anchors.where("seen = 1").select("place.*")


def _extract_segments(
    texts: DataFrame, runs_by_key: DataFrame, window: int
) -> DataFrame:
    """Extract the text segment covered by each of the given ``runs`` into a ``piece`` column."""

    def slice_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = byte_view(batch["text"])
            parent_indices = batch["runs"].value_parent_indices().to_numpy()
            all_runs = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
            for first in range(0, len(parent_indices), _PIECES_PER_BATCH):
                text_indices = parent_indices[first : first + _PIECES_PER_BATCH]
                runs = all_runs.slice(first, len(text_indices))
                starts = offsets[text_indices] + runs["start"].to_numpy()
                ends = starts + runs["windows"].to_numpy() + window - 1
                segments = [
                    data[start:end].tobytes() for start, end in zip(starts, ends)
                ]
                parent_columns = {
                    name: batch[name].take(text_indices) for name in ("key", "copies")
                }
                run_columns = dict(zip(runs.column_names, runs.columns))
                yield pa.record_batch(
                    {**parent_columns, **run_columns, "piece": segments}
                )

    return stored(
        texts.join(runs_by_key, "key")
        .mapInArrow(
            slice_segments,
            _schema_with_key(texts, f"copies long, {_RUN_COLUMNS}, piece binary"),
        )
        .withColumn("digest", F.unhex(F.sha2("piece", 256)))
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Return one text row per distinct segment, keyed by its first occurrence."""
    grouped = segments.groupBy("anchor", F.col("piece").alias("text"))
    counted = grouped.agg(
        F.expr(_FIRST_OCCURRENCE_EXPR), F.sum("copies").alias("copies")
    )
    return counted.withColumnRenamed("place", "key")


def _search_with_suffix_arrays(
    segments: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Find the segments' unique windows using one suffix array per block of anchor groups."""

    def search_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["anchor"]):
            group_offsets = np.append(
                run_starts(batch["anchor"].to_numpy()), len(batch)
            )
            for first, stop in chunk_ranges(
                byte_view(batch["text"])[1][group_offsets], block_bytes
            ):
                yield _find_unique_in_block(
                    batch[group_offsets[first] : group_offsets[stop]], window
                )

    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    return by_anchor.mapInArrow(
        search_blocks, _schema_with_key(segments, "start long, windows long")
    )


def _find_unique_in_block(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    text, offsets = byte_view(segments["text"])
    sizes = np.diff(offsets)
    is_window_start = np.arange(len(text)) + window <= np.repeat(offsets[1:], sizes)
    suffixes = build_suffix_array(text, window)
    suffixes = suffixes[is_window_start[suffixes]]
    matches_next = build_lcp_array(text, suffixes, window) == window

    is_repeated = is_window_start & np.repeat(segments["copies"].to_numpy() > 1, sizes)
    is_repeated[suffixes[:-1][matches_next]] = is_repeated[
        suffixes[1:][matches_next]
    ] = True
    is_unique = is_window_start & ~is_repeated
    starts = np.union1d(run_starts(is_unique), offsets[:-1])
    lengths = np.diff(starts, append=len(text))[is_unique[starts]]
    starts = starts[is_unique[starts]]
    segment_indices = np.searchsorted(offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            "key": segments["key"].take(segment_indices),
            "start": starts - offsets[segment_indices],
            "windows": lengths,
        }
    )


def _remove_repeated_spans(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop in chunk_ranges(byte_view(batch["text"])[1], _BYTES_PER_BATCH):
            rows = batch[first:stop]
            texts = rows["text"].to_pylist()
            ranges = zip(rows["shared"].to_pylist(), rows["lone"].to_pylist())
            spans = [
                _repeated_byte_ranges(shared or [], unique or [], window)
                for shared, unique in ranges
            ]
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "n_bytes": list(map(len, texts)),
                    "spans": pa.array(spans, _SPANS_TYPE),
                    "kept": list(map(_bytes_outside_spans, texts, spans)),
                }
            )


def _repeated_byte_ranges(
    shared: Ranges, unique: Ranges, window: int
) -> list[tuple[int, int]]:
    """Return byte ranges of windows that start in ``shared`` but not in its subset ``unique``."""
    shared_bounds, unique_bounds = (
        {bound for span in _merge_ranges(ranges) for bound in span}
        for ranges in (shared, unique)
    )
    return _merge_ranges(
        (start, end + window - 1)
        for start, end in batched(sorted(shared_bounds ^ unique_bounds), 2)
    )


def _merge_ranges(ranges: Ranges) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted."""
    spans: list[tuple[int, int]] = []
    for start, end in ranges:
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    return spans


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in batched(bounds, 2))
