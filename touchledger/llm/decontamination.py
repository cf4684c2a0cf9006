"""Detect benchmark contamination in documents, using only DataFrame functions.

Each benchmark item is compared with document windows that have the same number of word shingles.
Windows and items get weighted SimHash fingerprints. Multi-index hashing over fingerprint blocks
finds every candidate pair within the Hamming radius, and exact weighted Jaccard similarity
verifies each candidate.

A shingle's weight is 1 divided by the number of distinct items that contain it, which downweights
templates shared by many questions. An out-of-vocabulary shingle (one in no item) has weight 1 in
the similarity and 0 in the fingerprint, where it would only add noise. A window with too many of
these cannot reach the threshold for any item and is pruned before fingerprinting. The corpus is
therefore scanned once and never shuffled, and a passage shared by many documents is checked once.

Windows are never materialized. A window's fingerprint comes from a difference of prefix sums, and
its overlap with an item is updated as shingles enter and leave, so cost is linear in item length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import combinations, pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm.rows import row_key, drop_rows_by_key
from touchledger.operators.skew import (
    broadcast_or_salt,
    salted_lookup_join,
    with_group_totals,
)
from touchledger.workspace import checkpoint, stored

WORD = r"[\p{L}\p{N}]+"

# The index contains every value within this Hamming distance of an item's block.
_FLIPS_PER_BLOCK = 2
# Floating-point sums of weights depend on summation order, so they are rounded before comparison.
_DIGITS = 9
# SQL for a shingle's weighted vote on each bit of a fingerprint.
_BIT_VOTE_EXPRS = [f"weight * (2 * getbit(shingle, {bit}) - 1)" for bit in range(64)]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 14,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The columns are the document ID, ``item_id``, and the ``similarity``, ``first_word`` (0-based)
    and ``bit_distance`` of the most similar window, with ties going to the earliest. Windows start
    at shingles that occur in the benchmark and are truncated at the end of the text. Case and
    punctuation are ignored.

    Texts and items that are null, empty or shorter than a shingle never match. Null IDs are
    preserved, and duplicate rows are reported once. Other columns are ignored, and an empty input
    produces no rows.
    """
    leaks = _find_leaks_by_key(
        documents, benchmark, threshold, shingle_words, radius, id_col, text_col
    )
    return leaks.select(F.col("key.id").alias(id_col), "item_id", "best.*")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 14,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows of ``documents`` flagged by ``find_leaks``, preserving all columns."""
    leaks = _find_leaks_by_key(
        documents, benchmark, threshold, shingle_words, radius, id_col, text_col
    )
    return drop_rows_by_key(documents, stored(leaks.select("key")), id_col, text_col)


def _find_leaks_by_key(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float,
    shingle_words: int,
    radius: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    text_hash = F.sha2(
        F.array_join(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0), " "), 256
    )
    hashed_items = benchmark.select("item_id", text_hash.alias("wording"), "text")
    distinct_items = hashed_items.selectExpr("wording AS key", "text").dropDuplicates(
        ["key"]
    )
    item_shingles = checkpoint(
        _weight_shingles(_hash_shingles(distinct_items, shingle_words))
    )
    items = checkpoint(
        item_shingles.groupBy("wording", "size").agg(
            F.expr(
                _simhash_sql(f"sum(times * {vote})" for vote in _BIT_VOTE_EXPRS)
            ).alias("item_fingerprint"),
            F.expr("sum(times * weight) AS item_weight"),
        )
    )
    # Safe to collect: n distinct sizes require at least n * n / 2 words of benchmark text.
    sizes = sorted(row.size for row in items.select("size").distinct().collect()) or [1]

    texts = documents.select(
        row_key(documents, id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    vocabulary = checkpoint(item_shingles.select("shingle", "weight").distinct())
    known_shingles = _filter_to_vocabulary(
        _hash_shingles(texts, shingle_words), vocabulary
    )
    occurrences = stored(_find_candidate_regions(known_shingles, sizes, threshold))
    regions = checkpoint(occurrences.select("stretch", "room", "known").distinct())

    windows = _window_fingerprints(regions, sizes, threshold)
    candidates = checkpoint(join_within_hamming_radius(windows, items, radius))
    verified = _compute_weighted_jaccard(candidates, regions, item_shingles).where(
        F.col("similarity") >= threshold
    )
    best_windows = _select_best_window(verified, "stretch", "wording").select(
        "stretch", "wording", "best.*"
    )
    matches = checkpoint(
        best_windows.join(hashed_items.drop("text").distinct(), "wording")
    )
    leaks = salted_lookup_join(
        occurrences.drop("room", "known"), matches, "stretch", "key", "inner"
    )
    return _select_best_window(
        leaks.withColumn("first_word", F.expr("origin + first_word")), "key", "item_id"
    )


def _select_best_window(windows: DataFrame, *keys: str) -> DataFrame:
    """Select each group's most similar window as ``best``, with ties going to the earliest."""
    match_struct = "struct(similarity, first_word, bit_distance)"
    return windows.groupBy(*keys).agg(
        F.expr(
            f"min_by({match_struct}, struct(-similarity, first_word, bit_distance)) AS best"
        )
    )


def _hash_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Explode texts into one ``shingle`` hash per ``position``; ``size`` is the shingle count."""
    num_shingles = f"size(words) - {shingle_words - 1}"
    words = ", ".join(f"words[position + {index}]" for index in range(shingle_words))
    return (
        texts.select(
            "key", F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0).alias("words")
        )
        .selectExpr(
            "*",
            f"explode(if({num_shingles} > 0, sequence(0, {num_shingles} - 1), NULL)) AS position",
        )
        .selectExpr(
            "key",
            "position",
            f"{num_shingles} AS size",
            f"xxhash64({words}) AS shingle",
        )
    )


def _weight_shingles(item_shingles: DataFrame) -> DataFrame:
    """Count each shingle per ``wording`` as ``times`` and add its inverse-frequency ``weight``."""
    shingle_counts = item_shingles.groupBy(
        F.col("key").alias("wording"), "size", "shingle"
    ).agg(F.count("*").alias("times"))
    return with_group_totals(
        shingle_counts, ["shingle"], "wording", weight="1 / count(*)"
    )


def _simhash_sql(bit_totals: Iterable[str]) -> str:
    """Build SQL for a SimHash fingerprint from SQL for the per-bit sums of ``_BIT_VOTE_EXPRS``."""
    return " | ".join(
        f"if({total} > 1e-{_DIGITS}, shiftleft(1L, {bit}), 0L)"
        for bit, total in enumerate(bit_totals)
    )


def _filter_to_vocabulary(shingles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Keep the ``shingles`` that are in the ``vocabulary`` and add their weights.

    Shingles are prefiltered with a Bloom filter of at most 2**20 rows, which can be broadcast
    regardless of the benchmark size.
    """
    slot = F.expr("shiftrightunsigned(shingle, 44)")
    bits = "shiftleft(1L, int(shingle & 63)) | shiftleft(1L, int(shiftright(shingle, 6) & 63))"
    bloom = vocabulary.groupBy(slot.alias("slot")).agg(
        F.expr(f"bit_or({bits}) AS bits")
    )
    might_contain = (slot == F.col("slot")) & F.expr(f"(({bits}) & ~bits) = 0")
    candidates = stored(
        shingles.join(F.broadcast(bloom), might_contain, "left_semi").distinct()
    )
    return broadcast_or_salt(candidates, vocabulary, "shingle", "key", "inner")


def _find_candidate_regions(
    known_shingles: DataFrame, sizes: list[int], threshold: float
) -> DataFrame:
    """Find the regions of each text that may contain a match.

    In-vocabulary shingles are split into runs at gaps that no matching window can span. Within a
    run, regions start at a stride of the longest item's length and span at most two strides, so
    each window is fully contained in the region in whose first half it starts.

    ``stretch`` is the region's content hash, ``origin`` its start position in the text, ``room``
    its length in shingles, and ``known`` its in-vocabulary shingles sorted by ``offset``.
    """
    max_size = sizes[-1]
    max_gap = math.ceil((1 - threshold) * max_size) + 1
    over_clause = "OVER (PARTITION BY key ORDER BY position)"
    run_start = (
        f"if(position - lag(position) {over_clause} <= {max_gap}, NULL, position)"
    )
    region_starts = f"explode(if(own > run, array(own - {max_size}, own), array(own)))"
    sorted_shingles = (
        "sort_array(collect_list(struct(position - origin AS offset, shingle, weight)))"
    )
    gapless_length = "size(known) + room - element_at(known, -1).offset - 1"
    return (
        known_shingles.withColumn("opening", F.expr(run_start))
        .withColumn("run", F.expr(f"max(opening) {over_clause}"))
        .withColumn("own", F.expr(f"position - (position - run) % {max_size}"))
        .withColumn("origin", F.expr(region_starts))
        .groupBy("key", "origin")
        .agg(
            F.expr(f"{sorted_shingles} AS known"),
            F.expr(f"least(max(size), max(position) + 1 + {max_gap}) - origin AS room"),
        )
        .where(
            _similarity_bound_predicate(
                threshold, "size(known)", f"least({sizes[0]}, {gapless_length})"
            )
        )
        .withColumn("stretch", F.expr("unhex(sha2(string(struct(room, known)), 256))"))
    )


def _similarity_bound_predicate(threshold: float, known_count: str, length: str) -> str:
    """Build SQL that checks whether a window's in-vocabulary fraction reaches ``threshold``.

    This fraction is an upper bound on the window's similarity to any item.
    """
    return f"{known_count} >= {threshold - 10**-_DIGITS}D * ({length})"


def _compute_prefix_sums(regions: DataFrame) -> DataFrame:
    """Compute ``totals`` per region: exclusive prefix sums of known shingles, weight and votes."""
    offset_markers = "transform(sequence(0, room), i -> struct(i AS offset, 0L AS shingle, 0D AS weight))"
    over_clause = (
        "OVER (PARTITION BY stretch ORDER BY offset, weight ROWS UNBOUNDED PRECEDING)"
    )
    vote_sums = ", ".join(f"sum({vote}) {over_clause}" for vote in _BIT_VOTE_EXPRS)
    prefix_sums = f"""struct(offset, count_if(weight > 0) {over_clause} AS seen,
        sum(weight) {over_clause} AS weight, array({vote_sums}) AS votes)"""
    # Regions are small but expensive to process, so AQE must not coalesce these partitions.
    num_partitions = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        regions.repartition(num_partitions, "stretch")
        .selectExpr("stretch", "room", f"inline(concat(known, {offset_markers}))")
        .withColumn("total", F.expr(prefix_sums))
        .where("weight = 0")
        .groupBy("stretch", "room")
        .agg(F.sort_array(F.collect_list("total")).alias("totals"))
    )


def _window_fingerprints(
    regions: DataFrame, sizes: list[int], threshold: float
) -> DataFrame:
    """Compute ``fingerprint`` and ``window_weight`` per window, by ``first_word`` and ``size``."""
    end = "least(i + size, room)"
    meets_bound = _similarity_bound_predicate(
        threshold, f"totals[{end}].seen - totals[i].seen", f"{end} - i"
    )
    starts = f"""filter(sequence(0, least(room, {sizes[-1]}) - 1),
        i -> totals[i + 1].seen > totals[i].seen AND {meets_bound})"""
    endpoints = f"inline(transform({starts}, i -> struct(totals[i] AS low, totals[{end}] AS high)))"

    def range_sum(field: str) -> str:
        return f"(high.{field} - low.{field})"

    return (
        _compute_prefix_sums(regions)
        .withColumn("size", F.explode(F.lit(sizes)))
        .selectExpr("stretch", "size", endpoints)
        .selectExpr(
            "stretch",
            "size",
            "low.offset AS first_word",
            f"{_simhash_sql(range_sum(f'votes[{bit}]') for bit in range(64))} AS fingerprint",
            f"{range_sum('weight')} + {range_sum('offset')} - {range_sum('seen')} AS window_weight",
        )
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Join on ``size`` where ``fingerprint`` is within ``radius`` bits of ``item_fingerprint``.

    The fingerprint is split into enough blocks that, by the pigeonhole principle, at least one
    differs in at most two bits. Items are indexed under all such variants of each block.
    """
    num_blocks = radius // (_FLIPS_PER_BLOCK + 1) + 1
    blocks = [
        range(*bounds)
        for bounds in pairwise(64 * i // num_blocks for i in range(num_blocks + 1))
    ]

    def mask_sql(bits) -> str:
        return f"{sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)}L"

    variants = ", ".join(
        f"struct({mask_sql(block)} AS block, {mask_sql(flipped_bits)} AS flips)"
        for block in blocks
        for num_flips in range(radius // num_blocks + 1)
        for flipped_bits in combinations(block, num_flips)
    )
    index = items.selectExpr("*", f"inline(array({variants}))").withColumn(
        "value", F.expr("(item_fingerprint ^ flips) & block")
    )
    probes = windows.selectExpr(
        "*", f"explode(array({', '.join(map(mask_sql, blocks))})) AS block"
    )
    return (
        probes.withColumn("value", F.expr("fingerprint & block"))
        .join(index.hint("shuffle_hash"), ["size", "block", "value"])
        .withColumn("bit_distance", F.expr("bit_count(fingerprint ^ item_fingerprint)"))
        .where(F.col("bit_distance") <= radius)
        .drop("block", "flips", "value")
        .distinct()
    )


def _compute_weighted_jaccard(
    pairs: DataFrame, regions: DataFrame, item_shingles: DataFrame
) -> DataFrame:
    """Compute the weighted Jaccard ``similarity`` of each (window, item) pair.

    As a window slides over its region, each shingle counts towards the overlap while it is inside
    the window, capped at its number of occurrences in the item (``times``).
    """
    enter_exit_events = (
        "stack(2, offset - size + 1, 1, offset + 1, -1) AS (first_word, step)"
    )
    running_count = """sum(step) OVER (PARTITION BY stretch, wording, shingle
        ORDER BY first_word, step ROWS UNBOUNDED PRECEDING)"""
    delta = "weight * (least(held, times) - least(held - step, times)) AS gain"
    overlap_deltas = (
        pairs.select("stretch", "wording")
        .distinct()
        .join(item_shingles, "wording")
        .join(
            regions.select("stretch", F.inline("known")).drop("weight"),
            ["stretch", "shingle"],
        )
        .repartition("stretch", "wording")
        .selectExpr("*", enter_exit_events)
        .withColumn("held", F.expr(running_count))
        .selectExpr("stretch", "wording", "first_word", delta)
    )
    overlap = F.sum("gain").over(
        Window.partitionBy("stretch", "wording").orderBy("first_word")
    )
    jaccard = f"round(overlap / (window_weight + item_weight - overlap), {_DIGITS})"
    return (
        pairs.unionByName(overlap_deltas, allowMissingColumns=True)
        .withColumn("overlap", overlap)
        .where("gain IS NULL")
        .withColumn("similarity", F.expr(jaccard))
    )
