"""Hot key detection and skew-aware joins.

Tracking data is always skewed: visitors who decline cookies share one placeholder user id.
Classifying a key as hot only affects how work is partitioned. It never changes a result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.workspace import checkpoint

HOT_KEY_ROWS_SETTING = "spark.touchledger.hotKeyRows"
HOT_KEY_ROWS = 50_000

# Tables up to this size are broadcast even when automatic broadcast joins are disabled.
_TINY_BYTES = 64 * 1024

# Expected sampled rows and number of salt buckets for a key exactly at the hot key threshold.
_SAMPLES_AT_THRESHOLD = 100
_SALT_BUCKETS_AT_THRESHOLD = 10
_SALT_BUCKETS_PER_PARTITION = 4
# A join emits this many pairs in roughly the time it takes to shuffle and sort one input row.
_PAIRS_PER_ROW = 10
# Filters on up to this many keys are pushed down to the scan, enabling file and page skipping.
# Spark pushes only the min/max range of a long IN list to Parquet, so use several short lists.
_FEW_KEYS, _KEYS_PER_LIST = 100, 10
# Bloom filter sizing in 64-bit words. The false positive rate is 1 in 60 below the size cap.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
_MOST_WORDS = 1 << 21

# Salt value for rows whose key is not hot.
UNSALTED = -1


@dataclass(frozen=True)
class HotKeys:
    """Hot keys of ``columns``, with ``pieces`` mapping each key hash to its salt bucket count."""

    columns: tuple[str, ...]
    pieces: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def __or__(self, other: HotKeys) -> HotKeys:
        keys = self.pieces | other.pieces
        merged = {
            key: max(self.pieces.get(key, 1), other.pieces.get(key, 1)) for key in keys
        }
        return HotKeys(self.columns, merged)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into hot key rows and remaining rows."""
        return self._join(rows, "left_semi"), self._join(rows, "left_anti")

    def salted(self, rows: DataFrame, salt_col: str, row_id: str) -> DataFrame:
        """Add a salt column that is deterministic across task retries."""
        return self._add(
            rows, salt_col, f"nvl(int(pmod(xxhash64({row_id}), _pieces)), {UNSALTED})"
        )

    def repeated(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        salts_sql = f"nvl(sequence(0, _pieces - 1), array({UNSALTED}))"
        return self._add(rows, salt_col, f"explode({salts_sql})")

    def _add(self, rows: DataFrame, col_name: str, expr: str) -> DataFrame:
        return (
            self._join(rows, "left")
            .withColumn(col_name, F.expr(expr))
            .drop("_hash", "_pieces")
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        """Broadcast join the hot key table, whose size is bounded by ``max_salt_buckets``."""
        hashes = pa.array(self.pieces.keys(), pa.int64())
        table = pa.table(
            {"_hash": hashes, "_pieces": pa.array(self.pieces.values(), pa.int32())}
        )
        hot_keys = F.broadcast(rows.sparkSession.createDataFrame(table))
        return rows.join(hot_keys, F.xxhash64(*self.columns) == F.col("_hash"), how)


def max_salt_buckets(spark: SparkSession) -> int:
    """Return the bucket count that fills all shuffle partitions evenly; more would not help."""
    return _SALT_BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def find_hot_keys(rows: DataFrame, *key_cols: str) -> HotKeys:
    """Detect hot keys in a single DataFrame."""
    return find_hot_keys_by_side([rows], key_cols)[0]


def find_hot_keys_by_side(
    sides: Sequence[DataFrame], key_cols: Sequence[str]
) -> list[HotKeys]:
    """Detect hot keys on each side of a join, using one job over the key columns.

    The first side, which should be the largest, is sampled. The others are counted exactly, since
    even a few hundred rows there multiply the output. A key is hot if it has about
    ``spark.touchledger.hotKeyRows`` rows, or ten times as many join pairs, and would skew its
    shuffle partition. At most ``max_salt_buckets`` keys are collected; any other key is smaller
    than an average partition and is left unsalted.
    """
    spark = sides[0].sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(HOT_KEY_ROWS)))
    limit = max_salt_buckets(spark)
    key_counts = _estimate_top_key_counts(sides, key_cols, threshold, limit)
    min_bucket_rows = sum(key_counts.pop(None, ())) / (
        _SALT_BUCKETS_PER_PARTITION * limit
    )

    hot_keys_by_side = [HotKeys(tuple(key_cols), {}) for _ in sides]
    for key, counts in key_counts.items():
        pairs = math.prod(max(count, 1) for count in counts)
        for hot_keys, count in zip(hot_keys_by_side, counts):
            cost = max(count, pairs / _PAIRS_PER_ROW) if count == max(counts) else count
            buckets = min(
                limit,
                pairs / min_bucket_rows,
                _SALT_BUCKETS_AT_THRESHOLD * cost / threshold,
            )
            if buckets > 1:
                hot_keys.pieces[key] = math.ceil(buckets)
    return hot_keys_by_side


def _estimate_top_key_counts(
    sides: Sequence[DataFrame], key_cols: Sequence[str], threshold: int, limit: int
) -> dict[int | None, list[float]]:
    """Estimate per-side row counts for the largest keys by hash, with grand totals under None."""
    rate = min(1.0, _SAMPLES_AT_THRESHOLD / threshold)
    key_sql = f"xxhash64({', '.join(key_cols)}) AS key"
    inputs = [sides[0].select(*key_cols).sample(fraction=rate, seed=0), *sides[1:]]
    key_dfs = [
        df.selectExpr(key_sql, f"{side} AS side") for side, df in enumerate(inputs)
    ]
    counts = [
        f"count_if(side = {side}) / {1 if side else rate}D"
        for side in range(len(sides))
    ]
    top_keys = (
        reduce(DataFrame.union, key_dfs)
        .rollup("key")
        .agg(
            F.expr(f"array({', '.join(counts)})").alias("counts"),
            F.expr(" * ".join(f"greatest({count}, 1D)" for count in counts)).alias(
                "pairs"
            ),
        )
        .where(
            f"array_max(counts) >= {threshold} OR pairs >= {threshold * _PAIRS_PER_ROW}"
        )
        .orderBy(F.desc("pairs"), "key")
        .limit(limit + 1)
    )
    return {row.key: row.counts for row in top_keys.collect()}


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    row_id: str,
    how: str = "left",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per ``key``, salting hot keys by ``row_id``.

    Adaptive query execution (AQE) cannot split a skewed join when ``lookup`` is an aggregate.
    """
    hot_keys = find_hot_keys(rows, key) if hot_keys is None else hot_keys
    if not hot_keys:
        return rows.join(lookup, key, how)
    salted = hot_keys.salted(rows, "_salt", row_id)
    replicated = hot_keys.repeated(lookup, "_salt")
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def broadcast_hot_key_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str, hot_keys: HotKeys | None
) -> DataFrame:
    """Join materialized ``rows`` to a lookup unique on ``key``, without shuffling hot key rows.

    There are few hot keys, so their subset of ``lookup`` can be broadcast regardless of table size.
    """
    if not hot_keys:
        return rows.join(lookup, key, how)
    hot_rows, other_rows = hot_keys.split(rows)
    hot_joined = hot_rows.join(F.broadcast(hot_keys.split(lookup)[0]), key, how)
    return other_rows.join(lookup, key, how).unionByName(hot_joined)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    row_id: str,
    having: str = "true",
    **totals: str,
) -> DataFrame:
    """Add SQL aggregates over each row's group, and keep the groups that satisfy ``having``.

    No task processes a whole group, and no hot key detection is needed. Totals are partially
    aggregated before the shuffle, along with a bitmask of the group's salts, and joined back once
    per salt. Both sides of that join are shuffled, so AQE can split it further.
    ``rows`` is read twice, and rows with a null key are dropped.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(row_id), F.lit(64)).cast("int"))
    aggregates = totals | {"_salts": "bit_or(shiftleft(1L, _salt))"}
    group_totals = (
        salted.groupBy(*keys)
        .agg(*[F.expr(aggregate).alias(name) for name, aggregate in aggregates.items()])
        .where(having)
        .withColumn(
            "_salt",
            F.expr("explode(filter(sequence(0, 63), s -> getbit(_salts, s) = 1))"),
        )
    )
    return salted.join(group_totals, [*keys, "_salt"]).select(*rows.columns, *totals)


def _measure_size(rows: DataFrame) -> tuple[int, bool]:
    """The number of stored rows, and whether they fit ``spark.sql.autoBroadcastJoinThreshold``.

    They are measured, because Spark has no usable estimate for a checkpoint or a database table.
    """
    row_size = f"octet_length(string(struct(*))) + {8 * (len(rows.columns) + 1)}"
    ((count, size),) = rows.selectExpr(
        "count(*)", f"coalesce(sum({row_size}), 0)"
    ).collect()
    return count, size <= max(
        rows.sparkSession._jconf.autoBroadcastJoinThreshold(), _TINY_BYTES
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Measure a materialized DataFrame and return whether it is small enough to broadcast."""
    return _measure_size(rows)[1]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a small materialized DataFrame; larger ones use a shuffle join."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def broadcast_or_salt(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str = "left"
) -> DataFrame:
    """Broadcast join a materialized ``lookup`` if small; otherwise use ``salted_lookup_join``."""
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_lookup_join(rows, lookup.distinct(), key, row_id, how)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for materialized ``keys`` and definite non-matches.

    Uses a broadcast Bloom filter of bounded size, so only possible matches need to be shuffled for
    an exact join. ``count`` is the number of keys, if known. The columns of ``keys`` must have the
    same types in ``rows``.
    """
    bloom, might_match = _build_bloom_filter(keys, count)
    return rows.join(bloom, might_match, "left_semi"), rows.join(
        bloom, might_match, "left_anti"
    )


def filter_by_bloom_or_condition(
    rows: DataFrame, keys: DataFrame, condition: Column
) -> DataFrame:
    """Keep rows that pass a Bloom filter on ``keys`` or satisfy ``condition``, in a single scan."""
    joined = rows.join(*_build_bloom_filter(keys), "left")
    return joined.where(F.isnotnull("_word") | condition).select(*rows.columns)


def _build_bloom_filter(
    keys: DataFrame, count: int | None = None
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter with one row per word, and the join condition that tests membership."""
    num_words = min(
        (keys.count() if count is None else count) // _KEYS_PER_WORD + 1, _MOST_WORDS
    )
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = f"pmod(shiftright({key_hash}, {6 * _BITS_PER_KEY}), {num_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    key_masks = keys.selectExpr(f"{word_index} AS _word", f"{bitmask} AS _bits")
    bloom = F.broadcast(
        key_masks.groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    )
    return bloom, F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Return the ``rows`` whose ``key`` appears in the materialized DataFrame ``keys``.

    Small key sets use predicate pushdown. Larger sets are broadcast if they fit, or else shuffled
    with only the candidate rows from ``split_by_bloom_filter``. If the key can be skewed, the
    candidates are checkpointed so that hot key detection and splitting do not rescan ``rows``.
    """
    keys = keys.select(key).dropna()
    count, can_broadcast = _measure_size(keys)
    if not can_broadcast:
        if rows.schema[key].dataType != keys.schema[key].dataType:
            return salted_lookup_join(rows, keys.distinct(), key, row_id, "left_semi")
        candidates = split_by_bloom_filter(rows, keys, count)[0]
        hot_keys = None
        if key != row_id:
            candidates = checkpoint(candidates)
            hot_keys = find_hot_keys(candidates, key)
        return broadcast_hot_key_join(
            candidates, keys.distinct(), key, "left_semi", hot_keys
        )
    if count > _FEW_KEYS:
        return rows.join(F.broadcast(keys), key, "left_semi")
    key_type = keys.schema[key].dataType.simpleString()
    hex_keys = sorted(
        {row[0] for row in keys.selectExpr(f"hex(string({key}))").collect()}
    )
    literals = (f"cast(string(X'{hex_key}') AS {key_type})" for hex_key in hex_keys)
    predicates = (
        f"{key} IN ({', '.join(batch)})" for batch in batched(literals, _KEYS_PER_LIST)
    )
    return rows.where(" OR ".join(predicates) or "false")
