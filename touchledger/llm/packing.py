"""Build training batches that minimise padding for a given number of length buckets.

Spark computes a histogram of sequence lengths, which has at most ``max_length`` rows. Dynamic
programming over the histogram chooses the bucket boundaries to pad to. Within each bucket,
sequences are numbered in hash order and assigned to batches that fill the token budget.
``pack_batches`` plans the batches from lengths alone; ``token_batches`` also fills in token ids.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm.tokens import token_ids
from touchledger.workspace import stored

# Shards per bucket. Each is numbered independently, so no task has to sort a whole bucket.
_SHARDS = 1024


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket boundaries that minimise total padding.

    ``histogram`` maps each sequence length to its count. Ties go to the lower boundaries.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    # cost[i] is the padded token count of the i shortest lengths, using the buckets allowed so far.
    cost = np.append(0, lengths) * cum_counts
    splits = [np.zeros(len(cost), int)]
    for _ in range(1, min(n_buckets, len(lengths))):
        prev_cost = cost.copy()
        split = np.zeros(len(cost), int)
        for stop, length in enumerate(lengths, 1):
            split_costs = prev_cost[:stop] + length * (
                cum_counts[stop] - cum_counts[:stop]
            )
            split[stop], cost[stop] = split_costs.argmin(), split_costs.min()
        splits.append(split)
    boundaries, stop = [], len(lengths)
    while stop:
        boundaries.append(int(lengths[stop - 1]))
        stop = splits.pop()[stop]
    return boundaries[::-1]


def pack_batches(
    token_counts: DataFrame,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
) -> DataFrame:
    """Split documents into sequences and assign each sequence to a batch slot.

    Sequences have at most ``max_length`` tokens; nothing is truncated. Returns one row per sequence
    with the id, ``segment`` (zero-based), ``token_start``, ``n_tokens``, ``padded_length``,
    ``batch_id`` and its ``slot`` in the batch. A batch has one padded length and as many slots as
    ``token_budget`` allows; only the last batch of a bucket may have fewer. The result does not
    depend on partitioning.

    A row with a null or non-positive length produces one row with 0 tokens and no batch. Null ids
    and duplicate rows are assigned slots as usual. Other columns are ignored, and empty input
    returns no rows.
    """
    _check_limits(max_length, n_buckets, token_budget)
    length = F.greatest(F.col(length_col).cast("long"), F.lit(0))
    lengths = token_counts.select(F.col(id_col).alias("id"), length.alias("length"))
    sequences = stored(_split_into_sequences(lengths, max_length))
    assigned = _assign_batch_slots(
        sequences.where("n_tokens > 0"), n_buckets, token_budget
    )
    result = assigned.unionByName(
        sequences.where("n_tokens = 0"), allowMissingColumns=True
    )
    return result.withColumnRenamed("id", id_col)


def token_batches(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    pad_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and return one row per batch, laid out as in ``pack_batches``.

    Each row has ``batch_id``, ``padded_length`` and two arrays ordered by slot: ``input_ids``, each
    padded with ``pad_id``, and ``sequences``, each with its document id, ``token_start`` and
    ``n_tokens`` (the length before padding). No row holds more than ``token_budget`` token ids.

    Null and empty texts have no tokens and take no slot; long texts take several. Null ids and
    duplicate rows are assigned slots as usual. Other columns are ignored, and empty input returns
    no rows.
    """
    _check_limits(max_length, n_buckets, token_budget)
    encoded = documents.select(id_col, token_ids(text_col, tokenizer_path)).toDF(
        "id", "tokens"
    )
    segments = _split_into_sequences(
        encoded.withColumn("length", F.size("tokens").cast("long")), max_length
    )
    sequences = stored(
        segments.withColumn(
            "tokens", F.expr("slice(tokens, token_start + 1, n_tokens)")
        )
    )
    padded = F.expr(
        f"concat(tokens, array_repeat({pad_id:d}, int(padded_length - n_tokens)))"
    )
    metadata = F.struct(F.col("id").alias(id_col), "token_start", "n_tokens")
    slot = F.struct("slot", padded.alias("input_ids"), metadata.alias("sequences"))
    return (
        _assign_batch_slots(sequences.where("n_tokens > 0"), n_buckets, token_budget)
        .repartition("batch_id")
        .groupBy("batch_id", "padded_length")
        .agg(F.sort_array(F.collect_list(slot)).alias("slots"))
        .select("batch_id", "padded_length", "slots.input_ids", "slots.sequences")
    )


def _check_limits(max_length: int, n_buckets: int, token_budget: int) -> None:
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError("need 0 < max_length <= token_budget and at least one bucket")


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    """Explode each row into one row per ``segment``; a ``length`` of 0 still produces one row."""
    segments = F.expr(f"sequence(0, greatest(length - 1, 0) DIV {max_length})")
    return (
        lengths.withColumn("segment", F.explode(segments))
        .withColumn("token_start", F.col("segment") * max_length)
        .withColumn("n_tokens", F.expr(f"least(length - token_start, {max_length})"))
        .drop("length")
    )


def _assign_batch_slots(
    sequences: DataFrame, n_buckets: int, token_budget: int
) -> DataFrame:
    """Add ``padded_length``, ``batch_id`` and ``slot`` to materialised, non-empty sequences."""
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    buckets = sequences.sparkSession.createDataFrame(
        _assign_length_buckets(histogram, n_buckets, token_budget),
        "n_tokens long, padded_length long, slots long, first_batch long",
    )
    return _number_within_buckets(
        sequences.join(F.broadcast(buckets), "n_tokens")
    ).selectExpr(
        *sequences.columns,
        "padded_length",
        "first_batch + number DIV slots AS batch_id",
        "number % slots AS slot",
    )


def _assign_length_buckets(
    histogram: Mapping[int, int], n_buckets: int, token_budget: int
) -> list[tuple[int, int, int, int]]:
    """Return each length with its bucket's padded length, slots per batch and first batch id."""
    boundaries = optimal_boundaries(histogram, n_buckets)
    padded_lengths = {
        length: boundaries[bisect_left(boundaries, length)] for length in histogram
    }
    bucket_sizes: Counter[int] = Counter()
    for length, count in histogram.items():
        bucket_sizes[padded_lengths[length]] += count
    first_batch, n_batches = {}, 0
    for boundary in boundaries:
        first_batch[boundary] = n_batches
        n_batches += math.ceil(bucket_sizes[boundary] / (token_budget // boundary))
    return [
        (length, padded, token_budget // padded, first_batch[padded])
        for length, padded in padded_lengths.items()
    ]


def _number_within_buckets(sequences: DataFrame) -> DataFrame:
    """Add ``number``, a contiguous zero-based index of the sequences in each bucket."""
    key_cols = ["id", "segment", "n_tokens"]
    sharded = sequences.withColumn(
        "shard", F.pmod(F.xxhash64(*key_cols), F.lit(_SHARDS))
    )
    shard_cols = ["padded_length", "shard"]
    bucket_window = Window.partitionBy("padded_length").orderBy("shard")
    # One row per bucket and shard, regardless of the number of sequences.
    offsets = (
        sharded.groupBy(*shard_cols)
        .count()
        .select(
            *shard_cols,
            (F.sum("count").over(bucket_window) - F.col("count")).alias("offset"),
        )
    )
    tiebreak_cols = [column for column in sequences.columns if column not in key_cols]
    shard_window = Window.partitionBy(*shard_cols).orderBy(*key_cols, *tiebreak_cols)
    return sharded.join(F.broadcast(offsets), shard_cols).withColumn(
        "number", F.col("offset") + F.row_number().over(shard_window) - 1
    )
