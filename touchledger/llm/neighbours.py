"""Exact k-nearest-neighbour search using a block matrix join on 8-bit quantised vectors.

Queries and corpus are hash-partitioned into blocks of bounded size, and each pair of blocks is
processed in one task. Integer dot products of the quantised vectors estimate every distance to
within the sum of the two quantisation errors. A pair is pruned if its lower bound exceeds the
query's k-th upper bound. The remaining candidates are reranked on the original vectors, and the
per-tile top-k lists are heap-merged. No true neighbour can be pruned, so recall is 1.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import batched, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.batches import run_starts
from touchledger.workspace import checkpoint

# Rows per side in one matrix product, and vector components per exact-distance batch.
_TILE_QUERIES = 256
_TILE_CANDIDATES = 2048
_EXACT_COMPONENTS = 1 << 21
# Fraction of a vector's norm added to its error bound to cover floating-point rounding.
_ROUNDING_TOLERANCE = 1e-6

_TopK = list[tuple[float, int]]
_NEIGHBOURS_TYPE = pa.list_(
    pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])
)
_TOP_K_SCHEMA = pa.schema([("query_id", pa.int64()), ("found", _NEIGHBOURS_TYPE)])
_TOP_K_DDL = "query_id long, found array<struct<score: double, vec_id: long>>"


def nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_components: int = 1 << 22,
) -> DataFrame:
    """Find the ``k`` nearest corpus rows for each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance in double
    precision. Ties go to the smaller id. Each query is compared with all vectors of the same
    dimension, except the one with the same id. Rows with a null id are dropped, as are vectors that
    are null, all zero or contain a null or non-finite component. Rows are deduplicated by id,
    keeping the smallest vector. Other columns are ignored, and the result is empty if either input
    is empty. Each block holds about ``block_components`` vector components.
    """
    queries, corpus = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries, corpus)
    )
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    block_counts = {
        "query_block": _block_count(queries, block_components),
        "corpus_block": max(_block_count(corpus, block_components), parallelism),
    }

    def group_by_block_pair(df: DataFrame, hash_col: str, replica_col: str):
        return df.select(
            F.col("id").alias("id"),
            F.col("vector").alias("vector"),
            F.size("vector").alias("dimensions"),
            F.pmod(F.xxhash64("id"), F.lit(block_counts[hash_col]))
            .cast("int")
            .alias(hash_col),
            F.explode(F.sequence(F.lit(0), F.lit(block_counts[replica_col] - 1))).alias(
                replica_col
            ),
        ).groupBy("dimensions", *block_counts)

    return (
        group_by_block_pair(queries, "query_block", "corpus_block")
        .cogroup(group_by_block_pair(corpus, "corpus_block", "query_block"))
        .applyInArrow(lambda left, right: _search_blocks(left, right, k), _TOP_K_DDL)
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(lambda batches: _merge_top_k_by_query(batches, k), _TOP_K_DDL)
        .select("query_id", F.posexplode("found"))
        .selectExpr("query_id", "pos + 1 AS rank", "col.vec_id", "col.score")
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    return checkpoint(
        df.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
        )
        .where(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _block_count(df: DataFrame, block_components: int) -> int:
    n_components = df.select(F.sum(F.size("vector"))).first()[0]
    return math.ceil((n_components or 1) / block_components)


class _QuantisedVectors(NamedTuple):
    """Vectors approximated by ``codes * scale`` to within ``error``.

    ``square`` is the squared norm of each approximation.
    """

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scale: np.ndarray
    square: np.ndarray
    error: np.ndarray


def _quantise(table: pa.Table) -> _QuantisedVectors:
    components = table["vector"].combine_chunks().flatten().to_numpy()
    vectors = components.astype(np.float64).reshape(len(table), -1)
    scale = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    decoded = codes * scale[:, None]
    squared_norm = (decoded**2).sum(axis=1)
    error = np.linalg.norm(vectors - decoded, axis=1) + _ROUNDING_TOLERANCE * np.sqrt(
        squared_norm
    )
    return _QuantisedVectors(
        table["id"].to_numpy(), vectors, codes, scale, squared_norm, error
    )


def _search_blocks(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` neighbours in a corpus block for each query in a query block."""
    corpus_tiles = [
        _quantise(corpus.slice(offset, _TILE_CANDIDATES))
        for offset in range(0, len(corpus), _TILE_CANDIDATES)
    ]
    batches = []
    for offset in range(0, len(queries), _TILE_QUERIES):
        query_tile = _quantise(queries.slice(offset, _TILE_QUERIES))
        top_k: list[_TopK] = [[] for _ in query_tile.ids]
        for corpus_tile in corpus_tiles:
            max_distances = np.array(
                [hits[-1][0] if len(hits) == k else np.inf for hits in top_k]
            )
            pairs = _find_candidate_pairs(query_tile, corpus_tile, max_distances, k)
            for query_index, hits in _rerank_candidates(
                query_tile, corpus_tile, *pairs, k
            ):
                top_k[query_index] = _merge_top_k(k, top_k[query_index], hits)
        batches.append(pa.record_batch([query_tile.ids, top_k], _TOP_K_SCHEMA))
    return pa.Table.from_batches(batches, _TOP_K_SCHEMA)


def _find_candidate_pairs(
    queries: _QuantisedVectors,
    corpus: _QuantisedVectors,
    max_distances: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs that may be in the top ``k`` and within ``max_distances``."""
    # BLAS has no integer matrix multiplication, but floats represent these sums exactly.
    exact_dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    dot_products = (
        queries.codes.astype(exact_dtype) @ corpus.codes.astype(exact_dtype).T
    )
    squared_distances = np.add.outer(queries.square, corpus.square)
    squared_distances -= dot_products * np.outer(2 * queries.scale, corpus.scale)
    estimate = np.sqrt(np.maximum(squared_distances, 0))
    error = np.add.outer(queries.error, corpus.error)
    non_self_mask = np.not_equal.outer(queries.ids, corpus.ids)
    if len(corpus.ids) >= k:
        upper = np.where(non_self_mask, estimate + error, np.inf)
        max_distances = np.minimum(
            max_distances, np.partition(upper, k - 1, axis=1)[:, k - 1]
        )
    return np.nonzero(non_self_mask & (estimate - error <= max_distances[:, None]))


def _rerank_candidates(
    queries: _QuantisedVectors,
    corpus: _QuantisedVectors,
    query_indices: np.ndarray,
    corpus_indices: np.ndarray,
    k: int,
) -> Iterator[tuple[int, _TopK]]:
    """Yield top-k lists sorted by exact distance; a query with many ties may yield several."""
    step = max(1, _EXACT_COMPONENTS // queries.vectors.shape[1])
    for offset in range(0, len(query_indices), step):
        query_rows = query_indices[offset : offset + step]
        corpus_rows = corpus_indices[offset : offset + step]
        scores = np.linalg.norm(
            queries.vectors[query_rows] - corpus.vectors[corpus_rows], axis=1
        )
        ids = corpus.ids[corpus_rows]
        order = np.lexsort((ids, scores, query_rows))
        for start, stop in pairwise([*run_starts(query_rows), len(query_rows)]):
            nearest = order[start:stop][:k]
            yield query_rows[start], list(
                zip(scores[nearest].tolist(), ids[nearest].tolist())
            )


def _merge_top_k(k: int, *lists: _TopK) -> _TopK:
    return list(islice(heapq.merge(*lists), k))


def _merge_top_k_by_query(
    batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Merge rows sorted by query into one list per query, keeping only ``k`` entries for each."""

    def merge_group(rows: Iterable[dict]) -> _TopK:
        lists = (
            [(item["score"], item["vec_id"]) for item in row["found"]] for row in rows
        )
        return reduce(partial(_merge_top_k, k), lists)

    rows = (row for batch in batches for row in batch.to_pylist())
    merged = (
        (query, merge_group(group))
        for query, group in groupby(rows, itemgetter("query_id"))
    )
    for chunk in batched(merged, _TILE_CANDIDATES):
        yield pa.record_batch([list(column) for column in zip(*chunk)], _TOP_K_SCHEMA)
