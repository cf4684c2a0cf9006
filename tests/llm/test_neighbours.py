import math

import numpy as np
import pyarrow as pa

from tests.llm.samples import table
from tests.support import assert_same_rows
from touchledger.llm.neighbours import (
    _quantise,
    _find_candidate_pairs,
    nearest_neighbours,
)
from touchledger.llm.queries import embedding_neighbours, read_corpus

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors: dict[int, list[float]], k: int = 10) -> list[tuple]:
    rows = []
    for query_id, query_vector in vectors.items():
        if query_id % 100 == 0:
            candidate_ids = (
                i
                for i in vectors
                if i != query_id and len(vectors[i]) == len(query_vector)
            )
            nearest = sorted(
                (math.dist(query_vector, vectors[vec_id]), vec_id)
                for vec_id in candidate_ids
            )[:k]
            rows += [
                (query_id, rank, vec_id, distance)
                for rank, (distance, vec_id) in enumerate(nearest, 1)
            ]
    return rows


def test_matches_brute_force_with_ties_mixed_scales_and_invalid_vectors(
    spark, short_batches
):
    generator = np.random.default_rng(1)
    points = generator.normal(size=(900, 12)) * 10.0 ** generator.integers(
        -3, 4, size=(900, 1)
    )
    points[300:600] = points[300]
    points[600:700] = points[600] * (1 + generator.normal(size=(100, 12)) * 1e-5)
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors |= {1000: [1.0, 2.0], 1001: [2.0, 2.0], 1100: [3.0], -200: vectors[5]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 12,
        [1.0] * 11 + [None],
        [math.nan] * 12,
        [-math.inf] * 12,
    ]
    rows = [*vectors.items(), (7, vectors[7]), (0, vectors[0]), (None, vectors[0])]
    corpus_df = table(
        spark, [*rows, *zip(range(2000, 3000, 100), invalid_vectors)], EMBEDDING_SCHEMA
    )
    result_df = nearest_neighbours(
        corpus_df.where("vec_id % 100 = 0"), corpus_df, block_components=100
    )
    assert_same_rows(result_df, brute_force_neighbours(vectors), tolerance=1e-13)


def test_bounds_prune_most_pairs_without_losing_neighbours():
    points = np.random.default_rng(2).normal(size=(2000, 64))
    arrow_table = pa.table({"id": range(2000), "vector": points.tolist()})
    initial_bounds = np.full(20, np.inf)
    queries, candidates = _find_candidate_pairs(
        _quantise(arrow_table[:20]), _quantise(arrow_table), initial_bounds, 10
    )
    assert len(queries) < 20 * 2000 / 30
    for query in range(20):
        nearest = np.argsort(np.linalg.norm(points - points[query], axis=1))[1:11]
        assert set(nearest) <= set(candidates[queries == query])


def test_full_recall_on_embeddings_table(spark, large_shop):
    rows = (
        read_corpus(spark, large_shop, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assert_same_rows(
        embedding_neighbours(spark, large_shop),
        brute_force_neighbours(dict(rows)),
        1e-13,
    )


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = table(spark, [], EMBEDDING_SCHEMA)
    single_df = table(spark, [(0, [1.0])], EMBEDDING_SCHEMA)
    for queries_df, corpus_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert nearest_neighbours(queries_df, corpus_df).collect() == []
