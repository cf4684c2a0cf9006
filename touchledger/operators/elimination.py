"""Selected inversion of a sparse matrix in coordinate (COO) format, by Gaussian elimination.

Low-degree indices are eliminated first using joins, one independent set at a time. The
``block_size`` highest-degree indices are eliminated last as a dense block, since they fill in
anyway. A backward pass with Takahashi's equations then yields the selected entries, without
materializing the full inverse or any matrix power. Elimination order affects only the cost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.workspace import checkpoint

# Limits the final dense block to 2 MB.
BLOCK_SIZE = 500


def selected_inverse(terms: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return the inverse's ``value`` at (``i``, ``j``) for each stored matrix entry (j, i).

    The matrix is the sum of ``terms`` (``i``, ``j``, ``value``). It must have all its diagonal
    entries and need no pivoting (e.g. be diagonally dominant). Structural zeros, where there is no
    path from i to j, are exactly zero or omitted.
    """
    steps = []
    entries = _sum_terms(terms)
    while (pivots := _select_pivots(entries, block_size)) is not None:
        in_edges = entries.toDF("i", "s", "a_is").where("i != s")
        out_edges = entries.toDF("s", "j", "a_sj").where("j != s")
        pivot_paths = checkpoint(pivots.join(in_edges, "s").join(out_edges, "s"))
        steps.append((pivots, pivot_paths))
        for axis in "ij":
            entries = entries.join(
                pivots.select(F.col("s").alias(axis)), axis, "left_anti"
            )
        fill_in = pivot_paths.selectExpr("i", "j", "-a_is * a_sj / pivot AS value")
        entries = _sum_terms(entries.unionByName(fill_in))

    inverse = _invert_block(entries)
    for pivots, pivot_paths in reversed(steps):
        pivot_terms = pivot_paths.join(
            inverse.toDF("j", "i", "z"), ["i", "j"]
        ).selectExpr(
            """stack(3, s, i, -a_sj * z / pivot, j, s, -z * a_is / pivot,
                        s, s, a_sj * z * a_is / pivot / pivot)"""
        )
        inverse = _sum_terms(
            inverse.union(pivot_terms).union(pivots.selectExpr("s", "s", "1 / pivot"))
        )
    return inverse


def _sum_terms(terms: DataFrame) -> DataFrame:
    return checkpoint(terms.groupBy("i", "j").agg(F.sum("value").alias("value")))


def _select_pivots(entries: DataFrame, block_size: int) -> DataFrame | None:
    """Select indices ``s`` outside the final block that have locally minimum degree."""
    symmetric_edges = entries.selectExpr("stack(2, i, j, j, i) AS (s, other)")
    ranks = symmetric_edges.groupBy("s").agg(
        F.expr("struct(count(*), xxhash64(s), s) AS rank")
    )
    if ranks.count() <= block_size:
        return None
    min_block_rank = (
        ranks.orderBy(F.desc("rank")).limit(block_size).agg(F.min("rank")).scalar()
    )
    neighbor_ranks = symmetric_edges.join(ranks.toDF("other", "rank"), "other").groupBy(
        "s"
    )
    candidates = neighbor_ranks.agg(F.min("rank").alias("rank")).where("rank.s = s")
    diagonal = entries.where("i = j").selectExpr("i AS s", "value AS pivot")
    return checkpoint(
        diagonal.join(
            candidates.where(F.col("rank") < min_block_rank), "s", "left_semi"
        )
    )


def _invert_block(entries: DataFrame) -> DataFrame:
    """Run in-place Gauss-Jordan elimination without row swaps, so structural zeros stay exact."""
    table = entries.toArrow()
    labels = table["i"].unique()
    rows, columns = (pc.index_in(table[axis], labels).to_numpy() for axis in "ij")
    matrix = np.zeros((len(labels), len(labels)))
    matrix[rows, columns] = table["value"].to_numpy()
    for index in range(len(labels)):
        factors = matrix[:, index].copy()
        matrix[:, index] = np.arange(len(labels)) == index
        matrix[index] /= factors[index]
        factors[index] = 0
        matrix -= np.outer(factors, matrix[index])
    inverse_entries = {"i": table["j"], "j": table["i"], "value": matrix[columns, rows]}
    return entries.sparkSession.createDataFrame(pa.table(inverse_entries))
