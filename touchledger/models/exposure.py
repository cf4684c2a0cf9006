"""Estimate how exposure to each channel changes a user's odds of converting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.groups import GroupedRows, before
from touchledger.operators.history import timestamped_orders, timestamped_sessions
from touchledger.operators.skew import broadcast_or_salt
from touchledger.operators.unions import union_by_name
from touchledger.schemas import CONVERSIONS, SESSIONS
from touchledger.sources.inputs import read_tables
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint

# The preconditioner stores the exact Hessian block for this many parameters, in at most 2 MB.
BLOCK_SIZE = 500

_MAX_ITERATIONS = 100
_STEP_TOLERANCE = 1e-6
_MAX_STEP_SIZE = 2.0
_RESIDUAL_TOLERANCE = 1e-10


def channel_conversion_effects(
    spark: SparkSession, source: Source, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each channel's exposed user count, buyer count and conversion odds ratio.

    A user is exposed to the channels of their sessions before their first order, or of all their
    sessions if they never order. The odds ratios come from one logistic regression over all
    channels, with an L2 penalty of half the squared coefficients. They are 1 if all or no users
    convert.

    Users with the same set of channels are interchangeable, so the model is fitted to one weighted
    row per set. Channel names stay on the executors; only numeric aggregates are collected to the
    driver. ``block_size`` affects the number of passes, not the result.
    """
    patterns = checkpoint(
        _exposure_patterns(*read_tables(spark, source, SESSIONS, CONVERSIONS))
    )
    channels = checkpoint(
        patterns.withColumn("channel_name", F.explode("channels"))
        .groupBy("channel_name")
        .agg(F.sum("users").alias("users"), F.sum("buyers").alias("buyers"))
    )
    user_count, buyer_count = patterns.agg(F.sum("users"), F.sum("buyers")).first()
    if not buyer_count or buyer_count == user_count:
        return channels.withColumn("odds_ratio", F.lit(1.0))

    by_reach = GroupedRows.ordered(
        channels.selectExpr("*", "true AS model", "-users AS rarity"),
        ["model"],
        ["rarity", "channel_name"],
    )
    indexed = checkpoint(
        by_reach.add(rank=before.count()).derive(place="rank + 1").rows
    )
    design = _DesignMatrix(
        checkpoint(_with_parameter_indices(patterns, indexed)),
        indexed.count() + 1,
        block_size,
    )
    parameters = _fit(
        design, intercept=np.log(buyer_count / (user_count - buyer_count))
    )
    odds_ratios = pa.table(
        {"place": np.arange(design.size), "odds_ratio": np.exp(parameters)}
    )
    fitted = indexed.join(spark.createDataFrame(odds_ratios), "place")
    return fitted.select(*channels.columns, "odds_ratio")


def _exposure_patterns(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count the ``users`` and ``buyers`` exposed to each distinct set of ``channels``.

    Sessions are first deduplicated by user and channel, so the channel count bounds array sizes.
    """
    first_touches = (
        timestamped_sessions(sessions)
        .groupBy("user_id", "channel_name")
        .agg(F.expr("struct(channel_name, min(event_at) AS since) AS contact"))
    )
    exposures_sql = (
        "filter(contacts, contact -> ordered_at IS NULL OR contact.since < ordered_at)"
    )
    return (
        union_by_name([first_touches, timestamped_orders(conversions)])
        .groupBy("user_id")
        .agg(
            F.collect_list("contact").alias("contacts"),
            F.min("conv_at").alias("ordered_at"),
        )
        .groupBy(F.expr(f"sort_array({exposures_sql}.channel_name) AS channels"))
        .agg(F.count("*").alias("users"), F.count("ordered_at").alias("buyers"))
        .where("size(channels) > 0")
    )


def _with_parameter_indices(
    patterns: DataFrame, indexed_channels: DataFrame
) -> DataFrame:
    """Map each pattern to its parameter indices in ``places``; index 0 is the intercept."""
    exposures = patterns.selectExpr(
        "md5(to_json(channels)) AS pattern",
        "users",
        "buyers",
        "explode(channels) AS channel_name",
    )
    channel_indices = indexed_channels.select("channel_name", "place")
    indexed_exposures = broadcast_or_salt(
        exposures, channel_indices, "channel_name", "pattern"
    )
    by_pattern = indexed_exposures.groupBy("pattern", "users", "buyers")
    return by_pattern.agg(F.expr("array_append(collect_list(place), 0L) AS places"))


class _DesignMatrix:
    """Sparse design matrix. Each method makes one pass and sums the per-partition results."""

    def __init__(self, patterns: DataFrame, size: int, block_size: int):
        self.patterns = patterns
        self.size = size
        self.block = min(block_size, size)

    def derivatives(
        self, parameters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log loss gradient, the Hessian diagonal and the leading Hessian block."""
        size, block_size = self.size, self.block

        def compute_batch(rows, cols, errors, curvature) -> np.ndarray:
            leading = np.zeros((len(errors), block_size))
            leading[rows[cols < block_size], cols[cols < block_size]] = 1
            col_sums = [
                np.bincount(cols, values[rows], size) for values in (errors, curvature)
            ]
            return np.concatenate(
                [*col_sums, (leading.T * curvature @ leading).ravel()]
            )

        gradient, diagonal, block = np.split(
            self._total(parameters, compute_batch), [size, 2 * size]
        )
        return gradient, diagonal, block.reshape(block_size, block_size)

    def hessian_times(self, parameters: np.ndarray, vector: np.ndarray) -> np.ndarray:
        def compute_batch(rows, cols, errors, curvature) -> np.ndarray:
            row_products = curvature * np.bincount(rows, vector[cols])
            return np.bincount(cols, row_products[rows], len(vector))

        return self._total(parameters, compute_batch)

    def _total(
        self, parameters: np.ndarray, batch_fn: Callable[..., np.ndarray]
    ) -> np.ndarray:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = 0
            for batch in batches:
                rows = batch["places"].value_parent_indices().to_numpy()
                cols = batch["places"].flatten().to_numpy()
                probability = (1 + np.tanh(np.bincount(rows, parameters[cols]) / 2)) / 2
                expected = batch["users"].to_numpy() * probability
                errors = expected - batch["buyers"].to_numpy()
                sums = sums + batch_fn(rows, cols, errors, expected * (1 - probability))
            sums = np.atleast_1d(sums).astype(float)
            yield pa.record_batch({"cell": np.arange(len(sums)), "value": sums})

        cells = self.patterns.mapInArrow(
            sum_partition, "cell long, value double"
        ).groupBy("cell")
        totals = cells.agg(F.sum("value").alias("value")).toArrow()
        return totals.sort_by("cell")["value"].to_numpy()


def _fit(design: _DesignMatrix, intercept: float) -> np.ndarray:
    """Fit the parameters to convergence using Newton's method."""
    parameters = np.append(intercept, np.zeros(design.size - 1))
    for _ in range(_MAX_ITERATIONS):
        step = _newton_step(design, parameters)
        step_norm = np.abs(step).max()
        parameters = parameters - step * (
            _MAX_STEP_SIZE / max(step_norm, _MAX_STEP_SIZE)
        )
        if step_norm < _STEP_TOLERANCE:
            return parameters
    raise RuntimeError(
        f"the exposure model did not converge in {_MAX_ITERATIONS} steps"
    )


def _newton_step(design: _DesignMatrix, parameters: np.ndarray) -> np.ndarray:
    """Solve for the Newton step by conjugate gradients, without materializing the full Hessian.

    The preconditioner is exact for the highest-reach channels and diagonal for the others.
    """
    penalty = np.append(0, np.ones(design.size - 1))
    gradient, diagonal, leading_block = design.derivatives(parameters)
    leading_block = leading_block + np.diag(penalty[: design.block])

    def apply_preconditioner(vector: np.ndarray) -> np.ndarray:
        result = vector / (diagonal + penalty)
        result[: design.block] = np.linalg.solve(leading_block, vector[: design.block])
        return result

    step = np.zeros(design.size)
    residual = gradient + penalty * parameters
    direction = apply_preconditioner(residual)
    rho = initial_rho = residual @ direction
    while rho > _RESIDUAL_TOLERANCE * initial_rho:
        hessian_product = (
            design.hessian_times(parameters, direction) + penalty * direction
        )
        step_size = rho / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        z = apply_preconditioner(residual)
        direction = z + (residual @ z) / rho * direction
        rho = residual @ z
    return step
