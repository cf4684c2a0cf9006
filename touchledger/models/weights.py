"""Channel weight estimation from the external service's scores or from orders alone."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.measures import total
from touchledger.operators.attribution import attribute_sessions
from touchledger.operators.groups import GroupedRows
from touchledger.operators.history import TIMELINE_ORDER
from touchledger.operators.timelines import compact_timeline
from touchledger.operators.unions import union_by_name
from touchledger.schemas import PHASE_FLAGS, PHASES, REPLIES, REQUESTS
from touchledger.sources.documents import scored_examples
from touchledger.sources.files import write_weights_csv
from touchledger.sources.inputs import read_history, read_tables
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint, resolve_output_folder


def learn_channel_weights(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Fit each channel's three phase weights to the external service's session scores.

    This is a ridge regression: it minimizes the squared error of the mean phase credit plus each
    weight's squared distance from 1, so a weight with no observations stays 1. A single aggregation
    builds every channel's normal equations, which are solved with Cramer's rule. The result also
    overwrites ``<output>/channel_weights.csv``.
    """
    features = [f"({flag} / {len(PHASES)})" for flag in PHASE_FLAGS.values()]
    indices = range(len(features))
    sum_exprs = [
        f"sum({features[i]} * {features[j]}) + {int(i == j)} AS a{i}{j}"
        for i, j in product(indices, indices)
    ] + [f"sum({features[i]} * ihc) + 1 AS b{i}" for i in indices]

    def determinant_sql(replaced_col: int | None = None) -> str:
        matrix = [
            [f"b{i}" if j == replaced_col else f"a{i}{j}" for j in indices]
            for i in indices
        ]
        (a, b, c), (d, e, f), (g, h, k) = matrix
        return f"({a}*({e}*{k} - {f}*{h}) - {b}*({d}*{k} - {f}*{g}) + {c}*({d}*{h} - {e}*{g}))"

    weight_exprs = [
        f"{determinant_sql(j)} / {determinant_sql()} AS {PHASES[j]}_weight"
        for j in indices
    ]
    weights = checkpoint(
        scored_examples(*read_tables(spark, source, REQUESTS, REPLIES))
        .groupBy(F.col("channel_label").alias("channel"))
        .agg(F.count("*").alias("examples"), *map(F.expr, sum_exprs))
        .selectExpr("channel", "examples", *weight_exprs)
    )
    write_weights_csv(
        weights,
        f"{resolve_output_folder(spark, output, 'weights')}/channel_weights.csv",
    )
    return weights


def weight_self_calibration(
    spark: SparkSession, source: Source, iterations: int = 10
) -> DataFrame:
    """Estimate one weight per channel (orders per session) without an external model.

    All weights start at 1. Each iteration attributes every order to its sessions by weight, then
    sets a channel's weight to its ``orders`` divided by all its ``sessions``, including those in no
    journey. The timeline is compacted and shuffled once, then reused by every iteration.
    """
    history = read_history(spark, source)
    events = checkpoint(compact_timeline(history).drop("revenue"))
    timeline = GroupedRows.ordered(
        events, ["user_id"], TIMELINE_ORDER, history.hot_buyers
    )
    by_channel = history.sessions.groupBy("channel_name")
    session_counts = checkpoint(by_channel.agg(F.count("*").alias("sessions")))

    estimate = session_counts.selectExpr("*", "0D AS orders", "1D AS weight")
    with timeline.cached() as cached_timeline:
        for _ in range(iterations):
            weighted = cached_timeline.join(
                estimate.select("channel_name", "weight"), "channel_name"
            )
            scored = weighted.derive(score="sessions * weight")
            shares = attribute_sessions(scored, {"orders": "1"}, sessions="sessions")
            estimate = checkpoint(
                union_by_name([session_counts, shares.select("channel_name", "orders")])
                .groupBy("channel_name")
                .agg(F.sum("sessions").alias("sessions"), total("orders"))
                .selectExpr("*", "orders / sessions AS weight")
            )
    return estimate
