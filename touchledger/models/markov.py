"""Markov chain removal-effect attribution over converting and non-converting paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.elimination import BLOCK_SIZE, selected_inverse
from touchledger.operators.groups import after
from touchledger.operators.history import History
from touchledger.sources.inputs import read_history
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint


def markov_removal_attribution(
    spark: SparkSession, source: Source, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute each channel's removal effect, and attribute orders in proportion to it.

    The removal effect is the relative drop in conversion probability without the channel. A path is
    a user's sequence of sessions up to an order, or up to the end of their history. Removing a
    channel loses exactly the walks that reach it and then convert. For a chain estimated from
    complete paths, expected visits equal observed visits. With Z the inverse of
    diag(visits) - transitions, where an order is an additional state, this gives

        removal_effect = Z[channel, order] / Z[channel, channel] / converted paths

    The chain is therefore solved once, not once per channel. ``block_size`` only controls how the
    work is partitioned; see ``selected_inverse``.
    """
    transitions = checkpoint(_count_transitions(read_history(spark, source)))
    # Explicit zeros at (order, channel) request the inverse's entries at (channel, order).
    entries = transitions.selectExpr(
        """stack(3, origin, origin, moves, origin, target, -moves, 'order', origin, 0D)
           AS (i, j, value)"""
    ).union(spark.sql("SELECT 'order', 'order', 1D"))
    inverse = selected_inverse(entries.where("j IS NOT NULL"), block_size)
    conversion_count = (
        transitions.where("target = 'order'").agg(F.sum("moves")).scalar()
    )
    effects = (
        inverse.where("i != 'order' AND j IN (i, 'order')")
        .groupBy(F.expr("substring(i, 2) AS channel_name"))
        .agg(F.expr("sum(if(i = j, 0, value)) / sum(if(i = j, value, 0)) AS lost"))
        .withColumn(
            "removal_effect", F.col("lost") / F.greatest(conversion_count, F.lit(1))
        )
    )
    orders = F.try_divide(
        F.col("lost") * conversion_count, effects.agg(F.sum("lost")).scalar()
    )
    return effects.select(
        "channel_name", "removal_effect", F.zeroifnull(orders).alias("orders")
    )


def _count_transitions(history: History) -> DataFrame:
    """Count transitions from each channel to the next ``target``: a channel, ``order`` or null.

    Channel names are prefixed with a colon to avoid colliding with the ``order`` state.
    """
    state = "if(is_session, ':' || channel_name, 'order')"
    return (
        history.timeline("channel_name")
        .add(target=after.nearest(state))
        .rows.where("is_session")
        .groupBy(F.expr(f"{state} AS origin"), "target")
        .agg(F.expr("double(count(*)) AS moves"))
    )
