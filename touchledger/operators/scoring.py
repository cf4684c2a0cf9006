"""Compute session credit for the three purchase phases from flags and channel weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.skew import broadcast_or_salt
from touchledger.schemas import PHASE_FLAGS, PHASES

# The mean of the three phase credits; null for a channel without weights.
MEAN_CREDIT = f"cast({' + '.join(PHASES)} AS double) / {len(PHASES)}"


def join_weights(
    df: DataFrame, weights: DataFrame, channel_col: str = "channel_name"
) -> DataFrame:
    """Left join the three phase weights by channel, leaving them null for unmatched channels."""
    weights = weights.withColumnRenamed("channel", channel_col)
    return broadcast_or_salt(df, weights, channel_col, "session_id")


def with_phase_credits(df: DataFrame) -> DataFrame:
    """Replace the weights with ``initializer``, ``holder`` and ``closer`` credits (flag * weight).

    Without weights, the credits are null and their sum, ``score``, is 0. All four columns are exact
    decimals, so checking for a zero journey total does not depend on summation order.
    """
    credits = {
        phase: F.expr(f"{flag} * {phase}_weight") for phase, flag in PHASE_FLAGS.items()
    }
    return (
        df.withColumns(credits)
        .withColumn("score", F.expr(f"coalesce({' + '.join(PHASES)}, 0)"))
        .drop(*[f"{phase}_weight" for phase in PHASES])
    )


def with_scores(
    df: DataFrame, weights: DataFrame, channel_col: str = "channel_name"
) -> DataFrame:
    """Add the phase credits and ``score`` using the given weights."""
    return with_phase_credits(join_weights(df, weights, channel_col))
