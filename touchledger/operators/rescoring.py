"""Incremental rescoring: recompute attribution only for orders affected by a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.attribution import attribute_touches
from touchledger.operators.history import (
    History,
    timestamped_orders,
    timestamped_sessions,
)
from touchledger.operators.skew import broadcast_or_salt
from touchledger.schemas import CONVERSIONS
from touchledger.workspace import checkpoint


def orders_to_rescore(
    conversions: DataFrame, changed_orders: DataFrame, changed_sessions: DataFrame
) -> DataFrame:
    """Return changed orders and any ``conversions`` after a changed session of the same user.

    ``changed_sessions`` must include both old and new versions: changing a session's user or time
    can remove it from journeys as well as add it to others. The time filter matters because the
    most active users have new sessions in every delivery, but those rarely precede a stored order.
    """
    sessions_by_user = timestamped_sessions(changed_sessions).groupBy("user_id")
    cutoffs = checkpoint(sessions_by_user.agg(F.min("event_at").alias("since")))
    candidates = broadcast_or_salt(
        timestamped_orders(conversions), cutoffs, "user_id", "conv_id", "inner"
    )
    affected_orders = CONVERSIONS.conform(candidates.where("conv_at > since"))
    return checkpoint(
        affected_orders.union(CONVERSIONS.conform(changed_orders)).distinct()
    )


def rescore(
    user_sessions: DataFrame, orders: DataFrame, weights: DataFrame
) -> DataFrame:
    """Recompute attributed touches for materialized ``orders`` from their users' sessions.

    The sessions are checkpointed first so that their large source table is scanned only once.
    """
    return attribute_touches(
        History.of(checkpoint(user_sessions), orders).with_weights(weights)
    )
