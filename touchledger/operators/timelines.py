"""User timeline transformations shared by several analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.operators.groups import GroupedRows, after, before
from touchledger.operators.history import History


def with_later_orders(timeline: GroupedRows) -> GroupedRows:
    """Add the count and revenue of subsequent orders, and drop sessions that have none."""
    return timeline.add(
        later_orders=after.count("NOT is_session"), later_revenue=after.sum("revenue")
    ).where("later_orders > 0 OR NOT is_session")


def with_next_order(timeline: GroupedRows) -> GroupedRows:
    """Add ``next_order_at``, which for a session is strictly after its own timestamp."""
    return timeline.add(next_order_at=after.min("if(is_session, NULL, moment)"))


def with_first_contacts(timeline: GroupedRows) -> GroupedRows:
    """Add ``is_first_contact`` to flag the user's first session in each channel."""
    with_counts = timeline.add("channel_name", earlier_contacts=before.count())
    return with_counts.derive(is_first_contact="is_session AND earlier_contacts = 0")


def compact_timeline(history: History, *sum_cols: str) -> DataFrame:
    """Build a timeline with one row per channel for the sessions between a user's orders.

    These sessions belong to exactly the same journeys. Each row holds their count in ``sessions``,
    the sums of ``sum_cols`` and the earliest timestamp. Sessions outside any journey are dropped.
    A user's row count then scales only with their orders, so only frequent buyers remain hot keys.
    """
    timeline = with_next_order(history.timeline("channel_name", "revenue", *sum_cols))
    return (
        timeline.rows.where("next_order_at IS NOT NULL OR NOT is_session")
        .withColumn("row_id", F.coalesce("channel_name", "row_id"))
        .groupBy(
            "user_id",
            "next_order_at",
            "is_session",
            "row_id",
            "channel_name",
            "revenue",
        )
        .agg(
            F.min("moment").alias("moment"),
            F.count_if("is_session").alias("sessions"),
            *[F.sum(column).alias(column) for column in sum_cols],
        )
        .drop("next_order_at")
    )
