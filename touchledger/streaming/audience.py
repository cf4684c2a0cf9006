"""A streaming audience of users who have had sessions since their last order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.constraints import is_complete
from touchledger.operators.history import timestamped_orders, timestamped_sessions
from touchledger.operators.skew import broadcast_or_salt
from touchledger.operators.unions import union_by_name
from touchledger.parallel import run_in_parallel
from touchledger.schemas import (
    CONVERSION_FEED,
    CONVERSIONS,
    SESSION_FEED,
    SESSIONS,
    Table,
)
from touchledger.sources.keyed_table import KeyedTable
from touchledger.streaming.runner import Pace, read_feeds, select_feed_rows, run_batches
from touchledger.workspace import checkpoint, resolve_output_folder

LAST_ORDERS = Table(
    "last_orders", {"user_id": "string", "conv_at": "timestamp_ntz"}, ("user_id",)
)
OPEN_SESSIONS = Table(
    "open_sessions",
    {
        "session_id": "string",
        "delivery_id": "bigint",
        "user_id": "string",
        "event_at": "timestamp_ntz",
        "channel_name": "string",
    },
    key=("session_id", "delivery_id"),
)
AUDIENCE = Table(
    "open_journeys",
    {
        "user_id": "string",
        "open_sessions": "bigint",
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "last_delivery": "bigint",
        "last_channel": "string",
    },
    key=("user_id",),
)


def stream_open_journeys(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return the table of users who have sessions with no subsequent order.

    An order closes all strictly earlier sessions, however late it arrives, and users with no open
    sessions are removed. Closed sessions never reopen, so they are evicted from state. New sessions
    update their user's row incrementally; a user's open sessions are reread only when their latest
    order changes.
    """
    output = resolve_output_folder(spark, output, "open_journeys")
    last_orders = KeyedTable(spark, output, LAST_ORDERS, lookups=["user_id"])
    open_sessions = KeyedTable(
        spark, output, OPEN_SESSIONS, lookups=["session_id", "user_id"]
    )
    audience = KeyedTable(spark, output, AUDIENCE, lookups=["user_id"])

    def process_batch(batch_df: DataFrame, load: int) -> None:
        events = checkpoint(_extract_events(batch_df))
        user_ids = events.select("user_id")
        users = checkpoint(_with_last_order(events, last_orders.read(load, user_ids)))
        converted_users = users.where("has_new_order")
        incoming_sessions = events.where("session_id IS NOT NULL")
        existing_sessions = union_by_name(
            open_sessions.read(load, keys)
            for keys in (
                converted_users.select("user_id"),
                incoming_sessions.select("session_id"),
            )
        )
        sessions = checkpoint(
            _classify_deliveries(incoming_sessions, existing_sessions, users)
        )
        is_newly_opened = F.expr("is_new AND is_open")
        is_newly_closed = F.expr("NOT is_new AND NOT is_open")
        changed_sessions = sessions.where(is_newly_opened | is_newly_closed)
        prior_summaries = audience.read(load, user_ids).join(
            converted_users, "user_id", "left_anti"
        )
        summaries = _summarize_audience(sessions.where("is_open"), prior_summaries)
        run_in_parallel(
            spark,
            lambda: last_orders.upsert(converted_users, load),
            lambda: open_sessions.replace(
                changed_sessions, changed_sessions.where(is_newly_opened), load
            ),
            lambda: audience.replace(users, summaries, load),
        )

    feeds = read_feeds(spark, source, [SESSION_FEED, CONVERSION_FEED], output, pace)
    run_batches(feeds, process_batch, output, pace)
    return audience.read().drop("last_delivery")


def _extract_events(batch_df: DataFrame) -> DataFrame:
    sessions = timestamped_sessions(
        select_feed_rows(SESSION_FEED, batch_df).where(is_complete(SESSIONS))
    )
    orders = timestamped_orders(
        select_feed_rows(CONVERSION_FEED, batch_df).where(is_complete(CONVERSIONS))
    )
    return union_by_name([OPEN_SESSIONS.conform(sessions), LAST_ORDERS.conform(orders)])


def _with_last_order(events: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Return each user's latest order time and whether ``events`` advanced it."""
    return (
        union_by_name([events, stored_orders.withColumnRenamed("conv_at", "stored_at")])
        .groupBy("user_id")
        .agg(F.max("conv_at").alias("new_at"), F.max("stored_at").alias("stored_at"))
        .withColumn("conv_at", F.greatest("new_at", "stored_at"))
        .selectExpr("user_id", "conv_at", "NOT conv_at <=> stored_at AS has_new_order")
    )


def _classify_deliveries(
    incoming_sessions: DataFrame, existing_sessions: DataFrame, users: DataFrame
) -> DataFrame:
    """Deduplicate the deliveries for ``users`` and add ``is_new`` and ``is_open`` flags."""
    deliveries = (
        union_by_name(
            [incoming_sessions, existing_sessions.withColumn("is_known", F.lit(True))]
        )
        .groupBy(*OPEN_SESSIONS.columns)
        .agg(F.expr("count(is_known) = 0 AS is_new"))
    )
    user_deliveries = broadcast_or_salt(
        deliveries, users, "user_id", "delivery_id", "inner"
    )
    return user_deliveries.withColumn(
        "is_open", F.expr("coalesce(event_at >= conv_at, true)")
    )


def _summarize_audience(
    open_deliveries: DataFrame, prior_summaries: DataFrame
) -> DataFrame:
    """Merge open deliveries into ``prior_summaries``, which already count existing sessions."""
    first_last_aggs = [F.min("first_at").alias("first_at"), F.max("last").alias("last")]
    last_touch = F.struct("last_at", "last_delivery", "last_channel")
    column_renames = {
        "event_at": "last_at",
        "delivery_id": "last_delivery",
        "channel_name": "last_channel",
    }
    session_summaries = (
        open_deliveries.withColumnsRenamed(column_renames)
        .withColumns({"first_at": F.col("last_at"), "last": last_touch})
        .groupBy("user_id", "session_id")
        .agg(
            F.expr("bigint(bool_and(is_new OR has_new_order)) AS open_sessions"),
            *first_last_aggs,
        )
    )
    return (
        union_by_name(
            [session_summaries, prior_summaries.withColumn("last", last_touch)]
        )
        .groupBy("user_id")
        .agg(F.sum("open_sessions").alias("open_sessions"), *first_last_aggs)
        .select("user_id", "open_sessions", "first_at", "last.*")
    )
