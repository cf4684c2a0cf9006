"""Append-only streams that ingest sessions and join them to orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.times import (
    WEEK,
    parse_date_and_time,
    seconds_between,
    week_start,
)
from touchledger.operators.constraints import missing_values_reason
from touchledger.operators.history import (
    History,
    timestamped_orders,
    timestamped_sessions,
)
from touchledger.operators.unions import union_by_name
from touchledger.parallel import run_in_parallel
from touchledger.schemas import (
    CONVERSION_FEED,
    DELIVERY,
    FLAGS,
    SESSION_FEED,
    SESSIONS,
    Table,
)
from touchledger.streaming.runner import (
    Pace,
    read_feed,
    read_feeds,
    select_feed_rows,
    run_batches,
)
from touchledger.streaming.sinks import DatePartitionedLog
from touchledger.workspace import checkpoint, resolve_output_folder

_SESSION_TYPES = {
    "session_id": "string",
    "user_id": "string",
    "event_at": "timestamp_ntz",
}
_ORDER_TYPES = {"conv_id": "string", "user_id": "string", "conv_at": "timestamp_ntz"}
_LINK_TYPES = {"conv_id": "string"} | _SESSION_TYPES | _ORDER_TYPES

LANDED_SESSIONS = Table(
    "landed_sessions",
    {
        **DELIVERY,
        **_SESSION_TYPES,
        "channel_name": "string",
        **dict.fromkeys(FLAGS, "int"),
        "event_date": "date",
    },
    key=("delivery_id",),
)
REJECTED_SESSIONS = Table(
    SESSION_FEED.name,
    SESSION_FEED.types | {"reason": "string", "received_date": "date"},
    key=("delivery_id",),
)
SEEN_SESSIONS = Table(
    "seen_sessions", _SESSION_TYPES | {"week": "date"}, key=tuple(_SESSION_TYPES)
)
SEEN_ORDERS = Table(
    "seen_orders", _ORDER_TYPES | {"week": "date"}, key=tuple(_ORDER_TYPES)
)
JOURNEY_LINKS = Table(
    "journey_links", _LINK_TYPES | {"week": "date"}, key=tuple(_LINK_TYPES)
)


def stream_session_ingest(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Ingest each session delivery exactly once and return the table, partitioned by event date.

    A delivery with a null value or an invalid timestamp is instead quarantined once, with its
    rejection reason. Distinct deliveries of the same session are all retained.
    """
    output = resolve_output_folder(spark, output, "session_ingest")
    landing_log = DatePartitionedLog(
        spark, output, LANDED_SESSIONS, "event_date", "received_at"
    )
    quarantine_path = f"{output}/quarantine"
    quarantine_log = DatePartitionedLog(
        spark, quarantine_path, REJECTED_SESSIONS, "received_date", "received_at"
    )
    reason = F.coalesce(
        missing_values_reason(SESSIONS), F.when(F.isnull("event_at"), "invalid time")
    )
    deliveries = (
        read_feed(spark, source, SESSION_FEED, output, pace)
        .withColumn("event_at", parse_date_and_time("event_date", "event_time"))
        .withColumns({"reason": reason, "received_date": F.to_date("received_at")})
    )

    def process_batch(batch_df: DataFrame, load: int) -> None:
        run_in_parallel(
            spark,
            lambda: landing_log.append_new(batch_df.where("reason IS NULL")),
            lambda: quarantine_log.append_new(batch_df.where("reason IS NOT NULL")),
        )

    run_batches(deliveries, process_batch, output, pace)
    return landing_log.read().drop("event_date")


def stream_journey_join(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Join each streamed order to its user's streamed sessions within a seven-day lookback.

    Every delivered version is included, and either side may arrive first, however late. Both sides
    are stored in tables partitioned by week, and each micro-batch reads only the partitions it can
    match. Returns the journey links.
    """
    output = resolve_output_folder(spark, output, "journey_join")
    sessions = DatePartitionedLog(spark, output, SEEN_SESSIONS, "week", "event_at")
    orders = DatePartitionedLog(spark, output, SEEN_ORDERS, "week", "conv_at")
    links = DatePartitionedLog(spark, output, JOURNEY_LINKS, "week", "conv_at")

    def process_batch(batch_df: DataFrame, load: int) -> None:
        new_sessions = _distinct_with_week(
            timestamped_sessions(select_feed_rows(SESSION_FEED, batch_df)),
            _SESSION_TYPES,
            "event_at",
        )
        new_orders = _distinct_with_week(
            timestamped_orders(select_feed_rows(CONVERSION_FEED, batch_df)),
            _ORDER_TYPES,
            "conv_at",
        )
        session_weeks, order_weeks = run_in_parallel(
            spark,
            lambda: sessions.append_new(new_sessions),
            lambda: orders.append_new(new_orders),
        )
        link_dfs = run_in_parallel(
            spark,
            lambda: _build_journey_links(
                sessions.read(_with_shifted_dates(order_weeks, -7)), new_orders
            ),
            lambda: _build_journey_links(
                new_sessions, orders.read(_with_shifted_dates(session_weeks, 7))
            ),
        )
        links.append_new(checkpoint(union_by_name(link_dfs)))

    feeds = read_feeds(spark, source, [SESSION_FEED, CONVERSION_FEED], output, pace)
    run_batches(feeds, process_batch, output, pace)
    return links.read().drop("week")


def _distinct_with_week(
    df: DataFrame, columns: dict[str, str], timestamp_col: str
) -> DataFrame:
    return (
        df.select(*columns, week_start(F.to_date(timestamp_col)).alias("week"))
        .dropna()
        .distinct()
    )


def _with_shifted_dates(dates: list[dt.date], days: int) -> set[dt.date]:
    shifted_ordinals = (
        min(max(date.toordinal() + days, 1), dt.date.max.toordinal()) for date in dates
    )
    return {*dates, *map(dt.date.fromordinal, shifted_ordinals)}


def _build_journey_links(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    touches = History.of_timed(sessions.drop("week"), orders).touches()
    return touches.where(seconds_between("event_at", "conv_at") <= WEEK)
