"""Streaming windowed counts that stay exact however late the data arrives.

Counted events are stored in a table partitioned by week rather than in Spark's state store, so the
queries are stateless. Each micro-batch is appended to that table and the affected windows are
recomputed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.json_values import json_int, json_list, with_parsed_json
from touchledger.functions.measures import total
from touchledger.functions.times import week_start
from touchledger.operators.history import timestamped_sessions
from touchledger.parallel import run_in_parallel
from touchledger.schemas import REPLIES, SESSION_FEED, Table
from touchledger.sources.documents import FAILURES, SCORES, STATUS
from touchledger.sources.keyed_table import KeyedTable
from touchledger.streaming.runner import Pace, read_feed, run_batches
from touchledger.streaming.sinks import DatePartitionedLog
from touchledger.workspace import resolve_output_folder

_HOUR_KEY_TYPES = {"channel_name": "string", "hour_start": "timestamp_ntz"}
_OBSERVATION_TYPES = _HOUR_KEY_TYPES | {"session_id": "string", "is_on_time": "boolean"}
_REPLY_COUNTS = ("replies", "malformed", "refused", "scored_items", "failed_items")

HOURLY_TRAFFIC = Table(
    "hourly_traffic",
    _HOUR_KEY_TYPES | {"sessions": "bigint", "late_sessions": "bigint"},
    key=tuple(_HOUR_KEY_TYPES),
)
SESSION_OBSERVATIONS = Table(
    "sightings", _OBSERVATION_TYPES | {"week": "date"}, key=tuple(_OBSERVATION_TYPES)
)
REPLY_WINDOWS = Table(
    "reply_windows",
    {"window_start": "timestamp_ntz"} | dict.fromkeys(_REPLY_COUNTS, "bigint"),
    key=("window_start",),
)
COUNTED_REPLIES = Table(
    "counted_replies",
    REPLY_WINDOWS.types | {"reply_id": "bigint", "week": "date"},
    key=("reply_id", "window_start"),
)


def stream_hourly_traffic(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return distinct session counts per channel and event hour.

    A session counts in ``sessions`` if any of its deliveries arrived within 24 hours of its event
    time, and in ``late_sessions`` otherwise. A session delivered with two different channels or
    hours is counted under both.
    """
    output = resolve_output_folder(spark, output, "hourly_traffic")
    observations = (
        timestamped_sessions(read_feed(spark, source, SESSION_FEED, output, pace))
        .dropna(subset=["session_id", "channel_name"])
        .withColumn("hour_start", F.expr(_floor_timestamp_sql("event_at", minutes=60)))
        .withColumn("is_on_time", F.expr("received_at <= event_at + INTERVAL 24 HOURS"))
    )

    def count_sessions(df: DataFrame) -> DataFrame:
        sessions = df.groupBy(*_HOUR_KEY_TYPES, "session_id").agg(
            F.expr("bool_or(is_on_time) AS on_time")
        )
        return sessions.groupBy(*_HOUR_KEY_TYPES).agg(
            F.expr("count_if(on_time) AS sessions"),
            F.expr("count_if(!on_time) AS late_sessions"),
        )

    event_log = DatePartitionedLog(
        spark, output, SESSION_OBSERVATIONS, "week", "hour_start"
    )
    return _run_monitor(
        observations,
        event_log,
        count_sessions,
        KeyedTable(spark, output, HOURLY_TRAFFIC),
        output,
        pace,
    )


def stream_reply_monitor(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain scoring service health metrics over one-hour windows sliding every 15 minutes.

    Of a window's ``replies``, ``malformed`` counts those that are not JSON objects and ``refused``
    counts objects without a 2xx status. ``scored_items`` and ``failed_items`` sum the lengths of
    the score and failure lists.
    """
    output = resolve_output_folder(spark, output, "reply_monitor")
    latest_start_sql = _floor_timestamp_sql("received_at", minutes=15)
    window_starts_sql = ", ".join(
        f"{latest_start_sql} - INTERVAL {offset} MINUTES" for offset in range(0, 60, 15)
    )
    is_accepted = F.coalesce(
        json_int("document", STATUS).between(200, 299), F.lit(False)
    )
    replies = (
        with_parsed_json(read_feed(spark, source, REPLIES, output, pace), "reply_json")
        .withColumns(
            {
                "replies": F.lit(1),
                "malformed": F.isnull("document"),
                "refused": F.isnotnull("document") & ~is_accepted,
                "scored_items": F.array_size(json_list("document", SCORES)),
                "failed_items": F.array_size(json_list("document", FAILURES)),
            }
        )
        .withColumn("window_start", F.expr(f"explode(array({window_starts_sql}))"))
    )

    def count_replies(df: DataFrame) -> DataFrame:
        sums = [total(name, kind="bigint") for name in _REPLY_COUNTS]
        return df.distinct().groupBy("window_start").agg(*sums)

    event_log = DatePartitionedLog(
        spark, output, COUNTED_REPLIES, "week", "window_start"
    )
    return _run_monitor(
        replies,
        event_log,
        count_replies,
        KeyedTable(spark, output, REPLY_WINDOWS),
        output,
        pace,
    )


def _floor_timestamp_sql(timestamp_col: str, minutes: int) -> str:
    """Return SQL flooring a timestamp to a multiple of ``minutes``, in any session time zone."""
    minute_sql = f"int(minute({timestamp_col}) DIV {minutes} * {minutes})"
    return f"cast(date({timestamp_col}) AS timestamp_ntz) + make_dt_interval(0, hour({timestamp_col}), {minute_sql})"


def _run_monitor(
    events: DataFrame,
    event_log: DatePartitionedLog,
    aggregate: Callable[[DataFrame], DataFrame],
    counts_table: KeyedTable,
    output: str,
    pace: Pace,
) -> DataFrame:
    """Run a windowed aggregation over ``events``. ``aggregate`` must deduplicate its input."""

    def process_batch(batch_df: DataFrame, load: int) -> None:
        _, existing_events = event_log.known_around(batch_df)
        # Safe to broadcast: the number of windows is bounded by the time range.
        affected_windows = F.broadcast(batch_df.select(event_log.clock).distinct())
        updated_counts = aggregate(
            existing_events.join(
                affected_windows, event_log.clock, "left_semi"
            ).unionByName(batch_df)
        )
        run_in_parallel(
            event_log.spark,
            lambda: event_log.append(batch_df, existing_events),
            lambda: counts_table.upsert(updated_counts, load),
        )

    events_with_week = events.withColumn(
        event_log.date, week_start(F.to_date(event_log.clock))
    )
    run_batches(event_log.table.conform(events_with_week), process_batch, output, pace)
    return counts_table.read()
