"""Audience analytics: channel reach, overlap, exposure frequency and bot detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.measures import money_total
from touchledger.functions.times import WEEK, parse_date, seconds_between
from touchledger.operators.groups import GroupedRows, before
from touchledger.operators.history import timestamped_sessions
from touchledger.operators.reporting import join_session_costs
from touchledger.operators.skew import broadcast_if_small, find_hot_keys
from touchledger.operators.timelines import with_next_order
from touchledger.operators.unions import union_by_name
from touchledger.schemas import COSTS, INPUTS, SESSIONS
from touchledger.sources.inputs import read_history, read_table, read_tables
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint

# Log2 of the sketch sizes, giving standard errors of 0.8% and 0.55% respectively.
_REACH_PRECISION = 14
_OVERLAP_PRECISION = 15
# Number of tiles per side of the square grid that partitions the channel self-join.
_OVERLAP_TILES = 32

_SKETCH_MERGE_BUCKETS = 256


def frequency_response(
    spark: SparkSession,
    source: Source,
    max_exposure: int = 10,
    within_seconds: int = WEEK,
) -> DataFrame:
    """Compute conversion rate and cost by channel and exposure (a user's nth session in it).

    ``exposure`` is capped at ``max_exposure``, so the last bucket includes all later sessions.
    Users who never convert are included.
    """
    history = read_history(spark, source).with_costs(read_table(spark, source, COSTS))
    is_converted = seconds_between("moment", "next_order_at") <= within_seconds
    return (
        with_next_order(history.timeline("channel_name", "cost"))
        .where("is_session")
        .add("channel_name", earlier=before.count())
        .derive(exposure=f"int(least(earlier + 1, {max_exposure}))")
        .rows.groupBy("channel_name", "exposure")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(is_converted).alias("converted"),
            (F.count_if(is_converted) / F.count("*")).alias("conversion_rate"),
            money_total("cost"),
        )
    )


def automated_traffic_suspects(
    spark: SparkSession, source: Source, span_seconds: int = 1_800, min_peak: int = 5
) -> DataFrame:
    """Return user IDs whose session bursts suggest a crawler or a shared ID, with their spend.

    ``peak_sessions`` is the maximum number of sessions less than ``span_seconds`` apart. Each
    session increments a running count at its event time and decrements it ``span_seconds`` later.
    This is linear, whereas a sliding window would recount every burst for each of its rows.
    """
    sessions_df, costs_df, conversions_df = read_tables(spark, source, *INPUTS)
    window_end_expr = f"event_at + INTERVAL {span_seconds} SECONDS"
    deltas_df = timestamped_sessions(sessions_df).selectExpr(
        "user_id",
        "session_id",
        f"stack(2, event_at, 1, {window_end_expr}, -1) AS (moment, entering)",
    )
    sort_columns = ["moment", "entering", "session_id"]
    bursts_df = (
        GroupedRows.ordered(
            deltas_df, ["user_id"], sort_columns, find_hot_keys(sessions_df, "user_id")
        )
        .add(others=before.sum("entering"))
        .rows.selectExpr("user_id", "coalesce(others, 0) + entering AS burst")
        .where(f"burst >= {min_peak}")
    )
    return (
        union_by_name(
            [bursts_df, join_session_costs(sessions_df, costs_df), conversions_df]
        )
        .groupBy("user_id")
        .agg(
            F.max("burst").alias("peak_sessions"),
            F.count("session_id").alias("sessions"),
            money_total("cost"),
            F.count("conv_id").alias("conversions"),
        )
        .where("peak_sessions IS NOT NULL")
    )


def approx_channel_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count sessions and estimate distinct users per channel by day, week and month.

    Sessions are scanned once into daily HyperLogLog sketches, which are merged for longer periods.
    """
    periods = "'day', date, 'week', trunc(date, 'week'), 'month', trunc(date, 'month')"
    # Hash the user ID because sketches ignore empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _REACH_PRECISION)
    return (
        read_table(spark, source, SESSIONS)
        .groupBy("channel_name", "event_date")
        .agg(F.count("*").alias("sessions"), user_sketch.alias("audience"))
        .withColumn("date", parse_date("event_date"))
        .selectExpr("*", f"stack(3, {periods}) AS (period, period_start)")
        .where("period_start IS NOT NULL")
        .groupBy("channel_name", "period", "period_start")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("users"),
        )
    )


def approx_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of channels.

    Each channel's users are aggregated into one theta sketch, so only sketches are paired, with
    one pair per output row.
    """
    audiences_df = checkpoint(
        read_table(spark, source, SESSIONS)
        .groupBy("channel_name")
        .agg(F.theta_sketch_agg(F.xxhash64("user_id"), _OVERLAP_PRECISION))
    )

    def replicate_across_tiles(
        alias: str, hash_column: str, replica_column: str
    ) -> DataFrame:
        return audiences_df.selectExpr(
            f"channel_name AS {alias}",
            f"int(pmod(xxhash64(channel_name), {_OVERLAP_TILES})) AS {hash_column}",
            f"explode(sequence(0, {_OVERLAP_TILES - 1})) AS {replica_column}",
        )

    pairs_df = (
        replicate_across_tiles("channel_a", "row", "column")
        .join(replicate_across_tiles("channel_b", "column", "row"), ["row", "column"])
        .where("channel_a < channel_b")
        .drop("row", "column")
        .repartition(spark.sparkContext.defaultParallelism, "channel_a")
    )
    sketches_df = broadcast_if_small(audiences_df)
    union_size = F.theta_sketch_estimate(F.theta_union("a", "b", _OVERLAP_PRECISION))
    intersection_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("a", "b")), union_size
    )
    return (
        pairs_df.join(sketches_df.toDF("channel_a", "a"), "channel_a")
        .join(sketches_df.toDF("channel_b", "b"), "channel_b")
        .select(
            *pairs_df.columns,
            intersection_size.alias("shared_users"),
            union_size.alias("combined_users"),
        )
    )


def approx_heavy_users(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter user IDs by session count in a single pass, without shuffling raw IDs.

    Every ID with at least ``share`` of all sessions is reported, and none with less than half of
    that. The frequent-items sketch is sized to bound the count error at a quarter of ``share``.
    Sketches are merged in two stages, so no task receives one from every input split.
    """
    max_items_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    return (
        read_table(spark, source, SESSIONS)
        .select(
            "user_id", (F.spark_partition_id() % _SKETCH_MERGE_BUCKETS).alias("merger")
        )
        .groupBy("merger")
        .agg(
            F.count("*").alias("sessions"),
            F.expr(f"approx_top_k_accumulate(user_id, {max_items_tracked}) AS sketch"),
        )
        # Combining zero sketches fails, so group by a constant: empty input then yields no groups.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("sessions").alias("total_sessions"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr("total_sessions", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .where(f"count >= {0.75 * share} * total_sessions")
        .selectExpr("item AS user_id", "count AS sessions", "total_sessions")
    )
