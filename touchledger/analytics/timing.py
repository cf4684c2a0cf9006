"""Conversion lag and lookback window analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.functions.measures import total
from touchledger.functions.times import seconds_between
from touchledger.operators.attribution import (
    ORDER_VALUES,
    credit_by_days,
    attributed_credit_sql,
    credit_rates_sql,
)
from touchledger.operators.groups import GroupedRows, before
from touchledger.operators.history import TIMELINE_ORDER
from touchledger.operators.timelines import with_next_order
from touchledger.sources.inputs import read_history, read_scored_history
from touchledger.sources.stores import Source

LAG_PERCENTILES = (50, 90, 99)


def lookback_sensitivity(
    spark: SparkSession, source: Source, lookbacks: Sequence[int] = (1, 7, 14, 30, 60)
) -> DataFrame:
    """Compute conversions, credit and revenue per channel for each lookback window, given in days.

    For each window, a session emits an entry event at its timestamp and an exit event when it
    expires, so a running sum at an order covers only that order's journey. A session's credit comes
    from the cumulative credit rates at exit minus those at entry. Likewise, a channel counts the
    orders placed while at least one of its sessions is in the window.
    """
    history = read_scored_history(spark, source)
    boundary_events_sql = """inline(if(is_session,
        array(struct(moment AS time, 1 AS entering), struct(leaves_at AS time, -1 AS entering)),
        array(struct(moment AS time, 0 AS entering))))"""
    events = (
        with_next_order(history.timeline("channel_name", "score", "revenue"))
        .rows.where("next_order_at IS NOT NULL OR NOT is_session")
        .withColumn("lookback_days", F.explode(F.lit(list(lookbacks))))
        .withColumn("leaves_at", F.expr("moment + make_dt_interval(lookback_days)"))
        .where("next_order_at <= leaves_at OR NOT is_session")
        .selectExpr("* EXCEPT (moment, leaves_at, next_order_at)", boundary_events_sql)
        .withColumnRenamed("time", "moment")
    )
    rate_aggs = {
        name: before.sum(rate) for name, rate in credit_rates_sql(ORDER_VALUES).items()
    }
    session_events = (
        GroupedRows.ordered(
            events, ["user_id", "lookback_days"], TIMELINE_ORDER, history.hot_users
        )
        .add(
            journey_score=before.sum("entering * score"),
            journey_sessions=before.sum("entering"),
        )
        .add(orders_so_far=before.count("NOT is_session"), **rate_aggs)
        .where("is_session")
        .add("channel_name", in_reach=before.sum("entering"))
        .derive(
            is_edge="coalesce(in_reach, 0) IN (0, -entering)",
            **attributed_credit_sql(ORDER_VALUES),
        )
    )
    return session_events.rows.groupBy("lookback_days", "channel_name").agg(
        F.expr("sum(if(is_edge, -entering * orders_so_far, 0)) AS conversions"),
        *[total(f"-entering * {name}", name) for name in ORDER_VALUES],
    )


def conversion_lag_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each channel's credit and cumulative share by conversion lag in calendar days.

    Use this to estimate how complete the most recent days of the report are.
    """
    channel_window = Window.partitionBy("channel_name")
    cumulative_credit = F.sum("ihc").over(channel_window.orderBy("lag_days"))
    return (
        credit_by_days(read_scored_history(spark, source))
        .groupBy("channel_name", F.datediff("order_day", "day").alias("lag_days"))
        .agg(*map(total, ORDER_VALUES))
        .withColumn(
            "cumulative_share",
            F.try_divide(cumulative_credit, F.sum("ihc").over(channel_window)),
        )
    )


def approx_lag_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 2_000
) -> DataFrame:
    """Estimate each channel's p50, p90 and p99 session-to-order lag in seconds.

    A session counts once per journey. Touches are aggregated map-side into mergeable sketches, so
    the rows are never shuffled. The relative rank error is at most ``1 / accuracy``.
    """
    probabilities = [percentile / 100 for percentile in LAG_PERCENTILES]
    quantiles = F.percentile_approx(
        seconds_between("event_at", "conv_at"), probabilities, accuracy
    )
    quantile_exprs = [
        f"quantiles[{index}] AS p{p}_seconds" for index, p in enumerate(LAG_PERCENTILES)
    ]
    return (
        read_history(spark, source)
        .touches()
        .groupBy("channel_name")
        .agg(F.count("*").alias("touches"), quantiles.alias("quantiles"))
        .selectExpr("channel_name", "touches", *quantile_exprs)
    )
