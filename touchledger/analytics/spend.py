"""Spend analysis: unconverted spend, cost per order, cohort payback and anomaly detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.functions.measures import money_total
from touchledger.functions.times import parse_date_and_time, week_start
from touchledger.operators.groups import after, before
from touchledger.operators.history import timestamped_orders
from touchledger.operators.reporting import join_session_costs
from touchledger.operators.skew import salted_lookup_join
from touchledger.operators.unions import union_by_name
from touchledger.schemas import CONVERSIONS, COSTS, INPUTS, MONEY_TOTAL
from touchledger.sources.inputs import (
    read_daily_spend,
    read_history,
    read_table,
    read_tables,
)
from touchledger.sources.stores import Source


def unconverted_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sessions, users and cost by channel and conversion outcome.

    Outcomes are in_journey, after_last_conversion, never_converted and, for sessions without a
    valid timestamp, invalid_time. Together they cover all sessions and their cost.
    """
    sessions, costs, conversions = read_tables(spark, source, *INPUTS)
    buyers = (
        timestamped_orders(conversions)
        .groupBy("user_id")
        .agg(F.max("conv_at").alias("last_at"))
    )
    outcome_sql = """CASE WHEN event_at IS NULL THEN 'invalid_time'
                      WHEN last_at IS NULL THEN 'never_converted'
                      WHEN event_at < last_at THEN 'in_journey'
                      ELSE 'after_last_conversion' END AS outcome"""
    return (
        join_session_costs(
            salted_lookup_join(sessions, buyers, "user_id", "session_id"), costs
        )
        .withColumn("event_at", parse_date_and_time("event_date", "event_time"))
        .groupBy("channel_name", F.expr(outcome_sql))
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            money_total("cost"),
        )
    )


def order_marketing_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's revenue and the allocated cost of the sessions in its journey.

    A session's cost is split equally among all journeys that contain it. Orders without a journey
    have zero session counts and cost.
    """
    history = read_history(spark, source).with_costs(read_table(spark, source, COSTS))
    allocated_orders = (
        history.timeline("conv_id", "cost", "revenue")
        .add(journeys=after.count("NOT is_session"))
        .where("journeys > 0 OR NOT is_session")
        .add(
            sessions=before.count("is_session"),
            paid_sessions=before.count("cost > 0"),
            marketing_cost=before.sum("try_divide(double(cost), journeys)"),
        )
        .where("NOT is_session")
    )
    conversions = read_table(spark, source, CONVERSIONS)
    invalid_time_orders = conversions.where(
        parse_date_and_time("conv_date", "conv_time").isNull()
    )
    metric_cols = ["sessions", "paid_sessions", "marketing_cost"]
    orders = union_by_name([allocated_orders.rows, invalid_time_orders]).select(
        "conv_id", "user_id", "revenue", *metric_cols
    )
    return orders.fillna(0, metric_cols)


def acquisition_cohort_payback(spark: SparkSession, source: Source) -> DataFrame:
    """Compute cumulative cost and revenue for user cohorts by acquisition channel and week.

    A cohort has one row for each ``week_no`` in which its users were active. Totals include their
    cost across all channels and their orders after the first session. ``paid_back`` is true while
    cumulative revenue covers cumulative cost.
    """
    history = read_history(spark, source).with_costs(read_table(spark, source, COSTS))
    session_sql = "if(is_session, struct(moment, row_id, channel_name), NULL)"
    activity = (
        history.timeline("channel_name", "cost", "revenue")
        .add(first=before.min(session_sql))
        .derive(is_first="first IS NULL", first=f"coalesce(first, {session_sql})")
        .where("first IS NOT NULL")
        .derive(cohort_week=week_start(F.expr("date(first.moment)")))
        .rows
    )
    cumulative_window = Window.partitionBy("channel_name", "cohort_week").orderBy(
        "week_no"
    )
    week_no = F.expr("int(datediff(date(moment), cohort_week) div 7) AS week_no")
    return (
        activity.groupBy("first.channel_name", "cohort_week", week_no)
        .agg(
            F.count_if("is_first").alias("joined"),
            money_total("cost"),
            money_total("revenue"),
        )
        .select(
            "channel_name",
            "cohort_week",
            "week_no",
            F.sum("joined").over(cumulative_window).alias("users"),
            F.sum("cost")
            .over(cumulative_window)
            .cast(MONEY_TOTAL)
            .alias("cumulative_cost"),
            F.sum("revenue")
            .over(cumulative_window)
            .cast(MONEY_TOTAL)
            .alias("cumulative_revenue"),
        )
        .withColumn("paid_back", F.expr("cumulative_revenue >= cumulative_cost"))
    )


def spend_anomalies(
    spark: SparkSession,
    source: Source,
    window_days: int = 28,
    min_days: int = 7,
    factor: int = 3,
) -> DataFrame:
    """Detect days when a channel's spend was more than ``factor`` times above or below baseline.

    The baseline is the median spend on the channel's active days in the preceding ``window_days``.
    It must be positive and based on at least ``min_days`` active days. Decimal arithmetic keeps the
    comparison exact.
    """
    trailing_window = (
        Window.partitionBy("channel_name")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-window_days, -1)
    )
    median_sql = "(get(past, (size(past) - 1) div 2) + get(past, size(past) div 2)) / 2 AS baseline"
    kind_sql = f"""CASE WHEN cost > {factor} * baseline THEN 'spike'
                    WHEN {factor} * cost < baseline THEN 'drop' END AS kind"""
    return (
        read_daily_spend(spark, source)
        .withColumn("past", F.sort_array(F.collect_list("cost").over(trailing_window)))
        .where(F.size("past") >= min_days)
        .selectExpr("channel_name", "date", "cost", median_sql, kind_sql)
        .where("baseline > 0 AND kind IS NOT NULL")
        .withColumn("baseline", F.col("baseline").cast("double"))
    )
