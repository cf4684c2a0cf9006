"""Audits of the stored tables for data that attribution silently drops, ignores or double-counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.measures import money_total, total
from touchledger.functions.names import normalize_name
from touchledger.functions.times import parse_date_and_time
from touchledger.operators.constraints import union_by_name, validate_time_strings
from touchledger.operators.groups import GroupedRows, overall
from touchledger.operators.reporting import (
    as_coded_ledger,
    corrected_ledger,
    join_session_costs,
)
from touchledger.operators.skew import salted_lookup_join
from touchledger.schemas import CONVERSIONS, INPUTS, SESSIONS, WEIGHTS, Table
from touchledger.sources.inputs import read_spend, read_table, read_tables
from touchledger.sources.stores import Source


def time_text_check(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each session and conversion timestamp into ``moment``, or report the invalid part."""
    validated = validate_time_strings(
        *read_tables(spark, source, SESSIONS, CONVERSIONS)
    )
    timestamp = parse_date_and_time("date", "time").alias("moment")
    return validated.select("table_name", "row_id", timestamp, "status")


def referential_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphaned costs, sessions without a cost row, and orders whose user has no sessions."""
    sessions, costs, conversions = read_tables(spark, source, *INPUTS)
    unmatched = (
        sessions.selectExpr("session_id", "true AS has_session")
        .join(costs.selectExpr("*", "true AS has_cost"), "session_id", "full")
        .where("has_session IS NULL OR has_cost IS NULL")
        .selectExpr(
            "if(has_cost, 'cost_without_session', 'session_without_cost') AS issue",
            "session_id AS row_id",
            "cost AS amount",
        )
    )
    session_users = sessions.selectExpr("user_id", "true AS has_session").distinct()
    orphaned_conversions = (
        salted_lookup_join(conversions, session_users, "user_id", "conv_id")
        .where("has_session IS NULL")
        .select(F.lit("conversion_without_session"), "conv_id", "revenue")
    )
    return unmatched.union(orphaned_conversions)


def unweighted_channels(spark: SparkSession, source: Source) -> DataFrame:
    """Return the channels that have no weights, with their session count and spend.

    ``suggested_channel`` is a weighted channel that differs only in case, spacing or Unicode form.
    """
    weighted_channels = read_table(spark, source, WEIGHTS).selectExpr(
        "channel AS channel_name"
    )
    suggestions = (
        weighted_channels.withColumn("folded", normalize_name("channel_name"))
        .groupBy("folded")
        .agg(F.min("channel_name").alias("suggested_channel"))
    )
    return (
        read_spend(spark, source)
        .groupBy("channel_name")
        .agg(F.count("*").alias("sessions"), money_total("cost"))
        .join(weighted_channels, "channel_name", "left_anti")
        .withColumn("folded", normalize_name("channel_name"))
        .join(suggestions, "folded", "left")
        .drop("folded")
    )


def duplicate_tracking_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate sessions and orders that differ only by id, with the double-counted amount.

    The smallest id in each group is the one to keep; all other rows in the group are returned.
    """
    sessions, costs, conversions = read_tables(spark, source, *INPUTS)
    dup_sessions = join_session_costs(
        _find_duplicates(sessions, SESSIONS), costs
    ).selectExpr(
        f"'{SESSIONS.name}' AS table_name",
        "session_id AS row_id",
        "kept_id",
        "cost AS amount",
    )
    dup_orders = _find_duplicates(conversions, CONVERSIONS)
    return dup_sessions.union(
        dup_orders.select(F.lit(CONVERSIONS.name), "conv_id", "kept_id", "revenue")
    )


def _find_duplicates(df: DataFrame, table: Table) -> DataFrame:
    (key,) = table.key
    non_key_columns = [column for column in table.columns if column != key]
    groups = GroupedRows.unordered(df, non_key_columns, key).add(
        kept_id=overall.min(key)
    )
    return groups.where(f"{key} != kept_id").rows


def revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate daily orders and revenue by status: attributed, or the reason they are not.

    The totals reconcile with the conversions table.
    """
    sessions, conversions = read_tables(spark, source, SESSIONS, CONVERSIONS)
    user_stats = sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        F.min(parse_date_and_time("event_date", "event_time")).alias("first_at"),
    )
    status_expr = """CASE WHEN conv_at IS NULL THEN 'invalid_time'
                     WHEN sessions IS NULL THEN 'unknown_user'
                     WHEN first_at < conv_at THEN 'attributed'
                     ELSE 'no_earlier_session' END AS status"""
    return (
        salted_lookup_join(conversions, user_stats, "user_id", "conv_id")
        .withColumn("conv_at", parse_date_and_time("conv_date", "conv_time"))
        .groupBy("conv_date", F.expr(status_expr))
        .agg(F.count("*").alias("conversions"), money_total("revenue"))
    )


def profile_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each channel's cost and revenue under both profiles to show the impact of switching.

    ``cost_factor`` is the ratio of the channel's as-coded cost to its corrected cost.
    """
    inputs = read_tables(spark, source, *INPUTS, WEIGHTS)
    ledgers = {
        "coded": as_coded_ledger(*inputs),
        "corrected": corrected_ledger(*inputs),
    }
    entries = union_by_name(
        ledger.selectExpr(
            "channel_name", f"cost AS {name}_cost", f"ihc_revenue AS {name}_revenue"
        )
        for name, ledger in ledgers.items()
    )
    return (
        entries.groupBy("channel_name")
        .agg(*map(total, entries.columns[1:]))
        .selectExpr(
            "channel_name",
            "coded_cost",
            "corrected_cost",
            "try_divide(coded_cost, corrected_cost) AS cost_factor",
            "coded_revenue",
            "corrected_revenue",
        )
    )
