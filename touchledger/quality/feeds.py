"""Data quality checks that run on feeds before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.times import DAY, HOUR
from touchledger.operators.constraints import null_counts
from touchledger.operators.history import timestamped_orders, timestamped_sessions
from touchledger.operators.unions import union_by_name
from touchledger.schemas import CONVERSION_FEED, FEEDS, REPLIES, SESSION_FEED
from touchledger.sources.documents import scored_items
from touchledger.sources.inputs import read_table, read_tables
from touchledger.sources.stores import Source


def required_columns_check(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in each feed column its target table requires; ``passed`` if there are none."""
    return union_by_name(
        null_counts(read_table(spark, source, feed), table.required).selectExpr(
            f"'{feed.name}' AS table_name",
            "column_name",
            "total_rows",
            "null_rows",
            "null_rows = 0 AS passed",
        )
        for feed, table in FEEDS
    )


def primary_key_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find keys that would be duplicated if the feeds and scored reply items were appended as is.

    ``key_2`` is empty for single-column keys. ``deliveries`` counts the distinct messages among the
    ``occurrences``, which distinguishes a message logged twice from a key that was resent.
    """
    key_dfs = [
        read_table(spark, source, feed).select(
            F.lit(feed.name), *table.key, F.lit(""), "delivery_id"
        )
        for feed, table in FEEDS
    ]
    scores = scored_items(read_table(spark, source, REPLIES))
    key_dfs.append(
        scores.select(F.lit(REPLIES.name), "conversion_id", "session_id", "reply_id")
    )
    return (
        union_by_name(
            df.toDF("table_name", "key_1", "key_2", "message") for df in key_dfs
        )
        .where("key_1 IS NOT NULL AND key_2 IS NOT NULL")
        .groupBy("table_name", "key_1", "key_2")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("message").alias("deliveries"),
        )
        .where("occurrences > 1")
    )


def feed_lateness_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the delay from event time to first arrival for each day's sessions and orders.

    Only an id's earliest delivery with a valid timestamp is used, so corrections do not appear late.
    """
    sessions, orders = read_tables(spark, source, SESSION_FEED, CONVERSION_FEED)
    arrivals = [
        timestamped_sessions(sessions).selectExpr(
            "*",
            f"'{SESSION_FEED.name}' AS table_name",
            "session_id AS id",
            "event_at AS moment",
        ),
        timestamped_orders(orders).selectExpr(
            "*",
            f"'{CONVERSION_FEED.name}' AS table_name",
            "conv_id AS id",
            "conv_at AS moment",
        ),
    ]
    return (
        union_by_name(arrivals)
        .where("id IS NOT NULL")
        .groupBy("table_name", "id")
        .agg(F.min(F.struct("received_at", "delivery_id", "moment")).alias("first"))
        .selectExpr(
            "table_name",
            "date(first.moment) AS date",
            "bigint(floor(cast(first.received_at - first.moment AS decimal(18,6)))) AS delay",
        )
        .groupBy("table_name", "date")
        .agg(
            F.expr("count_if(delay < 0) AS early"),
            F.expr(f"count_if(delay >= 0 AND delay < {HOUR}) AS within_hour"),
            F.expr(f"count_if(delay >= {HOUR} AND delay < {DAY}) AS within_day"),
            F.expr(f"count_if(delay >= {DAY}) AS later"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )
