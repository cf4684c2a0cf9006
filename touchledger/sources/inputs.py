"""Readers for the stored tables and derived inputs shared by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.functions.measures import money_total
from touchledger.functions.times import parse_date
from touchledger.operators.history import History
from touchledger.operators.reporting import corrected_ledger, join_session_costs
from touchledger.schemas import CONVERSIONS, COSTS, INPUTS, SESSIONS, WEIGHTS, Table
from touchledger.sources.stores import Source, open_store


def read_table(spark: SparkSession, source: Source, table: Table) -> DataFrame:
    return open_store(spark, source).read(table)


def read_tables(spark: SparkSession, source: Source, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, source, table) for table in tables]


def read_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Read all sessions joined with their costs."""
    return join_session_costs(*read_tables(spark, source, SESSIONS, COSTS))


def read_history(spark: SparkSession, source: Source) -> History:
    """Read the sessions and orders that have a valid date and time."""
    return History.of(*read_tables(spark, source, SESSIONS, CONVERSIONS))


def read_scored_history(spark: SparkSession, source: Source) -> History:
    """Read the history and score its sessions using the stored channel weights."""
    return read_history(spark, source).with_weights(read_table(spark, source, WEIGHTS))


def read_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cost and credit ledger entries under the corrected rules."""
    return corrected_ledger(*read_tables(spark, source, *INPUTS, WEIGHTS))


def read_daily_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each channel's total ``cost`` for every valid ``date`` on which it had a session."""
    return (
        read_spend(spark, source)
        .groupBy("channel_name", "event_date")
        .agg(money_total("cost"))
        .select("channel_name", parse_date("event_date").alias("date"), "cost")
        .where("date IS NOT NULL")
    )
