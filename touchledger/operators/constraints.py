"""Unique key and NOT NULL constraint checks, which file formats do not enforce."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.times import parse_time_of_day, parse_date
from touchledger.operators.unions import union_by_name
from touchledger.schemas import CONVERSIONS, SESSIONS, Table


class ConstraintError(ValueError):
    """Raised when a table has duplicate keys or nulls in a required column."""


def is_complete(table: Table) -> Column:
    """Return a predicate that is true when all of ``table``'s required columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in table.required))


def missing_values_reason(table: Table) -> Column:
    """Return a message listing a row's null required columns, or null if there are none."""
    null_names_sql = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)" for column in table.required
    )
    return F.when(
        ~is_complete(table), F.expr(f"'missing ' || concat_ws(', ', {null_names_sql})")
    )


def incomplete_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that have a null in a required column, with a ``reason``."""
    return df.where(~is_complete(table)).withColumn(
        "reason", missing_values_reason(table)
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with ``total_rows`` and ``null_rows``, computed in one pass."""
    counts = [F.expr(f"count_if({column} IS NULL) AS {column}") for column in columns]
    wide = df.agg(F.count("*").alias("total_rows"), *counts)
    return wide.unpivot("total_rows", list(columns), "column_name", "null_rows")


def enforce_constraints(tables: Iterable[tuple[Table, DataFrame]]) -> None:
    """Raise ``ConstraintError`` listing every table with duplicate keys or null required values."""
    violation_counts = union_by_name(
        df.groupBy(*table.key)
        .agg(
            F.count("*").alias("copies"),
            F.count_if(~is_complete(table)).alias("incomplete"),
        )
        .selectExpr(
            f"'{table.name}' AS name",
            "count_if(copies > 1) AS repeated",
            "coalesce(sum(incomplete), 0) AS incomplete",
        )
        for table, df in tables
    )
    violations = [
        f"{name}: {duplicate_count} repeated keys, {incomplete_count} rows without a required value"
        for name, duplicate_count, incomplete_count in violation_counts.collect()
        if duplicate_count or incomplete_count
    ]
    if violations:
        raise ConstraintError("; ".join(violations))


def validate_time_strings(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return each session's and conversion's raw ``date`` and ``time`` with a parse ``status``."""
    events = sessions.select(
        F.lit(SESSIONS.name), "session_id", "event_date", "event_time"
    ).union(
        conversions.select(F.lit(CONVERSIONS.name), "conv_id", "conv_date", "conv_time")
    )
    status = """CASE WHEN bad_date AND bad_time THEN 'bad_both' WHEN bad_date THEN 'bad_date'
                     WHEN bad_time THEN 'bad_time' ELSE 'ok' END AS status"""
    error_flags = {
        "bad_date": parse_date("date").isNull(),
        "bad_time": parse_time_of_day("time").isNull(),
    }
    return (
        events.toDF("table_name", "row_id", "date", "time")
        .withColumns(error_flags)
        .selectExpr("table_name", "row_id", "date", "time", status)
    )
