"""Deduplicate feed records by version and detect changes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.operators.constraints import is_complete
from touchledger.schemas import Table

# Versions are ordered by arrival time, with the delivery id as a tiebreaker.
VERSION = ("received_at", "delivery_id")


def _select_version_per_key(
    feed: DataFrame, table: Table, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    value_cols = [column for column in table.columns if column not in table.key]
    return (
        feed.where(is_complete(table))
        .groupBy(*table.key)
        .agg(agg_fn(F.struct(*VERSION, *value_cols)).alias("version"))
        .select(*table.key, "version.*")
    )


def get_latest_versions(feed: DataFrame, table: Table) -> DataFrame:
    """Return the latest record per key, ignoring those missing values required by ``table``."""
    return _select_version_per_key(feed, table, F.max)


def get_earliest_versions(feed: DataFrame, table: Table) -> DataFrame:
    """Return the earliest record per key, ignoring those missing values required by ``table``."""
    return _select_version_per_key(feed, table, F.min)


def with_previous(
    df: DataFrame, previous: DataFrame, table: Table, how: str = "left"
) -> DataFrame:
    """Join each row's previous version by key as a ``previous`` struct, and classify the change.

    ``change`` is ``inserted``, ``updated`` or ``unchanged``. ``how`` is the join type.
    """
    is_unchanged = " AND ".join(
        f"{column} <=> previous.{column}" for column in table.columns
    )
    change_type = f"""CASE WHEN previous IS NULL THEN 'inserted'
                      WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END"""
    previous = previous.select(*table.key, F.struct("*").alias("previous"))
    return df.join(previous, list(table.key), how).withColumn(
        "change", F.expr(change_type)
    )
