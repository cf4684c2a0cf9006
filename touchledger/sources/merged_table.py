"""A table upserted from a feed, holding the latest delivered version of each key."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.versions import VERSION, get_latest_versions, with_previous
from touchledger.schemas import DELIVERY, Table
from touchledger.sources.keyed_table import KeyedTable
from touchledger.workspace import checkpoint


class MergedTable:
    """Stores delivery metadata with each row, so feeds can be merged in any order."""

    def __init__(self, spark: SparkSession, folder: str, table: Table, *lookups: str):
        """Configure the table for lookups by its key and by the ``lookups`` columns."""
        self.table = table
        versioned_table = replace(table, types=table.types | DELIVERY)
        self.stored = KeyedTable(
            spark, folder, versioned_table, lookups=(*table.key, *lookups)
        )

    def start_from(self, df: DataFrame) -> None:
        """Seed the table, unless it exists, with rows that any delivery supersedes."""
        self.stored.append(df.withColumns(dict.fromkeys(VERSION, F.lit(None))), load=0)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        return self.stored.read(before, matching).drop(*VERSION)

    def merge(
        self, feed: DataFrame, load: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Upsert and return the feed's versions that are newer than the stored ones.

        The result includes ``previous`` and ``change``. Replaying a load returns the same rows.

        ``among`` is a materialized superset of the feed's keys. To avoid a second lookup, unchanged
        rows for those keys are also returned, as ``previous`` in rows where ``is_newer`` is false.
        """
        incoming_df = get_latest_versions(feed, self.table)
        is_newer = (
            "(received_at, delivery_id) > (previous.received_at, previous.delivery_id)"
        )
        if among is None:
            incoming_df = checkpoint(incoming_df)
            existing_df = self.stored.read(
                load, matching=incoming_df.select(*self.table.key)
            )
            result_df = checkpoint(
                with_previous(incoming_df, existing_df, self.table).where(is_newer)
            )
        else:
            existing_df = self.stored.read(load, matching=among)
            joined_df = with_previous(incoming_df, existing_df, self.table, "full")
            result_df = checkpoint(joined_df.withColumn("is_newer", F.expr(is_newer)))
        if not (upserts := result_df.where(is_newer)).isEmpty():
            self.stored.replace(upserts.where("previous IS NOT NULL"), upserts, load)
        return result_df
