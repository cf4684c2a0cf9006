"""Incrementally load feeds into the warehouse input tables.

Each job reads its feed from ``source`` and stores the table in ``output``, or in ``warehouse`` if
specified. All three may be the same location. A missing table is initialized from ``source``. Any
other job can then read it by name. The jobs are idempotent: rerunning with the same feed leaves the
tables unchanged.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.constraints import incomplete_rows, is_complete
from touchledger.operators.unions import union_by_name
from touchledger.operators.versions import (
    get_earliest_versions,
    get_latest_versions,
    with_previous,
)
from touchledger.schemas import CONVERSIONS, COSTS, DELIVERY, FEEDS, SESSIONS, Table
from touchledger.sources.files import quarantine
from touchledger.sources.stores import Source, open_store
from touchledger.workspace import checkpoint, resolve_output_folder

_FEED_BY_TABLE = {table.name: feed for feed, table in FEEDS}


class FeedLoader:
    """Applies the feeds in ``source`` to the tables in ``warehouse``.

    Each table has a ``<table>_deliveries`` log of the delivery applied for each key. The log is
    written first, so feeds may arrive out of order and an interrupted load can be safely retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None,
        warehouse: Source | None,
    ):
        self.source = open_store(spark, source)
        self.output = resolve_output_folder(spark, output, "warehouse")
        self.warehouse = open_store(spark, warehouse or self.output)

    def feed(self, table: Table) -> DataFrame:
        return self.source.read(_FEED_BY_TABLE[table.name])

    def start(self, table: Table) -> None:
        """Initialize the table from the source if it does not exist."""
        self.warehouse.create(table, partial(self.source.read, table))

    def upsert(self, table: Table) -> DataFrame:
        """Upsert the latest complete version of each delivered key, and return those rows."""
        self.start(table)
        feed, log = self.feed(table), self._log(table)
        latest = checkpoint(get_latest_versions(feed, table))
        keys = latest.select(*table.key)
        if not self.warehouse.read(log).isEmpty():
            logged = checkpoint(self.warehouse.read(log, keys))
            latest = checkpoint(
                get_latest_versions(union_by_name([latest, logged]), table)
            )
            self._update(log, latest, logged)
        elif not latest.isEmpty():
            self.warehouse.update(log, log.empty(latest.sparkSession), latest)
        self._update(table, latest, self.warehouse.read(table, keys))
        quarantine(
            incomplete_rows(feed, table), self.output, _FEED_BY_TABLE[table.name].name
        )
        return table.conform(latest)

    def append(self, table: Table) -> DataFrame:
        """Append each new key's earliest complete version, and return the full delivery log."""
        self.start(table)
        feed = self.feed(table)
        log = self._log(table)
        key = list(table.key)
        earliest = checkpoint(get_earliest_versions(feed, table))
        stored = self.warehouse.read(table, earliest.select(*key))
        new_rows = checkpoint(earliest.join(stored, key, "left_anti"))
        if not new_rows.isEmpty():
            self.warehouse.update(log, new_rows, new_rows)
            self.warehouse.append(table, new_rows)

        logged = self.warehouse.read(log)
        skipped = (
            feed.where(is_complete(table))
            .distinct()
            .join(logged, "delivery_id", "left_anti")
        )
        duplicates = skipped.withColumn("reason", F.lit(f"{key[0]} is taken"))
        rejected = incomplete_rows(feed, table).unionByName(duplicates)
        quarantine(rejected, self.output, _FEED_BY_TABLE[table.name].name)
        return logged

    def _log(self, table: Table) -> Table:
        log = replace(
            table, name=f"{table.name}_deliveries", types=table.types | DELIVERY
        )
        self.warehouse.create(log)
        return log

    def _update(self, table: Table, updates: DataFrame, stored: DataFrame) -> None:
        """Write the ``updates`` (one row per key) that have no identical row in ``stored``.

        Only existing keys are marked as replaced, so new keys add no overhead to later reads.
        """
        row = F.struct(*table.columns)
        existing = (
            table.conform(stored)
            .groupBy(*table.key)
            .agg(F.collect_set(row).alias("known"))
        )
        joined = table.conform(updates).join(existing, list(table.key), "left")
        changed = checkpoint(
            joined.where(F.isnull("known") | ~F.array_contains("known", row))
        )
        if not changed.isEmpty():
            self.warehouse.update(table, changed.where("known IS NOT NULL"), changed)


def conversions_append(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    warehouse: Source | None = None,
) -> DataFrame:
    """Append each new order's first complete delivery; stored rows never change.

    Deliveries with a null field or a duplicate key are quarantined. Returns the table, with
    ``appended`` true for rows that came from a feed.
    """
    loader = FeedLoader(spark, source, output, warehouse)
    appended = loader.append(CONVERSIONS).select("conv_id", "delivery_id")
    conversions = loader.warehouse.read(CONVERSIONS).join(appended, "conv_id", "left")
    return conversions.selectExpr(
        *CONVERSIONS.columns, "delivery_id IS NOT NULL AS appended"
    )


def _merge_and_compare(loader: FeedLoader, table: Table) -> DataFrame:
    """Upsert a feed and return the merged table, compared with a pre-merge source snapshot."""
    snapshot = loader.source.snapshot(table)
    loader.upsert(table)
    return with_previous(loader.warehouse.read(table), snapshot, table)


def session_sources_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    warehouse: Source | None = None,
) -> DataFrame:
    """Upsert new, late-arriving and corrected sessions using each id's latest complete delivery.

    Returns the table with each row's ``change``: inserted, updated or unchanged.
    """
    return _merge_and_compare(
        FeedLoader(spark, source, output, warehouse), SESSIONS
    ).drop("previous")


def session_costs_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    warehouse: Source | None = None,
) -> DataFrame:
    """Upsert restated costs: the latest amount, even if null, overwrites the stored one.

    Returns the table with each row's ``previous_cost`` and ``change``.
    """
    merged = _merge_and_compare(FeedLoader(spark, source, output, warehouse), COSTS)
    return merged.selectExpr(*COSTS.columns, "previous.cost AS previous_cost", "change")
