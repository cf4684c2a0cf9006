"""Idempotent streaming sinks: a deduplicated append-only log and a table of running totals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.schemas import Table
from touchledger.sources import folders
from touchledger.sources.keyed_table import KeyedTable
from touchledger.workspace import checkpoint


class DatePartitionedLog:
    """An append-only Parquet table, deduplicated by key and partitioned by its ``date`` column.

    Deduplicating against the table itself avoids unbounded streaming state. Rows with the same key
    must have the same ``date`` and ``timestamp_col`` values, so each batch only needs to be checked
    against the files in its own date partitions that overlap its time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        date: str,
        timestamp_col: str,
    ):
        self.spark = spark
        self.path = f"{folder}/{table.name}"
        self.table = table
        self.date = date
        self.clock = timestamp_col

    def read(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``dates``."""
        paths = folders.glob_paths(self.spark, f"{self.path}/{self.date}=*")
        if dates is not None:
            partition_values = set(map(str, dates))
            paths = [
                path for path in paths if path.rpartition("=")[2] in partition_values
            ]
        if not paths:
            return self.table.empty(self.spark)
        return (
            self.spark.read.schema(self.table.ddl)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def append_new(self, df: DataFrame) -> list[dt.date]:
        """Append rows whose key is not in the table yet, and return all distinct dates in ``df``."""
        dates, existing_rows = self.known_around(df)
        if dates:
            self.append(df, existing_rows)
        return dates

    def known_around(self, df: DataFrame) -> tuple[list[dt.date], DataFrame]:
        """Return the dates in ``df`` and the existing rows on those dates within its time range."""
        ((dates, start, end),) = df.selectExpr(
            f"collect_set(date({self.date}))",
            f"string(min({self.clock}))",
            f"string(max({self.clock}))",
        ).collect()
        return dates, self.read(dates).where(F.col(self.clock).between(start, end))

    def append(self, df: DataFrame, existing_rows: DataFrame) -> None:
        """Deduplicate ``df`` by key and append the rows whose key is not in ``existing_rows``."""
        key_cols = list(self.table.key)
        new_rows = (
            self.table.conform(df)
            .dropDuplicates(key_cols)
            .join(existing_rows, key_cols, "left_anti")
        )
        # Rebalance to write few files per date while still splitting skewed partitions.
        writer = new_rows.hint("rebalance", self.date).write
        writer.parquet(self.path, mode="append", partitionBy=self.date)


def add_to_totals(totals: KeyedTable, deltas: DataFrame, load: int) -> None:
    """Apply signed ``deltas`` to ``totals``, deleting groups whose ``sessions`` count drops to 0.

    Only the affected groups are written. The sums are integers and decimals, so a retraction
    cancels the original contribution exactly.
    """
    table = totals.table
    sum_exprs = [
        F.expr(f"coalesce(sum({column}), 0) AS {column}")
        for column in table.columns
        if column not in table.key
    ]
    deltas = checkpoint(table.conform(deltas).groupBy(*table.key).agg(*sum_exprs))
    previous_totals = totals.read(before=load).join(
        deltas, list(table.key), "left_semi"
    )
    updated_totals = (
        previous_totals.unionByName(deltas).groupBy(*table.key).agg(*sum_exprs)
    )
    totals.replace(deltas, updated_totals.where("sessions > 0"), load)
