"""Storage backends for named tables: a Parquet folder, a catalog database or a JDBC database."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.skew import filter_by_keys
from touchledger.schemas import Table
from touchledger.sources.keyed_table import KeyedTable
from touchledger.workspace import checkpoint


class SchemaError(ValueError):
    """Raised when a stored table does not match its declared schema."""


class Store(ABC):
    """Reads and writes declared tables. Every job takes a store or a location for ``open_store``.

    A failed write leaves the table readable, and a failed replacement leaves it unchanged.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def _load(self, table: Table) -> DataFrame:
        """Read the table with its stored schema."""

    @abstractmethod
    def create(
        self, table: Table, build_initial_df: Callable[[], DataFrame] | None = None
    ) -> None:
        """Create the table if it does not exist, computing any initial rows only when needed."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""

    @abstractmethod
    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored result."""

    @abstractmethod
    def update(self, table: Table, keys: DataFrame, df: DataFrame) -> None:
        """Delete rows matching ``keys`` on ``table.replaced_by`` and insert ``df``."""

    @abstractmethod
    def snapshot(self, table: Table) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        """Read the table with its declared schema, optionally filtered to ``matching`` values."""
        return _filter_matching_rows(table, table.conform(self._load(table)), matching)

    def read_checked(self, table: Table) -> DataFrame:
        """Like ``read``, but raise ``SchemaError`` if the stored and declared schemas differ."""
        if (actual_types := dict(self._load(table).dtypes)) != table.types:
            raise SchemaError(
                f"{table.name} has {actual_types}, expected {table.types}"
            )
        return self.read(table)


def _filter_matching_rows(
    table: Table, df: DataFrame, matching: DataFrame | None
) -> DataFrame:
    if matching is None:
        return df
    return filter_by_keys(df, matching, *matching.columns, table.key[-1]).select(
        *table.columns
    )


class FolderStore(Store):
    """Stores each table as source Parquet at ``<name>.parquet`` plus job output under ``<name>/``.

    Source files are never modified. Writes are layered on top as ``KeyedTable`` loads, so an
    overwritten table no longer depends on the source files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = folder.rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        if self._was_written(table):
            return self._loads(table).read(matching=matching)
        return _filter_matching_rows(
            table, self.spark.read.schema(table.ddl).parquet(self.path(table)), matching
        )

    def snapshot(self, table: Table) -> DataFrame:
        return self.read(table)

    def create(
        self, table: Table, build_initial_df: Callable[[], DataFrame] | None = None
    ) -> None:
        if not (keyed_table := self._loads(table)).exists():
            keyed_table.overwrite(
                build_initial_df() if build_initial_df else table.empty(self.spark)
            )

    def append(self, table: Table, df: DataFrame) -> None:
        self._loads(table).append(df)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        self._loads(table).overwrite(df)
        return self.read(table)

    def update(self, table: Table, keys: DataFrame, df: DataFrame) -> None:
        self._loads(table).replace(keys, df)

    def _load(self, table: Table) -> DataFrame:
        if self._was_written(table):
            return self.read(table)
        return self.spark.read.parquet(self.path(table))

    def _was_written(self, table: Table) -> bool:
        return KeyedTable(self.spark, self.folder, table).exists()

    def _loads(self, table: Table) -> KeyedTable:
        rekeyed_table = replace(table, key=tuple(table.replaced_by))
        row_id = table.key[-1] if table.unit else None
        return KeyedTable(
            self.spark, self.folder, rekeyed_table, row_id, base=self.path(table)
        )


class _StagingStore(Store):
    """A store that rewrites a table by filling a staging table and then swapping it in."""

    @abstractmethod
    def _save(self, table: Table, df: DataFrame, mode: str) -> None:
        """Write ``df`` with the given Spark save mode."""

    @abstractmethod
    def _switch(self, table: Table, staging_table: Table) -> None:
        """Replace the contents of ``table`` with ``staging_table``, which is removed."""

    def snapshot(self, table: Table) -> DataFrame:
        return checkpoint(self.read(table))

    def create(
        self, table: Table, build_initial_df: Callable[[], DataFrame] | None = None
    ) -> None:
        self._save(table, table.empty(self.spark), "ignore")
        if build_initial_df and self.read(table).isEmpty():
            self.replace(table, build_initial_df())

    def append(self, table: Table, df: DataFrame) -> None:
        self._save(table, table.conform(df), "append")

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        staging_table = replace(table, name=f"{table.name}_{uuid.uuid4().hex[:12]}")
        self._save(staging_table, table.conform(df), "errorifexists")
        self._switch(table, staging_table)
        return self.read(table)

    def update(self, table: Table, keys: DataFrame, df: DataFrame) -> None:
        unchanged_df = self.read(table).join(keys, table.replaced_by, "left_anti")
        self.replace(table, unchanged_df.unionByName(table.conform(df)))


class CatalogStore(_StagingStore):
    """Stores tables in one database of the Spark session's catalog.

    A catalog cannot swap tables atomically. A failure between the drop and the rename leaves the
    complete new table under its suffixed staging name.
    """

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self.database = database

    def _load(self, table: Table) -> DataFrame:
        return self.spark.table(f"{self.database}.{table.name}")

    def _save(self, table: Table, df: DataFrame, mode: str) -> None:
        df.write.saveAsTable(f"{self.database}.{table.name}", mode=mode)

    def _switch(self, table: Table, staging_table: Table) -> None:
        target_name = f"{self.database}.{table.name}"
        self.spark.sql(f"DROP TABLE IF EXISTS {target_name}")
        self.spark.sql(
            f"ALTER TABLE {self.database}.{staging_table.name} RENAME TO {target_name}"
        )


class JdbcStore(_StagingStore):
    """Stores tables in a relational database; ``options`` are passed to Spark's JDBC source.

    Spark can only range-partition reads on numeric and date columns, but these keys are strings.
    Reads instead use key-range predicates bounded by ``key_splits``, which must be ascending in
    the database's collation. The default suits hexadecimal IDs.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        key_splits: Sequence[str] = tuple("123456789abcdef"),
    ):
        super().__init__(spark)
        self.url = url
        self.options = {"fetchsize": "10000", "batchsize": "10000", **(options or {})}
        self.key_splits = key_splits

    def _key_ranges(self, table: Table) -> list[str] | None:
        if table.types[table.key[0]] != "string" or not self.key_splits:
            return None
        key = f'"{table.key[0]}"'
        bounds = ["'" + split.replace("'", "''") + "'" for split in self.key_splits]
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]

    def _load(self, table: Table) -> DataFrame:
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            predicates=self._key_ranges(table),
            properties=self.options,
        )
        # Cast floating-point amounts via string: a direct cast turns 12345.67 into 12345.6699.
        decimal_casts = {
            column: F.col(column).cast("string").cast(table.types[column])
            for column, dtype in df.dtypes
            if dtype in ("float", "double")
            and table.types.get(column, "").startswith("decimal")
        }
        return df.withColumns(decimal_casts)

    def _save(self, table: Table, df: DataFrame, mode: str) -> None:
        df.write.jdbc(self.url, table.name, mode=mode, properties=self.options)

    def _switch(self, table: Table, staging_table: Table) -> None:
        """Replace the table's rows in one transaction, preserving its constraints and grants."""
        self.create(table)
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.options)
        columns = ", ".join(f'"{column}"' for column in table.columns)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            execute = connection.createStatement().executeUpdate
            try:
                execute(f"DELETE FROM {table.name}")
                execute(
                    f"INSERT INTO {table.name} ({columns}) SELECT {columns} FROM {staging_table.name}"
                )
                execute(f"DROP TABLE {staging_table.name}")
                connection.commit()
            finally:
                connection.rollback()


Source = str | Store


def open_store(spark: SparkSession, location: Source) -> Store:
    """Return the store for ``jdbc:<url>``, ``catalog:<database>`` or a folder path."""
    if isinstance(location, Store):
        return location
    location = str(location)
    if location.startswith("jdbc:"):
        return JdbcStore(spark, location)
    if location.startswith("catalog:"):
        return CatalogStore(spark, location.removeprefix("catalog:"))
    return FolderStore(spark, location)
