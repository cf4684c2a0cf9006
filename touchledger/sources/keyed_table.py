"""A Parquet table that supports replacing rows by key without a full rewrite.

Each write is a numbered *load* in its own folder and is committed only once Spark writes the
``_SUCCESS`` marker. A failed write therefore leaves the table unchanged, and rewriting a committed
load number is a no-op, which gives a restarted stream the idempotency it needs.

A *full* load holds the whole table. A *change* load holds new rows and the keys whose older rows
they replace. A *merged* load compacts all changes since the latest full load. Folders older than
that full load can be expired; this module never deletes them. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.skew import (
    filter_by_keys,
    find_hot_keys,
    is_broadcastable,
    broadcast_hot_key_join,
    split_by_bloom_filter,
)
from touchledger.operators.unions import union_by_name
from touchledger.schemas import Table
from touchledger.sources import folders

_METADATA_TYPES = {
    "_load": "bigint",
    "_is_row": "boolean",
    "_replaces": "boolean",
    "_copy": "string",
}
_PAGE_ROWS = 2_000
_FULL = "full"
_MERGED = "merged"
_CHANGE = "change"
# Rewrite the table only once its changes reach this fraction of the full load's size in bytes.
_COMPACTION_RATIO = 0.25


class _Load(NamedTuple):
    number: int
    kind: str
    path: str


class KeyedTable:
    """Stores ``table`` under ``folder``. Rows are replaced by key, which need not be unique.

    If keys can be skewed, set ``row_id`` to a column that identifies rows within a key so reads can
    spread them across partitions. Writes default to the next available load number. After
    ``compact_after`` change loads, the next write compacts them, or rewrites the whole table if
    they are large relative to it. Plain Parquet at ``base`` is treated as a read-only full load
    that precedes all others.

    ``lookups`` lists the lookup columns and must include the first key column. Each load stores one
    sorted copy per lookup column, so selective lookups can use Parquet page statistics to skip
    most of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        row_id: str | None = None,
        compact_after: int = 100,
        lookups: Sequence[str] = (),
        base: str | None = None,
    ):
        self.spark = spark
        self.path = f"{folder}/{table.name}"
        self.table = table
        self.row_id = row_id
        self.compact_after = compact_after
        self.lookups = lookups
        self.base = base
        self._layout = Table(table.name, table.types | _METADATA_TYPES, table.key)

    def _newest_first(self, kind_pattern: str = "*") -> Iterator[_Load]:
        """Yield committed loads, newest first. Older folders are checked lazily."""
        for path in folders.iter_glob_reversed(
            self.spark, f"{self.path}/*-{kind_pattern}"
        ):
            if folders.exists(self.spark, f"{path}/_SUCCESS"):
                load_number, *_, kind = path.rpartition("/")[2].split("-")
                yield _Load(int(load_number), kind, path)
        if self.base and folders.exists(self.spark, self.base):
            yield _Load(-1, _FULL, self.base)

    def _in_effect(self, before: int | None) -> list[_Load]:
        """Return the latest full load and the changes after it, oldest first."""
        loads = []
        for load in self._newest_first():
            if before is None or load.number < before:
                loads.append(load)
                if load.kind != _CHANGE:
                    break
        if loads and loads[-1].kind == _MERGED:
            merged_number = loads[-1].number
            loads += islice(
                (
                    full_load
                    for full_load in self._newest_first(_FULL)
                    if full_load.number < merged_number
                ),
                1,
            )
        return loads[::-1]

    def _has_load(self, load_number: int) -> bool:
        recent_loads = takewhile(
            lambda load: load.number >= load_number, self._newest_first()
        )
        return any(load.number == load_number for load in recent_loads)

    def exists(self) -> bool:
        return any(self._newest_first())

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its snapshot before the given load.

        ``matching`` is a materialized single-column DataFrame of values to filter on. The filter is
        applied first, so a lookup never shuffles the whole table. Neither does a full read: only
        rows that a later load may have replaced are compared with the changes.
        """
        loads = self._in_effect(before)
        if not loads:
            return self.table.empty(self.spark)
        (lookup_col,) = [None] if matching is None else matching.columns
        df = self._scan(loads, lookup_col).where("_is_row IS NOT FALSE")
        if matching is not None:
            df = filter_by_keys(
                df, matching, lookup_col, self.row_id or self.table.key[-1]
            )
        if len(loads) > 1:
            replaced_keys = (
                self._scan(loads[1:])
                .where("_replaces")
                .select(*self.table.key, "_load")
            )
            if matching is not None:
                df = self._still_current(df, replaced_keys)
            elif is_broadcastable(replaced_keys):
                df = self._not_replaced(df, F.broadcast(replaced_keys))
            else:
                candidate_df, unchanged_df = split_by_bloom_filter(
                    df, replaced_keys.drop("_load")
                )
                df = union_by_name(
                    [unchanged_df, self._still_current(candidate_df, replaced_keys)]
                )
        return df.select(*self.table.columns)

    def overwrite(self, df: DataFrame, load: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(_with_load_flags(df, is_row=True, replaces=False), load, _FULL)

    def append(self, df: DataFrame, load: int | None = None) -> None:
        """Append rows, assuming their keys are new."""
        self._write(_with_load_flags(df, is_row=True, replaces=False), load)

    def upsert(self, df: DataFrame, load: int | None = None) -> None:
        """Insert rows, one per key, replacing any existing rows with those keys."""
        self._write(_with_load_flags(df, is_row=True, replaces=True), load)

    def replace(self, keys: DataFrame, df: DataFrame, load: int | None = None) -> None:
        """Atomically delete all rows matching ``keys`` and insert ``df``."""
        inserts = _with_load_flags(self.table.conform(df), is_row=True, replaces=False)
        tombstones = _with_load_flags(
            keys.select(*self.table.key), is_row=False, replaces=True
        )
        self._write(inserts.unionByName(tombstones, allowMissingColumns=True), load)

    def _scan(self, loads: list[_Load], sorted_by: str | None = None) -> DataFrame:
        """Read one copy of the loads' entries. The base load has no metadata columns."""
        sort_col = sorted_by if sorted_by in self.lookups else self.table.key[0]
        entries = self.spark.read.schema(self._layout.ddl).parquet(
            *[load.path for load in loads]
        )
        return entries.where(f"_copy = '{sort_col}' OR _copy IS NULL").fillna(
            {"_load": -1}
        )

    def _laid_out(self, entries: DataFrame, kind: str) -> DataFrame:
        """Apply the storage layout. Change loads sort within partitions to avoid a shuffle."""
        if not self.lookups:
            return self._layout.conform(entries.withColumn("_copy", F.lit(None)))
        if kind == _CHANGE:
            copy_by_lookup = {
                name: entries.withColumn("_copy", F.lit(name)) for name in self.lookups
            }
            return union_by_name(
                self._layout.conform(copy_by_lookup[name]).sortWithinPartitions(name)
                for name in copy_by_lookup
            )
        copies = entries.withColumn("_copy", F.explode(F.lit(list(self.lookups))))
        sort_cols = [
            "_copy",
            *[F.expr(f"if(_copy = '{name}', {name}, NULL)") for name in self.lookups],
        ]
        return self._layout.conform(copies).orderBy(*sort_cols)

    def _not_replaced(self, df: DataFrame, replaced_keys: DataFrame) -> DataFrame:
        """Drop rows whose key was replaced by a later load."""
        aliases = [f"_later_{column}" for column in self.table.key]
        later_keys = replaced_keys.select(*self.table.key, "_load").toDF(
            *aliases, "_later"
        )
        key_conditions = [
            F.col(column) == F.col(alias)
            for column, alias in zip(self.table.key, aliases)
        ]
        return df.join(
            later_keys, [*key_conditions, F.expr("_load < _later")], "left_anti"
        )

    def _still_current(self, df: DataFrame, replaced_keys: DataFrame) -> DataFrame:
        """Like ``_not_replaced``, but handles large sets of replaced keys and key skew."""
        if self.row_id is None:
            return self._not_replaced(df, replaced_keys)
        (key,) = self.table.key
        latest_loads = replaced_keys.groupBy(key).agg(F.max("_load").alias("_latest"))
        if is_broadcastable(latest_loads):
            joined_df = df.join(F.broadcast(latest_loads), key, "left")
        else:
            joined_df = broadcast_hot_key_join(
                df, latest_loads, key, "left", find_hot_keys(df, key)
            )
        return joined_df.where("_load >= nvl(_latest, -1)")

    def _compacted(
        self, loads: list[_Load], entries: DataFrame
    ) -> tuple[DataFrame, str]:
        """Compact earlier loads with ``entries`` and return the new load's entries and kind."""
        first_size, *change_sizes = (
            folders.size_in_bytes(self.spark, load.path) for load in loads
        )
        if (
            loads[0].kind == _FULL
            and 0 < sum(change_sizes) < _COMPACTION_RATIO * first_size
        ):
            new_entries = self._layout.conform(entries.withColumn("_copy", F.lit(None)))
            return self._scan(loads[1:]).unionByName(new_entries), _MERGED
        latest_number = loads[-1].number
        existing_df = self.read(latest_number + 1).withColumn(
            "_load", F.lit(latest_number)
        )
        unchanged_df = self._still_current(existing_df, entries.where("_replaces"))
        df = self.table.conform(unchanged_df).union(
            self.table.conform(entries.where("_is_row"))
        )
        return (
            _with_load_flags(df, is_row=True, replaces=False).withColumn(
                "_load", F.lit(latest_number)
            ),
            _FULL,
        )

    def _write(
        self, entries: DataFrame, load_number: int | None, kind: str = _CHANGE
    ) -> None:
        if load_number is None:
            load_number = next((load.number + 1 for load in self._newest_first()), 0)
        elif self._has_load(load_number):
            return
        entries = entries.withColumn("_load", F.lit(load_number))
        if (
            kind == _CHANGE
            and len(loads := self._in_effect(load_number)) > self.compact_after
        ):
            entries, kind = self._compacted(loads, entries)
        # Partial output from failed attempts is left in place and never read.
        prefix = f"{self.path}/{load_number:010d}"
        failed_attempts = len(folders.glob_paths(self.spark, f"{prefix}-*"))
        path = (
            f"{prefix}-retry{failed_attempts}-{kind}"
            if failed_attempts
            else f"{prefix}-{kind}"
        )
        output_df = self._laid_out(entries, kind)
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if self.lookups:
            writer = writer.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.parquet(path, compression="zstd")


def _with_load_flags(df: DataFrame, is_row: bool, replaces: bool) -> DataFrame:
    return df.selectExpr("*", f"{is_row} AS _is_row", f"{replaces} AS _replaces")
