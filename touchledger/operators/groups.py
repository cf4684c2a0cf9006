"""Skew-tolerant window aggregates that stay parallel when one group holds many of the rows.

A plain window sorts each group in one task. Here a hot group is first split into slices. The window
runs within each slice, and partial aggregates of the group's other slices are joined from a table
with one row per slice. Non-skewed groups are a single slice and incur no overhead::

    timeline = GroupedRows.ordered(df, ["user_id"], ["moment", "row_id"])
    timeline.add(running_cost=before.sum("cost"), next_order_at=after.min("conv_at")).rows
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchledger.operators.skew import (
    UNSALTED,
    HotKeys,
    broadcast_if_small,
    find_hot_keys,
    max_salt_buckets,
)
from touchledger.workspace import checkpoint

_SLICE = "_slice"


class _AggregateTemplate(NamedTuple):
    """SQL templates for computing and merging partial aggregates."""

    over_rows: str
    over_slices: str
    combine: str


_COUNT = _AggregateTemplate("count_if({})", "sum({})", "{own} + coalesce({others}, 0)")
_SUM = _AggregateTemplate(
    "sum({})", "sum({})", "coalesce({own} + {others}, {own}, {others})"
)
_XOR = _AggregateTemplate(
    "bit_xor({})", "bit_xor({})", "coalesce({own} ^ {others}, {own}, {others})"
)
_MIN = _AggregateTemplate("min({})", "min({})", "least({own}, {others})")
_MAX = _AggregateTemplate("max({})", "max({})", "greatest({own}, {others})")
_LAST_NON_NULL = _AggregateTemplate(
    "last({}, true)", "last({}, true)", "coalesce({own}, {others})"
)


class Aggregate(NamedTuple):
    span: WindowFrame
    function: _AggregateTemplate
    value: str


class WindowFrame(Enum):
    """The window frame to aggregate over within a group. Aggregate inputs are SQL expressions.

    ``before`` and ``after`` exclude the current row. An empty frame gives 0 for a count, else null.
    """

    BEFORE = "before"
    AFTER = "after"
    OVERALL = "overall"

    def count(self, condition: str = "true") -> Aggregate:
        return Aggregate(self, _COUNT, condition)

    def sum(self, expr: str) -> Aggregate:
        return Aggregate(self, _SUM, expr)

    def xor(self, expr: str) -> Aggregate:
        return Aggregate(self, _XOR, expr)

    def min(self, expr: str) -> Aggregate:
        return Aggregate(self, _MIN, expr)

    def max(self, expr: str) -> Aggregate:
        return Aggregate(self, _MAX, expr)

    def nearest(self, expr: str) -> Aggregate:
        """Select the non-null value closest to the current row."""
        return Aggregate(self, _LAST_NON_NULL, expr)

    def window(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        spec = Window.partitionBy(*keys)
        if self is WindowFrame.OVERALL:
            return spec
        # Spark recomputes UNBOUNDED FOLLOWING frames for each row, so "after" reverses the sort.
        order_by = (
            order_by
            if self is WindowFrame.BEFORE
            else [F.desc(column) for column in order_by]
        )
        return spec.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)


before = WindowFrame.BEFORE
after = WindowFrame.AFTER
overall = WindowFrame.OVERALL


@dataclass(frozen=True)
class GroupedRows:
    """Rows grouped by ``keys``. Chained calls share one shuffle."""

    sliced_rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()
    has_slices: bool = False

    @classmethod
    def ordered(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_keys: HotKeys | None = None,
    ) -> GroupedRows:
        """Create groups sorted by ``order_by``, which must uniquely identify rows within a group.

        ``hot_keys`` may use a column outside ``keys``, provided it is constant within a group.
        """
        hot_keys = find_hot_keys(df, *keys) if hot_keys is None else hot_keys
        if hot_keys:
            num_slices = min(
                sum(hot_keys.pieces.values()), max_salt_buckets(df.sparkSession)
            )
            skewed_df, non_skewed_df = hot_keys.split(df)
            partitioned = skewed_df.repartitionByRange(num_slices, *keys, *order_by)
            # Range boundaries are sampled, so checkpoint to keep slice assignments stable.
            slices = checkpoint(partitioned.withColumn(_SLICE, F.spark_partition_id()))
            df = non_skewed_df.withColumn(_SLICE, F.lit(UNSALTED)).union(slices)
        return cls(df, tuple(keys), tuple(order_by), bool(hot_keys))

    @classmethod
    def unordered(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        row_id: str,
        hot_keys: HotKeys | None = None,
    ) -> GroupedRows:
        """Create groups for ``overall`` aggregates only, salting hot keys by ``row_id`` hash."""
        hot_keys = find_hot_keys(df, *keys) if hot_keys is None else hot_keys
        if hot_keys:
            df = hot_keys.salted(df, _SLICE, row_id)
        return cls(df, tuple(keys), has_slices=bool(hot_keys))

    @classmethod
    def of_parts(
        cls,
        skewed_df: DataFrame,
        non_skewed_df: DataFrame,
        keys: Sequence[str],
        row_id: str,
        hot_keys: HotKeys,
    ) -> GroupedRows:
        """Like ``unordered``, for expensive inputs: ``non_skewed_df`` is evaluated only once."""
        slices = hot_keys.salted(skewed_df, _SLICE, row_id)
        df = non_skewed_df.withColumn(_SLICE, F.lit(UNSALTED)).unionByName(slices)
        return cls(df, tuple(keys), has_slices=True)

    @property
    def rows(self) -> DataFrame:
        return self.sliced_rows.drop(_SLICE)

    def derive(self, **exprs: str | Column) -> GroupedRows:
        """Add columns from row-level expressions."""
        columns = {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in exprs.items()
        }
        return replace(self, sliced_rows=self.sliced_rows.withColumns(columns))

    def where(self, condition: str) -> GroupedRows:
        return replace(self, sliced_rows=self.sliced_rows.where(condition))

    def join(self, lookup: DataFrame, join_key: str) -> GroupedRows:
        """Left join a materialized lookup table that has at most one row per ``join_key``."""
        joined = self.sliced_rows.join(broadcast_if_small(lookup), join_key, "left")
        return replace(self, sliced_rows=joined)

    @contextmanager
    def cached(self) -> Iterator[GroupedRows]:
        """Cache the groups partitioned and sorted, so repeated passes avoid a shuffle."""
        partition_cols = self._partition(self.keys)
        df = self.sliced_rows.repartition(*partition_cols)
        df = df.sortWithinPartitions(*partition_cols, *self.order)
        try:
            yield replace(self, sliced_rows=df.persist())
        finally:
            df.unpersist()

    def add(self, *extra_keys: str, **aggregates: Aggregate) -> GroupedRows:
        """Add window aggregates partitioned by the group keys and any ``extra_keys``."""
        keys = (*self.keys, *extra_keys)
        partition_cols = self._partition(keys)
        frames = {aggregate.span for aggregate in aggregates.values()}
        windows = {frame: frame.window(partition_cols, self.order) for frame in frames}
        df = self.sliced_rows.withColumns(
            {
                name: F.expr(function.over_rows.format(expr)).over(windows[frame])
                for name, (frame, function, expr) in aggregates.items()
            }
        )
        if self.has_slices:
            df = _merge_partial_aggregates(
                df, self._other_slices(keys, aggregates), partition_cols, aggregates
            )
        return replace(self, sliced_rows=df)

    def _partition(self, keys: tuple[str, ...]) -> tuple[str, ...]:
        return (*keys, _SLICE) if self.has_slices else keys

    def _other_slices(
        self, keys: Sequence[str], aggregates: dict[str, Aggregate]
    ) -> DataFrame:
        """Return one row per slice, with each aggregate computed over the slices in its frame.

        Single-slice groups are already fully aggregated. Excluding them keeps this table small
        even when ``keys`` have high cardinality within a hot group.
        """
        partials = (
            self.sliced_rows.where(F.col(_SLICE) != UNSALTED)
            .groupBy(*keys, _SLICE)
            .agg(
                *[
                    self._summary(aggregate).alias(name)
                    for name, aggregate in aggregates.items()
                ]
            )
        )
        window_cols = {
            name: F.expr(function.over_slices.format(name)).over(
                frame.window(keys, [_SLICE])
            )
            for name, (frame, function, _) in aggregates.items()
        }
        window_cols["_slices"] = F.count("*").over(Window.partitionBy(*keys))
        multi_slice = (
            partials.withColumns(window_cols).where("_slices > 1").drop("_slices")
        )
        return broadcast_if_small(checkpoint(multi_slice))

    def _summary(self, aggregate: Aggregate) -> Column:
        frame, function, expr = aggregate
        if function is not _LAST_NON_NULL:
            return F.expr(function.over_rows.format(expr))
        agg_func = F.max_by if frame is WindowFrame.BEFORE else F.min_by
        return agg_func(
            F.expr(expr), F.when(F.expr(expr).isNotNull(), F.struct(*self.order))
        )


def _merge_partial_aggregates(
    df: DataFrame,
    partials: DataFrame,
    partition_cols: Sequence[str],
    aggregates: dict[str, Aggregate],
) -> DataFrame:
    """Merge each slice's window aggregates with the partial aggregates from the other slices."""
    partials = partials.toDF(*[f"_other_{column}" for column in partials.columns])
    join_condition = F.expr(
        " AND ".join(f"{column} <=> _other_{column}" for column in partition_cols)
    )
    merged_cols = {}
    for name, (frame, function, _) in aggregates.items():
        template = (
            "coalesce({others}, {own})"
            if frame is WindowFrame.OVERALL
            else function.combine
        )
        value = F.expr(template.format(own=name, others=f"_other_{name}"))
        is_sum = function is _SUM
        merged_cols[name] = value.cast(df.schema[name].dataType) if is_sum else value
    return (
        df.join(partials, join_condition, "left")
        .withColumns(merged_cols)
        .drop(*partials.columns)
    )
