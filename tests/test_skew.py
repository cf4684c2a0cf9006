"""Tests that hot keys are detected and distributed across partitions without changing results."""

import random
from functools import reduce
from operator import xor

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, shuffled_rows
from touchledger.operators.groups import GroupedRows, after, before, overall
from touchledger.operators.history import History
from touchledger.operators.skew import (
    broadcast_if_small,
    find_hot_keys,
    find_hot_keys_by_side,
    salted_lookup_join,
    max_salt_buckets,
    with_group_totals,
)
from touchledger.schemas import Table
from touchledger.sources.keyed_table import KeyedTable


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE and automatic broadcast joins so small inputs are planned like large ones."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def make_skewed_rows(spark, num_rows: int):
    """Build a DataFrame where one user has half the rows and all rows share a timestamp."""
    return spark.range(num_rows).selectExpr(
        "id", "if(id % 2 = 0, 'hot', string(id div 8)) AS user_id", "0 AS second"
    )


def largest_task_share(df, *computed_cols: str) -> float:
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), *map(F.max, computed_cols)
    )
    row_counts = [row[1] for row in partition_stats.collect()]
    return max(row_counts) / sum(row_counts)


def test_only_high_frequency_keys_are_hot(spark):
    df = make_skewed_rows(spark, 200_000)
    hot_keys = find_hot_keys(df, "user_id")
    assert hot_keys.split(df)[0].select("user_id").distinct().collect() == [("hot",)]
    assert not find_hot_keys(make_skewed_rows(spark, 2_000), "user_id")


def test_key_with_large_join_output_is_hot(spark):
    df = make_skewed_rows(spark, 40_000)
    assert not find_hot_keys(df, "user_id")
    assert all(find_hot_keys_by_side([df, df], ["user_id"]))


@pytest.mark.parametrize("visits, orders", [(40_000, 300), (4_000, 3_000)])
@pytest.mark.parametrize("partitions", [1, 5, 11])
def test_high_volume_buyer_is_salted_regardless_of_partitioning(
    spark, visits, orders, partitions
):
    def make_user_rows(total_rows: int, buyer_rows: int):
        df = spark.range(total_rows, numPartitions=partitions)
        return df.selectExpr(
            f"if(id < {buyer_rows}, 'buyer', string(id div 3)) AS user_id"
        )

    sessions = make_user_rows(400_000, visits)
    session_hot_keys, order_hot_keys = find_hot_keys_by_side(
        [sessions, make_user_rows(30_000, orders)], ["user_id"]
    )
    assert list((session_hot_keys | order_hot_keys).pieces.values()) == [
        max_salt_buckets(spark)
    ]
    assert (session_hot_keys | order_hot_keys).split(sessions)[0].count() == visits


def test_hot_key_count_is_bounded(spark, small_keys_are_hot):
    df = spark.range(20_000).selectExpr("id div 20 AS key")
    assert not find_hot_keys(df, "key")
    for hot_keys in find_hot_keys_by_side([df, df], ["key"]):
        assert len(hot_keys.pieces) == max_salt_buckets(spark)


def test_window_aggregates_distribute_hot_key(spark, fixed_partitions):
    df = make_skewed_rows(spark, 200_000)
    ordered = GroupedRows.ordered(df, ["user_id"], ["second", "id"]).add(
        n=before.count()
    )
    unordered = GroupedRows.unordered(df, ["user_id"], "id").add(n=overall.count())
    assert largest_task_share(ordered.rows, "n") < 0.25
    assert largest_task_share(unordered.rows, "n") < 0.25


def test_salted_lookup_join_distributes_hot_key(spark, fixed_partitions):
    df = make_skewed_rows(spark, 200_000)
    joined = salted_lookup_join(df, df.groupBy("user_id").count(), "user_id", "id")
    assert joined.where("count IS NOT NULL").count() == 200_000
    assert largest_task_share(joined, "count") < 0.25


def test_group_totals_distribute_hot_key(spark, fixed_partitions):
    df = with_group_totals(
        make_skewed_rows(spark, 20_000), ["user_id"], "id", "n > 4", n="count(*)"
    )
    assert df.groupBy("user_id", "n").count().collect() == [("hot", 10_000, 10_000)]
    assert largest_task_share(df, "n") < 0.25


def test_keyed_table_distributes_hot_key(spark, fixed_partitions, tmp_path):
    schema = Table("visits", {"user_id": "string", "id": "bigint"}, key=("user_id",))
    table = KeyedTable(spark, str(tmp_path), schema, row_id="id")
    df = make_skewed_rows(spark, 200_000)
    table.overwrite(df)
    table.replace(
        df.where("user_id != 'hot'").select("user_id").distinct(), schema.empty(spark)
    )
    assert table.read().count() == 100_000
    assert largest_task_share(table.read()) < 0.5


def test_touches_distribute_key_skewed_on_both_join_sides(
    spark, fixed_partitions, small_keys_are_hot
):
    df = make_skewed_rows(spark, 1_000)
    sessions = df.selectExpr("user_id", "id AS session_id", "id AS event_at")
    orders = df.selectExpr("user_id", "id AS conv_id", "id AS conv_at")
    touches = History.of_timed(sessions, orders).touches()
    assert touches.where("user_id = 'hot'").count() == 500 * 499 // 2
    assert largest_task_share(touches) < 0.25


def test_journeys_prune_most_non_buyer_sessions_before_shuffle(spark):
    sessions = make_skewed_rows(spark, 240_000).where("user_id != 'hot' OR id < 140000")
    sessions = sessions.selectExpr("user_id", "id AS session_id", "0 AS event_at")
    orders = spark.range(3_000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS user_id", "id AS conv_id", "1 AS conv_at"
    )
    with shuffled_rows(spark) as shuffle_row_counts:
        journeys = (
            History.of_timed(sessions, orders).journeys().add(length=overall.count())
        )
        length_counts = journeys.rows.groupBy("length").count().collect()
    assert journeys.has_slices
    assert_same_rows(length_counts, [(70_000, 70_000), (4, 4 * 2_999)])
    assert 0 < max(shuffle_row_counts) < 90_000


def test_only_small_tables_are_broadcast(spark):
    small_df = spark.range(100)
    large_df = spark.range(1_000_000)
    wide_df = small_df.selectExpr("repeat(id, 200000)")
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df
    assert broadcast_if_small(wide_df) is wide_df


@pytest.mark.parametrize("within", [(), ("part",)])
def test_sliced_aggregates_match_python_reference(spark, small_keys_are_hot, within):
    choice = random.Random(5).choice
    rows = [
        (
            choice(["hot", "hot", None, f"k{n % 9}"]),
            choice(["a", "b", None]),
            n,
            choice([None, None, n]),
        )
        for n in range(200)
    ]
    agg_funcs = {
        "sum": sum,
        "min": min,
        "max": max,
        "xor": lambda values: reduce(xor, values),
    }

    def compute_expected(row: tuple) -> tuple:
        num_keys = 1 + len(within)
        group = [other for other in rows if other[:num_keys] == row[:num_keys]]
        index = group.index(row)
        results = []
        for frame in (group[:index], group[:index:-1], group):
            values = [other[3] for other in frame if other[3] is not None]
            results += [
                len(values),
                *[f(values) if values else None for f in agg_funcs.values()],
            ]
            if frame is not group:
                results.append(values[-1] if values else None)
        return *row, *results

    aggregates = {}
    for frame in (before, after, overall):
        aggregates[f"{frame.value}_count"] = frame.count("value IS NOT NULL")
        names = agg_funcs if frame is overall else [*agg_funcs, "nearest"]
        aggregates |= {
            f"{frame.value}_{name}": getattr(frame, name)("value") for name in names
        }

    df = spark.createDataFrame(rows, "key string, part string, place int, value bigint")
    groups = GroupedRows.ordered(df, ["key"], ["place"])
    assert groups.has_slices
    assert_same_rows(
        groups.add(*within, **aggregates).rows, map(compute_expected, rows)
    )
