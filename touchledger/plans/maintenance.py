"""Incremental jobs that keep stored results current without rerunning the full batch.

The two merge jobs operate on the corrected batch's tables, in ``output`` or in ``warehouse``.
They first upsert their feeds into the input tables there (see ``FeedLoader``), so data from earlier
feeds is retained. They then recompute the affected results and write only those that changed. The
jobs are idempotent: a replayed feed writes nothing and an interrupted run can simply be restarted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.measures import money_total
from touchledger.functions.times import parse_date
from touchledger.loading.merges import FeedLoader
from touchledger.operators.attribution import credit_by_days, attribute_touches
from touchledger.operators.history import History
from touchledger.operators.reporting import join_session_costs, totals_by
from touchledger.operators.rescoring import orders_to_rescore, rescore
from touchledger.operators.skew import broadcast_if_small, filter_by_keys
from touchledger.operators.unions import union_by_name
from touchledger.parallel import run_in_parallel
from touchledger.schemas import (
    ATTRIBUTION,
    CONVERSIONS,
    COSTS,
    INPUTS,
    REPORT,
    SESSIONS,
    WEIGHTS,
    Table,
)
from touchledger.sources.inputs import read_history, read_spend, read_tables
from touchledger.sources.keyed_table import KeyedTable
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint, resolve_output_folder

DAILY_LEDGER = Table("daily_ledger", REPORT.types | {"date": "date"}, ("date",))
FINISHED_DATES = Table("finished_dates", {"date": "date"}, ("date",))

_GROUP_KEYS = ["channel_name", "event_date"]


def attribution_incremental_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    warehouse: Source | None = None,
) -> DataFrame:
    """Update the stored attribution table from the session and conversion feeds, and return it.

    An order is rescored only if it is in the feed, or if it credits or follows a session in the
    feed. The result equals a full corrected rebuild over the stored tables with each id's latest
    complete delivery applied. A missing attribution table is first built from the stored tables.
    """
    loader = FeedLoader(spark, source, output, warehouse)
    store = loader.warehouse
    weights = loader.source.read(WEIGHTS)
    tables = (SESSIONS, CONVERSIONS)
    run_in_parallel(spark, *[partial(loader.start, table) for table in tables])
    store.create(
        ATTRIBUTION,
        lambda: attribute_touches(read_history(spark, store).with_weights(weights)),
    )
    sessions, feed_orders = run_in_parallel(
        spark, *[partial(loader.upsert, table) for table in tables]
    )

    existing_credit = store.read(ATTRIBUTION, matching=sessions.select("session_id"))
    conv_ids = checkpoint(
        union_by_name([feed_orders, existing_credit]).select("conv_id").distinct()
    )
    user_orders = checkpoint(
        store.read(CONVERSIONS, matching=sessions.select("user_id"))
    )
    orders = orders_to_rescore(
        user_orders, store.read(CONVERSIONS, matching=conv_ids), sessions
    )
    user_sessions = store.read(SESSIONS, matching=orders.select("user_id"))
    credit = checkpoint(ATTRIBUTION.conform(rescore(user_sessions, orders, weights)))

    old_and_new = store.read(
        ATTRIBUTION, matching=orders.select("conv_id")
    ).unionByName(credit)
    changed_rows = old_and_new.groupBy(*ATTRIBUTION.columns).count().where("count = 1")
    if not (
        stale_ids := checkpoint(changed_rows.select("conv_id").distinct())
    ).isEmpty():
        store.update(
            ATTRIBUTION,
            stale_ids,
            filter_by_keys(credit, stale_ids, "conv_id", "session_id"),
        )
    return store.read(ATTRIBUTION)


def report_cost_restatement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    warehouse: Source | None = None,
) -> DataFrame:
    """Apply restated costs to the stored corrected report, rewriting only the rows that differ.

    Returns each channel and date where the feed changes a session's cost from that in ``source``,
    even if the changes net to zero, with the number of changed sessions and the total before and
    after. A null cost counts as 0. Only groups with a session in the feed are re-aggregated. A
    missing report is first built from the old costs, with null credit until a batch populates it.
    """
    loader = FeedLoader(spark, source, output, warehouse)
    store = loader.warehouse
    cost_snapshot = loader.source.snapshot(COSTS)
    run_in_parallel(
        spark, *[partial(loader.start, table) for table in (SESSIONS, COSTS)]
    )
    store.create(REPORT, lambda: _cost_report(read_spend(spark, store)))

    restated = loader.upsert(COSTS)
    old_costs = filter_by_keys(
        cost_snapshot, restated, "session_id", "session_id"
    ).toDF("session_id", "old")
    changes = checkpoint(
        store.read(SESSIONS, matching=restated.select("session_id"))
        .join(restated.join(old_costs, "session_id", "left"), "session_id")
        .selectExpr("session_id", *_GROUP_KEYS, "nvl(cost, 0) - nvl(old, 0) AS change")
    )
    groups = checkpoint(changes.select(*_GROUP_KEYS).distinct())
    candidate_sessions = store.read(
        SESSIONS, matching=groups.select("event_date").distinct()
    )
    sessions = checkpoint(
        candidate_sessions.join(broadcast_if_small(groups), _GROUP_KEYS, "left_semi")
    )
    costs = store.read(COSTS, matching=sessions.select("session_id"))
    totals = checkpoint(
        union_by_name([join_session_costs(sessions, costs), changes])
        .groupBy("channel_name", F.col("event_date").alias("date"))
        .agg(
            F.expr("count_if(change != 0) AS changed_sessions"),
            money_total("coalesce(cost, -change)", "cost_before"),
            money_total("cost", "cost_after"),
        )
    )

    comparison = totals.join(store.read(REPORT), list(REPORT.key), "left")
    stale_rows = checkpoint(comparison.where("NOT cost <=> double(cost_after)"))
    if not stale_rows.isEmpty():
        store.update(
            REPORT, stale_rows, stale_rows.withColumn("cost", F.col("cost_after"))
        )
    return totals.where("changed_sessions > 0")


def _cost_report(spend: DataFrame) -> DataFrame:
    costs = spend.groupBy(*_GROUP_KEYS).agg(money_total("cost"))
    return costs.selectExpr(
        "*", "event_date AS date", "NULL AS ihc", "NULL AS ihc_revenue"
    )


def report_daily_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first: dt.date | str = dt.date.min,
    last: dt.date | str = dt.date.max,
    days_per_step: int = 31,
    reopen: bool = False,
) -> DataFrame:
    """Backfill the daily ledger from ``first`` to ``last`` and return the full ledger.

    Cost is recorded on the session date and credit on the order date, so later orders never change
    a finished date. Journeys still include sessions before ``first``. Pending dates are computed
    in one pass, then written and marked finished in batches of ``days_per_step``. Later runs skip
    finished dates unless ``reopen`` is set.
    """
    first, last = (dt.date.fromisoformat(str(date)) for date in (first, last))
    sessions, costs, conversions, weights = read_tables(spark, source, *INPUTS, WEIGHTS)
    output = resolve_output_folder(spark, output, "ledger")
    ledger = KeyedTable(spark, output, DAILY_LEDGER)
    finished = KeyedTable(spark, output, FINISHED_DATES)

    date_strings = (
        sessions.select("event_date").union(conversions.select("conv_date")).distinct()
    )
    dates = date_strings.select(parse_date("event_date").alias("date"))
    dates = (
        dates.union(finished.read()).distinct()
        if reopen
        else dates.subtract(finished.read())
    )
    pending = sorted(
        date for (date,) in dates.dropna().collect() if first <= date <= last
    )
    if not pending:
        return ledger.read()

    history = History.of(sessions, conversions).with_weights(weights)
    spend = join_session_costs(sessions, costs)
    date_strings = tuple(map(dt.date.isoformat, pending))
    entries = checkpoint(_bookings(history, spend, date_strings))
    for days in batched(date_strings, days_per_step):
        batch_dates = spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(days))).alias("date")
        )
        batch_dates = FINISHED_DATES.conform(batch_dates)
        ledger.replace(
            batch_dates, entries.where(F.col("date").between(days[0], days[-1]))
        )
        finished.upsert(batch_dates)
    return ledger.read()


def _bookings(history: History, spend: DataFrame, days: tuple[str, ...]) -> DataFrame:
    """Compute the ledger rows for ``days``. Dates are compared as strings for predicate pushdown."""
    orders = history.orders.where(F.col("conv_date").isin(*days))
    sessions_to_date = history.sessions.where(F.col("event_date") <= max(days))
    user_sessions = filter_by_keys(sessions_to_date, orders, "user_id", "session_id")
    credit = credit_by_days(replace(history, sessions=user_sessions, orders=orders))
    cost = spend.where(F.col("event_date").isin(*days)).withColumn(
        "date", parse_date("event_date")
    )
    entries = union_by_name([cost, credit.withColumnRenamed("order_day", "date")])
    return totals_by(entries, "channel_name", "date")
