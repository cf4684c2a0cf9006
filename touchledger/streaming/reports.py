"""Streaming jobs that keep spend, attribution and the channel report current as inputs change.

A correction must retract the previous version's contribution, which Spark's streaming aggregations
do not support. Each micro-batch is therefore upserted into stored tables, and the replaced and
inserted rows are applied to the totals as negative and positive deltas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.attribution import attribute_touches
from touchledger.operators.constraints import incomplete_rows
from touchledger.operators.reporting import with_ratios
from touchledger.operators.rescoring import orders_to_rescore, rescore
from touchledger.operators.skew import filter_by_keys
from touchledger.operators.unions import union_by_name
from touchledger.parallel import run_in_parallel
from touchledger.schemas import (
    ATTRIBUTION,
    CONVERSION_FEED,
    CONVERSIONS,
    COST_FEED,
    COSTS,
    FEEDS,
    MONEY_TOTAL,
    REPORT,
    SESSION_FEED,
    SESSIONS,
    WEIGHTS,
    Table,
)
from touchledger.sources.files import quarantine
from touchledger.sources.inputs import (
    read_scored_history,
    read_spend,
    read_table,
    read_tables,
)
from touchledger.sources.keyed_table import KeyedTable
from touchledger.sources.merged_table import MergedTable
from touchledger.streaming.runner import (
    Pace,
    read_feed,
    read_feeds,
    select_feed_rows,
    run_batches,
)
from touchledger.streaming.sinks import add_to_totals
from touchledger.workspace import checkpoint, resolve_output_folder

_GROUP_KEY_TYPES = {"channel_name": "string", "date": "string"}
# Decimals make retractions cancel exactly; the scale fits the small shares of very long journeys.
_DECIMAL_CREDIT_TYPES = {"ihc": "decimal(38,26)", "ihc_revenue": "decimal(38,20)"}

CHANNEL_SPEND = Table(
    "channel_spend",
    _GROUP_KEY_TYPES
    | {"sessions": "bigint", "costed_sessions": "bigint", "cost": MONEY_TOTAL},
    key=REPORT.key,
)
ORDER_CREDIT = Table(
    "order_credit", ATTRIBUTION.types | {"ihc_revenue": "double"}, ("conv_id",)
)
LIVE_ATTRIBUTION = Table(
    ATTRIBUTION.name,
    ATTRIBUTION.types | _GROUP_KEY_TYPES | _DECIMAL_CREDIT_TYPES,
    ("conv_id",),
)
LIVE_REPORT = Table(
    REPORT.name, CHANNEL_SPEND.types | _DECIMAL_CREDIT_TYPES, key=REPORT.key
)


def stream_channel_spend(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Aggregate the session and cost feeds by channel and date, and return the totals.

    Uses the latest version of each session and cost, regardless of which arrives first. A corrected
    session is retracted from its previous group, and groups with no sessions are deleted.
    """
    output = resolve_output_folder(spark, output, "channel_spend")
    sessions = MergedTable(spark, output, SESSIONS)
    costs = MergedTable(spark, output, COSTS)
    spend = KeyedTable(spark, output, CHANNEL_SPEND)

    def process_batch(batch_df: DataFrame, load: int) -> None:
        session_ids = _affected_session_ids(batch_df)
        merge_results = run_in_parallel(
            spark,
            lambda: sessions.merge(
                select_feed_rows(SESSION_FEED, batch_df), load, among=session_ids
            ),
            lambda: costs.merge(
                select_feed_rows(COST_FEED, batch_df), load, among=session_ids
            ),
        )
        add_to_totals(spend, _spend_deltas(*merge_results), load)

    stream_df = read_feeds(spark, source, [SESSION_FEED, COST_FEED], output, pace)
    run_batches(stream_df, process_batch, output, pace)
    return spend.read()


def stream_conversion_attribution(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Attribute each incoming order to the stored sessions, and return the credit table.

    A newer version of an order replaces all its credit rows, or deletes them if it produces none.
    """
    output = resolve_output_folder(spark, output, "conversion_attribution")
    conversions = MergedTable(spark, output, CONVERSIONS)
    credit = KeyedTable(spark, output, ORDER_CREDIT, row_id="session_id")

    def process_batch(batch_df: DataFrame, load: int) -> None:
        sessions, weights = read_tables(spark, source, SESSIONS, WEIGHTS)
        orders = CONVERSIONS.conform(conversions.merge(batch_df, load))
        user_sessions = filter_by_keys(sessions, orders, "user_id", "session_id")
        credit.replace(orders, rescore(user_sessions, orders, weights), load)

    run_batches(
        read_feed(spark, source, CONVERSION_FEED, output, pace),
        process_batch,
        output,
        pace,
    )
    return credit.read()


def stream_channel_report(
    spark: SparkSession, source: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the daily channel report incrementally, and return it with CPO and ROAS.

    The job bootstraps from the stored tables and applies all three feeds. After each micro-batch,
    the attribution and report tables match a full rebuild, including past dates, although only the
    affected orders are rescored. Rows missing a required value are quarantined.
    """
    output = resolve_output_folder(spark, output, "channel_report")
    live_report = _LiveReport(spark, source, output)
    if not live_report.report.exists():
        live_report.start()
    stream_df = read_feeds(spark, source, [feed for feed, _ in FEEDS], output, pace)
    run_batches(stream_df, live_report.update, output, pace)
    return with_ratios(REPORT.conform(live_report.report.read()))


class _LiveReport:
    """The streaming report's tables. Load 0 is the initial snapshot; ``report`` is written last."""

    def __init__(self, spark: SparkSession, source: str, output: str):
        self.spark = spark
        self.source = source
        self.output = output
        self.sessions = MergedTable(spark, output, SESSIONS, "user_id")
        self.costs = MergedTable(spark, output, COSTS)
        self.conversions = MergedTable(spark, output, CONVERSIONS, "user_id")
        self.attribution = KeyedTable(
            spark, output, LIVE_ATTRIBUTION, row_id="session_id", lookups=["conv_id"]
        )
        self.report = KeyedTable(spark, output, LIVE_REPORT)

    def start(self) -> None:
        def copy_inputs() -> None:
            for target in (self.sessions, self.costs, self.conversions):
                target.start_from(read_table(self.spark, self.source, target.table))

        def backfill_attribution() -> None:
            touches = attribute_touches(read_scored_history(self.spark, self.source))
            self.attribution.append(_to_live_attribution(touches), load=0)

        run_in_parallel(self.spark, copy_inputs, backfill_attribution)
        spend = _signed_spend(
            read_spend(self.spark, self.source).withColumn("sign", F.lit(1))
        )
        add_to_totals(
            self.report, union_by_name([spend, self.attribution.read()]), load=0
        )

    def update(self, batch_df: DataFrame, load: int) -> None:
        session_ids = _affected_session_ids(batch_df)
        sessions, costs, orders, _ = run_in_parallel(
            self.spark,
            lambda: self.sessions.merge(
                select_feed_rows(SESSION_FEED, batch_df), load, among=session_ids
            ),
            lambda: self.costs.merge(
                select_feed_rows(COST_FEED, batch_df), load, among=session_ids
            ),
            lambda: self.conversions.merge(
                select_feed_rows(CONVERSION_FEED, batch_df), load
            ),
            lambda: self._set_aside(batch_df, load),
        )
        credit_deltas = self._reattribute(sessions.where("is_newer"), orders, load)
        add_to_totals(
            self.report,
            union_by_name([credit_deltas, _spend_deltas(sessions, costs)]),
            load,
        )

    def _set_aside(self, batch_df: DataFrame, load: int) -> None:
        rejected_rows = union_by_name(
            incomplete_rows(batch_df.where(F.col("feed") == feed.name), table)
            for feed, table in FEEDS
        )
        quarantine(rejected_rows, self.output, f"deliveries/load={load}")

    def _reattribute(
        self, new_sessions: DataFrame, new_orders: DataFrame, load: int
    ) -> DataFrame:
        """Replace the attribution of the affected orders, and return the signed credit deltas."""
        changed_sessions = union_by_name(
            [new_sessions, new_sessions.select("previous.*")]
        )
        candidate_orders = checkpoint(
            self.conversions.read(matching=changed_sessions.select("user_id"))
        )
        orders = orders_to_rescore(candidate_orders, new_orders, changed_sessions)
        weights = read_table(self.spark, self.source, WEIGHTS)
        user_sessions = self.sessions.read(matching=orders.select("user_id"))
        new_credit = checkpoint(
            _to_live_attribution(rescore(user_sessions, orders, weights))
        )
        self.attribution.replace(orders, new_credit, load)
        old_credit = self.attribution.read(
            before=load, matching=orders.select("conv_id")
        )
        retractions = old_credit.selectExpr(
            *_GROUP_KEY_TYPES, "-ihc AS ihc", "-ihc_revenue AS ihc_revenue"
        )
        return union_by_name([retractions, new_credit])


def _to_live_attribution(touches: DataFrame) -> DataFrame:
    return LIVE_ATTRIBUTION.conform(touches.withColumn("date", F.col("event_date")))


def _signed_spend(signed_sessions: DataFrame) -> DataFrame:
    """Convert sessions with a ``cost`` column to spend deltas, negated where ``sign`` is -1."""
    return signed_sessions.selectExpr(
        "channel_name",
        "event_date AS date",
        "sign AS sessions",
        "if(cost IS NULL, 0, sign) AS costed_sessions",
        "sign * cost AS cost",
    )


def _affected_session_ids(batch_df: DataFrame) -> DataFrame:
    """Return the batch's distinct session IDs; a session or cost change needs both tables' rows."""
    return checkpoint(batch_df.select("session_id").distinct())


def _spend_deltas(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Return deltas that retract each session's previous spend and add its current spend.

    Both inputs must be merge results for the same set of session IDs.
    """

    def explode_versions(merge_result: DataFrame, table: Table) -> DataFrame:
        expr_template = "if(is_newer AND sign = 1, {0}, previous.{0}) AS {0}"
        return (
            merge_result.selectExpr("*", "explode(array(-1, 1)) AS sign")
            .selectExpr(*map(expr_template.format, table.columns), "sign")
            .where("session_id IS NOT NULL")
        )

    signed_sessions = explode_versions(sessions, SESSIONS).join(
        explode_versions(costs, COSTS), ["session_id", "sign"], "left"
    )
    return _signed_spend(signed_sessions)
