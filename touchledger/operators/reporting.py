"""Aggregate cost, credit and attributed revenue by channel and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.measures import ratio, total
from touchledger.operators.attribution import attribute_sessions
from touchledger.operators.groups import before, overall
from touchledger.operators.history import History, Profile
from touchledger.operators.skew import find_hot_keys_by_side, salted_lookup_join
from touchledger.schemas import PHASES

MEASURES = ("cost", "ihc", "ihc_revenue")
_DIMENSIONS = ("user_id", "channel_name", "event_date")


def join_session_costs(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Left join costs to sessions, leaving ``cost`` null for unmatched sessions."""
    return sessions.join(costs, "session_id", "left")


def totals_by(ledger: DataFrame, *group_cols: str | Column) -> DataFrame:
    return ledger.groupBy(*group_cols).agg(*map(total, MEASURES))


def daily_report(ledger: DataFrame) -> DataFrame:
    """Sum a ledger by channel and session date. Dates remain strings and are not validated."""
    return totals_by(ledger, "channel_name", F.col("event_date").alias("date"))


def with_ratios(report: DataFrame) -> DataFrame:
    """Add cost per order (``cpo``) and return on ad spend (``roas``)."""
    return report.withColumns(
        {"cpo": ratio("cost", "ihc"), "roas": ratio("ihc_revenue", "cost")}
    )


def ledger_from_attribution(
    sessions: DataFrame,
    costs: DataFrame,
    conversions: DataFrame,
    attribution: DataFrame,
    profile: Profile,
) -> DataFrame:
    """Build one row of report measures per session from a stored attribution table."""
    if profile is Profile.CORRECTED:
        revenues = conversions.select("conv_id", "revenue")
        credit = (
            salted_lookup_join(attribution, revenues, "conv_id", "session_id", "inner")
            .groupBy("session_id")
            .agg(total("ihc"), total("ihc * revenue", "ihc_revenue"))
        )
        return join_session_costs(sessions, costs).join(credit, "session_id", "left")

    credit = attribution.groupBy("session_id").agg(
        F.count("*").alias("journeys"), F.sum("ihc").alias("credit")
    )
    user_totals = conversions.groupBy("user_id").agg(
        F.count("*").alias("user_orders"), F.sum("revenue").alias("user_revenue")
    )
    enriched = salted_lookup_join(sessions, user_totals, "user_id", "session_id")
    return _apply_join_fanout(
        join_session_costs(enriched, costs).join(credit, "session_id", "left")
    )


def _apply_join_fanout(sessions: DataFrame) -> DataFrame:
    """Apply the as-coded join fan-out: a session counts once per journey and per user order.

    Multiplying by those counts gives the same sums as the join, whose row count would grow
    quadratically with a user's orders.
    """
    return sessions.selectExpr(
        "session_id",
        *_DIMENSIONS,
        "greatest(journeys, 1) * greatest(user_orders, 1) AS repeats",
        "cost * repeats AS cost",
        "credit * user_orders AS ihc",
        "credit * user_revenue AS ihc_revenue",
    )


def corrected_ledger(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame, weights: DataFrame
) -> DataFrame:
    """Build cost and credit entries by user, channel and date directly from the inputs.

    The two are unioned rather than joined, since downstream consumers only sum them.
    """
    history = History.of(sessions, conversions).with_weights(weights)
    timeline = history.timeline("channel_name", "score", "revenue")
    credit = attribute_sessions(timeline).selectExpr(
        "user_id",
        "channel_name",
        "string(date(moment)) AS event_date",
        "ihc",
        "ihc_revenue",
    )
    spend = join_session_costs(sessions, costs).select(*_DIMENSIONS, "cost")
    return spend.unionByName(credit, allowMissingColumns=True)


def as_coded_ledger(
    sessions: DataFrame, costs: DataFrame, conversions: DataFrame, weights: DataFrame
) -> DataFrame:
    """Compute each session's contribution to the as-coded report directly from the inputs.

    The timeline is ordered by time of day, and a session belongs to the journey of every preceding
    order. Rows with an invalid time are kept because they still count towards their user's totals.
    """
    profile = Profile.AS_CODED
    history = History(
        sessions.withColumn("event_at", profile.moment("event_date", "event_time")),
        conversions.withColumn("conv_at", profile.moment("conv_date", "conv_time")),
        *find_hot_keys_by_side([sessions, conversions], ["user_id"]),
        profile,
    )
    timeline = (
        history.with_costs(costs.withColumn("has_cost_row", F.lit(True)))
        .with_weights(weights)
        .timeline(
            "channel_name", "event_date", "score", "cost", "has_cost_row", "revenue"
        )
        .add(
            earlier_orders=before.count("NOT is_session AND moment IS NOT NULL"),
            user_orders=overall.count("NOT is_session"),
            user_revenue=overall.sum("revenue"),
        )
        .where("is_session")
        .derive(session_id="row_id", journeys="if(has_cost_row, earlier_orders, 0)")
        .derive(credit=f"double(score) / {len(PHASES)} * journeys")
    )
    return _apply_join_fanout(timeline.rows)
