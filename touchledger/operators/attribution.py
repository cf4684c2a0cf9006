"""Multi-touch attribution of each order to the sessions in its journey.

A session's share is its score divided by the journey's total, or an equal share if the total is 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from touchledger.operators.groups import GroupedRows, after, before, overall
from touchledger.operators.history import History, Profile
from touchledger.operators.redistribution import (
    redistributed_credit_sql,
    redistribute,
    with_rules,
)
from touchledger.operators.scoring import MEAN_CREDIT, with_scores
from touchledger.operators.skew import find_hot_keys, salted_lookup_join
from touchledger.operators.timelines import with_later_orders
from touchledger.operators.unions import union_by_name
from touchledger.schemas import ATTRIBUTION, PHASES
from touchledger.workspace import checkpoint

# Order metrics to attribute: output column name -> SQL expression over the order row.
ORDER_VALUES = {"ihc": "1", "ihc_revenue": "revenue"}


def journey_share_sql(score: str = "score") -> str:
    """Return SQL for a session's share. Requires ``journey_score`` and ``journey_sessions``."""
    return f"if(journey_score = 0, 1 / journey_sessions, double({score}) / double(journey_score))"


def with_shares(
    journeys: GroupedRows, rules: dict[str, Row] | None = None
) -> DataFrame:
    """Add ``ihc`` to scored sessions grouped by journey, normalized to sum to 1 per journey.

    With ``rules``, the journeys must be ordered, and credit is redistributed first. Redistribution
    preserves each journey's total, so the exact original total remains the denominator.
    """
    journeys = journeys.add(
        journey_score=overall.sum("score"), journey_sessions=overall.count()
    )
    if not rules:
        return journeys.derive(ihc=journey_share_sql()).rows
    redistributed = redistribute(with_rules(journeys, rules), rules)
    return redistributed.derive(
        ihc=journey_share_sql(f"coalesce({redistributed_credit_sql(rules)}, 0)")
    ).rows


def attribute_touches(
    history: History, rules: dict[str, Row] | None = None
) -> DataFrame:
    """Return the touches of a weighted history with their ``ihc`` and ``ihc_revenue``."""
    journeys = history.ordered_journeys() if rules else history.journeys()
    return with_shares(journeys, rules).selectExpr("*", "ihc * revenue AS ihc_revenue")


def score_journeys(
    journeys: DataFrame,
    weights: DataFrame,
    profile: Profile,
    rules: dict[str, Row] | None = None,
) -> DataFrame:
    """Build the attribution table for exported journeys, applying any redistribution ``rules``.

    Under ``AS_CODED``, ``ihc`` is the mean of a session's phase credits: it can exceed 1 and is
    null for a channel without weights. Under ``CORRECTED``, it is the session's journey share.
    """
    renames = {"conversion_id": "conv_id", "channel_label": "channel_name"}
    journeys = journeys.withColumnsRenamed(renames)
    scored = with_scores(journeys, weights)
    if profile is Profile.AS_CODED and not rules:
        return scored.selectExpr("conv_id", "session_id", f"{MEAN_CREDIT} AS ihc")

    hot_keys = find_hot_keys(journeys, "conv_id")
    if rules:
        grouped = GroupedRows.ordered(
            scored, ["conv_id"], ["timestamp", "session_id"], hot_keys
        )
    else:
        grouped = GroupedRows.unordered(scored, ["conv_id"], "session_id", hot_keys)
    if profile is Profile.CORRECTED:
        return with_shares(grouped, rules).select(*ATTRIBUTION.columns)
    redistributed = redistribute(with_rules(grouped, rules), rules).rows
    return redistributed.selectExpr(
        "conv_id",
        "session_id",
        f"{redistributed_credit_sql(rules)} / {len(PHASES)} ihc",
    )


def credit_rates_sql(metrics: Mapping[str, str]) -> dict[str, str]:
    """Return SQL for an order's credit per score point, or per session if its journey scores 0."""
    rates = {}
    for name, expr in metrics.items():
        rates[f"{name}_per_point"] = (
            f"if(NOT is_session AND journey_score != 0, double({expr}) / journey_score, NULL)"
        )
        rates[f"{name}_per_session"] = (
            "if(NOT is_session AND journey_score = 0 AND journey_sessions > 0,"
            f" double({expr}) / journey_sessions, NULL)"
        )
    return rates


def attributed_credit_sql(
    metric_names: Iterable[str], sessions: str = "1"
) -> dict[str, str]:
    """Return SQL that applies the credit rates to a row's ``score`` and ``sessions`` count."""
    template = "coalesce(score * {0}_per_point, 0) + coalesce({1} * {0}_per_session, 0)"
    return {name: template.format(name, sessions) for name in metric_names}


def with_running_totals(timeline: GroupedRows, sessions: str = "1") -> GroupedRows:
    """Add ``journey_score`` and ``journey_sessions`` to each order in a timeline."""
    return timeline.add(
        journey_score=before.sum("score"),
        journey_sessions=before.sum(f"if(is_session, {sessions}, 0)"),
    )


def attribute_sessions(
    timeline: GroupedRows,
    metrics: Mapping[str, str] = ORDER_VALUES,
    sessions: str = "1",
) -> DataFrame:
    """Return a scored timeline's sessions with their shares of ``metrics`` across all journeys.

    A forward pass totals each order's journey, which determines its credit rate. A backward pass
    sums the rates of the orders after each session. This avoids joining sessions to orders.
    """
    rates = {name: after.sum(rate) for name, rate in credit_rates_sql(metrics).items()}
    session_rates = (
        with_running_totals(timeline, sessions).add(**rates).where("is_session")
    )
    return session_rates.derive(**attributed_credit_sql(metrics, sessions)).rows


def credit_by_days(history: History) -> DataFrame:
    """Return credit entries by ``channel_name``, session ``day`` and ``order_day``.

    Same-day credit is computed with windows over the timeline. For the rest, each user's daily
    session aggregates are joined to their later daily order aggregates, so the join size is bounded
    by the number of days rather than the number of sessions and orders.
    """
    timeline = history.timeline(
        "channel_name", "score", "revenue", "date(moment) AS day"
    )
    rates = credit_rates_sql(ORDER_VALUES)
    daily_totals = checkpoint(
        with_running_totals(with_later_orders(timeline))
        .derive(**{f"own_{name}": rate for name, rate in rates.items()})
        .add("day", **{name: after.sum(f"own_{name}") for name in rates})
        .derive(**attributed_credit_sql(ORDER_VALUES))
        .rows.groupBy("user_id", "day", "is_session", "channel_name")
        .agg(
            F.count("*").alias("sessions"),
            F.expr(
                "any(coalesce(ihc_per_point, ihc_per_session) IS NOT NULL) AS ordered_that_day"
            ),
            *[F.sum(name).alias(name) for name in ("score", *ORDER_VALUES)],
            *[F.sum(f"own_{name}").alias(name) for name in rates],
        )
    )
    session_days = daily_totals.where("is_session").drop(*rates)
    order_days = daily_totals.where("NOT is_session").selectExpr(
        "user_id", "day AS order_day", *rates
    )
    credit_cols = {
        name: F.expr(expr)
        for name, expr in attributed_credit_sql(ORDER_VALUES, "sessions").items()
    }

    same_day = session_days.where("ordered_that_day").withColumn(
        "order_day", F.col("day")
    )
    later_days = (
        salted_lookup_join(
            session_days, order_days, "user_id", "day", "inner", history.hot_buyers
        )
        .where("order_day > day")
        .withColumns(credit_cols)
    )
    return union_by_name([same_day, later_days]).select(
        "channel_name", "day", "order_day", *ORDER_VALUES
    )
