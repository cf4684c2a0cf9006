"""Alternative attribution models, for comparison with the current weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.measures import total
from touchledger.functions.times import WEEK, seconds_between
from touchledger.operators.attribution import (
    attribute_sessions,
    attributed_credit_sql,
    credit_rates_sql,
    journey_share_sql,
    with_running_totals,
)
from touchledger.operators.groups import Aggregate, GroupedRows, after, overall
from touchledger.operators.history import TIMELINE_ORDER
from touchledger.operators.scoring import with_phase_credits
from touchledger.operators.skew import broadcast_if_small
from touchledger.operators.timelines import compact_timeline, with_later_orders
from touchledger.schemas import FLAGS, PHASES, WEIGHT_FILES
from touchledger.sources.deliveries import (
    accepted_weights,
    split_file_lines,
    validate_weight_files,
)
from touchledger.sources.inputs import read_history, read_scored_history, read_table
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint

_ORDERS_AND_REVENUE = {"orders": "1", "revenue": "revenue"}

_MIDDLE_TOUCH_CREDIT = (
    "if(journey_sessions < 3, 1 / journey_sessions, 0.2D / (journey_sessions - 2))"
)
_END_TOUCH_BONUS = f"if(journey_sessions < 3, 0, 0.4D - {_MIDDLE_TOUCH_CREDIT})"

# Per model: the base share for every session in a journey, plus first- and last-touch bonuses.
HEURISTIC_MODELS = {
    "first_touch": {"every": "0D", "first": "1D", "last": "0D"},
    "last_touch": {"every": "0D", "first": "0D", "last": "1D"},
    "linear": {"every": "1 / journey_sessions", "first": "0D", "last": "0D"},
    "position_based": {
        "every": _MIDDLE_TOUCH_CREDIT,
        "first": _END_TOUCH_BONUS,
        "last": _END_TOUCH_BONUS,
    },
}


def channel_phase_credit(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each channel's credit by phase: initializer, holder and closer.

    A session's raw phase credits count once per journey that contains it, and are null for channels
    without weights. ``main_phase`` is the phase with the most credit; ties go to the earlier phase.
    """
    max_credit_sql = f"greatest({', '.join(PHASES)})"
    no_credit_sql = " AND ".join(f"{phase} = 0" for phase in PHASES)
    when_clauses = " ".join(
        f"WHEN {phase} = {max_credit_sql} THEN '{phase}'" for phase in PHASES
    )
    timeline = read_scored_history(spark, source).timeline(
        "channel_name", "revenue", *PHASES
    )
    return (
        with_later_orders(timeline)
        .rows.where("is_session")
        .groupBy("channel_name")
        .agg(
            F.sum("later_orders").alias("touches"),
            *[
                F.expr(f"double(sum({phase} * later_orders)) AS {phase}")
                for phase in PHASES
            ],
        )
        .withColumn(
            "main_phase",
            F.expr(f"CASE WHEN {no_credit_sql} THEN NULL {when_clauses} END"),
        )
    )


def attribution_model_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare orders and revenue per channel under the weighted ``ihc`` model and four heuristics.

    The heuristics are first_touch, last_touch, linear and position_based. For journeys with three
    or more sessions, position_based assigns 40% each to the first and last touch and splits 20%
    across the rest. All models produce the same totals.

    A session belongs to the journeys of all the user's later orders. It is their first touch if it
    is the user's first session, and the last touch of orders placed before the user's next session.
    """

    def build_credit_aggs(touch_type: str) -> dict[str, Aggregate]:
        return {
            f"{model}_{name}_{touch_type}": after.sum(
                f"if(is_session, 0, {shares[touch_type]} * {value})"
            )
            for model, shares in HEURISTIC_MODELS.items()
            for name, value in _ORDERS_AND_REVENUE.items()
        }

    def session_credit_sql(prefix: str) -> str:
        return f"{prefix}_every + if(position = 1, {prefix}_first, 0) + coalesce({prefix}_last, 0)"

    exprs_by_model = {
        m: [session_credit_sql(f"{m}_{name}") for name in _ORDERS_AND_REVENUE]
        for m in HEURISTIC_MODELS
    }
    exprs_by_model["ihc"] = attributed_credit_sql(_ORDERS_AND_REVENUE).values()
    stack_args = ", ".join(
        f"'{model}', {', '.join(exprs)}" for model, exprs in exprs_by_model.items()
    )
    rate_aggs = {
        name: after.sum(rate)
        for name, rate in credit_rates_sql(_ORDERS_AND_REVENUE).items()
    }

    timeline = read_scored_history(spark, source).timeline(
        "channel_name", "score", "revenue"
    )
    return (
        with_running_totals(with_later_orders(timeline))
        .derive(position="coalesce(journey_sessions, 0) + int(is_session)")
        .where("position > 0")
        .add(**rate_aggs, **build_credit_aggs("every"), **build_credit_aggs("first"))
        .add("position", **build_credit_aggs("last"))
        .rows.where("is_session")
        .selectExpr(
            "channel_name",
            f"stack({len(exprs_by_model)}, {stack_args}) AS (model, orders, revenue)",
        )
        .groupBy("model", "channel_name")
        .agg(*map(total, _ORDERS_AND_REVENUE))
    )


def time_decay_attribution(
    spark: SparkSession, source: Source, half_life_seconds: int = WEEK
) -> DataFrame:
    """Attribute each order to its sessions using exponential time decay.

    Weights use ages relative to the journey's latest session. This gives the same shares and
    prevents all the weights of a very old journey from underflowing to 0.
    """
    return (
        read_history(spark, source)
        .journeys()
        .derive(age_seconds=seconds_between("event_at", "conv_at"))
        .add(least_age=overall.min("age_seconds"))
        .derive(weight=f"pow(0.5, (age_seconds - least_age) / {half_life_seconds})")
        .add(journey_weight=overall.sum("weight"))
        .derive(credit="weight / journey_weight")
        .rows.selectExpr(
            "conv_id",
            "session_id",
            "age_seconds",
            "credit",
            "credit * revenue AS revenue",
        )
    )


def exclusive_journey_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each session only to the user's next order, so journeys do not overlap.

    When several orders fall in the same second, the sessions go to the one with the smallest id.
    """
    return (
        read_scored_history(spark, source)
        .timeline("score", "revenue")
        .add(
            conv_id=after.nearest("if(is_session, NULL, row_id)"),
            order_revenue=after.nearest("revenue"),
        )
        .where("is_session AND conv_id IS NOT NULL")
        .add(
            "conv_id",
            journey_score=overall.sum("score"),
            journey_sessions=overall.count(),
        )
        .derive(ihc=journey_share_sql())
        .rows.selectExpr(
            "row_id AS session_id",
            "conv_id",
            "ihc",
            "ihc * order_revenue AS ihc_revenue",
        )
    )


def shapley_attribution(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each channel's exact Shapley value for orders and revenue.

    A coalition's value is the total of the journeys that use only its channels. This game is a sum
    of one unanimity game per journey, so each journey is split equally among its distinct channels
    without enumerating coalitions. A channel's first session represents it in all later journeys.
    """
    history = read_history(spark, source)
    first_contacts = history.first_contacts().timeline(
        "channel_name", "revenue", "0 AS score"
    )
    return (
        attribute_sessions(first_contacts, _ORDERS_AND_REVENUE)
        .where("orders > 0")
        .groupBy("channel_name")
        .agg(*map(total, _ORDERS_AND_REVENUE))
    )


def weights_what_if(spark: SparkSession, source: Source) -> DataFrame:
    """Simulate credit and revenue per channel for each valid proposed weights file.

    Scores are linear in the flags, so the timeline is pre-aggregated to flag totals once and only
    the aggregated rows are replicated for each version.
    """
    lines = split_file_lines(read_table(spark, source, WEIGHT_FILES))
    validation_results = checkpoint(validate_weight_files(lines))
    weights = checkpoint(accepted_weights(lines, validation_results))
    weights = broadcast_if_small(weights.withColumnRenamed("channel", "channel_name"))
    valid_versions = (
        validation_results.where("reason IS NULL")
        .agg(F.collect_list("version_id"))
        .scalar()
    )

    history = read_history(spark, source)
    events = compact_timeline(history, *FLAGS).withColumn(
        "version_id", F.explode(valid_versions)
    )
    scored_events = with_phase_credits(
        events.join(weights, ["version_id", "channel_name"], "left")
    )
    partition_keys = ["user_id", "version_id"]
    timelines = GroupedRows.ordered(
        scored_events, partition_keys, TIMELINE_ORDER, history.hot_buyers
    )
    return (
        attribute_sessions(timelines, sessions="sessions")
        .groupBy("version_id", "channel_name")
        .agg(total("ihc"), total("ihc_revenue"))
    )
