"""Views of the batch's final and intermediate results, computed directly from the inputs.

These write nothing. Use them for ad hoc analysis and to trace a metric back to its sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators.attribution import attribute_sessions, attribute_touches
from touchledger.operators.history import History, Profile
from touchledger.operators.reporting import (
    MEASURES,
    as_coded_ledger,
    daily_report,
    with_ratios,
)
from touchledger.operators.scoring import MEAN_CREDIT
from touchledger.schemas import INPUTS, PHASES, WEIGHTS
from touchledger.sources.inputs import (
    read_ledger,
    read_scored_history,
    read_spend,
    read_tables,
)
from touchledger.sources.stores import Source

_TOUCH_COLUMNS = [
    "conv_id",
    "session_id",
    "channel_name",
    *[f"double({p}) AS {p}" for p in PHASES],
]
_SESSION_COLUMNS = ["session_id", "channel_name", "event_date AS date"]
_MEASURE_COLUMNS = [
    f"double(coalesce({measure}, 0)) AS {measure}" for measure in MEASURES
]


def channel_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return cost, credit, revenue, CPO and ROAS per channel and day under the as-coded rules."""
    return with_ratios(
        daily_report(as_coded_ledger(*read_tables(spark, source, *INPUTS, WEIGHTS)))
    )


def channel_metrics_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return cost, credit, revenue, CPO and ROAS per channel and day under the corrected rules."""
    return with_ratios(daily_report(read_ledger(spark, source)))


def score_breakdown(spark: SparkSession, source: Source) -> DataFrame:
    """Return each as-coded attribution row with the three phase credits that ``ihc`` averages."""
    sessions, costs, conversions, weights = read_tables(spark, source, *INPUTS, WEIGHTS)
    history = History.of(sessions, conversions, Profile.AS_CODED).with_costs(
        costs, "inner"
    )
    return (
        history.with_weights(weights)
        .touches()
        .selectExpr(*_TOUCH_COLUMNS, f"{MEAN_CREDIT} AS ihc")
    )


def score_breakdown_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return each corrected attribution row with its phase credits and journey totals."""
    return attribute_touches(read_scored_history(spark, source)).selectExpr(
        *_TOUCH_COLUMNS,
        "double(journey_score) AS journey_score",
        "journey_sessions",
        "ihc",
        "ihc_revenue",
    )


def session_contributions(spark: SparkSession, source: Source) -> DataFrame:
    """Return each session's contribution to the as-coded report and times counted (``repeats``)."""
    ledger = as_coded_ledger(*read_tables(spark, source, *INPUTS, WEIGHTS))
    return ledger.selectExpr(*_SESSION_COLUMNS, "repeats", *_MEASURE_COLUMNS)


def session_contributions_corrected(spark: SparkSession, source: Source) -> DataFrame:
    """Return each session's contribution to the corrected report, as a click value for bidding."""
    timeline = read_scored_history(spark, source).timeline("score", "revenue")
    credit = attribute_sessions(timeline).selectExpr(
        "row_id AS session_id", "ihc", "ihc_revenue"
    )
    sessions = read_spend(spark, source).join(credit, "session_id", "left")
    return sessions.selectExpr(*_SESSION_COLUMNS, *_MEASURE_COLUMNS)
