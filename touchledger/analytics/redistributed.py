"""Apply the stored credit redistribution rules to the shop's own journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchledger.operators.attribution import attribute_touches
from touchledger.operators.redistribution import (
    ANY,
    EARLIER,
    LATER,
    collect_phase_rules,
    redistribute,
    with_rules,
)
from touchledger.operators.reporting import daily_report
from touchledger.operators.unions import union_by_name
from touchledger.schemas import RULES, Table
from touchledger.sources.inputs import read_scored_history, read_spend, read_table
from touchledger.sources.stores import Source

TRANSFERS = Table(
    "credit_transfers",
    {
        "conv_id": "string",
        "session_id": "string",
        "phase": "string",
        "credit_before": "double",
        "credit_after": "double",
    },
    key=("conv_id", "session_id", "phase"),
)


def _compute_credit_transfers(
    spark: SparkSession, source: Source, direction: str
) -> DataFrame:
    """Return each touch's credit before and after applying the phase rules with ``direction``."""
    rules = collect_phase_rules(read_table(spark, source, RULES))
    rules = {
        phase: rule for phase, rule in rules.items() if rule.direction == direction
    }
    if not rules:
        return TRANSFERS.empty(spark)
    journeys = with_rules(read_scored_history(spark, source).ordered_journeys(), rules)
    stack_args = ", ".join(
        f"'{phase}', double({phase}), {phase}_after" for phase in rules
    )
    return redistribute(journeys, rules).rows.selectExpr(
        "conv_id",
        "session_id",
        f"stack({len(rules)}, {stack_args}) AS (phase, credit_before, credit_after)",
    )


def redistribute_earlier(spark: SparkSession, source: Source) -> DataFrame:
    """Return phase credit before and after redistribution to earlier sessions."""
    return _compute_credit_transfers(spark, source, EARLIER)


def redistribute_any(spark: SparkSession, source: Source) -> DataFrame:
    """Return phase credit before and after redistribution to any other session in the journey."""
    return _compute_credit_transfers(spark, source, ANY)


def redistribute_later(spark: SparkSession, source: Source) -> DataFrame:
    """Return phase credit before and after redistribution to later sessions."""
    return _compute_credit_transfers(spark, source, LATER)


def channel_report_redistributed(spark: SparkSession, source: Source) -> DataFrame:
    """Build the corrected daily channel report, applying all rules before attributing orders."""
    rules = collect_phase_rules(read_table(spark, source, RULES))
    touches = attribute_touches(read_scored_history(spark, source), rules)
    credit = touches.select("channel_name", "event_date", "ihc", "ihc_revenue")
    return daily_report(union_by_name([read_spend(spark, source), credit]))
