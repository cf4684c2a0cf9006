"""Redistribute phase credit from listed channels to other sessions in the same journey.

A direct visit implies that an earlier ad was effective, so its credit is reassigned.
Each phase has its own rule. Sessions from a listed channel are *donors*. Any other session is a
*receiver* if its own credit meets the rule's threshold. A donor splits its credit equally among
the receivers in the rule's direction and keeps it if there are none, so totals are preserved.
Sessions with null credit are ignored.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from touchledger.operators.groups import GroupedRows, after, before, overall
from touchledger.schemas import PHASES

EARLIER = "earlier_sessions_only"
ANY = "any_session"
LATER = "later_sessions_only"


def collect_phase_rules(rules: DataFrame) -> dict[str, Row]:
    """Collect the rules by phase. There are at most three rows, since ``phase`` is the key."""
    return {
        rule.phase: rule for rule in rules.where(F.col("phase").isin(*PHASES)).collect()
    }


def session_rule(rule: Column, channel_col: str) -> Column:
    """Evaluate a rule struct (``direction``, ``threshold``, ``labels``) for each session.

    No credit is redistributed if the rule has a null field or an unknown direction.
    """
    is_listed = F.array_contains(rule["labels"], F.col(channel_col))
    return F.when(
        rule["labels"].isNotNull(),
        F.struct(
            rule["direction"].isin(EARLIER, ANY).alias("backwards"),
            rule["direction"].isin(LATER, ANY).alias("forwards"),
            rule["threshold"].alias("threshold"),
            F.coalesce(is_listed, F.lit(False)).alias("listed"),
        ),
    )


def with_rules(journeys: GroupedRows, rules: dict[str, Row]) -> GroupedRows:
    """Add ``<phase>_rule`` columns, using the same stored rules for every journey."""
    rule_cols = {}
    for phase, rule in rules.items():
        rule_struct = F.struct(
            F.lit(rule.direction).alias("direction"),
            F.lit(rule.receive_threshold).alias("threshold"),
            F.lit(rule.redistribution_channel_labels)
            .cast("array<string>")
            .alias("labels"),
        )
        rule_cols[f"{phase}_rule"] = session_rule(rule_struct, "channel_name")
    return journeys.derive(**rule_cols)


def redistributed_credit_sql(phases: Collection[str]) -> str:
    """Return SQL that sums a session's three phase credits after ``phases`` are redistributed."""
    return f"({' + '.join(f'{phase}_after' if phase in phases else phase for phase in PHASES)})"


def redistribute(
    journeys: GroupedRows, phases: Collection[str] = PHASES
) -> GroupedRows:
    """Add ``<phase>_after`` to ordered journeys that have ``<phase>`` and ``<phase>_rule``.

    The first pass counts each donor's receivers and the second sums each receiver's portions,
    which avoids joining donors to receivers.
    """
    if not phases:
        return journeys

    def phase_exprs(name, template, aggregate=str):
        return {
            name.format(p=phase): aggregate(template.format(p=phase))
            for phase in phases
        }

    is_receiver = "coalesce(NOT {p}_rule.listed AND {p} >= {p}_rule.threshold, false)"
    receiver_count = "if({p}_rule.backwards, {p}_earlier, 0) + if({p}_rule.forwards, {p}_all - {p}_earlier, 0)"
    portion = (
        "if({p}_rule.listed, try_divide(double({p}), " + receiver_count + "), NULL)"
    )
    final_credit = """CASE WHEN {p}_portion IS NOT NULL THEN 0D
                      WHEN {p}_receives
                      THEN {p} + coalesce({p}_from_earlier, 0) + coalesce({p}_from_later, 0)
                      ELSE double({p}) END"""
    return (
        journeys.derive(**phase_exprs("{p}_receives", is_receiver))
        .add(
            **phase_exprs("{p}_earlier", "{p}_receives", before.count),
            **phase_exprs("{p}_all", "{p}_receives", overall.count),
        )
        .derive(**phase_exprs("{p}_portion", portion))
        .add(
            **phase_exprs(
                "{p}_from_earlier", "if({p}_rule.forwards, {p}_portion, 0)", before.sum
            ),
            **phase_exprs(
                "{p}_from_later", "if({p}_rule.backwards, {p}_portion, 0)", after.sum
            ),
        )
        .derive(**phase_exprs("{p}_after", final_credit))
    )
