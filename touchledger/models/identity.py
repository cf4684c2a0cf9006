"""Identity resolution: link the user ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.components import connected_components
from touchledger.operators.groups import GroupedRows, overall
from touchledger.operators.reporting import corrected_ledger, daily_report, with_ratios
from touchledger.operators.skew import broadcast_or_salt, salted_lookup_join
from touchledger.schemas import INPUTS, SESSION_FEED, SESSIONS, SHARED_IDS, WEIGHTS
from touchledger.sources.inputs import read_table, read_tables
from touchledger.sources.stores import Source


def _read_session_user_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Read the ``(session_id, user_id)`` pairs from the sessions table and the session feed."""
    sessions, feed = read_tables(spark, source, SESSIONS, SESSION_FEED)
    id_cols = ["session_id", "user_id"]
    return sessions.select(*id_cols).union(feed.select(*id_cols).dropna().distinct())


def _resolve_aliases(pairs: DataFrame) -> DataFrame:
    """Map each alias ``user_id`` to ``person_id``, the smallest id in its connected component."""
    # Linking a session's ids to the smallest one connects them without generating all pairs.
    edges = GroupedRows.unordered(pairs, ["session_id"], "user_id").add(
        hub=overall.min("user_id")
    )
    return connected_components(edges.rows.select("user_id", "hub")).toDF(
        "user_id", "person_id"
    )


def identity_stitching(spark: SparkSession, source: Source) -> DataFrame:
    """Map every user id to a person: the group of ids connected through shared sessions.

    A session is redelivered under a second user id after a login, and these links can form chains
    of any length. ``person_id`` is the smallest id in the group and ``person_size`` is the number
    of ids. A placeholder id links many visitors and appears as one person with many ids.
    """
    pairs = _read_session_user_pairs(spark, source)
    aliases = _resolve_aliases(pairs)
    members = aliases.union(
        aliases.selectExpr("person_id AS user_id", "person_id").distinct()
    )
    people = (
        GroupedRows.unordered(members, ["person_id"], "user_id")
        .add(size=overall.count())
        .rows
    )
    return (
        pairs.select("user_id")
        .distinct()
        .join(people, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(person_id, user_id) AS person_id",
            "coalesce(size, 1) AS person_size",
        )
    )


def stitched_channel_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Build the corrected daily report with CPO and ROAS, stitching journeys across a person's ids.

    Pre-login sessions then receive credit for orders placed after the login. Ids listed in the
    ``shared_user_ids`` table (placeholders, crawlers, shared devices) keep their rows but are
    excluded from stitching.
    """
    sessions, costs, conversions, weights = read_tables(spark, source, *INPUTS, WEIGHTS)
    pairs = _read_session_user_pairs(spark, source)
    shared_ids = read_table(spark, source, SHARED_IDS)
    eligible_pairs = broadcast_or_salt(
        pairs, shared_ids, "user_id", "session_id", "left_anti"
    )
    aliases = _resolve_aliases(eligible_pairs)

    def stitch_ids(df: DataFrame, row_id_col: str) -> DataFrame:
        joined = salted_lookup_join(df, aliases, "user_id", row_id_col)
        return joined.withColumn("user_id", F.coalesce("person_id", "user_id")).drop(
            "person_id"
        )

    sessions = stitch_ids(sessions, "session_id")
    conversions = stitch_ids(conversions, "conv_id")
    return with_ratios(
        daily_report(corrected_ledger(sessions, costs, conversions, weights))
    )
