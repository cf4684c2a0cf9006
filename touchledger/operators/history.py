"""Timestamped user sessions and orders, exposed to the jobs through two views.

*Touches* have one row per (order, journey session) pair. Jobs use them when their output has that
grain. The *timeline* has one row per session and one per order. A journey is the part of a user's
timeline before the order, so journey totals are running aggregates over the timeline, and the cost
stays linear regardless of how many orders a user has.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.evaluation import computed_once
from touchledger.functions.times import parse_time_of_day, parse_date_and_time
from touchledger.operators.groups import GroupedRows
from touchledger.operators.scoring import with_scores
from touchledger.operators.skew import (
    HotKeys,
    find_hot_keys_by_side,
    is_broadcastable,
    split_by_bloom_filter,
)

# Orders sort before sessions in the same second, which are not part of their journeys.
TIMELINE_ORDER = ("moment", "is_session", "row_id")


class Profile(StrEnum):
    """The two rule sets supported by the batch pipeline.

    Use ``CORRECTED`` for reporting: a journey is the user's sessions before the order, its credit
    sums to 1, and each cost is counted once.

    ``AS_CODED`` reproduces legacy figures for backward compatibility: a journey is the user's
    sessions with a cost row at or after the order's time of day, on any date; credit is not
    normalized; and costs are duplicated for each journey and each order of the user.
    """

    AS_CODED = "as_coded"
    CORRECTED = "corrected"

    def moment(self, date_col: str, time_col: str) -> Column:
        """Parse a row's event time under this profile; null if it cannot be parsed."""
        return (
            parse_time_of_day(time_col)
            if self is Profile.AS_CODED
            else parse_date_and_time(date_col, time_col)
        )

    @property
    def in_journey(self) -> str:
        return (
            "event_at >= conv_at" if self is Profile.AS_CODED else "event_at < conv_at"
        )


def timestamped_sessions(
    sessions: DataFrame, profile: Profile = Profile.CORRECTED
) -> DataFrame:
    """Add ``event_at`` to sessions, dropping rows where it cannot be parsed."""
    return _with_valid_timestamp(
        sessions, "event_at", profile.moment("event_date", "event_time")
    )


def timestamped_orders(
    conversions: DataFrame, profile: Profile = Profile.CORRECTED
) -> DataFrame:
    """Add ``conv_at`` to conversions, dropping rows where it cannot be parsed."""
    return _with_valid_timestamp(
        conversions, "conv_at", profile.moment("conv_date", "conv_time")
    )


def _with_valid_timestamp(df: DataFrame, name: str, timestamp: Column) -> DataFrame:
    return df.withColumn(name, computed_once(timestamp)).where(f"{name} IS NOT NULL")


@dataclass(frozen=True)
class History:
    """Sessions with ``event_at``, orders with ``conv_at``, and the hot ``user_id`` keys of each.

    ``of_buyers`` means the sessions are prefiltered for these orders, so no Bloom filter is needed.
    """

    sessions: DataFrame
    orders: DataFrame
    hot_visitors: HotKeys
    hot_buyers: HotKeys
    profile: Profile = Profile.CORRECTED
    of_buyers: bool = False

    @classmethod
    def of(
        cls,
        sessions: DataFrame,
        conversions: DataFrame,
        profile: Profile = Profile.CORRECTED,
        of_buyers: bool = False,
    ) -> History:
        """Build a history from raw rows, dropping those with invalid date or time strings."""
        hot_keys = find_hot_keys_by_side([sessions, conversions], ["user_id"])
        timestamped = timestamped_sessions(sessions, profile), timestamped_orders(
            conversions, profile
        )
        return cls(*timestamped, *hot_keys, profile, of_buyers)

    @classmethod
    def of_timed(cls, sessions: DataFrame, orders: DataFrame) -> History:
        """Build a history from rows that already have ``event_at`` and ``conv_at``."""
        return cls(
            sessions, orders, *find_hot_keys_by_side([sessions, orders], ["user_id"])
        )

    @property
    def hot_users(self) -> HotKeys:
        return self.hot_visitors | self.hot_buyers

    def with_sessions(self, sessions: DataFrame) -> History:
        """Return a copy of this history with the given enriched or compacted sessions."""
        return replace(self, sessions=sessions)

    def with_weights(self, weights: DataFrame) -> History:
        """Add phase credits and ``score`` to the sessions."""
        return self.with_sessions(with_scores(self.sessions, weights))

    def with_costs(self, costs: DataFrame, how: str = "left") -> History:
        """Join ``cost`` onto the sessions."""
        return self.with_sessions(self.sessions.join(costs, "session_id", how))

    def first_contacts(self) -> History:
        """Reduce the sessions to the first touch per user and channel.

        A channel is in a journey if and only if its first touch is. The channel name is used as
        the session ID.
        """
        first_touches = self.sessions.groupBy("user_id", "channel_name").agg(
            F.min("event_at").alias("event_at")
        )
        return self.with_sessions(
            first_touches.withColumn("session_id", F.col("channel_name"))
        )

    def touches(self) -> DataFrame:
        """Join each order to the sessions in its journey, keeping the columns of both.

        If a user is a hot key on one side, that side is salted and the other replicated. A user who
        is hot on both sides is distributed across every combination of the two salts.
        """
        sessions = self.sessions
        orders = self.orders
        join_keys = ["user_id"]
        if self.hot_visitors:
            sessions = self.hot_visitors.salted(sessions, "_session_salt", "session_id")
            orders = self.hot_visitors.repeated(orders, "_session_salt")
            join_keys.append("_session_salt")
        if self.hot_buyers:
            sessions = self.hot_buyers.repeated(sessions, "_order_salt")
            orders = self.hot_buyers.salted(orders, "_order_salt", "conv_id")
            join_keys.append("_order_salt")
        return (
            sessions.join(orders, join_keys)
            .where(self.profile.in_journey)
            .drop(*join_keys[1:])
        )

    def journeys(self) -> GroupedRows:
        """Group the touches by order for journey-level aggregates."""
        history = self._of_likely_buyers()
        hot_keys = self.hot_visitors
        if not hot_keys:
            return GroupedRows.unordered(
                history.touches(), ["conv_id"], "session_id", hot_keys
            )
        skewed, non_skewed = (
            replace(self, sessions=sessions, orders=orders)
            for sessions, orders in zip(
                hot_keys.split(history.sessions), hot_keys.split(self.orders)
            )
        )
        non_skewed_df = replace(
            non_skewed, hot_visitors=HotKeys(hot_keys.columns, {})
        ).touches()
        return GroupedRows.of_parts(
            skewed.touches(), non_skewed_df, ["conv_id"], "session_id", hot_keys
        )

    def ordered_journeys(self) -> GroupedRows:
        """Group the touches by order, sorted by event time and then session ID."""
        touches = self._of_likely_buyers().touches()
        order_by = ["event_at", "session_id"]
        return GroupedRows.ordered(touches, ["conv_id"], order_by, self.hot_visitors)

    def _of_likely_buyers(self) -> History:
        """Drop most non-buyers' sessions with a Bloom filter if the join requires a shuffle."""
        if self.of_buyers or is_broadcastable(self.orders):
            return self
        return self.with_sessions(
            split_by_bloom_filter(self.sessions, self.orders.select("user_id"))[0]
        )

    def events(self, *columns: str) -> DataFrame:
        """Union sessions and orders; ``columns`` missing from either side are filled with null."""
        sessions = self.sessions.selectExpr(
            "*", "event_at AS moment", "true AS is_session", "session_id AS row_id"
        )
        orders = self.orders.selectExpr(
            "*", "conv_at AS moment", "false AS is_session", "conv_id AS row_id"
        )
        events = sessions.unionByName(orders, allowMissingColumns=True)
        return events.selectExpr("user_id", *TIMELINE_ORDER, *columns)

    def timeline(self, *columns: str) -> GroupedRows:
        """Group the events by user, sorted by event time."""
        return GroupedRows.ordered(
            self.events(*columns), ["user_id"], TIMELINE_ORDER, self.hot_users
        )
