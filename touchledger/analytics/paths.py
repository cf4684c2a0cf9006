"""Conversion path analysis: journey length, channel sequences and channel co-occurrence.

All metrics are computed on the timeline, without collecting each journey into an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.functions.measures import money_total
from touchledger.functions.times import seconds_between
from touchledger.operators.groups import before
from touchledger.operators.skew import salted_lookup_join
from touchledger.operators.timelines import with_first_contacts, with_later_orders
from touchledger.sources.inputs import read_history
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint

PATH_SEPARATOR = " > "

_STEPS_PER_RUN = 10_000


def journey_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each non-empty journey: size, first and last touch, duration and longest gap."""
    timeline = read_history(spark, source).timeline(
        "channel_name", "event_at", "revenue"
    )
    return (
        with_first_contacts(with_later_orders(timeline))
        .add(
            sessions=before.count("is_session"),
            channels=before.count("is_first_contact"),
            first=before.min(
                "if(is_first_contact, struct(moment, row_id, channel_name), NULL)"
            ),
            last_channel=before.nearest("channel_name"),
            last_at=before.max("event_at"),
        )
        .derive(gap=seconds_between("last_at", "event_at"))
        .add(longest_gap_seconds=before.max("gap"))
        .rows.where("NOT is_session AND sessions > 0")
        .select(
            F.col("row_id").alias("conv_id"),
            "user_id",
            "sessions",
            "channels",
            F.col("first.channel_name").alias("first_channel"),
            "last_channel",
            F.col("first.moment").alias("first_at"),
            "last_at",
            seconds_between("first.moment", "moment").alias("seconds_to_convert"),
            "longest_gap_seconds",
        )
    )


def top_conversion_paths(
    spark: SparkSession, source: Source, top_n: int = 100
) -> DataFrame:
    """Return the most frequent conversion paths, collapsing consecutive duplicate channels.

    Ties are broken by highest revenue, then smallest order id. Journeys are grouped by a running
    128-bit fingerprint of their path, and path strings are built only for the ``top_n`` results.
    """
    events = checkpoint(_path_steps(spark, source))
    orders = events.where("NOT is_session AND length > 0")
    sort_keys = [F.desc("conversions"), F.desc("revenue"), "example.row_id"]
    top_paths = checkpoint(
        orders.groupBy("length", "fingerprint_0", "fingerprint_1")
        .agg(
            F.count("*").alias("conversions"),
            money_total("revenue"),
            F.min(F.struct("row_id", "user_id")).alias("example"),
        )
        .orderBy(*sort_keys)
        .limit(top_n)
        .withColumn("path_rank", F.row_number().over(Window.orderBy(*sort_keys)))
    )

    def concat_path(sort_col: str, value_col: str):
        sorted_steps = F.sort_array(F.collect_list(F.struct(sort_col, value_col)))
        return F.array_join(sorted_steps[value_col], PATH_SEPARATOR).alias("path")

    examples = top_paths.selectExpr(
        "path_rank", "example.user_id", "length AS path_length"
    )
    path_strings = (
        events.where("is_session")
        .join(F.broadcast(examples.limit(top_n)), "user_id")
        .where("length < path_length")
        .groupBy("path_rank", F.expr(f"length div {_STEPS_PER_RUN} AS run"))
        .agg(concat_path("length", "channel_name"))
        .groupBy("path_rank")
        .agg(concat_path("run", "path"))
    )
    share = F.col("conversions") / orders.agg(F.count("*")).scalar()
    return path_strings.join(top_paths, "path_rank").select(
        "path_rank", "path", "conversions", "revenue", share.alias("share")
    )


def _path_steps(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders and channel changes with the ``length`` and fingerprint of the preceding path.

    The fingerprint is the XOR of the hashes of each (position, segment) pair. Channel names that
    contain the separator are also split on it, so two paths match exactly when their strings do.
    """
    fingerprint_aggs = {
        f"fingerprint_{seed}": before.xor(
            f"""reduce(transform(parts, (part, index) -> xxhash64({seed}, length + index, part)),
                       0L, (a, b) -> a ^ b)"""
        )
        for seed in (0, 1)
    }
    timeline = read_history(spark, source).timeline("channel_name", "revenue")
    return (
        with_later_orders(timeline)
        .add(previous=before.nearest("channel_name"))
        .where("NOT is_session OR NOT channel_name <=> previous")
        .derive(parts=f"split(' ' || channel_name || ' ', '{PATH_SEPARATOR.strip()}')")
        .add(length=before.sum("array_size(parts)"))
        .derive(length="coalesce(length, 0)")
        .add(**fingerprint_aggs)
        .rows.select(
            "user_id",
            "is_session",
            "row_id",
            "channel_name",
            "revenue",
            "length",
            *fingerprint_aggs,
        )
    )


def channel_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count journey starts, channel-to-channel transitions and journey ends by channel.

    ``from_channel`` is an empty string for starts, as is ``to_channel`` for ends. ``share`` is
    relative to all starts for a start, and otherwise to all transitions out of ``from_channel``.
    """
    timeline = read_history(spark, source).timeline("channel_name", "revenue")
    kind_sql = "CASE WHEN NOT is_session THEN 'end' WHEN previous IS NULL THEN 'start' ELSE 'step' END"
    origin_window = Window.partitionBy(F.col("kind") == "start", "from_channel")
    return (
        with_later_orders(timeline)
        .add(previous=before.nearest("channel_name"))
        .rows.where("is_session OR previous IS NOT NULL")
        .groupBy(
            F.expr(f"{kind_sql} AS kind"),
            F.expr("coalesce(previous, '') AS from_channel"),
            F.expr("coalesce(channel_name, '') AS to_channel"),
        )
        .agg(F.expr("sum(if(is_session, later_orders, 1)) AS moves"))
        .withColumn("share", F.col("moves") / F.sum("moves").over(origin_window))
    )


def assisted_conversions(spark: SparkSession, source: Source) -> DataFrame:
    """Count last-touch (``closed``) and assisted conversions per channel.

    Revenue is the full order value. ``alone`` counts single-channel journeys.
    """
    timeline = read_history(spark, source).timeline("channel_name", "revenue")
    return (
        with_first_contacts(with_later_orders(timeline))
        .add(
            closer=before.nearest("channel_name"),
            channels=before.count("is_first_contact"),
        )
        .rows.where("is_first_contact OR (NOT is_session AND channels > 0)")
        .groupBy(F.coalesce("channel_name", "closer").alias("channel_name"))
        .agg(
            F.expr("count_if(NOT is_session) AS closed"),
            F.expr("sum(if(is_session, later_orders, -1)) AS assisted"),
            F.expr("count_if(NOT is_session AND channels = 1) AS alone"),
            money_total("revenue", "closed_revenue"),
            money_total("if(is_session, later_revenue, -revenue)", "assisted_revenue"),
        )
        .withColumn("assist_ratio", F.try_divide("assisted", "closed"))
    )


def channel_pair_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Compute channel pair co-occurrence in journeys; ``lift`` above 1 means more than by chance.

    A pair occurs in all of a user's journeys after the later of its two first contacts, so pairs
    are generated once per user rather than once per session or journey.
    """
    history = read_history(spark, source)
    timeline = with_later_orders(history.timeline("channel_name", "revenue"))
    first_contacts = checkpoint(
        with_first_contacts(timeline)
        .where("is_first_contact")
        .add(place=before.count())
        .rows.select(
            "user_id", "channel_name", "place", "later_orders", "later_revenue"
        )
    )
    other_contacts = first_contacts.selectExpr(
        "user_id", "channel_name AS other", "place AS other_place"
    )
    pairs = (
        salted_lookup_join(
            first_contacts,
            other_contacts,
            "user_id",
            "place",
            "inner",
            history.hot_visitors,
        )
        .where("other_place < place")
        .groupBy(
            F.least("channel_name", "other").alias("channel_a"),
            F.greatest("channel_name", "other").alias("channel_b"),
        )
        .agg(
            F.sum("later_orders").alias("journeys"),
            money_total("later_revenue", "revenue"),
        )
    )
    channel_totals = first_contacts.groupBy("channel_name").agg(F.sum("later_orders"))
    total_journeys = (
        first_contacts.where("place = 0").agg(F.sum("later_orders")).scalar()
    )
    return (
        pairs.join(channel_totals.toDF("channel_a", "journeys_a"), "channel_a")
        .join(channel_totals.toDF("channel_b", "journeys_b"), "channel_b")
        .select(
            "channel_a", "channel_b", "journeys", "journeys_a", "journeys_b", "revenue"
        )
        .withColumn(
            "lift", F.expr("journeys / journeys_a / journeys_b") * total_journeys
        )
    )
