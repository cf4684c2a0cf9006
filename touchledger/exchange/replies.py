"""Parse, store and validate replies from the external scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.json_values import with_parsed_json
from touchledger.operators.attribution import with_shares
from touchledger.operators.groups import GroupedRows, overall
from touchledger.operators.scoring import with_scores
from touchledger.operators.skew import find_hot_keys
from touchledger.operators.unions import union_by_name
from touchledger.schemas import ATTRIBUTION, REPLIES, REQUESTS, WEIGHTS, Table
from touchledger.sources.documents import (
    parse_reply_items,
    parse_request_records,
    scored_examples,
    scored_items,
)
from touchledger.sources.files import quarantine
from touchledger.sources.inputs import read_table, read_tables
from touchledger.sources.keyed_table import KeyedTable
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint, resolve_output_folder

REMOTE_SCORES = Table(
    "remote_scores",
    ATTRIBUTION.types | {"reply_id": "bigint", "received_at": "timestamp_ntz"},
    key=("conv_id",),
)


def scoring_replies_unpack(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Flatten replies to one row per scored session or partial failure, with the status code.

    Duplicate replies are dropped. A reply with no items yields a single row of kind empty or
    malformed. The raw text of malformed replies is quarantined.
    """
    replies = read_table(spark, source, REPLIES).distinct()
    malformed = (
        with_parsed_json(replies, "reply_json")
        .where("document IS NULL")
        .drop("document")
    )
    quarantine(malformed, resolve_output_folder(spark, output, "replies"), REPLIES.name)
    return parse_reply_items(replies).drop("received_at")


def merge_replies(scores: KeyedTable, replies: DataFrame) -> None:
    """Upsert one batch of replies into ``scores``.

    The latest reply for a conversion replaces all of its stored rows if it is newer than they are.
    """
    version = F.struct("received_at", "reply_id").alias("stamp")
    items = checkpoint(
        scored_items(replies)
        .dropna(subset=["conversion_id", "session_id", "ihc"])
        .groupBy(F.col("conversion_id").alias("conv_id"), "session_id")
        .agg(F.max(F.struct(version, "position", "ihc")).alias("latest"))
        .select("conv_id", "session_id", "latest.stamp", "latest.ihc")
    )
    stored_versions = (
        scores.read(matching=items.select("conv_id"))
        .groupBy("conv_id")
        .agg(F.max(version).alias("stored_stamp"))
    )
    hot_keys = find_hot_keys(items, "conv_id")
    updates = checkpoint(
        GroupedRows.unordered(
            union_by_name([items, stored_versions]), ["conv_id"], "session_id", hot_keys
        )
        .add(newest=overall.max("stamp"), to_beat=overall.max("stored_stamp"))
        .where("stamp = newest AND coalesce(stamp > to_beat, true)")
        .rows.select(*ATTRIBUTION.columns, "stamp.*")
    )
    if not updates.isEmpty():
        scores.replace(updates.select("conv_id").distinct(), updates)


def remote_scores_upsert(
    spark: SparkSession, source: Source, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert the service's scores and return the table. A newer reply replaces a whole journey.

    Replies are split into ``loads`` consecutive time ranges, each written before the next starts.
    The merge is idempotent and independent of batch order.
    """
    replies = read_table(spark, source, REPLIES)
    output = resolve_output_folder(spark, output, "remote_scores")
    scores = KeyedTable(spark, output, REMOTE_SCORES, row_id="session_id")
    epoch_seconds = F.expr("cast(received_at - TIMESTAMP_NTZ '1970-01-01' AS bigint)")
    start, end = replies.agg(F.min(epoch_seconds), F.max(epoch_seconds)).first()
    if start is not None:
        interval = (end - start) // loads + 1
        for batch_start in range(start, end + 1, interval):
            merge_replies(
                scores,
                replies.where(
                    epoch_seconds.between(batch_start, batch_start + interval - 1)
                ),
            )
    return scores.read().drop("received_at")


def scoring_retry_queue(spark: SparkSession, source: Source) -> DataFrame:
    """Return conversions that were sent but never scored, each with its latest request.

    ``state`` is failed if any reply reported the conversion as a failure, otherwise unanswered.
    """
    requests, replies = read_tables(spark, source, REQUESTS, REPLIES)
    sent_conversions = (
        parse_request_records(requests)
        .select("conversion_id", "request_id", "sent_at")
        .distinct()
        .groupBy("conversion_id")
        .agg(
            F.count("*").alias("requests"),
            F.max(F.struct("sent_at", "request_id")).alias("last"),
        )
    )
    reply_statuses = (
        parse_reply_items(replies)
        .groupBy("conversion_id")
        .agg(
            F.expr("any(ihc IS NOT NULL) AS scored"),
            F.expr("any(kind = 'failure') AS failed"),
        )
    )
    return (
        sent_conversions.join(reply_statuses, "conversion_id", "left")
        .where("conversion_id IS NOT NULL AND scored IS NOT TRUE")
        .selectExpr(
            "conversion_id",
            "requests",
            "last.request_id AS last_request_id",
            "last.sent_at AS last_sent_at",
            "if(failed, 'failed', 'unanswered') AS state",
        )
    )


def remote_score_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare remote and locally computed attribution credit per channel, on the same journeys.

    A journey here is the set of sessions sent for one conversion and scored in one reply.
    """
    requests, replies, weights = read_tables(spark, source, REQUESTS, REPLIES, WEIGHTS)
    examples = checkpoint(
        scored_examples(requests, replies).withColumnRenamed("ihc", "remote")
    )
    journey_keys = ["reply_id", "conversion_id"]
    scored = with_scores(examples, weights, "channel_label")
    return (
        with_shares(
            GroupedRows.unordered(
                scored,
                journey_keys,
                "session_id",
                find_hot_keys(examples, *journey_keys),
            )
        )
        .groupBy("channel_label")
        .agg(
            F.count("*").alias("examples"),
            F.sum("remote").alias("remote_ihc"),
            F.sum("ihc").alias("local_ihc"),
        )
    )
