"""End-to-end batch attribution using an external scoring service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.exchange.client import Transport, exchange_requests
from touchledger.exchange.requests import (
    chunk_number,
    build_request_documents,
    store_requests,
)
from touchledger.operators.history import Profile
from touchledger.operators.skew import with_group_totals
from touchledger.plans.batch import Batch
from touchledger.schemas import ATTRIBUTION, RULES
from touchledger.sources.documents import scored_items
from touchledger.sources.files import quarantine
from touchledger.sources.stores import Source
from touchledger.workspace import checkpoint, stored


def remote_attribution_run(
    spark: SparkSession,
    source: Source,
    output: str | None,
    transport: Transport,
    warehouse: Source | None = None,
) -> DataFrame:
    """Score the shop's corrected journeys with an external service and report CPO and ROAS.

    Requests and replies are stored in ``<output>/outbox``. Only unanswered requests are sent, so an
    interrupted run can resume and unchanged journeys are skipped. Long journeys are split across
    several requests, each weighted by its share of the sessions.

    Unscored sessions are omitted from the attribution table, and their conversions are listed in
    the ``unscored_conversions`` quarantine. See ``Batch`` for the other outputs.
    """
    batch = Batch(spark, source, output, Profile.CORRECTED, warehouse)
    journeys = batch.journeys(
        numbered=True, narrowed=batch.narrowed(keep_untimed=False)
    )
    documents = stored(build_request_documents(journeys, batch.source.read(RULES)))
    outbox, requests = store_requests(documents, batch.output)
    final_replies = exchange_requests(requests, transport, outbox).where("answered")

    credit = checkpoint(_compute_session_credit(journeys, documents, final_replies))
    score_coverage = credit.groupBy("conv_id").agg(
        F.count("*").alias("sessions"), F.count("ihc").alias("scored_sessions")
    )
    quarantine(
        score_coverage.where("scored_sessions < sessions"),
        batch.output,
        "unscored_conversions",
    )
    attribution = batch.warehouse.replace(ATTRIBUTION, credit.where("ihc IS NOT NULL"))
    return batch.export_metrics(batch.store_report(attribution))


def _compute_session_credit(
    journeys: DataFrame, documents: DataFrame, final_replies: DataFrame
) -> DataFrame:
    """Return each sent session's ``ihc``: its last score in the reply, chunk-weighted, or null."""
    replies = final_replies.withColumns(
        dict.fromkeys(["reply_id", "received_at"], F.lit(None))
    )
    score_keys = ["request_id", "conversion_id", "session_id"]
    # Filter inside the aggregate: a row filter would be pushed down and parse each JSON score twice.
    last_score = F.expr("max_by(ihc, position) FILTER (WHERE ihc IS NOT NULL) AS ihc")
    scores = scored_items(replies).groupBy(*score_keys).agg(last_score)
    chunks = with_group_totals(
        documents.drop("request_json"),
        ["conversion_id"],
        "chunk_no",
        length="sum(records)",
    )
    return (
        journeys.withColumn("chunk_no", chunk_number())
        .join(chunks, ["conversion_id", "chunk_no"])
        .join(scores, score_keys, "left")
        .selectExpr(
            "conversion_id AS conv_id", "session_id", "ihc * records / length AS ihc"
        )
    )
