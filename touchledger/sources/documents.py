"""Parses the JSON documents exchanged with an external scoring service into typed rows.

A request lists journey records under ``customer_journeys`` and may include rules under
``redistribution_parameter``. A reply has a ``statusCode``, scored sessions under ``value`` and
journeys that could not be scored under ``partialFailureErrors``. A document that is not a single
well-formed JSON object yields no records or items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.json_values import (
    json_int,
    json_list,
    json_number,
    json_string,
    json_timestamp,
    with_parsed_json,
)
from touchledger.schemas import FLAGS, JOURNEYS

RECORDS = "$.customer_journeys"
STATUS = "$.statusCode"
SCORES = "$.value"
FAILURES = "$.partialFailureErrors"

_READERS = {"string": json_string, "int": json_int, "timestamp_ntz": json_timestamp}


def parse_request_records(requests: DataFrame, **request_columns: Column) -> DataFrame:
    """Return one row per journey record, with its 1-based ``position`` in the request.

    ``request_columns`` are additional columns, computed once from each request's ``document``.
    """
    fields = [
        _READERS[dtype]("record", f"$.{name}").alias(name)
        for name, dtype in JOURNEYS.types.items()
    ]
    passthrough = ["request_id", "sent_at", *request_columns]
    return (
        with_parsed_json(requests, "request_json")
        .withColumns(request_columns)
        .select(
            *passthrough,
            F.posexplode(json_list("document", RECORDS)).alias("index", "record"),
        )
        .select(*passthrough, F.expr("index + 1 AS position"), *fields)
    )


def malformed_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that are not JSON objects containing a list of journey records."""
    parsed = with_parsed_json(requests, "request_json")
    return parsed.where(json_list("document", RECORDS).isNull()).drop("document")


def request_rule(phase: str) -> Column:
    """Extract a request's rule for ``phase``; missing or wrongly typed fields are null."""
    path = f"$.redistribution_parameter.{phase}"
    labels = json_list("document", f"{path}.redistribution_channel_labels")
    return F.struct(
        json_string("document", f"{path}.direction").alias("direction"),
        json_number("document", f"{path}.receive_threshold").alias("threshold"),
        F.transform(labels, lambda label: json_string(label)).alias("labels"),
    )


def parse_reply_items(replies: DataFrame) -> DataFrame:
    """Return one row per reply item, with its ``kind`` (value or failure) and 1-based ``position``.

    A reply without items yields one row at position 0, of kind empty or malformed.
    """
    empty_array = F.array().cast("array<variant>")
    kind_expr = """CASE WHEN is_malformed THEN 'malformed' WHEN index IS NULL THEN 'empty'
                   WHEN index < scores THEN 'value' ELSE 'failure' END"""
    is_value = F.expr("index < scores")
    passthrough = ["reply_id", "request_id", "received_at"]
    return (
        with_parsed_json(replies, "reply_json")
        .select(
            *passthrough,
            json_int("document", STATUS).alias("status_code"),
            F.isnull("document").alias("is_malformed"),
            F.coalesce(json_list("document", SCORES), empty_array).alias("scored"),
            F.coalesce(json_list("document", FAILURES), empty_array).alias("failed"),
        )
        .withColumn("scores", F.size("scored"))
        .selectExpr("*", "posexplode_outer(scored || failed) AS (index, item)")
        .select(
            *passthrough,
            "status_code",
            F.expr(f"{kind_expr} AS kind"),
            F.expr(
                "coalesce(index + 1 - if(index < scores, 0, scores), 0) AS position"
            ),
            json_string("item", "$.conversion_id").alias("conversion_id"),
            F.when(is_value, json_string("item", "$.session_id")).alias("session_id"),
            F.when(is_value, json_number("item", "$.ihc")).alias("ihc"),
            F.when(~is_value, json_string("item", "$.reason")).alias("reason"),
        )
    )


def scored_items(replies: DataFrame) -> DataFrame:
    """Return the items in the replies' ``value`` lists."""
    return (
        parse_reply_items(replies)
        .where("kind = 'value'")
        .drop("kind", "reason", "status_code")
    )


def scored_examples(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Join sent sessions to their reply scores, dropping duplicates and rows with nulls."""
    join_keys = ["request_id", "conversion_id", "session_id"]
    sent = parse_request_records(requests).select(*join_keys, "channel_label", *FLAGS)
    scored = scored_items(replies).select(*join_keys, "reply_id", "ihc")
    return sent.dropna().distinct().join(scored.dropna().distinct(), join_keys)
