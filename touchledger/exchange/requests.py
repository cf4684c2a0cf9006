"""Export the shop's own journeys as request documents, and read and score supplied journeys."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.times import TIMESTAMP_FORMAT
from touchledger.operators.constraints import (
    enforce_constraints,
    incomplete_rows,
    is_complete,
)
from touchledger.operators.groups import GroupedRows
from touchledger.operators.journeys import build_journeys
from touchledger.operators.redistribution import (
    redistributed_credit_sql,
    redistribute,
    session_rule,
)
from touchledger.operators.scoring import with_scores
from touchledger.operators.skew import find_hot_keys
from touchledger.operators.unions import union_by_name
from touchledger.parallel import run_in_parallel
from touchledger.schemas import (
    CONVERSIONS,
    JOURNEYS,
    PHASES,
    REQUESTS,
    RULES,
    SESSIONS,
    WEIGHTS,
)
from touchledger.sources.documents import (
    malformed_requests,
    parse_request_records,
    request_rule,
)
from touchledger.sources.files import quarantine
from touchledger.sources.inputs import read_table, read_tables
from touchledger.sources.stores import FolderStore, Source
from touchledger.workspace import checkpoint, resolve_output_folder

RECORDS_PER_REQUEST = 1_000

_SCORABLE_JOURNEYS = replace(JOURNEYS, optional=("channel_label", "conversion"))


def chunk_number(records_per_request: int = RECORDS_PER_REQUEST) -> Column:
    """Return the 1-based number of a session's request chunk within its journey."""
    return F.expr(f"int((position - 1) div {records_per_request} + 1)")


def build_request_documents(
    journeys: DataFrame,
    rules: DataFrame,
    records_per_request: int = RECORDS_PER_REQUEST,
) -> DataFrame:
    """Serialize numbered journeys as JSON requests, splitting long ones into consecutive chunks.

    ``request_id`` is a content hash, so it is stable as long as the document is unchanged.
    """
    rule_entry = F.struct("phase", F.struct(*RULES.columns[1:]))
    rules_by_phase = rules.agg(
        F.map_from_entries(F.sort_array(F.collect_list(rule_entry)))
    ).scalar()
    document = F.struct(
        F.col("chunk.record").alias("customer_journeys"),
        rules_by_phase.alias("redistribution_parameter"),
    )
    numbered_record = F.struct("position", F.struct(*JOURNEYS.columns).alias("record"))
    return (
        journeys.groupBy(
            "conversion_id", chunk_number(records_per_request).alias("chunk_no")
        )
        .agg(F.sort_array(F.collect_list(numbered_record)).alias("chunk"))
        .select(
            "conversion_id",
            "chunk_no",
            F.size("chunk").alias("records"),
            F.to_json(document, {"timestampNTZFormat": TIMESTAMP_FORMAT}).alias(
                "request_json"
            ),
        )
        .withColumn("request_id", F.xxhash64("request_json"))
    )


def store_requests(documents: DataFrame, output: str) -> tuple[str, DataFrame]:
    """Overwrite the requests table in ``<output>/outbox`` and return that folder and the table."""
    outbox = FolderStore(documents.sparkSession, f"{output}/outbox")
    requests = documents.withColumn(
        "sent_at", F.expr("convert_timezone('UTC', localtimestamp())")
    )
    enforce_constraints([(REQUESTS, requests)])
    return outbox.folder, outbox.replace(REQUESTS, requests)


def scoring_requests_export(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export all corrected journeys with the stored rules as requests in JSON Lines format.

    Overwrites ``<output>/scoring_requests``. Each request holds at most 1,000 sessions. To send
    them, run the ``send_requests`` command with ``<output>/outbox`` as its source.
    """
    sessions, conversions, rules = read_tables(
        spark, source, SESSIONS, CONVERSIONS, RULES
    )
    journeys = build_journeys(sessions, conversions, numbered=True)
    documents = checkpoint(build_request_documents(journeys, rules))
    output = resolve_output_folder(spark, output, "requests")
    writer = documents.select("request_json").write.mode("overwrite")
    run_in_parallel(
        spark,
        lambda: writer.text(f"{output}/scoring_requests"),
        lambda: store_requests(documents, output),
    )
    return documents.drop("request_id")


def supplied_journeys_read(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse supplied journey records into typed rows with their request ID and position.

    Missing fields, type mismatches and invalid timestamps become null, and the record is kept.
    Malformed documents are quarantined in full.
    """
    requests = read_table(spark, source, REQUESTS)
    output = resolve_output_folder(spark, output, "supplied")
    quarantine(malformed_requests(requests), output, REQUESTS.name)
    return parse_request_records(requests).drop("sent_at")


def journeys_union(spark: SparkSession, source: Source) -> DataFrame:
    """Union the shop's own corrected journeys with all supplied records, tagged by ``origin``."""
    sessions, conversions, requests = read_tables(
        spark, source, SESSIONS, CONVERSIONS, REQUESTS
    )
    journeys_by_origin = {
        "own": build_journeys(sessions, conversions),
        "supplied": parse_request_records(requests),
    }
    return union_by_name(
        journeys.select(F.lit(origin).alias("origin"), *JOURNEYS.columns)
        for origin, journeys in journeys_by_origin.items()
    )


def supplied_journeys_scoring(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Score supplied journeys locally, using the redistribution rules in each request.

    ``ihc`` is the mean of a session's three phase credits after redistribution, or null if its
    channel has no weights. Sessions are deduplicated per journey, keeping the first record.
    Malformed requests and records missing an ID, timestamp or flag are reported in quarantine.
    """
    requests, weights = read_tables(spark, source, REQUESTS, WEIGHTS)
    records = checkpoint(_records_with_rules(requests))
    failures = [
        malformed_requests(requests).selectExpr(
            "request_id", "'malformed request' AS reason"
        ),
        incomplete_rows(records, _SCORABLE_JOURNEYS).select(
            "request_id", "position", "reason"
        ),
    ]
    quarantine(
        union_by_name(failures),
        resolve_output_folder(spark, output, "supplied"),
        "scoring_failures",
    )

    journey_keys = ["request_id", "conversion_id"]
    value_cols = [
        column
        for column in records.columns
        if column not in (*journey_keys, "session_id")
    ]
    sessions = (
        records.where(is_complete(_SCORABLE_JOURNEYS))
        .groupBy(*journey_keys, "session_id")
        .agg(F.min_by(F.struct(*value_cols), "position").alias("first"))
        .select(*journey_keys, "session_id", "first.*")
    )
    journeys = GroupedRows.ordered(
        with_scores(sessions, weights, "channel_label"),
        journey_keys,
        ["timestamp", "session_id"],
        find_hot_keys(records, *journey_keys),
    )
    mean_credit = f"{redistributed_credit_sql(PHASES)} / {len(PHASES)}"
    return redistribute(journeys).rows.selectExpr(
        *journey_keys, "session_id", f"{mean_credit} AS ihc"
    )


def _records_with_rules(requests: DataFrame) -> DataFrame:
    rule_cols = {f"{phase}_rule": phase for phase in PHASES}
    records = parse_request_records(
        requests, **{name: request_rule(phase) for name, phase in rule_cols.items()}
    )
    return records.withColumns(
        {name: session_rule(F.col(name), "channel_label") for name in rule_cols}
    )
