"""Tests for building and sending scoring requests. The service, URL and API key are fake."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    database,
    scanned_rows,
    sql_rows,
    write_tables,
)
from touchledger import exchange, plans
from touchledger.__main__ import API_KEY_ENV_VAR, main
from touchledger.exchange.client import _make_sender, exchange_requests, http_transport
from touchledger.exchange.remote_run import remote_attribution_run
from touchledger.exchange.requests import build_request_documents
from touchledger.operators.journeys import build_journeys
from touchledger.schemas import CONVERSIONS, JOURNEYS, RULES, SESSIONS
from touchledger.sources.documents import parse_request_records
from touchledger.sources.inputs import read_table, read_tables
from touchledger.statements import get_job_sql


def test_exported_requests_contain_all_journeys_and_rules(spark, shop, tmp_path):
    documents = exchange.scoring_requests_export(spark, shop, str(tmp_path)).collect()
    rules = {
        phase: dict(zip(RULES.columns[1:], (direction, float(threshold), labels)))
        for phase, direction, threshold, labels in read_table(
            spark, shop, RULES
        ).collect()
    }
    records = []
    for document in documents:
        body = json.loads(document.request_json)
        assert body["redistribution_parameter"] == rules
        assert (document.chunk_no, document.records) == (
            1,
            len(body["customer_journeys"]),
        )
        for position, record in enumerate(body["customer_journeys"], 1):
            records.append((*[record[column] for column in JOURNEYS.columns], position))

    journeys = (
        database(shop).sql(get_job_sql(plans.customer_journeys_corrected)).fetchall()
    )
    assert_same_rows(records, [(*row[:2], str(row[2]), *row[3:]) for row in journeys])
    lines = spark.read.text(str(tmp_path / "scoring_requests"))
    assert_same_rows(lines, [(document.request_json,) for document in documents])


def test_long_journeys_round_trip_through_chunked_requests(spark, awkward_shop):
    sessions, conversions, rules = read_tables(
        spark, awkward_shop, SESSIONS, CONVERSIONS, RULES
    )
    journeys = build_journeys(sessions, conversions, numbered=True)
    requests = build_request_documents(
        journeys, rules, records_per_request=7
    ).selectExpr("chunk_no AS request_id", "NULL AS sent_at", "request_json")
    records = parse_request_records(requests).where("position <= 7")
    actual = records.selectExpr(*JOURNEYS.columns, "(request_id - 1) * 7 + position")
    assert_same_rows(actual, journeys.collect())


def test_malformed_documents_are_quarantined(spark, awkward_shop, tmp_path):
    def run_and_read_quarantine(job, name: str):
        job(spark, awkward_shop, str(tmp_path))
        return spark.read.parquet(str(tmp_path / "quarantine" / name))

    bad_requests_sql = """SELECT request_id FROM request_documents
                 WHERE json_type(document, '$.customer_journeys') IS DISTINCT FROM 'ARRAY'"""
    bad_replies_sql = """SELECT DISTINCT reply_id, reply_json
                   FROM reply_documents JOIN scoring_replies USING (reply_id)
                   WHERE document IS NULL"""
    requests = run_and_read_quarantine(
        exchange.supplied_journeys_read, "journey_requests"
    )
    failures = run_and_read_quarantine(
        exchange.supplied_journeys_scoring, "scoring_failures"
    )
    replies = run_and_read_quarantine(
        exchange.scoring_replies_unpack, "scoring_replies"
    )

    for rejected in (requests, failures.where("position IS NULL")):
        assert_same_rows(
            rejected.select("request_id"), sql_rows(awkward_shop, bad_requests_sql)
        )
    assert not failures.where("reason = 'missing timestamp'").isEmpty()
    assert_same_rows(
        replies.select("reply_id", "reply_json"),
        sql_rows(awkward_shop, bad_replies_sql),
    )


def test_default_session_accepts_duplicate_json_keys_and_rejects_trailing_text(
    spark, tmp_path
):
    document = '{"customer_journeys": [{"session_id": "a", "extra": 1, "extra": 2}]}'
    payloads = [
        document,
        f'{document},"end of document"',
        f'{document},"end of document"]',
    ]
    requests = [
        (request_id, "2024-01-01", payload)
        for request_id, payload in enumerate(payloads)
    ]
    source = write_tables(tmp_path, journey_requests=requests)
    default_spark = spark.newSession()
    default_spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    df = exchange.supplied_journeys_read(default_spark, source).select(
        "request_id", "session_id"
    )
    assert df.collect() == [(0, "a")]


def numbered_requests(spark, count: int):
    return spark.range(count).selectExpr("id AS request_id", "'{}' AS request_json")


def recording_transport(call_log, get_status):
    """Return a fake transport that appends each request ID to ``call_log`` before responding."""

    def transport(request_id: int, document: str) -> tuple[int, str]:
        with call_log.open("a") as log_file:
            log_file.write(f"{request_id}\n")
        return get_status(request_id), '{"statusCode": 200}'

    return transport


def test_only_unanswered_requests_are_retried(spark, tmp_path):
    def simulate_failures(request_id: int) -> int:
        if request_id == 0:
            raise ConnectionError
        return {1: 503, 2: 429, 3: 400, 4: 401}.get(request_id, 200)

    def run_exchange(call_log, get_status):
        requests = numbered_requests(spark, 6)
        transport = recording_transport(call_log, get_status)
        replies = exchange_requests(
            requests, transport, str(tmp_path), 2, backoff_seconds=0
        )
        return [row.http_status for row in replies.orderBy("request_id").collect()]

    assert run_exchange(tmp_path / "first", simulate_failures) == [
        None,
        503,
        429,
        400,
        401,
        200,
    ]
    assert Counter((tmp_path / "first").read_text().split()) == Counter(
        "00011122234445"
    )
    for _ in range(2):
        assert run_exchange(tmp_path / "later", lambda request_id: 200) == [
            200,
            200,
            200,
            400,
            200,
            200,
        ]
    assert sorted((tmp_path / "later").read_text().split()) == ["0", "1", "2", "4"]
    assert exchange.scoring_replies_unpack(spark, str(tmp_path)).count() == 10


def test_rerun_after_task_failure_resends_only_in_flight_request(spark, tmp_path):
    call_log = tmp_path / "calls"
    output = str(tmp_path)

    def fail_on_last_request(request_id: int) -> int:
        assert len(call_log.read_text().split()) < 300, "crashed"
        return 200

    requests = numbered_requests(spark, 300)
    with pytest.raises((Py4JJavaError, PySparkException), match="crashed"):
        exchange_requests(
            requests, recording_transport(call_log, fail_on_last_request), output
        )
    retry_transport = recording_transport(tmp_path / "resumed", lambda request_id: 200)
    for _ in range(2):
        assert (
            exchange_requests(requests, retry_transport, output)
            .where("answered")
            .count()
            == 300
        )
    assert (tmp_path / "resumed").read_text().split() == call_log.read_text().split()[
        -1:
    ]
    assert exchange.scoring_replies_unpack(spark, output).count() == 300


@pytest.mark.parametrize(
    "storage, files",
    [(LocalFileSystem(), 1), (SubTreeFileSystem("/", LocalFileSystem()), 30)],
)
def test_retried_task_resumes_from_journal(tmp_path, monkeypatch, storage, files):
    def fail_on_request_30(request_id: int) -> int:
        journal_text = "".join(path.read_text() for path in tmp_path.rglob("*.json"))
        assert journal_text.count("received_at") == request_id
        if request_id == 30:
            raise RuntimeError("crashed")
        return 200

    def run_task(call_log, get_status) -> list[int]:
        requests = pa.record_batch(
            {"request_id": range(40), "request_json": ["{}"] * 40}
        )
        journal_dir = str(tmp_path) if files == 1 else str(tmp_path).lstrip("/")
        batches = _make_sender(
            recording_transport(call_log, get_status), storage, journal_dir, 1, 0
        )(iter([requests]))
        return [
            json.loads(entry.as_py())["request_id"]
            for batch in batches
            for entry in batch[0]
        ]

    monkeypatch.setattr(
        "pyspark.TaskContext.get", lambda: SimpleNamespace(partitionId=lambda: 3)
    )
    with pytest.raises(RuntimeError, match="crashed"):
        run_task(tmp_path / "first", fail_on_request_30)
    assert len(journal_paths := list(tmp_path.rglob("*.json"))) == files
    with journal_paths[0].open("a") as journal_file:
        # Simulate a journal entry truncated by the crash.
        journal_file.write('{"request_id": 30, "http_st')
    assert sorted(run_task(tmp_path / "retry", lambda request_id: 200)) == list(
        range(40)
    )
    assert (tmp_path / "retry").read_text().split() == list(map(str, range(30, 40)))


def test_error_bodies_count_as_unanswered_and_null_documents_are_quarantined(
    spark, tmp_path
):
    bodies = [
        None,
        "<html>",
        '{"statusCode": 200',
        '{"statusCode": 500}',
        '{"statusCode": 206}',
    ]
    requests = numbered_requests(spark, 5).union(spark.sql("SELECT 5, NULL"))
    replies = exchange_requests(
        requests,
        lambda request_id, _: (200, bodies[request_id]),
        str(tmp_path),
        max_attempts=1,
    )
    assert [row.answered for row in sorted(replies.collect())] == [False] * 4 + [
        True,
        False,
    ]
    assert spark.read.parquet(
        str(tmp_path / "quarantine/unsent_requests")
    ).collect() == [(5, None)]


def test_cli_sends_exported_requests(spark, awkward_shop, tmp_path, monkeypatch):
    transport = recording_transport(tmp_path / "calls", lambda request_id: 200)
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up")
    monkeypatch.setattr(
        "touchledger.__main__.http_transport", lambda url, headers: transport
    )
    documents = exchange.scoring_requests_export(spark, awkward_shop, str(tmp_path))
    main(
        [
            "send_requests",
            f"--source={tmp_path}/outbox",
            f"--output={tmp_path}",
            "--url=unused",
        ]
    )
    assert len(set((tmp_path / "calls").read_text().split())) == documents.count()


def test_remote_run_weights_chunks_and_quarantines_unscored_conversions(
    spark, tmp_path
):
    users = ["ann"] * 1_500 + ["bob"]
    source = write_tables(
        tmp_path,
        session_sources=[
            (
                f"{n:04}",
                user,
                "2024-01-01",
                "10:00:00",
                "Ads" if n < 1_000 else "Mail",
                0,
                0,
                0,
            )
            for n, user in enumerate(users)
        ],
        conversions=[(user, user, "2024-02-01", "10:00:00", 30) for user in set(users)],
    )

    def score_last_touch_for_ann(request_id: int, document: str) -> tuple[int, str]:
        records = json.loads(document)["customer_journeys"]
        ann_records = [record for record in records if record["conversion_id"] == "ann"]
        scores = [
            record | {"ihc": int(record is records[-1])} for record in ann_records
        ]
        return 206, json.dumps({"statusCode": 206, "value": scores})

    for transport in (
        score_last_touch_for_ann,
        lambda *request: pytest.fail("sent again"),
    ):
        report = remote_attribution_run(spark, source, str(tmp_path / "out"), transport)
        credit = report.select("channel_name", "ihc", "ihc_revenue")
        assert_same_rows(credit, [("Ads", 2 / 3, 20.0), ("Mail", 1 / 3, 10.0)])
    unscored = spark.read.parquet(str(tmp_path / "out/quarantine/unscored_conversions"))
    assert unscored.collect() == [("bob", 1, 0)]


def equal_credit_transport():
    """Return a fake transport that splits credit equally across the records in a request."""

    def transport(request_id: int, document: str) -> tuple[int, str]:
        records = json.loads(document)["customer_journeys"]
        scores = [record | {"ihc": 1 / len(records)} for record in records]
        return 200, json.dumps({"statusCode": 200, "value": scores})

    return transport


def test_remote_run_scans_sessions_once_for_journeys_and_once_for_costs(
    spark, tmp_path
):
    sessions = [
        (str(n), str(n), "2024-01-01", "10:00:00", "Mail", 0, 0, 0)
        for n in range(20_000)
    ]
    order = ("c", "7", "2024-01-02", "10:00:00", 5)
    source = write_tables(tmp_path, session_sources=sessions, conversions=[order])
    with scanned_rows(spark) as scan_row_counts:
        report = remote_attribution_run(
            spark, source, str(tmp_path / "out"), equal_credit_transport()
        )
    assert_same_rows(report.select("ihc", "ihc_revenue"), [(1.0, 5.0)])
    assert 0 < sum(scan_row_counts) < 2.5 * len(sessions)


def test_remote_run_handles_duplicate_and_null_ids(spark, tmp_path):
    id_pairs = [
        ("a", "ann"),
        ("a", "ann"),
        ("b", "ann"),
        (None, "ann"),
        ("c", None),
        ("d", "bob"),
    ]
    sessions = [
        (session_id, user, "2024-01-01", "10:00:00", session_id, 0, 0, 0)
        for session_id, user in id_pairs
    ]
    sessions.append(("e", "ann", None, None, "e", 0, 0, 0))
    orders = [
        (*order, "2024-01-02", "10:00:00", 8) for order in [("x", "ann"), ("y", None)]
    ]
    source = write_tables(tmp_path, session_sources=sessions, conversions=orders)
    report = remote_attribution_run(
        spark, source, str(tmp_path / "out"), equal_credit_transport()
    )
    uncredited = [(channel, 0.0) for channel in (None, "c", "d", "e")]
    assert_same_rows(
        report.select("channel_name", "ihc"), [("a", 1.0), ("b", 0.25), *uncredited]
    )
    unscored = spark.read.parquet(str(tmp_path / "out/quarantine/unscored_conversions"))
    assert unscored.collect() == [("x", 4, 3)]


def test_http_transport_posts_document(monkeypatch):
    sent_requests = []

    def raise_http_error(request, timeout):
        sent_requests.append(request)
        raise urllib.error.HTTPError(request.full_url, 422, "", {}, io.BytesIO(b"no"))

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    post = http_transport("https://scores.invalid/v1", {"x-api-key": "made-up"})
    assert post(7, '{"a": "é"}') == (422, "no")
    assert (sent_requests[0].get_method(), sent_requests[0].data.decode()) == (
        "POST",
        '{"a": "é"}',
    )
    assert {"7", "made-up", "application/json"} == set(
        sent_requests[0].headers.values()
    )
