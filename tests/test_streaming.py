"""Tests for streaming restart recovery, file source monitoring and auxiliary tables."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    scanned_rows,
    sql_rows,
    write_rows,
    write_tables,
)
from touchledger import streaming
from touchledger.schemas import CONVERSION_FEED, COST_FEED, REPLIES, SESSION_FEED
from touchledger.sources.keyed_table import KeyedTable
from touchledger.statements import get_job_sql
from touchledger.streaming.reports import LIVE_ATTRIBUTION
from touchledger.streaming.runner import Pace

# Maps each job to the last table it writes in a micro-batch.
LAST_WRITES = {
    "stream_session_ingest": "quarantine/session_feed",
    "stream_hourly_traffic": "hourly_traffic",
    "stream_channel_spend": "channel_spend",
    "stream_conversion_attribution": "order_credit",
    "stream_journey_join": "journey_links",
    "stream_open_journeys": "open_journeys",
    "stream_channel_report": "channel_reporting",
    "stream_reply_monitor": "reply_windows",
}


def run_with_interruptions(spark, job_name: str, source: str, output: str, monkeypatch):
    """Fail a job just before, then just after, its second batch's last write; rerun to the end."""
    job = getattr(streaming, job_name)
    original_write = DataFrameWriter.parquet
    attempts = []

    def write_with_failures(writer, path, *args, **kwargs):
        is_last_write = path.startswith(f"{output}/{LAST_WRITES[job_name]}")
        attempts.extend([path] * is_last_write)
        if not (is_last_write and len(attempts) == 2):
            original_write(writer, path, *args, **kwargs)
        if is_last_write and len(attempts) in (2, 3):
            raise InterruptedError("stopped by the test")

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_failures)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, source, output, Pace(batches=2))
    return job(spark, source, output, Pace(batches=2))


@pytest.mark.parametrize("name", LAST_WRITES)
def test_interrupted_stream_processes_exactly_once(
    spark, awkward_shop, tmp_path, monkeypatch, name
):
    result_df = run_with_interruptions(
        spark, name, awkward_shop, str(tmp_path), monkeypatch
    )
    assert_matches_sql(result_df, awkward_shop, get_job_sql(getattr(streaming, name)))


@pytest.mark.parametrize("name", LAST_WRITES)
def test_rows_added_to_a_single_file_count_once_on_resume(
    spark, awkward_shop, tmp_path, name
):
    job = getattr(streaming, name)
    source = tmp_path / "shop"
    output = str(tmp_path / "out")
    shutil.copytree(awkward_shop, source)
    for feed in (SESSION_FEED, COST_FEED, CONVERSION_FEED, REPLIES):
        arrow_table = pq.read_table(path := source / f"{feed.name}.parquet")
        pq.write_table(arrow_table[: len(arrow_table) // 2], path)
    job(spark, str(source), output, Pace(batches=1))
    shutil.copytree(awkward_shop, source, dirs_exist_ok=True)
    result_df = job(spark, str(source), output, Pace(batches=2))
    assert_matches_sql(result_df, awkward_shop, get_job_sql(job))


def test_each_delivery_is_ingested_or_quarantined(spark, awkward_shop, tmp_path):
    ingested_df = streaming.stream_session_ingest(spark, awkward_shop, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/session_feed"))
    assert quarantined_df.where("reason IS NULL").isEmpty()
    ids_df = ingested_df.select("delivery_id").union(
        quarantined_df.select("delivery_id")
    )
    assert_same_rows(
        ids_df, sql_rows(awkward_shop, "SELECT DISTINCT delivery_id FROM session_feed")
    )
    assert (tmp_path / "landed_sessions/event_date=2024-03-10").is_dir()


def test_channel_report_maintains_attribution_and_quarantine_tables(
    spark, awkward_shop, tmp_path
):
    streaming.stream_channel_report(spark, awkward_shop, str(tmp_path), Pace(batches=2))
    attribution_df = KeyedTable(spark, str(tmp_path), LIVE_ATTRIBUTION).read()
    expected = sql_rows(
        awkward_shop, "SELECT conv_id, session_id, ihc FROM merged_touches"
    )
    assert_same_rows(
        attribution_df.selectExpr("conv_id", "session_id", "double(ihc)"), expected
    )

    incomplete_sql = """SELECT delivery_id FROM session_deliveries WHERE NOT is_complete
                    UNION ALL SELECT delivery_id FROM order_deliveries WHERE NOT is_complete
                    UNION ALL SELECT delivery_id FROM cost_feed WHERE session_id IS NULL"""
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/deliveries"))
    assert_same_rows(
        quarantined_df.select("delivery_id"), sql_rows(awkward_shop, incomplete_sql)
    )


class FeedFolders:
    """Streaming source folders that receive new files between job runs."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0
        for feed in (SESSION_FEED, COST_FEED, CONVERSION_FEED, REPLIES):
            (folder / f"{feed.name}.parquet").mkdir()

    def deliver(self, feed, *rows):
        self.files += 1
        write_rows(staging_path := self.folder / "upload", feed, rows)
        staging_path.rename(
            self.folder / f"{feed.name}.parquet" / f"{self.files}.parquet"
        )

    def run(self, job, **options) -> list[tuple]:
        result_df = job(
            self.spark, str(self.folder), str(self.folder / "out"), **options
        )
        return sorted(result_df.collect())


@pytest.fixture
def inbox(spark, tmp_path):
    return FeedFolders(spark, tmp_path)


def make_session_event(
    delivery_id: int, session_id: str, date: str, channel: str = "Mail"
) -> tuple:
    return (
        delivery_id,
        f"{date} 10:05:00",
        session_id,
        "ann",
        date,
        "10:00:00",
        channel,
        0,
        0,
        0,
    )


def test_late_order_closes_only_earlier_sessions(inbox):
    inbox.deliver(
        SESSION_FEED,
        make_session_event(1, "a", "2024-01-01"),
        make_session_event(2, "b", "2024-01-03"),
    )
    assert [row.open_sessions for row in inbox.run(streaming.stream_open_journeys)] == [
        2
    ]
    inbox.deliver(
        CONVERSION_FEED, (1, "2024-03-01", "c1", "ann", "2024-01-03", "10:00:00", 5)
    )
    assert [row.open_sessions for row in inbox.run(streaming.stream_open_journeys)] == [
        1
    ]
    inbox.deliver(
        CONVERSION_FEED, (2, "2024-03-01", "c2", "ann", "2024-01-04", "10:00:00", 5)
    )
    assert inbox.run(streaming.stream_open_journeys) == []


def test_early_arriving_cost_is_assigned_to_corrected_session(inbox):
    inbox.deliver(COST_FEED, (1, "2024-01-01", "a", 2))
    assert inbox.run(streaming.stream_channel_spend) == []
    inbox.deliver(SESSION_FEED, make_session_event(1, "a", "2024-01-01"))
    inbox.deliver(SESSION_FEED, make_session_event(2, "a", "2024-01-01", "Search"))
    assert inbox.run(streaming.stream_channel_spend) == [
        ("Search", "2024-01-01", 1, 1, 2)
    ]


def test_channel_report_looks_up_sessions_and_costs_by_id_once_per_batch(
    spark, tmp_path
):
    session_ids = [f"{i:05}" for i in range(20_000)]
    output = str(tmp_path / "out")
    base_tables = {
        "session_sources": [
            make_session_event(0, sid, "2024-01-01")[2:] for sid in session_ids
        ],
        "session_costs": [(sid, 1) for sid in session_ids],
    }
    streaming.stream_channel_report(
        spark, write_tables(tmp_path, **base_tables), output, Pace(1)
    )
    source = write_tables(
        tmp_path,
        **base_tables,
        session_feed=[
            make_session_event(int(sid), sid, "2024-01-02")
            for sid in session_ids[::100]
        ],
        cost_feed=[(int(sid), "2024-01-02", sid, 2) for sid in session_ids[50::100]],
    )
    with scanned_rows(spark) as scan_counts:
        report_df = streaming.stream_channel_report(spark, source, output, Pace(1))
    assert_matches_sql(report_df, source, get_job_sql(streaming.stream_channel_report))
    assert 0 < sum(scan_counts) < 2.5 * len(session_ids)


def test_channel_report_keeps_duplicate_and_null_ids_and_ignores_stale_rows(
    spark, tmp_path
):
    output = str(tmp_path / "out")
    base_tables = {
        "session_sources": [
            make_session_event(0, sid, "2024-01-01")[2:]
            for sid in ("a", "a", "b", None)
        ],
        "session_costs": [("a", 1), ("b", 10), ("b", 10), (None, 100)],
    }
    updated_session = make_session_event(1, "a", "2024-01-03")
    incomplete_session = make_session_event(2, "b", "2024-01-03", None)
    updated_cost = (1, "2024-01-03", "b", 20)
    null_id_cost = (2, "2024-01-03", None, 7)
    stale_batch = [make_session_event(3, "a", "2024-01-02")], [
        (3, "2024-01-02", "b", 30)
    ]
    for sessions, costs in (
        ([updated_session, incomplete_session], [updated_cost, null_id_cost]),
        stale_batch,
    ):
        source = write_tables(
            tmp_path, **base_tables, session_feed=sessions, cost_feed=costs
        )
        report_df = streaming.stream_channel_report(spark, source, output, Pace(1))
        assert_same_rows(
            report_df.select("date", "cost"),
            [("2024-01-01", 40.0), ("2024-01-03", 2.0)],
        )


def test_interval_trigger_picks_up_new_files(spark, inbox):
    trigger = Pace(interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inbox.run, streaming.stream_session_ingest, pace=trigger)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for delivery_id in (1, 2):
                inbox.deliver(
                    SESSION_FEED, make_session_event(delivery_id, "a", "2024-01-01")
                )
                while (
                    sum(batch.numInputRows for batch in query.recentProgress)
                    < delivery_id
                ):
                    assert not query.awaitTermination(0.1)
        finally:
            query.stop()
    assert [row.delivery_id for row in future.result()] == [1, 2]


def test_hourly_traffic_counts_late_data_without_state_store(inbox):
    inbox.deliver(SESSION_FEED, make_session_event(1, "a", "2024-06-01"))
    inbox.run(streaming.stream_hourly_traffic)
    late_event = make_session_event(2, "b", "2024-05-20")
    very_late_event = make_session_event(3, "c", "2024-01-01")
    inbox.deliver(
        SESSION_FEED,
        make_session_event(1, "a", "2024-06-01"),
        late_event,
        very_late_event,
    )
    counts = inbox.run(streaming.stream_hourly_traffic)
    assert [(row.hour_start.month, row.sessions) for row in counts] == [
        (1, 1),
        (5, 1),
        (6, 1),
    ]
    assert not (inbox.folder / "out/checkpoint/state").exists()


def test_reply_monitor_counts_late_data_without_state_store(inbox):
    inbox.deliver(REPLIES, (1, 1, "2024-06-01", "{}"))
    inbox.run(streaming.stream_reply_monitor)
    inbox.deliver(REPLIES, (1, 1, "2024-06-01", "{}"), (2, 2, "2024-01-01", "{}"))
    assert [row.refused for row in inbox.run(streaming.stream_reply_monitor)] == [1] * 8
    assert not (inbox.folder / "out/checkpoint/state").exists()
