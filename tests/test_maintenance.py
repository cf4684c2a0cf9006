"""Tests that table maintenance jobs are incremental, idempotent and resumable."""

import shutil
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, assert_same_rows, sql_rows, write_tables
from touchledger import exchange, loading, plans
from touchledger.plans import maintenance
from touchledger.plans.batch import report_from_attribution
from touchledger.schemas import FEEDS, REPORT
from touchledger.sources.inputs import read_table
from touchledger.sources.keyed_table import KeyedTable
from touchledger.statements import get_job_sql


def stored_files(output: Path) -> set[Path]:
    return {
        path for path in output.rglob("*.parquet") if "quarantine" not in path.parts
    }


def read_changes(spark, table_dir: Path):
    """Read a keyed table's change load. The table must have exactly one."""
    (change_dir,) = table_dir.glob("*-change")
    return spark.read.parquet(str(change_dir))


@pytest.mark.parametrize(
    "job",
    [
        loading.conversions_append,
        loading.session_sources_upsert,
        loading.session_costs_upsert,
        exchange.remote_scores_upsert,
        plans.attribution_incremental_merge,
        plans.report_cost_restatement,
        plans.report_daily_backfill,
    ],
)
def test_rerun_writes_no_new_files(spark, awkward_shop, tmp_path, job):
    job(spark, awkward_shop, str(tmp_path))
    first_run_files = stored_files(tmp_path)
    assert_matches_sql(
        job(spark, awkward_shop, str(tmp_path)), awkward_shop, get_job_sql(job)
    )
    assert stored_files(tmp_path) == first_run_files


def test_every_feed_conversion_is_appended_or_quarantined(
    spark, awkward_shop, tmp_path
):
    appended = loading.conversions_append(spark, awkward_shop, str(tmp_path)).where(
        "appended"
    )
    rejected = spark.read.parquet(
        str(tmp_path / "quarantine/conversion_feed")
    ).distinct()
    ((delivery_count,),) = sql_rows(
        awkward_shop, "SELECT count(DISTINCT delivery_id) FROM conversion_feed"
    )
    assert (
        appended.count() + rejected.where("reason IS NOT NULL").count()
        == delivery_count
    )


def test_stale_feed_does_not_overwrite_newer_data(spark, tmp_path):
    feeds = {"newer": (1, "2024-01-02", "a", None), "older": (2, "2024-01-01", "a", 5)}
    for name, delivery in feeds.items():
        source = write_tables(
            tmp_path / name, session_costs=[("a", 1)], cost_feed=[delivery]
        )
        merged = loading.session_costs_upsert(spark, source, str(tmp_path / "out"))
    assert merged.collect() == [("a", None, 1, "updated")]


def test_upsert_marks_only_changed_existing_keys_as_replaced(spark, tmp_path):
    existing = [("same", 1), ("unknown", None), ("restated", 1), ("withdrawn", 1)]
    incoming = [
        ("same", 1),
        ("unknown", None),
        ("restated", 2),
        ("withdrawn", None),
        ("new", 3),
    ]
    feed = [
        (delivery_id, "2024-01-01", *row) for delivery_id, row in enumerate(incoming)
    ]
    source = write_tables(tmp_path, session_costs=existing, cost_feed=feed)
    merged = loading.session_costs_upsert(spark, source, str(tmp_path / "out"))
    assert_same_rows(merged.select("session_id", "cost"), incoming)
    changes = read_changes(spark, tmp_path / "out/session_costs")
    replaced_keys = [("restated",), ("withdrawn",)]
    assert_same_rows(changes.where("_replaces").select("session_id"), replaced_keys)
    assert_same_rows(
        changes.where("_is_row").select("session_id"), [*replaced_keys, ("new",)]
    )


def test_incremental_merge_rescores_only_affected_conversions(spark, tmp_path):
    def make_session(session_id, user, day):
        return session_id, user, f"2024-01-{day}", "10:00:00", "Mail", 1, 0, 0

    users = ["former", "new", "busy", "idle"]
    source = write_tables(
        tmp_path,
        session_sources=[make_session(f"of {user}", user, 10) for user in users],
        conversions=[(user, user, "2024-01-20", "10:00:00", 5) for user in users],
        session_feed=[
            (1, "2024-02-01", *make_session("of former", "new", 10)),
            (2, "2024-02-01", *make_session("after the order", "busy", 25)),
        ],
    )
    merged = plans.attribution_incremental_merge(spark, source, str(tmp_path / "out"))
    assert_matches_sql(merged, source, get_job_sql(plans.attribution_incremental_merge))
    changes = read_changes(spark, tmp_path / "out/attribution_customer_journey")
    assert {row.conv_id for row in changes.collect()} == {"former", "new"}


def test_restatement_rewrites_only_changed_dates(spark, small_shop, tmp_path):
    restated = plans.report_cost_restatement(spark, small_shop, str(tmp_path))
    changed_dates = (
        restated.where("cost_before != cost_after").select("date").distinct().collect()
    )
    rewritten_dates = (
        read_changes(spark, tmp_path / REPORT.name).select("date").distinct()
    )
    assert_same_rows(rewritten_dates, changed_dates)


def copy_shop_with_partial_feeds(shop: str, target_dir: Path, offset: int) -> str:
    """Copy a shop dataset, keeping every second row of each feed starting at ``offset``."""
    shutil.copytree(shop, target_dir)
    for feed, _ in FEEDS:
        pq.write_table(
            pq.read_table(path := target_dir / f"{feed.name}.parquet")[offset::2], path
        )
    return str(target_dir)


def test_successive_incremental_merges_match_full_rebuild(
    spark, awkward_shop, tmp_path
):
    output = str(tmp_path / "out")
    plans.attribution_run_corrected(spark, awkward_shop, output)
    for offset in (1, 0):
        source = copy_shop_with_partial_feeds(
            awkward_shop, tmp_path / str(offset), offset
        )
        merged = plans.attribution_incremental_merge(spark, source, output)
    assert_matches_sql(
        merged, awkward_shop, get_job_sql(plans.attribution_incremental_merge)
    )
    assert len(list(tmp_path.glob("out/attribution_customer_journey/*-full"))) == 1


def test_restatements_accumulate_in_batch_report(spark, awkward_shop, tmp_path):
    output = str(tmp_path / "out")
    plans.channel_report_corrected(spark, awkward_shop, output)
    for offset in (1, 0):
        source = copy_shop_with_partial_feeds(
            awkward_shop, tmp_path / str(offset), offset
        )
        plans.report_cost_restatement(spark, source, output)
    expected_sql = """SELECT channel_name, event_date,
                         sum(if(n.session_id IS NULL, l.cost, coalesce(n.cost, 0)))::DOUBLE,
                         sum(ihc), sum(ihc_revenue)
                  FROM ledger l LEFT JOIN latest_costs n ON n.session_id = l.session_id
                  GROUP BY ALL"""
    assert_same_rows(
        read_table(spark, output, REPORT), sql_rows(awkward_shop, expected_sql)
    )


def test_jobs_share_tables_in_one_directory(spark, tmp_path):
    def make_session(session_id: str, channel: str, user: str = "ann") -> tuple:
        return session_id, user, "2024-01-10", "10:00:00", channel, 1, 0, 0

    sessions_csv = (
        "session_id,user_id,event_date,event_time,channel_name,holder_engagement,"
    )
    sessions_csv += (
        "closer_engagement,impression_interaction\na,ann,2024-01-10,10:00:00,Mail,1,0,0"
    )
    shop = write_tables(
        tmp_path,
        csv_files=[
            (1, "session_sources", sessions_csv),
            (2, "session_costs", "session_id,cost\na,1"),
        ],
        session_feed=[(1, "2024-02-01", *make_session("b", "Ads"))],
        cost_feed=[(1, "2024-02-01", "a", 4)],
        conversion_feed=[(1, "2024-02-01", "c", "ann", "2024-01-20", "10:00:00", 60)],
    )
    loaders = [loading.session_sources_upsert, loading.session_costs_upsert]
    for job in (loading.warehouse_setup_load, *loaders, loading.conversions_append):
        job(spark, shop, shop)
    initial_report = plans.attribution_run_corrected(spark, shop, shop).drop(
        "date", "cpo", "roas"
    )
    assert_same_rows(
        initial_report, [("Mail", 4.0, 0.5, 30.0), ("Ads", 0.0, 0.5, 30.0)]
    )

    updates = enumerate(
        [make_session("b", "Ads", "bob"), make_session("d", "TV", "cy")], 2
    )
    write_tables(
        tmp_path,
        session_feed=[
            (delivery_id, "2024-02-02", *row) for delivery_id, row in updates
        ],
    )
    loading.session_sources_upsert(spark, shop, shop)
    assert plans.attribution_incremental_merge(spark, shop, shop).collect() == [
        ("c", "a", 1.0)
    ]
    report = report_from_attribution(spark, shop, shop, "corrected").select(
        "channel_name", "ihc"
    )
    assert_same_rows(report, [("Mail", 1.0), ("Ads", 0.0), ("TV", 0.0)])


def test_warehouse_refresh_is_idempotent_on_catalog_tables(
    spark, awkward_shop, tmp_path
):
    database = f"shop_{uuid.uuid4().hex}"
    output = str(tmp_path)
    spark.sql(f"CREATE DATABASE {database}")
    for _ in range(2):
        report = plans.warehouse_refresh_run(
            spark, awkward_shop, output, f"catalog:{database}"
        )
    assert_matches_sql(report, awkward_shop, get_job_sql(plans.warehouse_refresh_run))


def test_backfill_resumes_from_unfinished_dates(
    spark, awkward_shop, tmp_path, monkeypatch
):
    def run_backfill(**options):
        return plans.report_daily_backfill(
            spark, awkward_shop, str(tmp_path), **options
        )

    dates = {
        str(row.date)
        for row in run_backfill(first="2024-03-09", last="2024-03-10").collect()
    }
    assert dates == {"2024-03-09", "2024-03-10"}

    computed_days, upsert_calls = [], []
    original_bookings = maintenance._bookings
    original_upsert = KeyedTable.upsert

    def spy_on_bookings(history, spend, days):
        computed_days.append(days)
        return original_bookings(history, spend, days)

    def fail_on_second_upsert(table, batch):
        upsert_calls.append(batch)
        if len(upsert_calls) == 2:
            raise InterruptedError
        original_upsert(table, batch)

    monkeypatch.setattr(maintenance, "_bookings", spy_on_bookings)
    monkeypatch.setattr(KeyedTable, "upsert", fail_on_second_upsert)
    with pytest.raises(InterruptedError):
        run_backfill(days_per_step=5)
    run_backfill(days_per_step=5)
    assert dates.isdisjoint(computed_days[0]) and computed_days[1:] == [
        computed_days[0][5:]
    ]

    ledger = run_backfill(first="2024-03-10", last="2024-03-10", reopen=True)
    assert computed_days[2:] == [("2024-03-10",)]
    assert_matches_sql(ledger, awkward_shop, get_job_sql(plans.report_daily_backfill))
