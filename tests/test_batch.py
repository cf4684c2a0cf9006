"""Test the batch pipeline and its persisted outputs against a small, hand-computed example."""

import csv
from math import inf
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    scanned_rows,
    sql_rows,
    write_rows,
    write_tables,
)
from touchledger import plans
from touchledger.__main__ import main
from touchledger.operators.constraints import ConstraintError
from touchledger.plans.batch import Batch, report_from_attribution, run_attribution
from touchledger.schemas import ATTRIBUTION, COSTS, JOURNEYS, REPORT, Table
from touchledger.sources.stores import FolderStore, SchemaError

SHOP = {
    "session_sources": [
        ("s1", "ann", "2024-05-01", "09:00:00", "Search", 1, 0, 0),
        ("s2", "ann", "2024-05-01", "18:00:00", "Mail", 1, 1, 0),
        ("s3", "ann", "2024-05-02", "12:00:00", "Search", 1, 1, 1),
        ("007", "bob", "2024-05-01", "11:00:00", "Radio", 1, 0, 0),
        ("s5", "bob", "2024-05-32", "23:00:00", "Radio", 0, 0, 0),
        ("s6", "cy", "2024-05-01", "noon", "Search", 0, 0, 1),
    ],
    "session_costs": [
        ("s1", 2),
        ("s2", None),
        ("s3", 4),
        ("s5", 0),
        ("s6", 1.5),
        ("gone", 9),
    ],
    "conversions": [
        ("c1", "ann", "2024-05-02", "12:00:00", 100),
        ("c2", "ann", "2024-05-04", "15:00:00", 50),
        ("c3", "bob", "2024-05-02", "10:00:00", 80),
        ("c4", "dee", "2024-05-02", "10:00:00", 30),
    ],
    "channel_weights": [("Search", 2, 1, 3), ("Mail", 5, 2, 1)],
}
REPORTS = {
    "as_coded": [
        ("Mail", "2024-05-01", 0.0, 4.0, 300.0, 0.0, inf),
        ("Radio", "2024-05-01", 0.0, 0.0, 0.0, None, None),
        ("Radio", "2024-05-32", 0.0, 0.0, 0.0, None, None),
        ("Search", "2024-05-01", 5.5, 0.0, 0.0, inf, 0.0),
        ("Search", "2024-05-02", 8.0, 4.0, 300.0, 2.0, 37.5),
    ],
    "corrected": [
        ("Mail", "2024-05-01", 0.0, 1.05, 90.0, 0.0, inf),
        ("Radio", "2024-05-01", 0.0, 1.0, 80.0, 0.0, inf),
        ("Radio", "2024-05-32", 0.0, 0.0, 0.0, None, None),
        ("Search", "2024-05-01", 3.5, 0.35, 30.0, 10.0, 30 / 3.5),
        ("Search", "2024-05-02", 4.0, 0.6, 30.0, 4 / 0.6, 7.5),
    ],
}
EXCLUDED_SESSIONS = {"as_coded": {"s6"}, "corrected": {"s5", "s6"}}


def read_export(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Read an export's header and rows with Python's csv module, independently of Spark."""
    rows = []
    for part_path in sorted(folder.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *part_rows = csv.reader(csv_file)
        rows += part_rows
    return header, rows


@pytest.mark.parametrize("profile", REPORTS)
def test_run_overwrites_all_outputs(spark, tmp_path, small_shop, profile):
    output = tmp_path / "out"
    run_attribution(spark, small_shop, str(output), profile)
    result_df = run_attribution(
        spark, write_tables(tmp_path, **SHOP), str(output), profile
    )

    assert_same_rows(result_df, REPORTS[profile])
    store = FolderStore(spark, str(output))
    assert_same_rows(store.read_checked(REPORT), [row[:5] for row in REPORTS[profile]])
    _, journeys = read_export(output / "customer_journeys.csv")
    assert_same_rows(
        store.read_checked(ATTRIBUTION).drop("ihc"), [row[:2] for row in journeys]
    )
    quarantined_df = spark.read.parquet(str(output / "quarantine/invalid_times"))
    assert {row.row_id for row in quarantined_df.collect()} == EXCLUDED_SESSIONS[
        profile
    ]

    header, rows = read_export(output / "channel_metrics.csv")
    assert header == [
        "channel_name",
        "date",
        "cost",
        "ihc",
        "ihc_revenue",
        "CPO",
        "ROAS",
    ]
    assert [tuple(row[:2]) for row in rows] == [row[:2] for row in REPORTS[profile]]
    ratios = [[float(field) if field else None for field in row[-2:]] for row in rows]
    assert ratios == [pytest.approx(row[-2:]) for row in REPORTS[profile]]
    assert rows[0][-1] == "inf"


@pytest.mark.parametrize(
    "table, row",
    [
        ("session_sources", SHOP["session_sources"][0]),
        ("conversions", ("c9", None, "2024-05-02", "10:00:00", 1)),
        ("channel_weights", ("Mail", 1, 1, 1)),
    ],
)
def test_run_fails_before_writing_on_constraint_violation(spark, tmp_path, table, row):
    source = write_tables(tmp_path, **SHOP | {table: [*SHOP[table], row]})
    with pytest.raises(ConstraintError, match=table):
        plans.attribution_run(spark, source, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_run_scans_sessions_once_each_for_checks_journeys_and_report(spark, tmp_path):
    sessions = [
        (str(n), str(n), "2024-01-01", "10:00:00", "Mail", 0, 0, 0)
        for n in range(20_000)
    ]
    conversion = ("c", "7", "2024-01-02", "10:00:00", 5)
    source = write_tables(tmp_path, session_sources=sessions, conversions=[conversion])
    with scanned_rows(spark) as input_counts:
        report_df = plans.warehouse_refresh_run(spark, source, source)
    assert_same_rows(report_df.select("ihc", "ihc_revenue"), [(1.0, 5.0)])
    assert 0 < sum(input_counts) < 3.5 * len(sessions)


@pytest.mark.parametrize("buyers", [["ann"], []])
@pytest.mark.parametrize(
    "profile, faults",
    [("corrected", ["bad_date", "bad_time"]), ("as_coded", ["bad_time"])],
)
def test_invalid_timestamp_quarantine_includes_non_buyers(
    spark, tmp_path, buyers, profile, faults
):
    # The invalid date and time strings are synthetic test data.
    times = {
        "ok": ("2024-01-01", "10:00:00"),
        "bad_date": ("2024-02-30", "10:00:00"),
        "bad_time": ("2024-01-01", ""),
    }
    users = ("ann", "bob")
    sessions = [
        (user + status, user, *times[status], "TV", 0, 0, 0)
        for user in users
        for status in times
    ]
    conversions = [(user, user, "2024-01-02", "09:00:00", 5) for user in buyers]
    source = write_tables(tmp_path, session_sources=sessions, conversions=conversions)
    run_attribution(spark, source, source, profile)
    quarantined_df = spark.read.parquet(f"{source}/quarantine/invalid_times").select(
        "row_id", "status"
    )
    assert_same_rows(
        quarantined_df, [(user + status, status) for user in users for status in faults]
    )


def test_narrowing_preserves_journeys_with_duplicate_and_null_ids(spark, tmp_path):
    session_keys = [
        ("a", "ann"),
        ("a", "ann"),
        (None, "ann"),
        ("b", None),
        ("c", "bob"),
    ]
    sessions = [(*key, "2024-01-01", "10:00:00", None, 0, 0, 0) for key in session_keys]
    sessions.append(("d", "ann", None, None, "Mail", 0, 0, 0))
    conversion_keys = [("x", "ann"), ("x", "ann"), (None, "ann"), ("y", None)]
    conversions = [(*key, "2024-01-02", "10:00:00", 5) for key in conversion_keys]
    source = write_tables(tmp_path, session_sources=sessions, conversions=conversions)
    batch = Batch(spark, source, None, "corrected")
    expected = batch.journeys().collect()
    assert len(expected) == 9
    assert_same_rows(batch.journeys(narrowed=batch.narrowed()), expected)


def test_run_fails_on_renamed_column(spark, tmp_path):
    source = write_tables(tmp_path, **SHOP)
    mismatched_table = Table(
        COSTS.name, {"session_id": "string", "price": "int"}, COSTS.key
    )
    write_rows(tmp_path / "session_costs.parquet", mismatched_table, [("s1", 1)])
    with pytest.raises(SchemaError, match="price"):
        plans.attribution_run(spark, source)


def test_journeys_export_is_sorted_and_preserves_values(spark, tmp_path, awkward_shop):
    plans.customer_journeys_corrected(spark, awkward_shop, str(tmp_path))
    header, rows = read_export(tmp_path / "customer_journeys.csv")
    query = "SELECT conv_id, session_id, event_at::VARCHAR, channel_name FROM touches"
    expected = sorted(
        sql_rows(awkward_shop, query), key=lambda row: (row[0], row[2], row[1])
    )
    assert header == JOURNEYS.columns
    assert [tuple(row[:4]) for row in rows] == expected


@pytest.mark.parametrize(
    "profile, credits",
    [("as_coded", {"s2": 1 / 3, "s3": 8 / 3}), ("corrected", {"s1": 0.75, "s2": 0.25})],
)
def test_run_can_redistribute_credit(spark, tmp_path, profile, credits):
    rules = [("holder", "earlier_sessions_only", 0, ["Mail"])]
    source = write_tables(tmp_path, **SHOP, redistribution_rules=rules)
    run_attribution(spark, source, str(tmp_path), profile, redistribute=True)
    attribution_df = FolderStore(spark, str(tmp_path)).read(ATTRIBUTION)
    assert_same_rows(
        attribution_df.where("conv_id = 'c1'").drop("conv_id"), credits.items()
    )


@pytest.mark.parametrize(
    "profile, first_search",
    [("as_coded", (9.5, 5.0, 375.0)), ("corrected", (3.5, 2.5, 225.0))],
)
def test_report_uses_external_attribution_unchanged(
    spark, tmp_path, profile, first_search
):
    def build_report(*attribution_rows: tuple):
        write_rows(tmp_path / "theirs.parquet", ATTRIBUTION, attribution_rows)
        return report_from_attribution(spark, source, source, profile, table="theirs")

    source = write_tables(tmp_path, **SHOP)
    rows = build_report(("c1", "s1", 2.0), ("c2", "s1", 0.5)).collect()
    assert [row for row in rows if row.ihc] == [("Search", "2024-05-01", *first_search)]
    with pytest.raises(ConstraintError, match="theirs: 1 repeated"):
        build_report(("c1", "s1", 2.0), ("c1", "s1", 0.5))
    assert_same_rows(FolderStore(spark, source).read(REPORT), rows)


def test_report_has_only_cost_without_conversions(spark, tmp_path):
    source = write_tables(tmp_path, **SHOP | {"conversions": []})
    report_df = plans.attribution_run_corrected(spark, source, str(tmp_path / "out"))
    assert report_df.groupBy().sum("cost", "ihc").first() == (7.5, 0.0)
    assert read_export(tmp_path / "out/customer_journeys.csv") == (JOURNEYS.columns, [])


def test_cli_runs_batch_with_weights_file(spark, tmp_path):
    source = write_tables(tmp_path, **SHOP | {"channel_weights": []})
    weights_path = tmp_path / "weights.csv"
    weights_path.write_text(
        '\ufeff"channel","initializer weight","holder weight","closer weight"\n'
        '"Search","2","1","3"\n"Mail","5","2","1"',
        encoding="utf-8",
    )
    save_path = str(tmp_path / "saved")
    options = {
        "source": source,
        "output": tmp_path / "out",
        "weights-csv": weights_path,
        "save": save_path,
    }
    main(
        [
            "run_attribution",
            "--profile=corrected",
            *[f"--{k}={v}" for k, v in options.items()],
        ]
    )
    assert_same_rows(spark.read.parquet(save_path), REPORTS["corrected"])
