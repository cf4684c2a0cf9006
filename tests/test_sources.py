"""Read/write round-trip tests for every store type and file format."""

import datetime as dt
import json
import uuid
from decimal import Decimal
from math import inf
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from tests.awkward import DIRTY_CHANNELS
from tests.support import assert_same_rows, scanned_rows, shuffled_rows
from touchledger import loading
from touchledger.schemas import CONVERSIONS, COSTS, SESSIONS, Table
from touchledger.sources import files, folders
from touchledger.sources.inputs import read_table
from touchledger.sources.keyed_table import KeyedTable
from touchledger.sources.merged_table import MergedTable
from touchledger.sources.stores import JdbcStore, open_store
from touchledger.workspace import (
    CHECKPOINT_SETTING,
    checkpoint,
    resolve_output_folder,
    get_checkpoint_folder,
)

PAIRS = Table("pairs", {"key": "string", "value": "int"}, key=("key",))


@pytest.fixture
def embedded_database(spark, tmp_path) -> JdbcStore:
    """In-memory Derby database in the Spark JVM. Derby cannot compare its default text type."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    options = {
        "createTableColumnTypes": "session_id VARCHAR(64)",
        "pushDownPredicate": "false",
    }
    return JdbcStore(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", options
    )


@pytest.fixture(params=["folder", "catalog", "jdbc"])
def store(request, spark, tmp_path):
    if request.param == "jdbc":
        return request.getfixturevalue("embedded_database")
    if request.param == "folder":
        return open_store(spark, str(tmp_path))
    database = f"shop_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    return open_store(spark, f"catalog:{database}")


@pytest.mark.parametrize("table", [SESSIONS, COSTS], ids=lambda table: table.name)
def test_store_creates_appends_and_replaces(
    spark, small_shop, awkward_shop, store, table
):
    first_df, second_df = (
        read_table(spark, shop, table) for shop in (small_shop, awkward_shop)
    )
    store.create(table)
    assert store.read_checked(table).isEmpty()
    store.append(table, first_df)
    store.append(table, second_df)
    store.create(table)
    assert_same_rows(store.read(table), first_df.union(second_df).collect())
    assert_same_rows(store.replace(table, second_df), second_df.collect())


def test_failed_replace_preserves_table_and_update_applies_by_key(spark, store):
    store.create(
        COSTS,
        lambda: make_pairs(spark, "('a', 1), ('b', 2), ('c', 3)").toDF(*COSTS.columns),
    )
    snapshot_df = store.snapshot(COSTS)
    failing_df = spark.range(8).selectExpr(
        "id session_id", "if(id = 7, raise_error('lost'), 0) cost"
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="lost"):
        store.replace(COSTS, failing_df)
    changes_df = make_pairs(spark, "('a', 5), ('b', 0)").toDF(*COSTS.columns)
    store.update(COSTS, changes_df, changes_df.where("cost > 0"))
    assert_same_rows(store.read_checked(COSTS), [("a", 5), ("c", 3)])
    assert_same_rows(snapshot_df, [("a", 1), ("b", 2), ("c", 3)])


def test_jdbc_read_is_partitioned_and_preserves_float_cost_precision(
    spark, embedded_database
):
    float_table = Table(COSTS.name, COSTS.types | {"cost": "float"}, COSTS.key)
    embedded_database.append(
        float_table, spark.sql("SELECT 'a1' AS session_id, 12345.67 AS cost")
    )
    costs_df = embedded_database.read_checked(COSTS)
    assert costs_df.collect() == [("a1", Decimal("12345.67"))]
    assert costs_df.rdd.getNumPartitions() == 16


def test_snapshot_is_an_exact_copy(spark, awkward_shop, tmp_path):
    loading.source_tables_snapshot(spark, awkward_shop, str(tmp_path))
    with pytest.raises(ValueError, match="must not replace"):
        loading.source_tables_snapshot(spark, str(tmp_path), f"file:{tmp_path}/")
    expected = read_table(spark, awkward_shop, CONVERSIONS).collect()
    assert_same_rows(
        open_store(spark, str(tmp_path)).read_checked(CONVERSIONS), expected
    )


def test_snapshot_fails_on_a_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="session_sources"):
        loading.source_tables_snapshot(spark, str(tmp_path))


def test_report_round_trips_through_multipart_csv(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "_ROWS_PER_PART", 5)
    rows = [(name, "", 1e-7, 0.1 + 0.2, 1e22, -inf, None) for name in DIRTY_CHANNELS]
    columns = (
        "channel_name string, date string, cost double, ihc double, ihc_revenue double"
    )
    report_df = spark.createDataFrame(rows, f"{columns}, cpo double, roas double")
    files.write_report_csv(report_df, str(tmp_path))
    expected = [(position, *row) for position, row in enumerate(sorted(rows), 1)]
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert_same_rows(files.read_report_csv(spark, str(tmp_path)), expected, tolerance=0)


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name,count,price\n"a ""b"", c\\",2,0.5\n')
    df = files.read_csv(spark, str(tmp_path))
    assert df.dtypes == [("name", "string"), ("count", "int"), ("price", "double")]
    assert df.collect() == [('a "b", c\\', 2, 0.5)]


# Both files are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        "channel,holder weight,initializer weight,closer weight\nMail,1,2,3",
        "channel,initializer weight,holder weight,closer weight\nMail,1,tbd,3",
    ],
)
def test_read_weights_csv_fails_on_malformed_file(spark, tmp_path, text):
    (tmp_path / "weights.csv").write_text(text)
    with pytest.raises((Py4JJavaError, PySparkException), match="weights.csv"):
        files.read_weights_csv(spark, str(tmp_path)).collect()


def test_journeys_are_read_from_json_lines(spark, tmp_path):
    record = {
        "conversion_id": "01",
        "timestamp": "2024-03-10 02:30:00",
        "conversion": 1,
    }
    (tmp_path / "journeys.json").write_text(json.dumps(record))
    (row,) = files.read_journeys_json(spark, str(tmp_path)).select(*record).collect()
    assert row == ("01", dt.datetime(2024, 3, 10, 2, 30), 1)


def make_pairs(spark, values: str):
    return spark.sql(f"VALUES {values} AS pairs (key, value)")


@pytest.mark.parametrize("compact_after", [1, 100])
@pytest.mark.parametrize("row_id", [None, "value"])
@pytest.mark.parametrize("lookups", [(), ("key", "value")])
def test_keyed_table_replaces_rows_by_key(
    spark, tmp_path, row_id, compact_after, lookups
):
    table = KeyedTable(spark, str(tmp_path), PAIRS, row_id, compact_after, lookups)
    assert table.read().isEmpty()
    table.overwrite(make_pairs(spark, "('a', 1), ('a', 2), ('b', 3), ('', 4)"))
    table.append(make_pairs(spark, "('c', 5)"))
    table.replace(
        make_pairs(spark, "('a', 0), ('', 0)"), make_pairs(spark, "('a', 6), ('a', 7)")
    )
    table.upsert(make_pairs(spark, "('b', 8), ('d', 9)"))
    assert_same_rows(table.read(), [("a", 6), ("a", 7), ("b", 8), ("c", 5), ("d", 9)])
    assert_same_rows(
        table.read(before=2), [("a", 1), ("a", 2), ("b", 3), ("", 4), ("c", 5)]
    )
    lookup_df = spark.sql("VALUES 1, 3, 6, 6, 9 AS wanted (value)")
    assert_same_rows(table.read(matching=lookup_df), [("a", 6), ("d", 9)])
    assert len(list(tmp_path.glob("pairs/*-full"))) == (2 if compact_after == 1 else 1)


@pytest.mark.parametrize(
    ("row_id", "lookups"), [(None, ("key", "value")), ("value", ())]
)
def test_small_changes_are_merged_without_rewriting_a_large_table(
    spark, tmp_path, row_id, lookups
):
    base_path = str(tmp_path / "base")
    df = spark.range(20_000).selectExpr("sha2(string(id), 256) AS key", "0 AS value")
    df.union(make_pairs(spark, "('a', 1), ('b', 2), ('c', 3)")).write.parquet(base_path)
    table = KeyedTable(spark, str(tmp_path), PAIRS, row_id, 2, lookups, base_path)
    table.upsert(make_pairs(spark, "('a', 4)"))
    table.replace(make_pairs(spark, "('b', 0)"), make_pairs(spark, "('d', 5)"))
    table.upsert(make_pairs(spark, "('a', 6)"))
    table.upsert(make_pairs(spark, "('d', 7)"))
    assert_same_rows(table.read().where("value > 0"), [("a", 6), ("c", 3), ("d", 7)])
    assert_same_rows(
        table.read(before=3).where("value > 0"), [("a", 6), ("c", 3), ("d", 5)]
    )

    table.upsert(df)
    table.append(make_pairs(spark, "('e', 8)"))
    table.upsert(make_pairs(spark, "('c', 9)"))
    load_types = [
        path.name.split("-")[-1] for path in sorted(tmp_path.glob("pairs/*-*"))
    ]
    assert load_types == [
        "change",
        "change",
        "merged",
        "change",
        "merged",
        "change",
        "full",
    ]
    assert_same_rows(
        table.read().where("value > 0"), [("a", 6), ("c", 9), ("d", 7), ("e", 8)]
    )
    assert table.read().count() == 20_004


def test_lookup_scan_does_not_scale_with_table_size(spark, tmp_path):
    def count_scanned_rows(size: int) -> list[int]:
        table = KeyedTable(
            spark, str(tmp_path / str(size)), PAIRS, lookups=PAIRS.columns
        )
        df = spark.range(size).selectExpr("md5(string(id)) AS key", "int(id) AS value")
        table.overwrite(df)
        scan_counts = []
        for column in PAIRS.columns:
            matched_df = table.read(matching=df.where("value < 12").select(column))
            assert len(matched_df.collect()) == 12
            scan = (
                matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            )
            scan_counts.append(scan.metrics().apply("numOutputRows").value())
        return scan_counts

    for small_count, large_count in zip(
        count_scanned_rows(60_000), count_scanned_rows(600_000)
    ):
        assert 0 < large_count < 2 * small_count


def test_merged_table_initialization_and_bulk_lookup_shuffle_few_rows(spark, tmp_path):
    df = spark.range(100_000).selectExpr("md5(string(id)) AS key", "int(id) AS value")
    table = MergedTable(spark, str(tmp_path), PAIRS)
    with shuffled_rows(spark) as shuffle_counts:
        table.start_from(df)
        matched_rows = table.read(
            matching=df.where("value < 3000").select("key")
        ).collect()
    assert sorted(row.value for row in matched_rows) == list(range(3_000))
    assert 0 < sum(shuffle_counts) < 20_000


@pytest.mark.parametrize("row_id", [None, "value"])
def test_read_after_bulk_replace_shuffles_few_rows(spark, tmp_path, row_id):
    df = spark.range(100_000).selectExpr(
        "md5(string(nullif(id, 5000))) key", "int(id) value"
    )
    table = KeyedTable(spark, str(tmp_path), PAIRS, row_id)
    table.overwrite(df)
    table.replace(df.where("value < 3000"), df.where("value < 10"))
    with shuffled_rows(spark) as shuffle_counts:
        values = table.read().toArrow()["value"].to_pylist()
    assert sorted(values) == [*range(10), *range(3_000, 100_000)]
    assert 0 < sum(shuffle_counts) < 30_000


def test_bulk_lookup_does_not_shuffle_hot_key_rows(spark, tmp_path):
    df = spark.range(100_000).selectExpr(
        "md5(string(least(id, 9000))) key", "int(id) value"
    )
    table = KeyedTable(spark, str(tmp_path), PAIRS, "value")
    table.overwrite(df)
    table.replace(df.where("value BETWEEN 4000 AND 6999"), PAIRS.empty(spark))
    with shuffled_rows(spark) as shuffle_counts:
        lookup_df = df.where("value BETWEEN 6000 AND 9000").select("key")
        values = table.read(matching=lookup_df).toArrow()["value"].to_pylist()
    assert sorted(values) == list(range(7_000, 100_000))
    assert 0 < max(shuffle_counts) < 10_000


def test_bulk_lookup_with_hot_key_scans_table_once(spark, tmp_path):
    df = spark.range(100_000).selectExpr(
        "md5(string(nullif(least(id, 9000), 8000))) AS key", "int(id) AS value"
    )
    table = KeyedTable(spark, str(tmp_path), PAIRS, "value")
    table.overwrite(df)
    lookup_df = checkpoint(df.where("value BETWEEN 6000 AND 9010").select("key"))
    with scanned_rows(spark) as scan_counts:
        values = table.read(matching=lookup_df).toArrow()["value"].to_pylist()
    assert sorted(values) == [*range(6_000, 8_000), *range(8_001, 100_000)]
    assert sum(scan_counts) == 100_000


def test_keyed_table_ignores_failed_and_duplicate_loads(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), PAIRS)
    table.upsert(make_pairs(spark, "('a', 1)"), load=1)
    failing_df = spark.range(8).selectExpr(
        "'a' AS key", "if(id = 7, raise_error('lost'), 0) AS value"
    )
    with pytest.raises((Py4JJavaError, PySparkException), match="lost"):
        table.overwrite(failing_df, load=2)
    table.upsert(make_pairs(spark, "('a', 2)"), load=1)
    assert table.read().collect() == [("a", 1)]
    table.upsert(make_pairs(spark, "('a', 3)"), load=2)
    assert table.read().collect() == [("a", 3)]


def test_keyed_table_skips_loads_before_latest_full_load(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), PAIRS)
    for load_id in range(8, 12):
        write = table.overwrite if load_id == 10 else table.upsert
        write(make_pairs(spark, f"('a', {load_id})"), load=load_id)
    assert table.read(before=10).collect() == [("a", 9)]

    mock_exists = Mock(wraps=folders.exists)
    monkeypatch.setattr(folders, "exists", mock_exists)
    table.upsert(make_pairs(spark, "('b', 12)"))
    assert_same_rows(table.read(), [("a", 11), ("b", 12)])
    accessed_loads = {
        call.args[1].split("/")[-2] for call in mock_exists.call_args_list
    }
    assert accessed_loads == {
        "0000000010-full",
        "0000000011-change",
        "0000000012-change",
    }


def test_output_defaults_to_checkpoint_folder(spark):
    assert resolve_output_folder(spark, None, "job").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_requires_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
