"""Helpers for writing small tables and comparing results."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchledger import schemas
from touchledger.jobs import JOBS
from touchledger.schemas import Table
from touchledger.statements import with_shared_ctes

SOURCE_TABLES = (
    *schemas.INPUTS,
    schemas.WEIGHTS,
    schemas.RULES,
    schemas.SHARED_IDS,
    schemas.CSV_FILES,
    schemas.WEIGHT_FILES,
    schemas.SESSION_FEED,
    schemas.COST_FEED,
    schemas.CONVERSION_FEED,
    schemas.REQUESTS,
    schemas.REPLIES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    schemas.MONEY: pa.decimal128(18, 4),
    schemas.WEIGHT: pa.decimal128(9, 4),
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def write_rows(path: Path, table: Table, rows: Iterable[tuple]) -> None:
    """Write rows to one Parquet file, accepting numbers for decimals and strings for timestamps."""
    rows = list(rows)
    columns = {}
    for index, (name, dtype) in enumerate(table.types.items()):
        values = [row[index] for row in rows]
        if dtype.startswith(("decimal", "timestamp")):
            string_values = [None if value is None else str(value) for value in values]
            columns[name] = pa.array(string_values, pa.string()).cast(
                _ARROW_TYPES[dtype]
            )
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all source tables to a folder, leaving unspecified tables empty."""
    for table in SOURCE_TABLES:
        write_rows(
            folder / f"{table.name}.parquet", table, rows_by_table.pop(table.name, [])
        )
    assert not rows_by_table, f"unknown tables {list(rows_by_table)}"
    return str(folder)


def database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each source table in ``folder``."""
    connection = duckdb.connect()
    for table in SOURCE_TABLES:
        path = Path(folder, f"{table.name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table.name} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def sql_rows(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the source tables and shared CTEs and return its rows."""
    return database(folder).sql(with_shared_ctes(query)).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    if isinstance(actual, DataFrame):
        actual = actual.collect()

    def sort_key(row: tuple) -> list[str]:
        return [str(value) for value in row if not isinstance(value, float)]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance), (
                    actual_row,
                    expected_row,
                )
            else:
                assert a == b, (actual_row, expected_row)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    df: DataFrame, folder: str, statement: str, rows: list | None = None
) -> None:
    """Assert that ``df`` has the same column names, types and rows as a SQL statement's result.

    Pass ``rows`` if ``df`` has already been collected.
    """
    connection = database(folder)
    expected = connection.sql(statement)
    sql_types = [re.sub(r"\s", "", str(dtype).lower()) for dtype in expected.types]
    assert df.dtypes == [
        (n, _SPARK_TYPES.get(t, t)) for n, t in zip(expected.columns, sql_types)
    ]
    assert_same_rows(df if rows is None else rows, expected.fetchall())


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with each stage's shuffle write record count.

    Automatic broadcast joins are disabled inside the block.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    counts += [store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages]


@contextmanager
def scanned_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of rows each stage read from files.

    Automatic broadcast joins are disabled inside the block. Streaming queries use their own job
    groups, so this counts all stages that start in the block.
    """
    sc, counts = spark.sparkContext, []
    first_job_id = sc._jsc.sc().dagScheduler().nextJobId()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield counts
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, sc._jsc.sc().dagScheduler().nextJobId())
    )
    stages = filter(
        tracker.getStageInfo, {stage for job in jobs if job for stage in job.stageIds}
    )
    counts += [store.lastStageAttempt(stage).inputRecords() for stage in stages]


@contextmanager
def running_jobs(
    request, spark: SparkSession, source: str
) -> Iterator[dict[str, Future]]:
    """Submit the job for each ``name`` parameter among the module's selected tests.

    Yields futures keyed by job name, each resolving to the result DataFrame and its collected rows.

    On small tables, Spark planning and scheduling dominate runtime, so batch jobs run concurrently.
    Streaming jobs run sequentially because the first one sets up a callback that they all share.
    """

    def run_job(name: str) -> tuple[DataFrame, list]:
        result_df = JOBS[name](spark, source)
        return result_df, result_df.collect()

    tests = [test for test in request.session.items if test.module is request.module]
    job_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(5) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        yield {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                run_job, name
            )
            for name in job_names
        }
