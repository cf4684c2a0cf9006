"""Snapshot the input tables so that a run can be reproduced on exactly the same rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.unions import union_by_name
from touchledger.parallel import run_in_parallel
from touchledger.schemas import INPUTS, Table
from touchledger.sources import folders
from touchledger.sources.stores import FolderStore, Source, open_store
from touchledger.workspace import resolve_output_folder


def source_tables_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a full snapshot of the three input tables, and return a manifest computed from it.

    The manifest lists each column's row count, null count and exact distinct count. A missing
    table or schema mismatch fails the job before anything is overwritten. ``output`` can then be
    used as the ``source`` of other jobs.
    """
    store = open_store(spark, source)
    source_dfs = [store.read_checked(table) for table in INPUTS]
    snapshot = FolderStore(spark, resolve_output_folder(spark, output, "snapshot"))
    if isinstance(store, FolderStore) and folders.same(
        spark, store.folder, snapshot.folder
    ):
        raise ValueError("a snapshot must not replace the tables that it copies")
    writes = [
        partial(snapshot.replace, table, rows)
        for table, rows in zip(INPUTS, source_dfs)
    ]
    return union_by_name(map(_build_manifest, INPUTS, run_in_parallel(spark, *writes)))


def _build_manifest(table: Table, rows: DataFrame) -> DataFrame:
    profiles = [
        F.expr(f"""struct('{column}' AS column_name, count(*) AS total_rows,
                       count_if({column} IS NULL) AS null_rows,
                       count(DISTINCT {column}) AS distinct_values)""")
        for column in table.columns
    ]
    column_stats = rows.agg(F.array(*profiles).alias("columns"))
    return column_stats.select(
        F.lit(table.name).alias("table_name"), F.inline("columns")
    )
