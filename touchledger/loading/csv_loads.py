"""Read delivered CSV files and load them into the warehouse.

Files are comma-separated with optional double quotes, an optional byte order mark and LF or CRLF
line endings. Text is kept verbatim, including leading zeros, spaces and literals such as NA.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.csv_text import INTEGER, NUMBER
from touchledger.operators.groups import GroupedRows, overall
from touchledger.operators.skew import find_hot_keys
from touchledger.operators.unions import union_by_name
from touchledger.parallel import run_in_parallel
from touchledger.schemas import (
    ATTRIBUTION,
    CSV_FILES,
    INPUTS,
    REPORT,
    SESSIONS,
    WEIGHT_FILES,
    Table,
)
from touchledger.sources.deliveries import (
    accepted_weights,
    split_file_lines,
    lacks_required_field,
    line_fault,
    read_delivery_folder,
    typed_values,
    validate_weight_files,
)
from touchledger.sources.files import quarantine
from touchledger.sources.inputs import read_table
from touchledger.sources.stores import Source, Store, open_store
from touchledger.workspace import checkpoint, resolve_output_folder

OUTCOMES = ("loaded", "malformed", "incomplete", "duplicate")


def sessions_csv_read(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse delivered session files into typed rows with ``file_id`` and ``line_no``.

    Empty fields become null, and duplicates are kept. Malformed lines, and all lines of a file with
    an invalid header, are quarantined with the error in ``fault``.
    """
    files = read_table(spark, source, CSV_FILES).where(
        F.col("target_table") == SESSIONS.name
    )
    lines = split_file_lines(files).withColumn("fault", line_fault(SESSIONS))
    rejected = lines.where("fault IS NOT NULL").select(
        "file_id", "line_no", "line", "fault"
    )
    quarantine(
        rejected, resolve_output_folder(spark, output, "sessions_csv"), "session_lines"
    )
    parsed = lines.where("fault IS NULL AND line_no > 1").withColumns(
        typed_values(SESSIONS)
    )
    return parsed.select("file_id", "line_no", *SESSIONS.columns)


def weights_csv_read(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the weights from every proposed weights file that passes validation.

    A partial model would silently shift credit, so one invalid line or duplicate channel rejects
    the whole file. Rejected files are listed in quarantine with the reason.
    """
    lines = split_file_lines(read_table(spark, source, WEIGHT_FILES))
    validation_results = checkpoint(validate_weight_files(lines))
    output = resolve_output_folder(spark, output, "weights_csv")
    quarantine(
        validation_results.where("reason IS NOT NULL"), output, WEIGHT_FILES.name
    )
    return accepted_weights(lines, validation_results)


def csv_schema_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the narrowest type for each column of each delivered file, to detect schema drift.

    Types are ``empty``, ``integer``, ``double`` and ``string``. Lines whose field count differs
    from the header's are ignored.
    """
    rank = f"""CASE WHEN line_no = 1 OR field = '' THEN 0 WHEN field RLIKE r'{INTEGER}' THEN 1
                     WHEN field RLIKE r'{NUMBER}' THEN 2 ELSE 3 END"""
    fields = F.expr("if(line != '' AND size(fields) = size(header), fields, NULL)")
    return (
        split_file_lines(read_table(spark, source, CSV_FILES))
        .select(
            "file_id", "line_no", "header", F.posexplode(fields).alias("index", "field")
        )
        .selectExpr("*", "index + 1 AS column_no", "header[index] AS column_name")
        .groupBy("file_id", "column_no", "column_name")
        .agg(
            F.expr(
                f"array('empty', 'integer', 'double', 'string')[max({rank})] AS inferred_type"
            ),
            F.expr("count_if(line_no > 1 AND field != '') AS filled_values"),
            F.expr("count_if(line_no > 1 AND field = '') AS empty_values"),
        )
    )


def create_tables(warehouse: Store) -> None:
    """Create the three input tables and the two output tables if they do not exist."""
    tables = (*INPUTS, ATTRIBUTION, REPORT)
    run_in_parallel(
        warehouse.spark, *[partial(warehouse.create, table) for table in tables]
    )


def warehouse_setup_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    warehouse: Source | None = None,
) -> DataFrame:
    """Create the warehouse tables and load the delivered files; see ``load_files``.

    The tables are stored in ``output`` unless ``warehouse`` specifies another store.
    """
    output = resolve_output_folder(spark, output, "warehouse")
    target = open_store(spark, warehouse or output)
    create_tables(target)
    return load_files(read_table(spark, source, CSV_FILES), target, output)


def load_files(files: DataFrame, warehouse: Store, output: str) -> DataFrame:
    """Append each file's lines to its ``target_table``, and count them per file and outcome.

    A line is ``malformed`` if it cannot be parsed with the table's schema, ``incomplete`` if a
    required field is empty, ``duplicate`` if an earlier line or a different stored row has its key,
    and otherwise ``loaded``. The first three are quarantined. A line identical to a stored row
    counts as loaded and is not appended again, so an interrupted load can be safely retried.
    """
    outcome_sql = (
        "if(is_first AND coalesce(stored_row = row, true), 'loaded', 'duplicate')"
    )
    lines = _load(files, warehouse, output, outcome_sql)
    counts = [
        F.expr(f"count_if(outcome = '{outcome}') AS {outcome}") for outcome in OUTCOMES
    ]
    return lines.groupBy("file_id", "target_table").agg(*counts)


def load_csv_folders(
    spark: SparkSession,
    source: Source,
    output: str | None,
    sessions: str | None = None,
    costs: str | None = None,
    conversions: str | None = None,
    warehouse: Source | None = None,
) -> DataFrame:
    """Append new, valid lines to each input table from its folder of CSV files.

    The tables are stored in ``output`` unless ``warehouse`` specifies another store. Missing tables
    are initialized from ``source``. Returns every data line with its ``outcome`` and, unless it is
    ``malformed`` or ``incomplete``, its key as ``row_id``. The outcome is ``stored`` if the key
    already exists in the table, ``duplicate`` if it appears on an earlier line, and otherwise
    ``loaded``. Lines that were not loaded are quarantined, and reruns do not duplicate rows.
    """
    inputs = [pair for pair in zip((sessions, costs, conversions), INPUTS) if pair[0]]
    if not inputs:
        raise ValueError("name a folder of sessions, costs or conversions")
    output = resolve_output_folder(spark, output, "warehouse")
    target = open_store(spark, warehouse or output)
    for table in INPUTS:
        target.create(table, partial(read_table, spark, source, table))
    files = union_by_name(
        read_delivery_folder(spark, folder, table) for folder, table in inputs
    )
    outcome_sql = (
        "if(stored_row IS NULL, if(is_first, 'loaded', 'duplicate'), 'stored')"
    )
    lines = _load(files, target, output, outcome_sql).where("line_no > 1")
    return lines.selectExpr(
        "file_id", "line_no", "target_table", "outcome", "row[0] AS row_id"
    )


def _load(
    files: DataFrame, warehouse: Store, output: str, outcome_sql: str
) -> DataFrame:
    """Append the first valid line for each new key, and label valid lines with ``outcome_sql``."""
    flagged = _with_key_status(_read_lines(files), warehouse)
    lines = checkpoint(
        flagged.withColumn("outcome", F.expr(f"nvl2(row, {outcome_sql}, outcome)"))
    )

    def append(table: Table) -> None:
        new_rows = lines.where(
            f"target_table = '{table.name}' AND is_first AND stored_row IS NULL"
        )
        columns = [
            f"row[{index}] AS {column}" for index, column in enumerate(table.columns)
        ]
        warehouse.append(table, new_rows.selectExpr(*columns))

    rejected = lines.where("outcome != 'loaded'").drop("row", "is_first", "stored_row")
    write_quarantine = partial(quarantine, rejected, output, "csv_lines")
    run_in_parallel(
        warehouse.spark, write_quarantine, *[partial(append, table) for table in INPUTS]
    )
    return lines


def _case_by_target_table(
    expr_fn: Callable[[Table], Column], default: str | None = None
) -> Column:
    case_expr = F.lit(default)
    for table in INPUTS:
        case_expr = F.when(
            F.col("target_table") == table.name, expr_fn(table)
        ).otherwise(case_expr)
    return case_expr


def _to_string_array(values) -> Column:
    """Cast values to a string array so that rows from all tables fit in one column."""
    return F.array(*[value.cast("string") for value in values])


def _read_lines(files: DataFrame) -> DataFrame:
    """Parse and validate each line, setting its initial ``outcome`` and, if valid, its ``row``."""
    outcome = (
        F.when(F.expr("line_no = 1"), None)
        .when(F.expr("fault IS NOT NULL"), "malformed")
        .when(_case_by_target_table(lacks_required_field), "incomplete")
        .otherwise("loaded")
    )
    row = _case_by_target_table(
        lambda table: _to_string_array(typed_values(table).values())
    )
    return checkpoint(
        split_file_lines(files)
        .withColumn("fault", _case_by_target_table(line_fault, "unknown table"))
        .withColumn("outcome", outcome)
        .withColumn("row", F.when(F.expr("outcome = 'loaded'"), row))
        .drop("header", "fields")
    )


def _with_key_status(lines: DataFrame, warehouse: Store) -> DataFrame:
    """Flag the first valid line per key with ``is_first``, and attach each key's ``stored_row``.

    The warehouse scan is filtered to the incoming keys.
    """
    valid = lines.where("row IS NOT NULL").selectExpr(
        "*", "row[0] AS key", "struct(file_id, line_no) AS place"
    )

    def read_stored(table: Table) -> DataFrame:
        keys = (
            valid.where(F.col("target_table") == table.name)
            .select("key")
            .toDF(*table.key)
        )
        return warehouse.read(table, matching=keys).select(
            F.lit(table.name).alias("target_table"),
            F.col(*table.key).alias("key"),
            _to_string_array(map(F.col, table.columns)).alias("taken_by"),
        )

    stored = run_in_parallel(
        warehouse.spark, *[partial(read_stored, table) for table in INPUTS]
    )
    key_cols = ["target_table", "key"]
    flagged = (
        GroupedRows.unordered(
            union_by_name([valid, *stored]),
            key_cols,
            "place",
            find_hot_keys(valid, *key_cols),
        )
        .add(first=overall.min("place"), stored_row=overall.max("taken_by"))
        .rows.where("place IS NOT NULL")
        .selectExpr(*lines.columns, "place = first AS is_first", "stored_row")
    )
    return union_by_name([flagged, lines.where("row IS NULL")])
