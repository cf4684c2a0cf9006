"""Parsing and validation of delivered CSV files, which are stored as one whole file per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.functions.csv_text import split_fields, split_lines, cast_field
from touchledger.functions.evaluation import computed_once
from touchledger.schemas import WEIGHTS, Table
from touchledger.sources.files import WEIGHTS_HEADER


def read_delivery_folder(spark: SparkSession, path: str, target: Table) -> DataFrame:
    """Read the CSV files in a folder as ``csv_files`` rows.

    A file's id is its numeric name, as in ``17.csv``, or otherwise a hash of its path.

    Spark would launch a task for every few dozen files, however small, here and downstream. To
    avoid this, coalesce to the shuffle partition count or the core count, whichever is larger.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    file_number = F.regexp_extract(
        "_metadata.file_name", r"^(-?[0-9]+)(\.csv)?$", 1
    ).try_cast("bigint")
    files = spark.read.text(path, wholetext=True).select(
        F.coalesce(file_number, F.xxhash64("_metadata.file_path")).alias("file_id"),
        F.lit(target.name).alias("target_table"),
        F.col("value").alias("file_text"),
    )
    return files.coalesce(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def split_file_lines(files: DataFrame) -> DataFrame:
    """Explode ``file_text`` to one row per line: ``line_no``, ``line``, ``fields`` and ``header``.

    Empty lines are skipped but counted in ``line_no``. Line 1, the header, is always emitted, so a
    file without data rows is not dropped. If that line is empty, ``header`` is null.
    """
    id_columns = [column for column in files.columns if column != "file_text"]
    return (
        files.select(*id_columns, split_lines("file_text").alias("lines"))
        .withColumn("header", split_fields(F.expr("nullif(lines[0], '')")))
        .select(
            *id_columns, "header", F.posexplode_outer("lines").alias("index", "line")
        )
        .where("index = 0 OR line != ''")
        .selectExpr(*id_columns, "header", "index + 1 AS line_no", "line")
        .withColumn("fields", computed_once(split_fields("line")))
    )


def typed_values(table: Table) -> dict[str, Column]:
    """Return expressions that cast a line's fields to the columns of ``table``."""
    return {
        column: cast_field(F.get("fields", index), dtype)
        for index, (column, dtype) in enumerate(table.types.items())
    }


def line_fault(table: Table, header: Sequence[str] | None = None) -> Column:
    """Return a line's parse error against ``table``, or null if valid. Empty fields are allowed."""
    error = (
        F.when(
            ~F.col("header").eqNullSafe(F.lit(list(header or table.columns))),
            "wrong header",
        )
        .when(F.expr("line_no = 1"), None)
        .when(F.expr("fields IS NULL"), "open quote")
        .when(F.expr(f"size(fields) != {len(table.columns)}"), "wrong number of fields")
    )
    for index, (column, dtype) in enumerate(table.types.items()):
        if dtype != "string":
            field = F.get("fields", index)
            cast_failed = (field != "") & cast_field(field, dtype).isNull()
            error = error.when(cast_failed, f"{column} is not a number")
    return error


def lacks_required_field(table: Table) -> Column:
    required_indices = [
        index for index, column in enumerate(table.columns) if column in table.required
    ]
    return F.expr(
        " OR ".join(f"get(fields, {index}) = ''" for index in required_indices)
    )


def validate_weight_files(lines: DataFrame) -> DataFrame:
    """Return each ``version_id`` with its first rejection ``reason``, null if the file is valid."""
    error = F.coalesce(
        line_fault(WEIGHTS, WEIGHTS_HEADER),
        F.when(lacks_required_field(WEIGHTS), "empty field"),
    )
    return (
        lines.withColumn("fault", error)
        .groupBy(
            "version_id", F.expr("if(line_no > 1, get(fields, 0), NULL) AS channel")
        )
        .agg(
            F.expr(
                "min(struct(line_no, fault)) FILTER (WHERE fault IS NOT NULL) AS unreadable"
            ),
            F.expr(
                """if(count(*) > 1, struct(max(line_no) AS line_no, 'repeated channel' AS fault),
                      NULL) AS repeated"""
            ),
        )
        .groupBy("version_id")
        .agg(F.expr("min(coalesce(unreadable, repeated)) AS first"))
        .selectExpr(
            "version_id", "'line ' || first.line_no || ': ' || first.fault AS reason"
        )
    )


def accepted_weights(lines: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the weights from files that passed validation, with their ``version_id``."""
    valid_lines = lines.join(
        validation_results.where("reason IS NULL"), "version_id", "left_semi"
    )
    weights = valid_lines.where("line_no > 1").withColumns(typed_values(WEIGHTS))
    return weights.select("version_id", *WEIGHTS.columns)
