"""File readers and writers for journeys, the report, weights and quarantined rows.

An export is a folder of part files, each with a header. Reading them by name preserves row order.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchledger.functions.times import TIMESTAMP_FORMAT
from touchledger.schemas import JOURNEYS, PHASES, REPORT, WEIGHTS, Table

WEIGHTS_HEADER = ["channel", *[f"{phase} weight" for phase in PHASES]]

_REPORT_FILE = Table(
    "report", REPORT.types | {"CPO": "double", "ROAS": "double"}, REPORT.key
)

# Standard CSV: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "positiveInf": "inf",
    "negativeInf": "-inf",
}

# A multiline CSV file is not splittable and is read by a single task, so cap the size of each part.
_ROWS_PER_PART = 2_000_000


def _write_export(rows: DataFrame, path: str) -> None:
    writer = rows.write.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_ROWS_PER_PART
    )
    writer.csv(path, mode="overwrite")


def _read_export(spark: SparkSession, path: str, table: Table) -> DataFrame:
    reader = spark.read.options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True, mode="FAILFAST"
    )
    rows = reader.csv(path, schema=table.ddl).withColumn(
        "part", F.col("_metadata.file_name")
    )
    # Restore empty strings: Spark reads them as null, and exported string columns are never null.
    return rows.fillna("")


def write_journeys_csv(journeys: DataFrame, path: str) -> None:
    """Export journeys sorted by conversion, time and session; empty input writes only the header."""
    rows = journeys.select(*JOURNEYS.columns)
    _write_export(rows.orderBy("conversion_id", "timestamp", "session_id"), path)


def read_journeys_csv(spark: SparkSession, path: str) -> DataFrame:
    return _read_export(spark, path, JOURNEYS).drop("part")


def read_journeys_json(spark: SparkSession, path: str) -> DataFrame:
    """Read prebuilt journey records in JSON Lines format."""
    reader = spark.read.options(timestampNTZFormat=TIMESTAMP_FORMAT, mode="FAILFAST")
    return reader.json(path, schema=JOURNEYS.ddl)


def write_report_csv(metrics: DataFrame, path: str) -> None:
    """Export the report sorted by channel and date; infinity is ``inf`` and a null ratio is empty."""
    ratios = [
        f"replace(string({name}), 'Infinity', 'inf') AS {name}"
        for name in ("CPO", "ROAS")
    ]
    _write_export(
        metrics.selectExpr(*REPORT.columns, *ratios).orderBy(*REPORT.key), path
    )


def read_report_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported report, adding each row's 1-based ``position``.

    Rows are numbered within their part file, then offset by the row counts of the preceding parts.
    """
    rows = _read_export(spark, path, _REPORT_FILE)
    part_counts = dict(sorted(rows.groupBy("part").count().collect()))
    part_offsets = F.map_from_arrays(
        F.lit(list(part_counts)).cast("array<string>"),
        F.lit([0, *accumulate(part_counts.values())][:-1]).cast("array<bigint>"),
    )
    part_row_number = F.row_number().over(Window.partitionBy("part").orderBy("line"))
    return (
        rows.withColumn("line", F.monotonically_increasing_id())
        .withColumn("position", part_offsets[F.col("part")] + part_row_number)
        .selectExpr("position", *REPORT.columns, "CPO AS cpo", "ROAS AS roas")
    )


def write_weights_csv(weights: DataFrame, path: str) -> None:
    _write_export(
        weights.select(*WEIGHTS.columns).toDF(*WEIGHTS_HEADER).orderBy("channel"), path
    )


def read_weights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a weights file, failing on a wrong header, too few fields or a non-numeric weight."""
    file_schema = Table(
        WEIGHTS.name, dict(zip(WEIGHTS_HEADER, WEIGHTS.types.values())), WEIGHTS.key
    )
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
    return reader.csv(path, schema=file_schema.ddl).toDF(*WEIGHTS.columns)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read any CSV with a header, inferring the schema."""
    return spark.read.options(**_CSV_OPTIONS, inferSchema=True).csv(path)


def quarantine(rows: DataFrame, output: str, name: str) -> None:
    """Write a job's rejected rows to ``<output>/quarantine/<name>``."""
    rows.write.parquet(f"{output}/quarantine/{name}", mode="overwrite")
