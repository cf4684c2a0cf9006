"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    key id row tied score spans start size verdict fingerprint component_id n_tokens n_bytes digest
    position item_id segment rank query_id vector message parent copies _salt
""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta vé wi xo zü".split()


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' columns."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = [
        f"'extra' AS {name}" for name in CONFLICTING_COLUMNS if name not in schema.names
    ]
    return (
        spark.createDataFrame(arrow_table).coalesce(2).selectExpr("*", *extra_columns)
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def edge_case_documents(rng: random.Random) -> list[tuple]:
    """Return null, empty and blank texts, null IDs, a duplicate row and an ID with two texts."""
    duplicate_row = (903, random_text(rng, 80))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        duplicate_row,
        duplicate_row,
        (904, random_text(rng, 60)),
        (904, random_text(rng, 60)),
        (None, random_text(rng, 60)),
        (None, None),
        (-5, "😀 Ünï\x00code text"),
    ]
