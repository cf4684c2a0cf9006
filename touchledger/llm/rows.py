"""Row keys for documents whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(documents: DataFrame, id_col: str, text_col: str) -> Column:
    """Build a non-null composite key shared only by rows with the same id and text.

    Keys sort by their ``id`` field, with nulls last.
    """
    return F.struct(
        documents[id_col].isNull().alias("unnumbered"),
        documents[id_col].alias("id"),
        F.xxhash64(documents[text_col]).alias("content"),
    )


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def valid_utf8_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 with U+FFFD.

    Spark can store invalid UTF-8, but Python cannot decode it.
    """
    return F.make_valid_utf8(text_or_empty(text))


def drop_rows_by_key(
    documents: DataFrame, keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Drop the ``documents`` whose ``row_key`` is in ``keys["key"]``, preserving all columns."""
    return documents.join(
        keys, row_key(documents, id_col, text_col) == keys["key"], "left_anti"
    )
