"""Strict parsing of CSV text stored in a column.

``from_csv`` is permissive: it pads short lines and closes unterminated quotes. Loaders need to
detect those errors, so fields are extracted with a regex instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Matches a comma and the next field. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD = r',("(?:[^"]++|"")*+"|(?!")[^,]*+)'


def split_lines(text: Column | str) -> Column:
    """Strip the byte order mark and split file contents on LF or CRLF line endings."""
    return F.split(F.regexp_replace(text, r"^\ufeff", ""), r"\r?\n")


def split_fields(line: Column | str) -> Column:
    """Split a line into unquoted fields, or return null if a quoted field is not closed properly."""
    padded = F.concat(F.lit(","), line)
    fields = F.transform(F.regexp_extract_all(padded, F.lit(_FIELD)), _unquote)
    return F.when(padded.rlike(rf"^(?:{_FIELD})*+\z"), fields)


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def cast_field(field: Column, data_type: str) -> Column:
    """Cast a field to string, int or decimal. Empty or invalid values become null."""
    if data_type == "string":
        return F.when(field != "", field)
    return F.when(
        field.rlike(INTEGER if data_type == "int" else NUMBER),
        field.try_cast(data_type),
    )
