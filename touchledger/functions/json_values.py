"""Strictly typed JSON accessors that return null for missing fields and type mismatches.

``from_json`` coerces numbers to strings and returns partial results for truncated documents. Both
would hide upstream errors, so documents are parsed to VARIANT and types are checked explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.evaluation import computed_once
from touchledger.functions.times import parse_timestamp

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse ``json_col`` into ``document``, which is null unless the text is exactly one JSON object.

    Duplicate keys resolve to the last value. Spark supports this only through a session config,
    which this function enables. Documents over the 128 MiB VARIANT limit also become null.

    The parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array whose next element must be a random sentinel that the input cannot forge.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    sentinel = uuid.uuid4().hex
    wrapped = F.try_parse_json(F.concat(F.lit("["), json_col, F.lit(f',"{sentinel}"]')))
    is_single_value = F.try_variant_get("_wrapped", "$[1]", "string") == sentinel
    return (
        df.withColumn(
            "_wrapped", computed_once(F.when(F.col(json_col).rlike(r"^\s*\{"), wrapped))
        )
        .withColumn(
            "document",
            F.when(is_single_value, F.variant_get("_wrapped", "$[0]", "variant")),
        )
        .drop("_wrapped")
    )


def _get_typed_field(
    value: Column | str, path: str, type_pattern: str, data_type: str
) -> Column:
    field = F.try_variant_get(value, path, "variant")
    return F.when(
        F.schema_of_variant(field).rlike(f"^({type_pattern})"),
        field.try_cast(data_type),
    )


def json_string(value: Column | str, path: str = "$") -> Column:
    return _get_typed_field(value, path, "STRING", "string")


def json_int(value: Column | str, path: str) -> Column:
    return _get_typed_field(value, path, "BIGINT", "int")


def json_number(value: Column | str, path: str) -> Column:
    return _get_typed_field(value, path, "BIGINT|DECIMAL|DOUBLE", "double")


def json_timestamp(value: Column | str, path: str) -> Column:
    return parse_timestamp(F.try_variant_get(value, path, "string"))


def json_list(value: Column | str, path: str) -> Column:
    """Extract the JSON array at ``path`` as an array of VARIANT elements."""
    return F.try_variant_get(value, path, "array<variant>")
