"""Sum and ratio expressions used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.schemas import MONEY_TOTAL


def total(value: str, name: str | None = None, kind: str = "double") -> Column:
    """Sum a SQL expression, returning 0 if there are no non-null values.

    The cast is applied after the sum, so money is added exactly and offsetting amounts net to 0.
    """
    return F.expr(f"cast(coalesce(sum({value}), 0) AS {kind}) AS {name or value}")


def money_total(value: str, name: str | None = None) -> Column:
    return total(value, name, MONEY_TOTAL)


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning signed infinity for nonzero / 0 and null for 0 / 0."""
    return F.expr(
        f"""CASE WHEN {denominator} != 0 THEN {numerator} / {denominator}
                 WHEN {numerator} != 0 THEN signum({numerator}) * double('infinity') END"""
    )
