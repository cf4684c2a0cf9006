"""Avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column) -> Column:
    """Wrap ``value`` for use in ``withColumn`` so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a column's expression into every pushed filter, but Spark does not
    push these filters below a generator.
    """
    return F.explode(F.array(value))
