"""Normalize channel names so that formatting variants compare equal."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to Unicode NFKC, lowercase it, and collapse and trim spaces.

    Spark has no Unicode normalization, so that step uses a pandas UDF; apply it to distinct names.
    """

    @F.pandas_udf("string")
    def normalize(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC")

    return F.trim(F.regexp_replace(F.lower(normalize(name)), " +", " "))
