import random

import pytest

_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def short_batches(spark):
    """Reduce the Arrow batch size so that groups span multiple batches."""
    spark.conf.set(_ARROW_BATCH_SIZE_KEY, 37)
    yield
    spark.conf.unset(_ARROW_BATCH_SIZE_KEY)
