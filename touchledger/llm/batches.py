"""Process Arrow batches inside tasks, in chunks whose size is independent of the input size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from touchledger.llm.rows import valid_utf8_or_empty

_TEXT_CHUNK_BYTES = 1 << 17


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their ``len(values) + 1`` offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def chunk_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split the items delimited by ``offsets`` into consecutive ``(start, stop)`` index ranges.

    Each range exceeds ``chunk_size`` by at most the length of one item.
    """
    starts = np.flatnonzero(np.diff(offsets[:-1] // chunk_size, prepend=-1))
    return pairwise([*starts.tolist(), len(offsets) - 1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric ``keys`` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        last_group_start = run_starts(*(rows[key].to_numpy() for key in keys))[-1]
        if last_group_start:
            yield rows[:last_group_start]
        pending = [rows[last_group_start:]]
    yield from pending


def map_texts(
    function: Callable[[list[str]], Iterable], return_type: str, text: Column | str
) -> Column:
    """Apply ``function`` to small chunks of texts in an Arrow UDF that returns ``return_type``.

    Nulls are passed as empty strings, and invalid UTF-8 is replaced with U+FFFD.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(list(function(texts[start:stop].to_pylist())), arrow_type)
            for start, stop in chunk_ranges(byte_view(texts)[1], _TEXT_CHUNK_BYTES)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(map_batch, spark_type)(valid_utf8_or_empty(text))
