"""Near-duplicate detection using SimHash fingerprints, ``trie_join`` and connected components.

Only fingerprints and row keys are shuffled. Fingerprints are deduplicated before the join, so a
group of exact duplicates costs no more than one document.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.batches import map_texts
from touchledger.llm.rows import row_key, drop_rows_by_key
from touchledger.llm.trie_join import hamming_edges
from touchledger.operators.components import connected_components
from touchledger.operators.skew import salted_lookup_join, with_group_totals
from touchledger.workspace import stored

SEED = 42

# Per-batch bit counts must fit in a uint16.
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: str, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a
    shingle counts. A text with fewer than ``shingle_words`` words is a single shingle, and a text
    with no words has fingerprint 0.
    """
    words = text.encode().lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_bit_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``max_bit_distance`` are linked, and ``component_id`` is
    the smallest id in the connected component. Null, empty and blank texts have fingerprint 0 and
    are linked as usual. Rows with null ids are linked too; a component with only null ids has a
    null ``component_id``. Duplicate rows are preserved. Other columns are ignored, and empty input
    returns no rows.
    """
    rows = _assign_components(
        documents, shingle_words, max_bit_distance, id_col, text_col
    )
    return rows.select(
        F.col("key.id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_bit_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, preserving all columns.

    The row with the smallest id is kept (nulls last). Ties are broken by text hash, then row hash.
    """
    rows = _assign_components(
        documents, shingle_words, max_bit_distance, id_col, text_col
    )
    key_counts = rows.groupBy("key", F.expr("key = first AS stays")).count()
    duplicate_keys = stored(key_counts.where("NOT stays OR count > 1"))
    deduplicated = drop_rows_by_key(documents, duplicate_keys, id_col, text_col)
    tied_keys = duplicate_keys.where("stays").select(F.col("key").alias("tied"))
    if tied_keys.isEmpty():
        return deduplicated
    keyed_rows = documents.select(row_key(documents, id_col, text_col), F.struct("*"))
    tied_groups = (
        keyed_rows.toDF("tied", "row")
        .join(tied_keys, "tied", "left_semi")
        .groupBy("tied")
    )
    return deduplicated.union(
        tied_groups.agg(F.expr("min_by(row, md5(string(row))) AS row")).select("row.*")
    )


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    max_bit_distance: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and its component's smallest key (``first``)."""
    fingerprint_texts = partial(map, partial(fingerprint, shingle_words=shingle_words))
    rows = stored(
        documents.select(
            row_key(documents, id_col, text_col).alias("key"),
            map_texts(fingerprint_texts, "long", text_col).alias("fingerprint"),
        )
    )
    roots = connected_components(hamming_edges(rows, max_bit_distance)).toDF(
        "fingerprint", "root"
    )
    rows_with_root = salted_lookup_join(rows, roots, "fingerprint", "key")
    rows_with_root = rows_with_root.withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return with_group_totals(rows_with_root, ["root"], "key", first="min(key)")
