import re
import string
from collections.abc import Iterable
from itertools import combinations

import pytest
import xxhash

from tests.llm.samples import (
    make_documents,
    edge_case_documents,
    random_text,
    random_words,
)
from tests.support import assert_same_rows
from touchledger.llm.simhash import drop_near_duplicates, near_duplicates
from touchledger.llm.trie_join import hamming_edges

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def close_pairs(fingerprints: Iterable[int], radius: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]


@pytest.mark.parametrize(
    ("radius", "task_rows"), [(0, 4096), (4, 4096), (4, 150), (7, 4096)]
)
def test_trie_join_matches_brute_force_components(
    spark, rng, short_batches, radius, task_rows
):
    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    seeds = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    fingerprints = {
        *seeds,
        *(flip_bits(seed, radius + rng.randint(0, 1)) for seed in seeds),
    }
    fingerprints |= {flip_bits(seeds[3], rng.randint(2, 5)) for _ in range(700)}
    signed_rows = [(fp - (fp >> 63 << 64),) for fp in fingerprints]
    edges_df = hamming_edges(
        spark.createDataFrame(signed_rows * 2, "fingerprint long"), radius, task_rows
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in edges_df.collect()]
    assert components(fingerprints, edges) == components(
        fingerprints, close_pairs(fingerprints, radius)
    )


def test_matches_brute_force(spark, rng):
    words, texts = random_words(rng, 600), []
    for _ in range(60):
        words[rng.randrange(600)] = "edited"
        texts.append(" ".join(words))
    texts += [random_text(rng, count) for count in (1, 2, 3, 4, 5, 6, 40_000)]
    texts += ["One TWO\tthree", "one\x0btwo three\n", "É a", "é a", "é\x1ca"]
    texts += [random_text(rng, 50)] * 40
    rows = [*enumerate(reversed(texts)), *edge_case_documents(rng), (None, texts[0])]

    fingerprints = [reference_simhash(text) for _, text in rows]
    clusters = components(fingerprints, close_pairs(set(fingerprints), 4))
    rows_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    expected = [
        (
            doc_id,
            fp,
            min(
                (i for i, other_fp in rows_with_id if other_fp in clusters[fp]),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    docs = make_documents(spark, rows)
    actual = near_duplicates(docs).collect()
    assert_same_rows(
        [(i, fp % 2**64, canonical_id) for i, fp, canonical_id in actual], expected
    )
    assert max(map(len, clusters.values())) > 5

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    canonical_ids = {clusters[fp]: (canonical_id,) for _, fp, canonical_id in expected}
    assert_same_rows(deduplicated_df.select("doc_id"), canonical_ids.values())


def test_empty_table(spark):
    assert near_duplicates(make_documents(spark, [])).collect() == []
