from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import make_documents, edge_case_documents, random_text, table
from tests.llm.test_tokens import tokenizer_path, reference_token_ids
from tests.support import assert_same_rows
from touchledger.llm.packing import optimal_boundaries, pack_batches, token_batches

TOKEN_COUNT_SCHEMA = "doc_id long, n_tokens long"
HISTOGRAMS = st.dictionaries(
    st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=9
)


def padded_size(histogram: dict[int, int], boundaries) -> int:
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@settings(deadline=None, database=None)
@given(HISTOGRAMS, st.integers(1, 5))
def test_optimal_boundaries_minimise_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    min_padded_size = min(
        padded_size(histogram, [*candidate, max_length]) for candidate in candidates
    )
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert (
        len(boundaries) <= n_buckets
        and padded_size(histogram, boundaries) == min_padded_size
    )


def test_assigns_each_token_once_and_fills_batches(spark, rng):
    rows = [(doc_id, rng.choice([30, rng.randint(1, 250)])) for doc_id in range(2000)]
    rows += [
        (None, 12),
        (5, 77),
        (5, 77),
        (3000, 0),
        (3001, None),
        (3002, -4),
        (3003, 100_050),
    ]
    counts_df = table(spark, rows, TOKEN_COUNT_SCHEMA)
    packed = pack_batches(
        counts_df, max_length=100, n_buckets=4, token_budget=512
    ).collect()

    expected = [(doc_id, 0, 0, 0) for doc_id in (3000, 3001, 3002)]
    for doc_id, length in rows:
        starts = enumerate(range(0, length or 0, 100))
        expected += [
            (doc_id, index, start, min(length - start, 100)) for index, start in starts
        ]
    assert_same_rows([row[:4] for row in packed], expected)

    batches = defaultdict(list)
    for row in packed:
        batches[row.batch_id].append(row)
    assert [row.n_tokens for row in batches.pop(None)] == [0, 0, 0]
    assert sorted(batches) == list(range(len(batches)))
    boundaries = optimal_boundaries(
        Counter(row.n_tokens for row in packed if row.n_tokens), 4
    )
    partial_batch_buckets = []
    for batch in batches.values():
        (padded_length,) = {row.padded_length for row in batch}
        assert {min(b for b in boundaries if b >= row.n_tokens) for row in batch} == {
            padded_length
        }
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * padded_length <= 512
        partial_batch_buckets += [padded_length] * (len(batch) < 512 // padded_length)
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))
    assert_same_rows(pack_batches(counts_df.repartition(5), 100, 4, 512), packed)


def test_token_batches_match_packing_plan_and_preserve_tokens(spark, rng):
    rows = [(doc_id, random_text(rng, rng.randint(1, 60))) for doc_id in range(200)]
    rows += [
        *edge_case_documents(rng),
        (300, "yes"),
        (300, "no"),
        (301, random_text(rng, 30_000)),
    ]
    limits = {"max_length": 100, "n_buckets": 4, "token_budget": 512}
    batches = token_batches(make_documents(spark, rows), pad_id=-1, **limits).collect()
    assignments, segments = [], []
    for batch_id, padded_length, input_ids, sequences in batches:
        for slot, (ids, (doc_id, start, n)) in enumerate(
            zip(input_ids, sequences, strict=True)
        ):
            assert ids[n:] == [-1] * (padded_length - n)
            assignments.append((doc_id, start, n, padded_length, batch_id, slot))
            segments.append((doc_id, start, tuple(ids[:n])))

    encoded = [
        (doc_id, ids)
        for (doc_id, _), ids in zip(rows, reference_token_ids(rows, tokenizer_path()))
    ]
    assert Counter(segments) == Counter(
        (doc_id, start, tuple(ids[start : start + 100]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 100)
    )
    counts_df = table(
        spark, [(doc_id, len(ids)) for doc_id, ids in encoded], TOKEN_COUNT_SCHEMA
    )
    assert_same_rows(
        pack_batches(counts_df, **limits).where("n_tokens > 0").drop("segment"),
        assignments,
    )


def test_empty_table(spark):
    assert token_batches(make_documents(spark, [])).collect() == []
    assert pack_batches(table(spark, [], TOKEN_COUNT_SCHEMA)).collect() == []
