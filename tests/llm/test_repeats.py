import os
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import make_documents, edge_case_documents, random_text
from tests.support import assert_same_rows, shuffled_rows
from touchledger.llm.anchors import anchor_runs
from touchledger.llm.repeats import remove_repeats
from touchledger.llm.suffix_array import build_lcp_array, build_suffix_array

SMALL_ALPHABET_TEXTS = st.lists(st.sampled_from([0, 1, 97, 255]), max_size=120).map(
    bytes
)
PERIODIC_TEXTS = st.builds(bytes.__mul__, st.binary(max_size=7), st.integers(1, 30))
TEXTS = SMALL_ALPHABET_TEXTS | PERIODIC_TEXTS | st.binary(max_size=200)


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS.filter(len), st.integers(1, 220))
def test_suffix_array_is_sorted_and_lcp_array_is_correct(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    expected_lcp = [len(os.path.commonprefix(pair)) for pair in pairwise(prefixes)]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS, max_size=5), st.integers(1, 6), st.integers(0, 6))
def test_each_window_has_one_anchor_shared_by_identical_windows(
    texts, anchor_bytes, slack
):
    window = anchor_bytes + slack
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    positions = []
    anchors = {}
    anchor_counts = Counter()
    for runs in anchor_runs(data, offsets, window, slack):
        for text_index, anchor, start, n_windows, occurrences in zip(*runs):
            anchor_counts[anchor] += occurrences
            for pos in range(start, start + n_windows):
                positions.append((text_index, pos))
                assert (
                    anchors.setdefault(texts[text_index][pos : pos + window], anchor)
                    == anchor
                )
    assert positions == [
        (i, pos) for i, t in enumerate(texts) for pos in range(len(t) - window + 1)
    ]
    window_counts = Counter(
        texts[text_index][pos : pos + window] for text_index, pos in positions
    )
    assert all(
        anchor_counts[anchors[content]] >= count
        for content, count in window_counts.items()
    )


def brute_force_remove_repeats(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[pos : pos + window] for t in texts for pos in range(len(t) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                removal_mask[pos : pos + window] = True
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.item)
            if is_removed
        )
        retained_bytes = np.frombuffer(text, np.uint8)[~removal_mask].tobytes()
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    return results


def assert_equals_brute_force(spark, rows: list[tuple], window: int, **options) -> None:
    result_rows = remove_repeats(
        make_documents(spark, rows), window, **options
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept)) for row in result_rows
    ]
    assert_same_rows(actual, brute_force_remove_repeats(rows, window))


def test_matches_brute_force(spark, rng, short_batches):
    passage = random_text(rng, 120)
    duplicate = random_text(rng, 300)
    inner_repeat = random_text(rng, 50)
    at_threshold, below_threshold, split_text = (
        rng.randbytes(150).hex()[:size] for size in (200, 199, 300)
    )
    texts = [
        *(
            f"{random_text(rng, 40)} {passage[rng.randrange(250) :]} {random_text(rng, 9)}"
            for _ in range(12)
        ),
        *[duplicate] * 20,
        f"{duplicate[:700]}!{duplicate[700:]}",
        f"{inner_repeat} and again {inner_repeat}",
        *(
            f"<{at_threshold}> <{below_threshold}>",
            f"[{at_threshold}] [{below_threshold}]",
            f"é{below_threshold[1:]}",
        ),
        *(split_text, split_text[:150], split_text[150:]),
        *("a" * 200, "b" * 201, "xy" * 20_000),
        f"{random_text(rng, 20_000)} {passage} {random_text(rng, 9000)}",
    ]
    assert_equals_brute_force(
        spark, [*enumerate(texts), *edge_case_documents(rng)], 200
    )


def test_handles_frequent_phrase_spanning_multiple_blocks(spark, rng):
    phrase = random_text(rng, 14)
    line = random_text(rng, 7)[:36]
    texts = [
        f"{random_text(rng, 9)} {phrase} {random_text(rng, 9)} {line} {random_text(rng, 9)}"
        for _ in range(150)
    ]
    assert_equals_brute_force(
        spark, [*enumerate(texts), (200, texts[0])], 40, block_bytes=1500
    )


def test_avoids_shuffling_results_for_each_duplicate_segment(spark, rng):
    text = rng.randbytes(3_000).hex()
    edited = [f"{text[:pos]}!{text[pos:]}" for pos in range(0, len(text), 200)]
    rows = [*enumerate([text] * 170 + edited), (0, text)]
    with shuffled_rows(spark) as shuffle_row_counts:
        assert_equals_brute_force(spark, rows, 200)
    # Only the step that finds shared anchors shuffles one row per segment of each duplicate.
    assert sum(count > 40 * len(rows) for count in shuffle_row_counts) == 1


def test_empty_table(spark):
    assert remove_repeats(make_documents(spark, [])).collect() == []
