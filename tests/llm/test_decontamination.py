import re
from collections import Counter

from tests.llm.samples import (
    make_documents,
    edge_case_documents,
    random_text,
    table,
    random_words,
)
from tests.support import assert_same_rows
from touchledger.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    join_within_hamming_radius,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def shingles(text: str | None) -> tuple:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return tuple(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def brute_force_leaks(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return document-item pairs whose best window has a weighted Jaccard similarity >= 0.8."""
    item_frequency = Counter(
        s for sequence in {shingles(text) for _, text in items} for s in set(sequence)
    )

    def sum_weights(counts: Counter) -> float:
        return sum(
            count / item_frequency.get(shingle, 1) for shingle, count in counts.items()
        )

    leaks = []
    for doc_id, text in set(rows):
        doc_shingles = shingles(text)
        for item_id, item in set(items):
            item_shingles = Counter(shingles(item))
            if not item_shingles.keys().isdisjoint(doc_shingles):
                windows = (
                    Counter(doc_shingles[i : i + item_shingles.total()])
                    for i in range(len(doc_shingles))
                )
                similarity = max(
                    sum_weights(w & item_shingles) / sum_weights(w | item_shingles)
                    for w in windows
                )
                leaks += [(doc_id, item_id, similarity)] * (round(similarity, 9) >= 0.8)
    return leaks


def test_matches_brute_force(spark, rng):
    template = random_text(rng, 50)
    item_words = [random_words(rng, count) for count in (5, 12, 30, 60, 120)]
    items = [(i, " ".join(words)) for i, words in enumerate(item_words)]
    items += [(10 + i, f"{template} {random_text(rng, 4)}") for i in range(8)]
    items += [
        (20, "one two three " * 8),
        (21, items[2][1].upper()),
        items[1],
        (None, items[3][1]),
    ]
    items += [(30, None), (31, ""), (32, "too few words")]
    passages = [
        *(text for _, text in items if text),
        "!! ".join(item_words[2]).upper(),
        " ".join([*item_words[4][:50], "changed", *item_words[4][51:]]),
        " ".join(item_words[3][3:]),
        " ".join(item_words[3][:30]),
        template,
        *[items[2][1]] * 30,
    ]
    rows = [
        (i, f"{random_text(rng, 30)}. {text} {random_text(rng, 70)}")
        for i, text in enumerate(passages)
    ]
    rows += [
        (800, " ".join(item_words[3][:56])),
        (801, f"{random_text(rng, 8000)} {items[1][1]}"),
    ]
    rows += [*edge_case_documents(rng), (None, items[2][1]), rows[0]]

    leaks = find_leaks(
        make_documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert_same_rows(
        [row[:3] for row in leaks], brute_force_leaks(rows, items), tolerance=1e-8
    )
    assert {row.first_word for row in leaks if row.doc_id == 801} == {8000}
    assert any(row.bit_distance > 0 and row.similarity < 1 for row in leaks)
    assert passages.index(template) not in {row.doc_id for row in leaks}


def test_detects_long_items_and_fully_contaminated_documents(spark, rng):
    essay = random_words(rng, 12_000)
    short_items = [random_text(rng, 20 + i % 7) for i in range(40)]
    edited = " ".join([*essay[:6000], "changed", *essay[6001:]])
    rows = [(1, f"{random_text(rng, 100)} {edited}"), (2, " ".join(essay[:9000]))]
    leaks_df = find_leaks(
        make_documents(spark, rows),
        table(spark, [(7, " ".join(essay))], BENCHMARK_SCHEMA),
    )
    assert_same_rows(
        leaks_df.drop("bit_distance"), [(1, 7, 11_991 / 12_001, 100)], tolerance=1e-8
    )

    rows = [(1, " ".join(short_items)), (2, f"{short_items[3]} " * 2000)]
    offsets = [
        sum(len(item.split()) for item in short_items[:i])
        for i in range(len(short_items))
    ]
    expected = [(1, item_id, 1.0, offset, 0) for item_id, offset in enumerate(offsets)]
    leaks_df = find_leaks(
        make_documents(spark, rows),
        table(spark, enumerate(short_items), BENCHMARK_SCHEMA),
    )
    assert_same_rows(leaks_df, [*expected, (2, 3, 1.0, 0, 0)])


def test_hamming_join_finds_all_fingerprints_within_radius(spark, rng):
    def to_signed(value: int) -> int:
        return value - (value >> 63 << 64)

    item_hashes = [rng.getrandbits(64) for _ in range(10)]
    bit_flips = (rng.sample(range(64), rng.randint(11, 17)) for _ in range(900))
    window_hashes = [
        rng.choice(item_hashes) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    windows_df = spark.createDataFrame(
        [(1, to_signed(v)) for v in window_hashes], "size int, fingerprint long"
    )
    items_df = spark.createDataFrame(
        [(1, to_signed(v)) for v in item_hashes], ["size", "item_fingerprint"]
    )
    pairs = [
        (1, to_signed(a), to_signed(b), (a ^ b).bit_count())
        for a in window_hashes
        for b in item_hashes
    ]
    assert_same_rows(
        join_within_hamming_radius(windows_df, items_df, 14),
        [pair for pair in pairs if pair[3] <= 14],
    )


def test_empty_tables(spark, rng):
    docs = make_documents(spark, edge_case_documents(rng))
    items = [(1, random_text(rng, 20))]
    assert (
        find_leaks(
            make_documents(spark, []), table(spark, items, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )
    assert_same_rows(
        drop_contaminated(docs, table(spark, [], BENCHMARK_SCHEMA)), docs.collect()
    )
