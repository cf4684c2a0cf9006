import os
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.samples import make_documents, edge_case_documents, random_text
from tests.support import assert_same_rows
from touchledger.llm.tokens import TOKENIZER_FILE, _Encoder, count_tokens, token_ids

# Text fragments that trigger special cases in the pre-tokenizer.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r \u0085 　\x1c'sta1.!|é漢。😀́",
    *("  ", "'ll", "'re", " the", "hello", "íßж", "2024", "<|endoftext|>", "<|endof"),
]


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(rows: list[tuple], path: str) -> list[list[int]]:
    texts = [text or "" for _, text in rows]
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode(texts)
    encode = partial(Tokenizer.from_file(path).encode, add_special_tokens=False)
    return [encode(text).ids for text in texts]


def reference_token_counts(rows: list[tuple], path: str) -> list[tuple]:
    encoded = zip(rows, reference_token_ids(rows, path))
    return [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in encoded
    ]


@pytest.fixture(scope="module")
def encoder() -> _Encoder:
    return _Encoder(Path(tokenizer_path()).read_text("utf-8"))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=2,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    column = pa.array(texts)[1:]
    assert encoder.count_by_words(column).tolist() == encoder.count(column).tolist()
    assert encoder.encode_by_words(column) == encoder.encode(column)


@pytest.mark.parametrize(("chunk_chars", "overlap_chars"), [(7, 1), (64, 8)])
def test_chunked_token_counts_match_full_text_counts(
    spark, rng, chunk_chars, overlap_chars
):
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 150)))
        for _ in range(300)
    ]
    alignment_edge_cases = [
        "ab" * 400,
        f"a{' ' * 700}b",
        f"x {'7' * 500} y",
        "<|endoftext|>" * 30,
    ]
    rows = [*enumerate(texts + alignment_edge_cases), *edge_case_documents(rng)]
    counts_df = count_tokens(
        make_documents(spark, rows), None, chunk_chars, overlap_chars
    )
    assert_same_rows(counts_df, reference_token_counts(rows, tokenizer_path()))


@pytest.mark.parametrize(
    "name", [TOKENIZER_FILE, "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_very_long_texts(spark, rng, name):
    rows = [
        (1, random_text(rng, 40_000)),
        (2, "z" * 120_000),
        *edge_case_documents(rng),
    ]
    path = tokenizer_path(name)
    assert_same_rows(
        count_tokens(make_documents(spark, rows), path),
        reference_token_counts(rows, path),
    )
    encoded = make_documents(spark, rows).select(token_ids("text", path)).collect()
    assert sorted(ids for (ids,) in encoded) == sorted(reference_token_ids(rows, path))


def test_empty_table(spark):
    assert count_tokens(make_documents(spark, [])).collect() == []
