"""Crawled text may contain invalid UTF-8. Verify that such a row does not fail the job."""

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import table
from tests.support import assert_same_rows
from touchledger.llm.main_text import extract_main_text
from touchledger.llm.packing import token_batches
from touchledger.llm.pii import find_personal_data, train_span_classifier
from touchledger.llm.simhash import near_duplicates
from touchledger.llm.threads import thread_conversations
from touchledger.llm.tokens import count_tokens
from touchledger.llm.toxicity import score_toxicity, train_toxicity

# Synthetic text, deliberately corrupted with a truncated UTF-8 sequence and invalid start bytes.
TEXTS = [
    b"<article>caf\xc3 for ann@example.org, you \xff\x80 dolt",
    b"<article>a clean text",
]


def toxicity(docs):
    labels_df = docs.selectExpr("doc_id", "1 - doc_id AS toxic")
    return score_toxicity(docs, train_toxicity(docs, labels_df))


OPERATORS = {
    "main text": lambda docs: extract_main_text(docs, html_col="text"),
    "near duplicates": near_duplicates,
    "personal data": lambda docs: find_personal_data(docs, train_span_classifier(docs)),
    "threads": lambda docs: thread_conversations(
        docs.selectExpr("1 AS conv_id", "doc_id AS turn", "'user' AS role", "text")
    ),
    "token batches": token_batches,
    "token counts": lambda docs: count_tokens(docs, chunk_chars=30),
    "toxicity": toxicity,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_bytes_are_read_as_replacement_characters(spark, name):
    def run_operator(texts: list[bytes]):
        df = table(spark, enumerate(texts), "doc_id long, text binary")
        df = OPERATORS[name](df.withColumn("text", F.col("text").cast("string")))
        return df.select(F.to_json(F.struct("*")))

    sanitized_texts = [text.decode(errors="replace").encode() for text in TEXTS]
    assert_same_rows(run_operator(TEXTS), run_operator(sanitized_texts).collect())
