"""Queries that run each operator with default parameters on a full table in a corpus directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and
``conversations`` (conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm.decontamination import find_leaks
from touchledger.llm.main_text import extract_main_text
from touchledger.llm.neighbours import nearest_neighbours
from touchledger.llm.packing import pack_batches, token_batches
from touchledger.llm.pii import find_personal_data, train_span_classifier
from touchledger.llm.pii_labelers import BASE_KINDS
from touchledger.llm.repeats import remove_repeats
from touchledger.llm.simhash import near_duplicates
from touchledger.llm.threads import thread_conversations
from touchledger.llm.tokens import count_tokens
from touchledger.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)

CONTEXT_TOKENS = 1024
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"


def read_corpus(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out a quarter for testing."""
    labels = read_corpus(spark, corpus_dir, "labels").where(~F.expr(HOLDOUT_PREDICATE))
    return train_toxicity(read_corpus(spark, corpus_dir, "documents"), labels)


def embedding_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus(spark, corpus_dir, "embeddings")
    return nearest_neighbours(embeddings.where("vec_id % 100 = 0"), embeddings)


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    documents = read_corpus(spark, corpus_dir, "documents")
    return find_leaks(documents, read_corpus(spark, corpus_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, offending sentences and holdout flag."""
    scores = score_toxicity(
        read_corpus(spark, corpus_dir, "documents"), toxicity_model(spark, corpus_dir)
    )
    return scores.select(
        "doc_id",
        F.expr(HOLDOUT_PREDICATE).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        _format_spans(F.col("offending"), "start", "end").alias("offending_sentences"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a digest of its remaining bytes."""
    return remove_repeats(read_corpus(spark, corpus_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest id among its near duplicates."""
    groups = near_duplicates(read_corpus(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed ``CONTEXT_TOKENS``."""
    counts = count_tokens(read_corpus(spark, corpus_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def conversation_transcripts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Strip quoted text from messages, format them for training and number them in reply order."""
    return thread_conversations(read_corpus(spark, corpus_dir, "conversations"))


def personal_data_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Each document's personal data: counts and a digest of the base kinds, and all spans."""
    documents = read_corpus(spark, corpus_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(documents, train_span_classifier(documents)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(
            _format_spans(filter_spans(*BASE_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def length_bucket_batches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document's token sequences to batches and slots."""
    return pack_batches(count_tokens(read_corpus(spark, corpus_dir, "documents")))


def training_batches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Convert all documents to padded training batches of token ids, one batch per row."""
    return token_batches(read_corpus(spark, corpus_dir, "documents"))


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    pages = extract_main_text(read_corpus(spark, corpus_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's ``fields`` with colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *[span[field] for field in fields])
    )
    return F.array_join(formatted, ",")
