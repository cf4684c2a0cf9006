"""From raw documents to training batches, in five stages.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes a SparkSession, the previous stage's full output, and the corpus folder containing
the labels and benchmark items. Every stage except the last preserves its input columns, regardless
of their names. Empty input produces empty output; nulls in columns other than ``doc_id`` and
``text`` have no effect.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.llm.decontamination import drop_contaminated
from touchledger.llm.packing import pack_batches
from touchledger.llm.pii import mask_personal_data, train_span_classifier
from touchledger.llm.queries import read_corpus, toxicity_model
from touchledger.llm.simhash import drop_near_duplicates
from touchledger.llm.tokens import count_tokens
from touchledger.llm.toxicity import drop_toxic
from touchledger.session import build_session
from touchledger.workspace import resolve_output_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Each row is scored independently on its full text. Null text is treated as empty.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, null ids last.

    Repeated rows are duplicates, and so are all null, empty and blank texts.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_bit_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item, regardless of ID. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by masks and count ``n_chars`` anew.

    Every row stays. A null text stays null, and its ``n_chars`` is left as it was.
    """
    masked_df = mask_personal_data(docs, train_span_classifier(docs))
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to batch slots. Null and empty texts get a row with no slot."""
    return pack_batches(count_tokens(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the batches.

    Each stage's output is written to a new folder, ``<output_dir>/<stage>``, and read back as the
    next stage's input. The batches reference the texts in ``<output_dir>/pii``.
    """
    output_dir = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus")
    parser.add_argument("output")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.corpus, options.output)
