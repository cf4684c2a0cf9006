"""Read feeds as streams and process them in micro-batches.

Each job stores its checkpoint alongside its tables in ``output``, and resumes when restarted with
the same ``output``. Spark replays the unfinished batch on restart, so every write is idempotent.
No job sets a watermark, because rows that arrive weeks late must still be counted.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.unions import union_by_name
from touchledger.schemas import Table
from touchledger.sources import folders
from touchledger.sources.stores import FolderStore

_BYTES_PER_CHUNK = 128 * 2**20


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming job.

    By default the job processes the available files in about ``batches`` micro-batches and stops.
    ``files_per_batch`` sets a fixed batch size instead. With an ``interval`` such as "1 minute",
    the job keeps running and polls for new files at that interval.
    """

    batches: int = 3
    files_per_batch: int | None = None
    interval: str | None = None


def read_feed(
    spark: SparkSession, source: str, feed: Table, output: str, pace: Pace
) -> DataFrame:
    """Read a feed as a stream of the Parquet files that arrive in its folder.

    Spark's file source only monitors folders. If the feed is a single file, each run copies its
    unseen records to a staging folder in ``output``, split into several files.
    """
    path = FolderStore(spark, source).path(feed)
    if folders.is_file(spark, path):
        num_partitions = pace.batches * math.ceil(
            folders.size_in_bytes(spark, path) / _BYTES_PER_CHUNK
        )
        new_rows = spark.read.schema(feed.ddl).parquet(path)
        path = f"{output}/incoming/{feed.name}"
        if is_resuming := folders.exists(spark, path):
            new_rows = new_rows.join(
                spark.read.schema(feed.ddl).parquet(path), list(feed.key), "left_anti"
            )
        if not (is_resuming and new_rows.isEmpty()):
            new_rows.repartition(num_partitions).write.parquet(path, mode="append")

    reader = spark.readStream.schema(feed.ddl)
    if pace.files_per_batch or not pace.interval:
        num_files = len(folders.glob_paths(spark, f"{path}/*.parquet"))
        max_files = pace.files_per_batch or max(1, math.ceil(num_files / pace.batches))
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_feeds(
    spark: SparkSession, source: str, feeds: list[Table], output: str, pace: Pace
) -> DataFrame:
    """Union feeds into one stream with one checkpoint; use ``select_feed_rows`` to split them."""
    return union_by_name(
        read_feed(spark, source, feed, output, pace).withColumn(
            "feed", F.lit(feed.name)
        )
        for feed in feeds
    )


def select_feed_rows(feed: Table, batch_df: DataFrame) -> DataFrame:
    return batch_df.where(F.col("feed") == feed.name).select(*feed.columns)


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    pace: Pace,
) -> None:
    """Call ``process_batch`` with each batch's new or updated rows and its 1-based load number."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            process_batch(batch_df, batch_id + 1)
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    writer.start(checkpointLocation=f"{output}/checkpoint").awaitTermination()
