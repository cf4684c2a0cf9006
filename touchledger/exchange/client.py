"""Client for sending requests to an external scoring service from Spark executors.

Executor-side functions are closures, so they are serialized with the task and executors do not need
this package installed.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import math
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from http.client import HTTPException
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchledger.operators.skew import max_salt_buckets
from touchledger.schemas import REPLIES, Table
from touchledger.sources import folders
from touchledger.sources.files import quarantine
from touchledger.sources.stores import FolderStore

# Takes a request id and payload and returns the HTTP status and response body.
# Raises OSError if no response is received.
Transport = Callable[[int, str], tuple[int, str | None]]

# The replies table extended with delivery metadata; still readable by all jobs that use replies.
EXCHANGE_LOG = Table(
    REPLIES.name,
    REPLIES.types | {"http_status": "int", "attempts": "int", "answered": "boolean"},
    REPLIES.key,
)

# Non-retryable statuses caused by the payload itself: malformed, too large or unprocessable.
_PERMANENT_ERROR_STATUSES = (400, 413, 422)
# File systems that persist data flushed to an open file. Object stores persist it only on close.
_FLUSHABLE_FILESYSTEMS = ("local", "hdfs")
_JOURNAL_BATCH_SIZE = 100


def http_transport(
    url: str, headers: Mapping[str, str], timeout: float = 60
) -> Transport:
    """Create a transport that POSTs payloads to ``url``. Pass the API key in ``headers``.

    The request id is sent as ``Idempotency-Key``, so the service can deduplicate requests that are
    retried after a lost response.
    """
    base_headers = {"Content-Type": "application/json", **headers}

    def post(request_id: int, payload: str) -> tuple[int, str]:
        request = urllib.request.Request(
            url, payload.encode(), {**base_headers, "Idempotency-Key": str(request_id)}
        )
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as http_error:
            return http_error.code, http_error.read().decode(errors="replace")
        except HTTPException as exc:
            raise ConnectionError(str(exc)) from exc

    return post


def exchange_requests(
    requests: DataFrame,
    transport: Transport,
    output: str,
    requests_per_task: int = 500,
    max_attempts: int = 3,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """Send all requests not yet marked as answered in ``output``, and store the replies there.

    A request is answered once it gets a complete JSON response with a 2xx status, or its payload is
    permanently rejected. Other failures, such as a rejected API key, an overloaded service or an
    error page, get up to ``max_attempts`` attempts with exponential backoff and are retried on the
    next run. Requests without a payload are quarantined.

    Each reply is journaled on arrival, so task retries and resumed runs do not resend answered
    requests. Executors write the journal with PyArrow, which must be able to open ``output``. Each
    task sends about ``requests_per_task`` requests, or more once the task count reaches the number
    of shuffle partitions. Returns the latest result for each request.
    """
    spark = requests.sparkSession
    reply_log = _ReplyLog(spark, output)
    reply_log.recover()
    payloads = requests.select("request_id", "request_json")
    quarantine(payloads.where("request_json IS NULL"), output, "unsent_requests")
    unanswered = payloads.join(
        reply_log.read().where("answered"), "request_id", "left_anti"
    )
    pending = unanswered.where("request_json IS NOT NULL")

    if num_tasks := min(
        math.ceil(pending.count() / requests_per_task), max_salt_buckets(spark)
    ):
        journal_path = f"{reply_log.journals}/{uuid.uuid4().hex}"
        fs, journal_dir = FileSystem.from_uri(
            folders.qualified_uri(spark, journal_path)
        )
        fs.create_dir(journal_dir)
        send_partition = _make_sender(
            transport, fs, journal_dir, max_attempts, backoff_seconds
        )
        reply_log.append(
            pending.repartition(num_tasks, "request_id").mapInArrow(
                send_partition, "value string"
            )
        )
        fs.delete_dir(journal_dir)

    outcome = F.struct("answered", "http_status", "attempts", "reply_json")
    return (
        reply_log.read()
        .groupBy("request_id")
        .agg(F.max_by(outcome, F.struct("answered", "received_at")).alias("latest"))
        .join(payloads.select("request_id"), "request_id", "right")
        .select("request_id", "latest.*")
        .fillna({"answered": False, "attempts": 0})
    )


class _ReplyLog:
    """Parquet table of replies, with journal-based recovery for interrupted runs."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.path = FolderStore(spark, output).path(EXCHANGE_LOG)
        self.journals = f"{output}/reply_journals"
        EXCHANGE_LOG.empty(spark).write.parquet(self.path, mode="ignore")

    def read(self) -> DataFrame:
        return self.spark.read.schema(EXCHANGE_LOG.ddl).parquet(self.path)

    def append(self, entries: DataFrame) -> None:
        self._replies(entries).write.parquet(self.path, mode="append")

    def recover(self) -> None:
        """Append journaled replies missing from the table, and mark those journals as recorded."""
        for journal_dir in folders.glob_paths(self.spark, f"{self.journals}/*"):
            if not folders.exists(self.spark, marker := f"{journal_dir}/_RECORDED"):
                entries = self.spark.read.text(journal_dir, recursiveFileLookup=True)
                replies = self._replies(entries).dropna(subset="received_at")
                new_replies = replies.join(self.read(), "reply_id", "left_anti")
                new_replies.write.parquet(self.path, mode="append")
                folders.create(self.spark, marker)

    @staticmethod
    def _replies(entries: DataFrame) -> DataFrame:
        parsed = entries.select(
            F.inline(F.array(F.from_json("value", EXCHANGE_LOG.ddl)))
        )
        return parsed.withColumn("reply_id", F.xxhash64("request_id", "received_at"))


def _make_sender(
    transport: Transport,
    fs: FileSystem,
    journal_dir: str,
    max_attempts: int,
    backoff_seconds: float,
):
    def is_final_response(status: int | None, body: str | None) -> bool:
        if status in range(200, 300):
            try:
                status = json.loads(body)["statusCode"]
            except (ValueError, TypeError, KeyError):
                return False
        return status in range(200, 300) or status in _PERMANENT_ERROR_STATUSES

    def send_with_retries(request_id: int, payload: str) -> dict:
        for attempt in range(1, max_attempts + 1):
            try:
                status, body = transport(request_id, payload)
            except OSError:
                status, body = None, None
            if (answered := is_final_response(status, body)) or attempt == max_attempts:
                break
            time.sleep(backoff_seconds * 2 ** (attempt - 1))
        return {
            "request_id": request_id,
            "http_status": status,
            "reply_json": body,
            "attempts": attempt,
            "answered": answered,
            # Keep this field last so a truncated entry has no timestamp and is skipped on recovery.
            "received_at": dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat(),
        }

    def replay_journal(partition_dir: str, processed_ids: set[int]) -> Iterator[str]:
        """Yield complete entries from failed attempts of this task, updating ``processed_ids``."""
        for file_info in fs.get_file_info(FileSelector(partition_dir)):
            with io.BufferedReader(fs.open_input_stream(file_info.path)) as lines:
                for line in lines:
                    try:
                        processed_ids.add(json.loads(line)["request_id"])
                    except ValueError:
                        continue
                    yield line.decode()

    def write_journal(partition_dir: str, entries: Iterator[str]) -> Iterator[str]:
        """Persist and yield each entry before consuming the next, using one file where possible."""
        for first_entry in entries:
            with fs.open_output_stream(
                f"{partition_dir}/{uuid.uuid4().hex}.json"
            ) as file:
                for entry in chain(
                    [first_entry],
                    entries if fs.type_name in _FLUSHABLE_FILESYSTEMS else (),
                ):
                    file.write(f"{entry}\n".encode())
                    file.flush()
                    yield entry

    def send_pending(
        batches: Iterator[pa.RecordBatch], processed_ids: set[int]
    ) -> Iterator[str]:
        for batch in batches:
            for request_id, payload in zip(batch[0].to_pylist(), batch[1]):
                if request_id not in processed_ids:
                    processed_ids.add(request_id)
                    yield json.dumps(send_with_retries(request_id, payload.as_py()))

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs.create_dir(
            partition_dir := f"{journal_dir}/{TaskContext.get().partitionId()}"
        )
        processed_ids: set[int] = set()
        entries = chain(
            replay_journal(partition_dir, processed_ids),
            write_journal(partition_dir, send_pending(batches, processed_ids)),
        )
        for entry_batch in batched(entries, _JOURNAL_BATCH_SIZE):
            yield pa.record_batch({"value": list(entry_batch)})

    return send_partition
