"""Reading from and publishing to a remote stream service through a client.

The service is reached through a client object that the executors build
from a picklable factory, so every task talks to the service directly and
nothing passes through the Spark driver.  A client offers:

``get_messages(stream_id, partition, offset, limit)``
    up to ``limit`` messages of one partition at or after ``offset``, in
    offset order, as dicts with ``offset``, ``ts``, ``key`` and ``value``.
``put_messages(stream_id, entries)``
    send a list of entries (dicts with ``seq``, ``key_b64``, ``value_b64``)
    and return one receipt per entry (a dict with ``partition``, ``offset``,
    ``error``, ``error_message``) or None when no answer came.

Scans run one reader per stream partition, several of them in turn in a task, and
keep per-partition progress in a table of their own; publishing writes the receipts once to a table, and
everything downstream reads that table instead of sending again.
"""

from __future__ import annotations

import itertools
import json
import os
import time
import urllib.parse
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs as fs
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyedstreams.functions import codec

SCAN_SCHEMA = "stream_id string, partition int, offset bigint, ts timestamp, key binary, value binary"
RECEIPT_SCHEMA = "seq bigint, partition int, offset bigint, error string, error_message string"
PROGRESS_SCHEMA = "stream_id string, partition int, next_offset bigint, run bigint"
ARROW_SCHEMA = pa.schema([("stream_id", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                          ("ts", pa.timestamp("us", tz="UTC")), ("key", pa.binary()), ("value", pa.binary())])
FRAME_ROWS = 5_000          # pages are joined into frames of about this many messages
TASK_READERS = 256          # stream partitions that one task reads, at most
LEAST_TASKS = 64            # as far as there is something for each to read


# ---------------------------------------------------------------- scanning

def _fetch(client, stream_id: str, partition: int, cursor: int, limit: int, attempts: int = 3,
           pause_seconds: float = 1.0) -> list[dict]:
    """One page from ``cursor``; a failed request is repeated there, the last failure is raised."""
    for attempt in range(1, attempts + 1):
        try:
            return client.get_messages(stream_id, partition, cursor, limit)
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(pause_seconds * attempt)


def read_ranges(client, ranges: Iterable[tuple], limit: int, attempts: int = 3,
                pause_seconds: float = 1.0) -> Iterator[pa.RecordBatch]:
    """The messages of each ``(stream_id, partition, start, end)``, page by page; ``end`` None is the last one."""
    ids, partitions, frame = [], [], []
    for stream_id, partition, cursor, end in ranges:
        while end is None or cursor < end:
            page = _fetch(client, stream_id, partition, cursor, limit, attempts, pause_seconds)
            if not page:
                break
            cursor = int(page[-1]["offset"]) + 1
            if end is not None and cursor > end:
                page = [m for m in page if m["offset"] < end]
            frame += page
            ids += [stream_id] * len(page)
            partitions += [partition] * len(page)
            if len(frame) >= FRAME_ROWS:
                yield _frame(ids, partitions, frame)
                ids, partitions, frame = [], [], []
    if frame:
        yield _frame(ids, partitions, frame)


def _frame(ids: list[str], partitions: list[int], messages: list[dict]) -> pa.RecordBatch:
    columns = [ids, partitions, *([m.get(name) for m in messages] for name in ARROW_SCHEMA.names[2:])]
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], schema=ARROW_SCHEMA)


def _page_through(client_factory: Callable, limit: int):
    """A ``mapInArrow`` function reading each given partition to its end, page by page."""
    def read(readers: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = ((r["stream_id"], r["partition"], r["start"], None) for chunk in readers for r in chunk.to_pylist())
        yield from read_ranges(client_factory(), starts, limit)
    return read


def remote_scan(spark: SparkSession, readers: DataFrame, client_factory: Callable, state: str,
                limit: int = 10) -> DataFrame:
    """Read every listed ``(stream_id, partition)`` from its saved position to its end.

    ``state`` holds the scan's output (one folder per run) and its progress
    table.  A run starts each partition at the progress of the last finished
    run (offset 0 when there is none), writes what it read, and only then
    records its new progress; a run that fails before that is repeated under
    the same run number and overwrites its output, so no position is
    delivered twice and none is skipped.  Returns this run's messages.
    """
    progress_path = os.path.join(state, "progress")
    progress = _read_or_empty(spark, progress_path, PROGRESS_SCHEMA)
    run = (progress.agg(F.max("run")).first()[0] or 0) + 1
    last = progress.groupBy("stream_id", "partition").agg(F.max("next_offset").alias("next_offset"))
    todo = (readers.select("stream_id", "partition").distinct()
            .join(last, ["stream_id", "partition"], "left")
            .select("stream_id", "partition", F.coalesce("next_offset", F.lit(0)).alias("start")))
    # Each reader takes one stream partition; a task runs several in turn, those of a busy stream in different tasks.
    readers = todo.count()
    n = max(1, min(readers, LEAST_TASKS), readers // TASK_READERS)
    pages = (todo.repartitionByRange(n, "partition", "stream_id").sortWithinPartitions("partition", "stream_id")
             .mapInArrow(_page_through(client_factory, limit), SCAN_SCHEMA))
    out = os.path.join(state, "messages", f"run={run}")
    pages.write.mode("overwrite").parquet(out)
    got = spark.read.schema(SCAN_SCHEMA).parquet(out)
    (got.groupBy("stream_id", "partition").agg((F.max("offset") + 1).alias("next_offset"))
     .withColumn("run", F.lit(run).cast("bigint"))
     .write.mode("append").parquet(progress_path))
    return got


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)])


# ---------------------------------------------------------------- publishing

class SendLog:
    """What was sent for one stream, kept in the shared folder so that a retried task can see it.

    Before each request its sequence numbers are written down, together with the answers to
    the request before; the last answers get a record of their own.
    Entries written down without an answer may have arrived: they are never sent again,
    and stay without a receipt like any entry whose answer was lost.
    """

    def __init__(self, folder: str, stream_id: str):
        files, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        self.files, self.folder = files, f"{root}/{urllib.parse.quote(stream_id, safe='')}"
        self.files.create_dir(self.folder, recursive=True)
        self.sent: set[int] = set()
        self.answers: dict[int, dict] = {}
        for info in self.files.get_file_info(fs.FileSelector(self.folder)):
            with self.files.open_input_stream(info.path) as f:
                text = f.read().decode()
            # A record that broke off was written before its request was sent.
            if text.endswith("\n"):
                record = json.loads(text)
                self.sent.update(record["sent"])
                self.answers.update({int(seq): a for seq, a in record["answers"].items()})

    def write(self, name: str, sent: list[int], answers: dict[int, dict]) -> None:
        with self.files.open_output_stream(f"{self.folder}/{name}") as f:
            f.write((json.dumps({"sent": sent, "answers": answers}) + "\n").encode())


def _send_stream(client, log: SendLog, stream_id: str, entries: list[dict], batch_size: int) -> dict[int, dict]:
    """Send what ``log`` doesn't know yet, in batches; returns the answers to all ``entries``."""
    found = {e["seq"]: log.answers[e["seq"]] for e in entries if e["seq"] in log.answers}
    todo = [e for e in entries if e["seq"] not in log.sent]
    answers = {}
    for i in range(0, len(todo), batch_size):
        part = todo[i:i + batch_size]
        seqs = [e["seq"] for e in part]
        log.write(f"{seqs[0]}-sent", seqs, answers)
        answers = {s: a for s, a in zip(seqs, client.put_messages(stream_id, part)) if a is not None}
        found |= answers
    if answers:
        log.write(f"{todo[-1]['seq']}-answered", [], answers)
    return found


def _send(client_factory: Callable, batch_size: int, log_folder: str):
    """A ``mapInPandas`` function sending each stream's entries in seq order, in batches."""
    def send(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client, log, current = client_factory(), None, None
        for chunk in chunks:
            chunk = chunk[chunk["stream_id"].notna()].sort_values(["stream_id", "seq"])
            records = chunk[["seq", "key_b64", "value_b64"]].to_dict("records")
            rows = []
            for sid, group in itertools.groupby(zip(chunk["stream_id"], records), key=lambda e: e[0]):
                if sid != current:
                    log, current = SendLog(log_folder, sid), sid
                rows += _send_stream(client, log, sid, [e for _, e in group], batch_size).items()
            if rows:
                yield pd.DataFrame({
                    "seq": [s for s, _ in rows],
                    "partition": pd.array([a.get("partition") for _, a in rows], dtype="Int32"),
                    "offset": pd.array([a.get("offset") for _, a in rows], dtype="Int64"),
                    "error": [a.get("error") for _, a in rows],
                    "error_message": [a.get("error_message") for _, a in rows]})
    return send


def remote_publish(spark: SparkSession, entries: DataFrame, client_factory: Callable, state: str,
                   batch_size: int = 50) -> DataFrame:
    """Send every entry once and write the receipts to ``state/receipts``; returns them.

    Entries are grouped by stream so that each stream's entries go out in ``seq`` order,
    from one task, in batches of ``batch_size``.  What was sent is recorded below
    ``state/sent``, so neither a retried task nor another run with the same ``state`` sends
    an entry again.  Two attempts of a task must not run at once: keep speculation off.
    """
    ordered = (entries.select("seq", "stream_id", "key_b64", "value_b64")
               .repartition("stream_id").sortWithinPartitions("stream_id", "seq"))
    receipts = os.path.join(state, "receipts")
    ordered.mapInPandas(_send(client_factory, batch_size, os.path.join(state, "sent")), RECEIPT_SCHEMA) \
        .write.mode("overwrite").parquet(receipts)
    return spark.read.schema(RECEIPT_SCHEMA).parquet(receipts)


def publish_report(entries: DataFrame, receipts: DataFrame) -> DataFrame:
    """One line per entry: whether it was answered, whether it succeeded, and the report."""
    r = receipts.withColumn("answered", F.lit(True))
    joined = entries.select("seq", "stream_id").join(r, "seq", "left")
    answered = F.coalesce(F.col("answered"), F.lit(False))
    return joined.select(
        "seq", "stream_id", answered.alias("answered"),
        F.when(answered, codec.receipt_ok("error")).alias("ok"),
        F.when(answered, F.col("partition")).alias("partition"),
        F.when(answered, F.col("offset")).alias("offset"),
        F.when(answered, codec.receipt_report("partition", "offset", "error", "error_message"))
        .alias("report"))
