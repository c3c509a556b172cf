"""The produce, delete and demonstration commands, and the stream-table jobs.

Each job reads a folder of Parquet tables, builds the stream store it needs in
a fresh folder below the checkpoint root, runs the command as Spark jobs and
returns the result as a DataFrame over what it wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.functions import codec
from keyedstreams.operators import tables as T
from keyedstreams.operators.positions import POSITION
from keyedstreams.session import load, run_dir
from keyedstreams.streaming.runner import run_to_end


def _catalog(spark, folder):
    return load(spark, folder, "stream_catalog")


def _messages(spark, folder):
    return load(spark, folder, "stream_messages")


def _lines(spark, folder):
    return load(spark, folder, "producer_lines")


def store_with_catalog(spark: SparkSession, folder: str, job: str) -> T.StreamStore:
    """A fresh store whose catalog holds the folder's stream catalog."""
    store = T.StreamStore.fresh(spark, job)
    store.register(_catalog(spark, folder).select(*T.CATALOG_COLUMNS), version=1)
    return store


def _seed_ends(store: T.StreamStore, messages: DataFrame) -> None:
    """Record each landed partition's next free offset without copying the log."""
    store.record_ends(messages.groupBy(*T.PART).agg((F.max("offset") + 1).alias("next_offset")),
                      version=1)


# ---------------------------------------------------------------- catalog jobs

def run_get_or_create_stream(spark: SparkSession, folder: str, partitions: int = 1) -> DataFrame:
    store = store_with_catalog(spark, folder, "get_or_create_stream")
    names = _lines(spark, folder).select(
        F.coalesce("stream_name", F.lit(T.DEFAULT_STREAM)).alias("stream_name"))
    out = os.path.join(run_dir(spark, "get_or_create_stream"), "result")
    T.get_or_create_stream(store, names, partitions).write.parquet(out)
    return spark.read.parquet(out)


def run_catalog_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return T.catalog_name_conflicts(_catalog(spark, folder))


def run_drop_stream(spark: SparkSession, folder: str, ids: list[str] | None = None) -> DataFrame:
    """Land the log as stream tables, drop some streams, count what remains."""
    store = T.StreamStore.fresh(spark, "drop_stream")
    store.land(_messages(spark, folder))
    if ids is None:
        first = _catalog(spark, folder).agg(F.min("stream_id")).first()[0]
        ids = [first, "strm.no-such-stream"]
    store.drop_streams(ids)
    return store.messages().groupBy("stream_id").agg(F.count(F.lit(1)).alias("messages"))


def default_delete_names(catalog: DataFrame) -> list[str]:
    """The alphabetically first name that has an active stream, and the default name."""
    first = catalog.where(F.col("lifecycle_state") == T.ACTIVE).agg(F.min("stream_name")).first()[0]
    return [n for n in (first, T.DEFAULT_STREAM) if n is not None]


def delete_streams(store: T.StreamStore, names: list[str]) -> DataFrame:
    """Mark the active stream of each name deleted and drop its messages.

    Returns the deleted ``stream_id`` rows.
    """
    wanted = store.spark.createDataFrame([(n,) for n in names], "stream_name string")
    doomed = T.resolve_active(store.catalog()).join(wanted, "stream_name", "left_semi") \
        .select("stream_id")
    ids = [r.stream_id for r in doomed.collect()]
    if ids:
        store.set_state(store.spark.createDataFrame([(i,) for i in ids], "stream_id string"), T.DELETED)
        store.drop_streams(ids)
    return store.spark.createDataFrame([(i,) for i in ids], "stream_id string")


def run_delete_stream_job(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    store = store_with_catalog(spark, folder, "delete_stream_job")
    store.land(_messages(spark, folder))
    names = names if names is not None else default_delete_names(_catalog(spark, folder))
    delete_streams(store, names)
    left = store.messages().groupBy("stream_id").agg(F.count(F.lit(1)).alias("n"))
    return (store.catalog().join(left, "stream_id", "left")
            .select("stream_id", "stream_name", "lifecycle_state",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("messages_left")))


# ---------------------------------------------------------------- retention jobs

def run_scan_from_oldest(spark: SparkSession, folder: str) -> DataFrame:
    m = _messages(spark, folder)
    return T.scan_from_oldest(m, _catalog(spark, folder), T.default_as_of(m))


def run_retention_preview(spark: SparkSession, folder: str) -> DataFrame:
    m = _messages(spark, folder)
    return T.retention_preview(m, _catalog(spark, folder), T.default_as_of(m))


def run_expire_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Land the log, expire it as of its latest message, list the kept positions."""
    m = _messages(spark, folder)
    store = store_with_catalog(spark, folder, "expire_messages")
    store.land(m)
    T.expire_messages(store, T.default_as_of(m))
    return store.messages().select(*POSITION, "day")


# ---------------------------------------------------------------- publishing jobs

def run_publish(spark: SparkSession, folder: str, partitions: int = 1) -> DataFrame:
    """Publish every non-empty producer line to one new stream table."""
    store = T.StreamStore.fresh(spark, "publish")
    target = spark.createDataFrame([("published",)], "stream_name string")
    sid = T.get_or_create_stream(store, target, partitions).first().stream_id
    entries = T.producer_entries(_lines(spark, folder)).withColumn("stream_id", F.lit(sid))
    return T.publish(store, entries).select("seq", "partition", "offset", "key", "value")


def produce(store: T.StreamStore, lines: DataFrame, partitions: int = 1) -> DataFrame:
    """The produce command over many lines: resolve or create streams, publish, report."""
    entries = T.producer_entries(lines)
    resolved = T.get_or_create_stream(store, entries, partitions)
    stage = os.path.join(run_dir(store.spark, "produce"), "resolved")
    resolved.write.parquet(stage)
    resolved = store.spark.read.parquet(stage)
    routed = entries.join(resolved.select("stream_name", "stream_id", "created"), "stream_name")
    stored = T.publish(store, routed.drop("stream_name", "created"))
    return (stored.join(routed.select("stream_id", "seq", "stream_name", "created"), ["stream_id", "seq"])
            .select("seq", "stream_name", "stream_id", F.col("created").alias("new_stream"),
                    "partition", "offset", "key", "value",
                    codec.receipt_report("partition", "offset", F.lit(None), F.lit(None))
                    .alias("report")))


def run_produce_cli_job(spark: SparkSession, folder: str) -> DataFrame:
    store = store_with_catalog(spark, folder, "produce_cli_job")
    _seed_ends(store, _messages(spark, folder))
    return produce(store, _lines(spark, folder))


def read_back_as_stream(store: T.StreamStore, job: str) -> DataFrame:
    """Follow the store's message table as a stream until caught up; return what it read."""
    spark = store.spark
    base = run_dir(spark, job)
    out = os.path.join(base, "read")
    run_to_end(spark.readStream.table(store.messages_table), os.path.join(base, "checkpoint"), path=out)
    return spark.read.schema(store.messages().schema).parquet(out)


def run_publish_and_read_back(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """Publish lines to new four-partition streams, read them back as a stream, render them."""
    store = T.StreamStore.fresh(spark, "publish_and_read_back")
    entries = T.producer_entries(_lines(spark, folder))
    resolved = T.get_or_create_stream(store, entries, partitions)
    stage = os.path.join(run_dir(spark, "publish_and_read_back"), "resolved")
    resolved.write.parquet(stage)
    resolved = spark.read.parquet(stage)
    T.publish(store, entries.join(resolved.select("stream_name", "stream_id"), "stream_name")
              .drop("stream_name"))
    read = read_back_as_stream(store, "publish_and_read_back")
    line = codec.render(codec.lenient_text("key"), codec.lenient_text("value"))
    return (read.join(resolved.select("stream_id", "stream_name"), "stream_id")
            .select("stream_name", "seq", "partition", "offset", line.alias("line")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RETENTION = """
r AS (SELECT DISTINCT m.stream_id, m."partition", m."offset", m.ts, m.key, m.value,
             coalesce(c.retention_hours, 24) AS hours
      FROM stream_messages m LEFT JOIN stream_catalog c USING (stream_id)),
a AS (SELECT max(ts) AS t FROM stream_messages)"""

SCAN_FROM_OLDEST_SQL = f"""
WITH {_RETENTION}
SELECT stream_id, "partition", "offset", ts, key, value FROM r, a
WHERE ts >= a.t - to_hours(hours) AND ts <= a.t
"""

RETENTION_PREVIEW_SQL = f"""
WITH {_RETENTION}
SELECT stream_id, CAST(timezone('UTC', ts) AS DATE) AS day, "partition", count(*) AS messages,
       max("offset") AS max_offset
FROM r, a
WHERE CAST(timezone('UTC', ts) AS DATE) < CAST(timezone('UTC', a.t - to_hours(hours)) AS DATE)
GROUP BY ALL
"""

EXPIRE_MESSAGES_SQL = f"""
WITH {_RETENTION}
SELECT stream_id, "partition", "offset", CAST(timezone('UTC', ts) AS DATE) AS day
FROM r, a
WHERE CAST(timezone('UTC', ts) AS DATE) >= CAST(timezone('UTC', a.t - to_hours(hours)) AS DATE)
"""

CATALOG_NAME_CONFLICTS_SQL = r"""
WITH n AS (SELECT stream_name, CAST(count(*) AS INTEGER) AS streams,
                  CAST(count(*) FILTER (WHERE lifecycle_state = 'ACTIVE') AS INTEGER) AS active,
                  lower(regexp_replace(stream_name, '^\s+|\s+$', '', 'g')) AS norm
           FROM stream_catalog GROUP BY stream_name),
v AS (SELECT norm, CAST(count(*) - 1 AS INTEGER) AS variants FROM n GROUP BY norm),
ch AS (SELECT stream_name, arg_min(stream_id, (created_at, stream_id)) AS chosen_stream_id
       FROM stream_catalog WHERE lifecycle_state = 'ACTIVE' GROUP BY stream_name)
SELECT n.stream_name, streams, active, chosen_stream_id, variants
FROM n JOIN v USING (norm) LEFT JOIN ch USING (stream_name)
WHERE streams >= 2 OR variants >= 1
"""

DROP_STREAM_SQL = """
SELECT stream_id, count(*) AS messages
FROM (SELECT DISTINCT stream_id, "partition", "offset" FROM stream_messages)
WHERE stream_id <> (SELECT min(stream_id) FROM stream_catalog)
GROUP BY stream_id
"""

DELETE_STREAM_JOB_SQL = """
WITH names AS (SELECT min(stream_name) AS stream_name FROM stream_catalog WHERE lifecycle_state = 'ACTIVE'
               UNION SELECT 'StreamTest'),
doomed AS (SELECT arg_min(stream_id, (created_at, stream_id)) AS stream_id FROM stream_catalog
           WHERE lifecycle_state = 'ACTIVE' AND stream_name IN (SELECT stream_name FROM names)
           GROUP BY stream_name),
cnt AS (SELECT stream_id, count(*) AS n
        FROM (SELECT DISTINCT stream_id, "partition", "offset" FROM stream_messages) GROUP BY ALL)
SELECT c.stream_id, c.stream_name,
       CASE WHEN c.stream_id IN (SELECT stream_id FROM doomed) THEN 'DELETED' ELSE c.lifecycle_state END
         AS lifecycle_state,
       CASE WHEN c.stream_id IN (SELECT stream_id FROM doomed) THEN 0 ELSE coalesce(cnt.n, 0) END
         AS messages_left
FROM stream_catalog c LEFT JOIN cnt USING (stream_id)
"""

_ENTRIES = """
e AS (SELECT DISTINCT seq, coalesce(stream_name, 'StreamTest') AS stream_name,
             CASE WHEN strpos(line, ':') > 0 THEN substr(line, 1, strpos(line, ':') - 1) END AS k,
             substr(line, strpos(line, ':') + 1) AS v
      FROM producer_lines WHERE line IS NOT NULL AND length(line) > 0)"""

PUBLISH_SQL = f"""
WITH {_ENTRIES}
SELECT seq, 0 AS "partition", row_number() OVER (ORDER BY seq) - 1 AS "offset",
       encode(k) AS key, encode(v) AS value
FROM e
"""

# Partition = first 8 hex digits of md5(key) mod 4; a null key hashes its seq.
PUBLISH_AND_READ_BACK_SQL = f"""
WITH {_ENTRIES},
p AS (SELECT *, CAST(('0x' || substr(md5(coalesce(k, CAST(seq AS VARCHAR))), 1, 8))::UBIGINT % 4
                     AS INTEGER) AS "partition"
      FROM e)
SELECT stream_name, seq, "partition",
       row_number() OVER (PARTITION BY stream_name, "partition" ORDER BY seq) - 1 AS "offset",
       coalesce(k, 'null') || ': ' || v AS line
FROM p
"""
