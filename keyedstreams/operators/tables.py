"""Stream tables: a catalog of named streams and a partitioned message table.

A *store* is one catalog database (the compartment of the streams it holds)
with four managed Parquet tables:

``messages``
    every stored message.  A stream is the set of rows of one ``stream_id``.  On disk
    the table is partitioned into units: a UTC day of the streams that share a retention
    and a bucket of ids, ordered by position inside the files.  All messages of a unit
    expire together, so expiry drops whole units through the catalog and rewrites no
    file.  The number of units depends on the days and retentions, not on how many
    streams there are.  Deleting a stream or erasing keys writes the units concerned
    again without them; a streaming reader sees what is left there again as new data.
``streams``
    the stream catalog as an append-only log of versions; the current entry of
    a stream is its latest version.  Creating or deleting a stream appends.
``partition_ends``
    the next free offset of every stream partition, appended after each
    publish and before each expiry, so an emptied partition keeps counting
    where it stopped.
``batches``
    every batch of messages that was given offsets: where its rows are staged, and
    whether they have all been stored.

All of them live below the database location, which is taken from
``spark.checkpoint.dir`` (shared storage on a cluster), and Spark removes the
files of dropped partitions and tables itself.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.functions import codec
from keyedstreams.functions.routing import route_partition
from keyedstreams.functions.timeutil import utc_day
from keyedstreams.operators.positions import POSITION
from keyedstreams.operators.ranking import number_within
from keyedstreams.session import run_dir

DEFAULT_STREAM = "StreamTest"
DEFAULT_RETENTION_HOURS = 24
ACTIVE, DELETED = "ACTIVE", "DELETED"
PART = ["stream_id", "partition"]
CATALOG_COLUMNS = ["stream_id", "stream_name", "compartment_id", "partitions", "retention_hours",
                   "lifecycle_state", "created_at", "messages_endpoint"]
MESSAGE_COLUMNS = ["seq", "ts", "key", "value", "partition", "offset", "stream_id", "day"]
UNIT = ["retention", "day", "bucket"]
UNIT_SCHEMA = "retention int, day date, bucket int"
STREAM_BUCKETS = 8
_DROP_CHUNK = 200
REWRITE = "rewrite:"            # names of logged batches that replace units


def _version() -> int:
    return time.time_ns() // 1000


def _bucket():
    return F.pmod(F.crc32("stream_id"), F.lit(STREAM_BUCKETS)).cast("int")


def _sql_str(v) -> str:
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


class StreamStore:
    """Stream tables of one compartment, kept in a catalog database."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.db = database
        loc = f" LOCATION {_sql_str(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.messages_table} (
            seq BIGINT, ts TIMESTAMP, key BINARY, value BINARY, `partition` INT, `offset` BIGINT,
            stream_id STRING, retention INT, day DATE, bucket INT)
            USING parquet PARTITIONED BY (retention, day, bucket)""")
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.catalog_table} (
            stream_id STRING, stream_name STRING, compartment_id STRING, partitions INT,
            retention_hours INT, lifecycle_state STRING, created_at TIMESTAMP,
            messages_endpoint STRING, version BIGINT) USING parquet""")
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.ends_table} (
            stream_id STRING, `partition` INT, next_offset BIGINT, version BIGINT) USING parquet""")
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.batches_table} (
            name STRING, path STRING, stored BOOLEAN) USING parquet""")

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamStore":
        """A new, empty store in a folder of its own below the checkpoint root."""
        name = f"ks_{job}_{uuid.uuid4().hex[:10]}"
        return cls(spark, name, os.path.join(run_dir(spark, job), name))

    def refreshed(self, spark: SparkSession | None = None) -> "StreamStore":
        """This store as ``spark`` (its own session by default) sees it now.

        A session remembers the files of the tables it has read.  Streaming batches run in a
        session of their own, so what they write and what others write must be looked up anew.
        """
        store = StreamStore(spark or self.spark, self.db)
        for table in (store.messages_table, store.catalog_table, store.ends_table, store.batches_table):
            store.spark.catalog.refreshTable(table)
        return store

    @property
    def messages_table(self) -> str:
        return f"`{self.db}`.messages"

    @property
    def catalog_table(self) -> str:
        return f"`{self.db}`.streams"

    @property
    def ends_table(self) -> str:
        return f"`{self.db}`.partition_ends"

    @property
    def batches_table(self) -> str:
        return f"`{self.db}`.batches"

    # ------------------------------------------------------------ catalog

    def catalog(self) -> DataFrame:
        """Current entry of every stream ever registered, with its version."""
        log = self.spark.table(self.catalog_table)
        latest = F.max_by(F.struct(*CATALOG_COLUMNS[1:], "version"), "version")
        cur = log.groupBy("stream_id").agg(latest.alias("c"))
        return cur.select("stream_id", *[F.col(f"c.{c}").alias(c) for c in CATALOG_COLUMNS[1:]],
                          F.col("c.version").alias("version"))

    def register(self, streams: DataFrame, version: int | None = None) -> int:
        """Append catalog entries (``CATALOG_COLUMNS``) under one new version."""
        version = version or _version()
        (streams.select(*CATALOG_COLUMNS, F.lit(version).cast("bigint").alias("version"))
         .write.insertInto(self.catalog_table))
        return version

    def set_state(self, stream_ids: DataFrame, state: str) -> int:
        """Append a new version of each given stream with ``lifecycle_state = state``."""
        cur = self.catalog().join(stream_ids.select("stream_id").distinct(), "stream_id", "left_semi")
        return self.register(cur.withColumn("lifecycle_state", F.lit(state)))

    # ------------------------------------------------------------ offsets

    def next_offsets(self) -> DataFrame:
        """Latest recorded next free offset of every stream partition."""
        ends = self.spark.table(self.ends_table)
        return ends.groupBy(*PART).agg(F.max_by("next_offset", "version").alias("next_offset"))

    def record_ends(self, ends: DataFrame, version: int | None = None) -> None:
        """Append ``(stream_id, partition, next_offset)`` rows as the latest ends."""
        (ends.select("stream_id", F.col("partition").cast("int"), F.col("next_offset").cast("bigint"),
                     F.lit(version or _version()).cast("bigint").alias("version"))
         .write.insertInto(self.ends_table))

    # ------------------------------------------------------------ messages

    def messages(self) -> DataFrame:
        return self.placed().select(*MESSAGE_COLUMNS)

    def placed(self) -> DataFrame:
        """The messages with the ``UNIT`` that holds each."""
        return self.spark.table(self.messages_table)

    def _insert(self, rows: DataFrame) -> None:
        """Append rows; they are first spread over tasks by unit.

        Each task then writes the files of its own share of units, instead of every
        task opening a writer per unit.  Spark splits a unit that is too large for one.
        """
        # The catalog has one short row a stream.
        hours = F.broadcast(_retention(self.catalog()))
        (rows.select(*MESSAGE_COLUMNS).join(hours, "stream_id", "left")
         .withColumn("retention", _hours()).withColumn("bucket", _bucket())
         .select(*self.placed().columns)
         .hint("rebalance", *UNIT)
         .sortWithinPartitions(*UNIT, *POSITION)
         .write.insertInto(self.messages_table))

    def stored(self, units: DataFrame) -> DataFrame:
        """Stored messages of the days and buckets that ``units`` (stream_id, day) fall into.

        The days and buckets are few, so they are read to the driver and become literal
        partition filters: only those directories are listed and scanned.
        """
        keys = units.select("day", _bucket().alias("bucket")).distinct().collect()
        return self.placed().where(F.col("day").isin({r.day for r in keys})
                                   & F.col("bucket").isin({r.bucket for r in keys})).select(*MESSAGE_COLUMNS)

    def _log_batch(self, name: str, path: str, stored: bool) -> None:
        self.spark.createDataFrame([(name, path, stored)], "name string, path string, stored boolean").coalesce(1) \
            .write.insertInto(self.batches_table)

    def store_batch(self, name: str, path: str, resumed: bool = False) -> None:
        """Insert the numbered rows staged at ``path`` and record their ends.

        ``resumed`` batches may have been stored in part; only what is missing is inserted.
        """
        batch = self.spark.read.schema(self.messages().schema).parquet(path)
        missing = batch.join(self.stored(batch).select(*POSITION), POSITION, "left_anti") if resumed else batch
        self._insert(missing)
        self.record_ends(batch.groupBy(*PART).agg((F.max("offset") + 1).alias("next_offset")))
        self._log_batch(name, path, True)

    def finish_batches(self) -> None:
        """Store what a failed publish left behind, so that its offsets are neither lost nor given again."""
        log = self.spark.table(self.batches_table)
        for r in log.groupBy("name", "path").agg(F.max("stored").alias("stored")).where("NOT stored").collect():
            if r["name"].startswith(REWRITE):
                self._replace_units(r["name"], r["path"])
            else:
                self.store_batch(r["name"], r["path"], resumed=True)

    def rewrite_units(self, units: DataFrame, rows: DataFrame, path: str, why: str) -> None:
        """Replace all messages of the ``units`` by ``rows``.

        What is to stay is first staged below ``path`` and logged: if replacing the files
        fails halfway, ``finish_batches`` completes it, before anything else is stored.
        ``why`` is a word for :meth:`rewrites`.
        """
        units.select(*UNIT).distinct().write.parquet(f"{path}/units")
        rows.select(*MESSAGE_COLUMNS).write.parquet(f"{path}/rows")
        name = f"{REWRITE}{why}:{path}"
        self._log_batch(name, path, False)
        self._replace_units(name, path)

    def _rewrite_without(self, streams: DataFrame, path: str, why: str, moved: bool) -> None:
        """Write the units of ``streams`` again: without their messages, or with them where they now belong."""
        ids = F.broadcast(streams.select("stream_id").distinct())
        self.placed().join(ids, "stream_id", "left_semi").select(*UNIT).distinct().write.parquet(f"{path}/found")
        units = self.spark.read.schema(UNIT_SCHEMA).parquet(f"{path}/found")
        if not units.isEmpty():
            rows = self.placed().join(F.broadcast(units), UNIT, "left_semi")
            self.rewrite_units(units, rows if moved else rows.join(ids, "stream_id", "left_anti"), path, why)

    def _replace_units(self, name: str, path: str) -> None:
        units = self.spark.read.schema(UNIT_SCHEMA).parquet(f"{path}/units")
        self.drop_units([tuple(r) for r in units.collect()])
        self._insert(self.spark.read.schema(self.messages().schema).parquet(f"{path}/rows"))
        self._log_batch(name, path, True)

    def rewrites(self, why: str) -> list[str]:
        """The folders given to ``rewrite_units`` so far for this reason."""
        log = self.spark.table(self.batches_table).where(F.col("name").startswith(f"{REWRITE}{why}:"))
        return [r.path for r in log.select("path").distinct().collect()]

    def staged_batch(self, name: str) -> DataFrame | None:
        """The rows of the batch of this name, if it was ever given offsets."""
        found = self.spark.table(self.batches_table).where(F.col("name") == name).first()
        return self.spark.read.schema(self.messages().schema).parquet(found["path"]) if found else None

    def land(self, log: DataFrame) -> None:
        """Load an existing message log, one row per position, and record its ends."""
        self.record_ends(log.groupBy(*PART).agg((F.max("offset") + 1).alias("next_offset")))
        self._insert(log.dropDuplicates(POSITION).select(
            F.col("seq") if "seq" in log.columns else F.lit(None).cast("bigint").alias("seq"),
            "ts", "key", "value", "partition", "offset", "stream_id", utc_day("ts").alias("day")))

    def units(self) -> DataFrame:
        """Stored units, read from the catalog's partition list."""
        specs = [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.messages_table}").collect()]
        rows = []
        for spec in specs:
            kv = dict(part.split("=", 1) for part in spec.split("/"))
            rows.append((int(kv["retention"]), dt.date.fromisoformat(kv["day"]), int(kv["bucket"])))
        return self.spark.createDataFrame(rows, UNIT_SCHEMA)

    def drop_units(self, units: list[tuple[int, dt.date, int]]) -> None:
        """Drop whole units; Spark removes their files."""
        for i in range(0, len(units), _DROP_CHUNK):
            specs = ", ".join(
                f"PARTITION (retention={h}, day=DATE'{d.isoformat()}', bucket={b})"
                for h, d, b in units[i:i + _DROP_CHUNK])
            self.spark.sql(f"ALTER TABLE {self.messages_table} DROP IF EXISTS {specs}")

    def drop_streams(self, stream_ids: list[str]) -> None:
        """Remove every stored message of the given streams and reset their ends to 0."""
        if not stream_ids:
            return
        self.finish_batches()
        doomed = self.spark.createDataFrame([(i,) for i in set(stream_ids)], "stream_id string")
        self._rewrite_without(doomed, run_dir(self.spark, "drop"), "drop", moved=False)
        ends = self.next_offsets().join(F.broadcast(doomed), "stream_id", "left_semi")
        self.record_ends(ends.withColumn("next_offset", F.lit(0)))


# ---------------------------------------------------------------- lookups by name

def resolve_active(catalog: DataFrame) -> DataFrame:
    """Per exact ``stream_name``: the ACTIVE stream created first (ties by smallest id)."""
    first = F.min(F.struct("created_at", "stream_id", "partitions", "retention_hours"))
    return (catalog.where(F.col("lifecycle_state") == ACTIVE).groupBy("stream_name")
            .agg(first.alias("a"))
            .select("stream_name", F.col("a.stream_id").alias("stream_id"),
                    F.col("a.partitions").alias("partitions"),
                    F.col("a.retention_hours").alias("retention_hours")))


def get_or_create_stream(store: StreamStore, names: DataFrame, partitions: int = 1,
                         compartment_id: str = "default") -> DataFrame:
    """Find the active stream of each ``stream_name`` or create it.

    A found stream keeps its own partition count and retention; a created one
    gets ``partitions`` and 24 hours.  New streams are appended to the
    catalog, so running this again finds them and creates nothing.
    """
    wanted = names.select("stream_name").distinct()
    found = resolve_active(store.catalog())
    missing = wanted.join(found, "stream_name", "left_anti")
    token = uuid.uuid4().hex
    new_id = F.concat(F.lit("strm.ks."), F.substring(
        F.sha2(F.concat(F.lit(token), F.col("stream_name")), 256), 1, 24))
    version = store.register(missing.select(
        new_id.alias("stream_id"), "stream_name", F.lit(compartment_id).alias("compartment_id"),
        F.lit(int(partitions)).alias("partitions"),
        F.lit(DEFAULT_RETENTION_HOURS).alias("retention_hours"), F.lit(ACTIVE).alias("lifecycle_state"),
        F.current_timestamp().alias("created_at"),
        F.lit(None).cast("string").alias("messages_endpoint")))
    cat = store.catalog()
    resolved = resolve_active(cat).join(cat.select("stream_id", "version"), "stream_id")
    return (wanted.join(resolved, "stream_name", "left")
            .select("stream_name", "stream_id", (F.col("version") == F.lit(version)).alias("created"),
                    F.col("partitions").cast("int"), F.col("retention_hours").cast("int")))


# ---------------------------------------------------------------- publishing

def publish(store: StreamStore, entries: DataFrame, name: str | None = None) -> DataFrame:
    """Append ``(stream_id, seq, ts, key, value)`` entries and return their stored rows.

    Each entry is routed by its key (``route_partition``) over its stream's
    partition count and numbered after the partition's next free offset in
    ``seq`` order.  Entries already stored (same stream and seq, as after a
    retried publish) are not stored again; the numbering of the rest is
    dense after them.  Only stored rows with ``seq`` at or above the batch's
    smallest seq are consulted, a literal bound that reaches the Parquet scan.

    Numbered rows are staged and logged before they are stored.  If a publish fails, the next
    one first stores what is missing, so every offset is given once and none is left out.  A
    store takes one publish at a time.  A ``name`` makes a batch repeatable: publishing under
    it again changes nothing and returns the same rows, without those that were stored before.
    """
    spark = store.spark
    store.finish_batches()
    if name is not None and (done := store.staged_batch(name)) is not None:
        return done
    entries = entries.dropDuplicates(["stream_id", "seq"])
    lo = entries.agg(F.min("seq")).first()[0]
    if lo is None:
        return store.messages().limit(0)
    units = entries.select("stream_id", utc_day("ts").alias("day"))
    recent = store.stored(units).where(F.col("seq") >= F.lit(lo))
    fresh = entries.join(recent.select("stream_id", "seq"), ["stream_id", "seq"], "left_anti")
    parts = store.catalog().select("stream_id", "partitions")
    routed = (fresh.join(parts, "stream_id", "left")
              .withColumn("partition", route_partition("key", "seq", F.coalesce("partitions", F.lit(1))))
              .drop("partitions"))
    stored_ends = recent.groupBy(*PART).agg((F.max("offset") + 1).alias("n1"))
    base = (store.next_offsets().join(stored_ends, PART, "full")
            .select(*PART, F.greatest(F.coalesce("next_offset", F.lit(0)),
                                      F.coalesce("n1", F.lit(0))).alias("base")))
    numbered = number_within(routed, PART, "seq", out="__n")
    rows = (numbered.join(base, PART, "left")
            .select("seq", "ts", "key", "value",
                    (F.coalesce("base", F.lit(0)) + F.col("__n") - 1).alias("offset"),
                    "stream_id", utc_day("ts").alias("day"), "partition"))
    work = run_dir(spark, "publish")
    cols = store.messages().columns
    # Rows of entries stored by an earlier attempt are kept aside before the
    # insert, so the result is read from the two staged sets and the table is
    # not listed again.
    if name is None:
        (recent.join(entries.select("stream_id", "seq"), ["stream_id", "seq"], "left_semi").select(*cols)
         .write.parquet(os.path.join(work, "retried")))
    staged, name_or_path = os.path.join(work, "batch"), name or work
    rows.select(*cols).write.parquet(staged)
    store._log_batch(name_or_path, staged, False)
    store.store_batch(name_or_path, staged)
    batch = spark.read.schema(store.messages().schema).parquet(staged)
    return batch if name else batch.unionByName(spark.read.parquet(os.path.join(work, "retried")))


def producer_entries(lines: DataFrame) -> DataFrame:
    """Producer lines as entries: non-empty lines once per seq, split at the first ':'.

    Keeps ``stream_name`` (null meaning the default stream) next to
    ``seq, ts, key, value``; key and value are the UTF-8 bytes of the text.
    """
    kept = lines.where(codec.non_empty("line")).dropDuplicates(["seq"])
    return kept.select("seq", "ts", F.coalesce("stream_name", F.lit(DEFAULT_STREAM)).alias("stream_name"),
                       codec.utf8_bytes(codec.line_key("line")).alias("key"),
                       codec.utf8_bytes(codec.line_value("line")).alias("value"))


# ---------------------------------------------------------------- retention

def _retention(catalog: DataFrame) -> DataFrame:
    return catalog.select("stream_id", "retention_hours")


def _hours():
    return F.coalesce(F.col("retention_hours"), F.lit(DEFAULT_RETENTION_HOURS))


def _cutoff(as_of: dt.datetime):
    return F.lit(as_of) - F.make_interval(hours=_hours())


def default_as_of(messages: DataFrame) -> dt.datetime:
    """The latest publish time in a log: the default 'now' of retention jobs."""
    return messages.agg(F.max("ts")).first()[0]


def scan_from_oldest(messages: DataFrame, catalog: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Distinct positions published within their stream's retention before ``as_of``."""
    # The longest retention bounds the scan; each stream's own one then decides.
    longest = catalog.agg(F.max("retention_hours")).first()[0] or 0
    oldest = as_of - dt.timedelta(hours=max(longest, DEFAULT_RETENTION_HOURS))
    kept = (messages.where(F.col("ts") >= F.lit(oldest)).join(_retention(catalog), "stream_id", "left")
            .where((F.col("ts") >= _cutoff(as_of)) & (F.col("ts") <= F.lit(as_of))))
    return kept.select(*POSITION, "ts", "key", "value").dropDuplicates(POSITION)


def retention_preview(messages: DataFrame, catalog: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The (stream, day, partition) units expiry would drop, with counts and top offset."""
    units = (messages.select(*POSITION, utc_day("ts").alias("day")).dropDuplicates(POSITION)
             .groupBy("stream_id", "day", "partition")
             .agg(F.count(F.lit(1)).alias("messages"), F.max("offset").alias("max_offset")))
    return (units.join(_retention(catalog), "stream_id", "left")
            .where(F.col("day") < utc_day(_cutoff(as_of)))
            .select("stream_id", "day", "partition", "messages", "max_offset"))


def expire_messages(store: StreamStore, as_of: dt.datetime) -> list[tuple[int, dt.date, int]]:
    """Drop every stored unit whose day is before its streams' retention cutoff date.

    Ends of the partitions concerned are recorded first, from the stored
    rows, so offsets keep counting after their messages are gone.  Streams whose
    retention has changed since they were stored are moved to their new units
    before.  Returns the dropped units.
    """
    store.finish_batches()
    changed = (store.placed().select("stream_id", "retention").distinct()
               .join(_retention(store.catalog()), "stream_id", "left").where(F.col("retention") != _hours()))
    store._rewrite_without(changed, run_dir(store.spark, "expire"), "move", moved=True)
    expiring = store.units().withColumnRenamed("retention", "retention_hours").where(
        F.col("day") < utc_day(_cutoff(as_of))).select(F.col("retention_hours").alias("retention"), "day", "bucket")
    todo = [tuple(r) for r in expiring.collect()]
    if not todo:
        return []
    stored = (store.placed().join(F.broadcast(store.spark.createDataFrame(todo, UNIT_SCHEMA)), UNIT, "left_semi")
              .groupBy(*PART).agg((F.max("offset") + 1).alias("n1")))
    ends = (stored.join(store.next_offsets(), PART, "left")
            .select(*PART, F.greatest("n1", F.coalesce("next_offset", F.lit(0))).alias("next_offset")))
    store.record_ends(ends)
    store.drop_units(todo)
    return todo


def catalog_name_conflicts(catalog: DataFrame) -> DataFrame:
    """Names held by several streams or differing from another only in case or spaces."""
    norm = F.lower(F.regexp_replace("stream_name", r"^\s+|\s+\z", ""))
    per_name = catalog.groupBy("stream_name").agg(
        F.count(F.lit(1)).cast("int").alias("streams"),
        F.count(F.when(F.col("lifecycle_state") == ACTIVE, 1)).cast("int").alias("active"))
    names = per_name.withColumn("norm", norm)
    variants = names.groupBy("norm").agg((F.count(F.lit(1)) - 1).cast("int").alias("variants"))
    chosen = resolve_active(catalog).select("stream_name", F.col("stream_id").alias("chosen_stream_id"))
    return (names.join(variants, "norm").join(chosen, "stream_name", "left")
            .where((F.col("streams") >= 2) | (F.col("variants") >= 1))
            .select("stream_name", "streams", "active", "chosen_stream_id", "variants"))
