"""A keyed table that micro-batches are merged into.

Rows lie in buckets by a hash of their key.  A batch reads and rewrites only the
buckets its keys fall into, and then writes a version: the list of every bucket's
current folder.  A reader sees one version, whole, and a batch that failed before
its version was written has changed nothing.  Merging a finished batch again does
nothing either, so the table fits a stream whose last batch may be replayed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedstreams.session import file_system, finished

VERSION_SCHEMA = "bucket int, path string, buckets int"


class BucketTable:
    """Rows of ``schema`` (DDL), kept by ``key`` below ``folder``.

    ``combine(rows, group)`` reduces stored and new rows of one key to those the
    table keeps; ``group`` lists the columns to group by.  It must give the same
    whatever the order and batching of rows.

    The number of buckets is the session's ``spark.sql.shuffle.partitions`` when the
    first rows are merged, and stays.  Folders that a later version replaced are
    removed one batch later, so that a reader can finish, if this object wrote them.
    Those of earlier runs stay until their owner removes them.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: list[str],
                 combine: Callable[[DataFrame, list[str]], DataFrame]):
        self.spark, self.folder, self.schema = spark, folder, schema
        self.key, self.combine = key, combine
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def read(self, batch_id: int | None = None) -> DataFrame:
        """The table as the given batch left it; by default, the last one."""
        version = self._last_version() if batch_id is None else batch_id
        return self._load(r["path"] for r in self._version(version))

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one batch.  Batches are numbered from 0, without gaps."""
        if finished(self.spark, self._version_folder(batch_id)):
            return
        before = self._version(batch_id - 1)
        current = {r["bucket"]: r["path"] for r in before}
        buckets = before[0]["buckets"] if before else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("int")
        group = ["bucket", *self.key]

        new = self.combine(rows.withColumn("bucket", bucket), group).persist()
        touched = [r[0] for r in new.select("bucket").distinct().collect()]
        stored = self._load(current[b] for b in touched if b in current).withColumn("bucket", bucket)
        data = f"{self.folder}/data/{uuid.uuid4().hex}"
        # Grouping by bucket first leaves each key in one task, so combining needs no other shuffle.
        (self.combine(new.unionByName(stored).repartition(buckets, "bucket"), group)
         .write.partitionBy("bucket").parquet(data))
        new.unpersist()

        written = {b: f"{data}/bucket={b}" for b in touched}
        self._write_version(batch_id, [(b, path, buckets) for b, path in sorted((current | written).items())])
        self._remove_replaced()
        self._replaced = [current[b] for b in touched if current.get(b) in self._made]
        self._made |= set(written.values())

    def _load(self, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def _version_folder(self, batch_id: int) -> str:
        return f"{self.folder}/versions/{int(batch_id)}"

    def _version(self, batch_id: int) -> list:
        if batch_id < 0:
            return []
        return self.spark.read.schema(VERSION_SCHEMA).parquet(self._version_folder(batch_id)).collect()

    def _write_version(self, batch_id: int, folders: list[tuple[int, str, int]]) -> None:
        (self.spark.createDataFrame(folders, VERSION_SCHEMA).coalesce(1)
         .write.mode("overwrite").parquet(self._version_folder(batch_id)))

    def _last_version(self) -> int:
        fs, path = file_system(self.spark, f"{self.folder}/versions")
        if not fs.exists(path):
            return -1
        ids = sorted((int(s.getPath().getName()) for s in fs.listStatus(path)), reverse=True)
        return next((i for i in ids if finished(self.spark, self._version_folder(i))), -1)

    def _remove_replaced(self) -> None:
        for folder in self._replaced:
            fs, path = file_system(self.spark, folder)
            fs.delete(path, True)
            self._made.discard(folder)
