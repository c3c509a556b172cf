"""Consumer groups: current positions, resuming, paging, committing and lag.

A group's progress is a history of commits ``(stream_id, group_name,
partition, next_offset, committed_at)``.  The current position in a partition
is the commit with the latest ``committed_at`` (ties by larger
``next_offset``), so a later reset does move a group back.  Partitions a group
never committed start at their oldest retained message.

Unread counts use a block histogram of each partition's offsets instead of
joining every message to every group: whole blocks above a group's start are
summed from the small block table, and only the messages of the one block
that holds the start are compared one by one.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedstreams.functions import codec
from keyedstreams.functions.timeutil import parse_interval_seconds
from keyedstreams.operators.positions import POSITION, distinct_positions
from keyedstreams.operators.ranking import number_within, top_within
from keyedstreams.session import finished, load, run_dir

TRIPLE = ["stream_id", "group_name", "partition"]
PART = ["stream_id", "partition"]
DEFAULT_GROUP = "DefaultGroup"
COMMIT_COLUMNS = ["stream_id", "group_name", "instance_name", "partition", "next_offset", "committed_at"]
OFFSET_BLOCK = 1 << 16
UTC = dt.timezone.utc


def current_group_offsets(commits: DataFrame) -> DataFrame:
    """Each (stream, group, partition)'s current commit and its commit count."""
    latest = F.max(F.struct("committed_at", "next_offset"))
    cur = commits.distinct().groupBy(*TRIPLE).agg(latest.alias("c"), F.count(F.lit(1)).alias("commits"))
    return cur.select(*TRIPLE, F.col("c.next_offset").alias("next_offset"),
                      F.col("c.committed_at").alias("committed_at"), "commits")


def group_offsets(commits: DataFrame, group: str) -> DataFrame:
    """Current ``(stream_id, partition, next_offset)`` of one group (exact name)."""
    mine = commits.where(F.col("group_name") == F.lit(group))
    latest = F.max(F.struct("committed_at", "next_offset"))
    return mine.groupBy(*PART).agg(latest.alias("c")).select(
        *PART, F.col("c.next_offset").alias("next_offset"))


def next_commit_time(commits: DataFrame, group: str, least: dt.datetime) -> dt.datetime:
    """A commit time after every commit of ``group``, and not before ``least``.

    The latest commit is the group's position, so a new one must outrank all others.
    """
    newest = commits.where(F.col("group_name") == F.lit(group)).agg(F.max(F.unix_micros("committed_at"))).first()[0]
    after = dt.datetime.fromtimestamp(0, UTC) + dt.timedelta(microseconds=(newest or 0) + 1)
    return max(after, least)


def _unread(messages: DataFrame, offsets: DataFrame, *cols: str) -> DataFrame:
    """Distinct positions at or above the group's start (all of an uncommitted partition).

    Read messages are dropped first, so only unread ones are shuffled to remove copies.
    """
    joined = messages.select(*POSITION, *cols).join(offsets, PART, "left")
    unread = joined.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
    return distinct_positions(unread.drop("next_offset"))


def group_resume(messages: DataFrame, commits: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """The messages a group has not read yet."""
    return _unread(messages, group_offsets(commits, group), "ts", "key", "value") \
        .select(*POSITION, "ts", "key", "value")


def fetch_page(messages: DataFrame, commits: DataFrame, group: str = DEFAULT_GROUP,
               limit: int = 10) -> DataFrame:
    """One page per stream: the ``limit`` lowest unread offsets, and the next cursor.

    The page is a per-stream top-k by (offset, partition), taken in two
    steps (``top_within``) so a large stream is not sorted in one task.
    """
    unread = _unread(messages, group_offsets(commits, group))
    page = top_within(unread, ["stream_id"], ["offset", "partition"], limit, out="__r",
                      spread=["partition", "offset"])
    nxt = F.max("offset").over(Window.partitionBy(*PART)) + 1
    return page.select(*POSITION, nxt.alias("next_offset"))


def commit_offsets(messages: DataFrame, commits: DataFrame, group: str = DEFAULT_GROUP,
                   until: dt.datetime | None = None) -> DataFrame:
    """New next offsets after consuming everything unread published before ``until``.

    Progress never moves back: the new position is the greater of the old one
    and one above the highest consumed offset.
    """
    until = until or dt.datetime(2026, 2, 9, tzinfo=UTC)
    old = group_offsets(commits, group)
    consumed = _unread(messages.where(F.col("ts") < F.lit(until)), old)
    new = consumed.groupBy(*PART).agg((F.max("offset") + 1).alias("consumed_next"))
    both = old.join(new, PART, "full")
    nxt = F.greatest(F.col("next_offset"), F.col("consumed_next"))
    return both.select(*PART, nxt.alias("next_offset"),
                       (F.col("next_offset").isNull() | (nxt != F.col("next_offset"))).alias("moved"))


def drain_group_pages(messages: DataFrame, commits: DataFrame, group: str = DEFAULT_GROUP,
                      limit: int = 10) -> DataFrame:
    """Page number of every unread position when a group is read to the end.

    Each page takes the stream's ``limit`` lowest unread (offset, partition)
    pairs, so paging to the end numbers the unread positions in that order
    and page ``n`` holds ranks ``(n-1)*limit+1 .. n*limit``.  The ranks come
    from a block-wise numbering, so a large stream is spread over many tasks.
    """
    unread = _unread(messages, group_offsets(commits, group))
    ranked = number_within(unread, ["stream_id"], "offset", ["partition"], out="__rank")
    return ranked.select(*POSITION, F.ceil(F.col("__rank") / F.lit(limit)).cast("bigint").alias("page"))


def page_commits(pages: DataFrame, group: str, committed_at: dt.datetime) -> DataFrame:
    """The commit written after each page: one per (stream, partition, page)."""
    per = pages.groupBy("stream_id", "partition", "page").agg((F.max("offset") + 1).alias("next_offset"))
    return per.select("stream_id", F.lit(group).alias("group_name"),
                      F.lit(None).cast("string").alias("instance_name"), "partition", "next_offset",
                      (F.lit(committed_at) + F.make_interval(secs=F.col("page").cast("double") / 1e6))
                      .alias("committed_at"))


def offset_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose next offset is below the commit just before them."""
    hist = commits.select(*TRIPLE, "committed_at", "next_offset").distinct()
    w = Window.partitionBy(*TRIPLE).orderBy("committed_at", "next_offset")
    return (hist.withColumn("previous_next_offset", F.lag("next_offset").over(w))
            .where(F.col("next_offset") < F.col("previous_next_offset")))


def instance_handovers(commits: DataFrame) -> DataFrame:
    """Commits where a partition passed from one group member to another.

    Among the distinct commits of each (stream, group, partition) with a
    known ``instance_name``, ordered by (committed_at, next_offset), a
    hand-over is a commit whose instance differs from the one before it.
    ``moved`` is the new next offset minus the previous one: negative when
    the new member went back and will read messages again.  Each partition's
    commit history is ordered in its own window, so the work spreads over
    (stream, group, partition) groups.
    """
    hist = (commits.where(F.col("instance_name").isNotNull())
            .select(*TRIPLE, "instance_name", "committed_at", "next_offset").distinct())
    w = Window.partitionBy(*TRIPLE).orderBy("committed_at", "next_offset", "instance_name")
    prev = hist.select(*TRIPLE, "instance_name", "committed_at", "next_offset",
                       F.lag("instance_name").over(w).alias("from_instance"),
                       F.lag("next_offset").over(w).alias("previous_next_offset"))
    return (prev.where(F.col("from_instance").isNotNull() & (F.col("from_instance") != F.col("instance_name")))
            .select(*TRIPLE, "from_instance", F.col("instance_name").alias("to_instance"),
                    F.col("committed_at").alias("handed_over_at"), "previous_next_offset", "next_offset",
                    (F.col("next_offset") - F.col("previous_next_offset")).alias("moved")))


# ---------------------------------------------------------------- unread counts

def count_at_or_above(positions: DataFrame, starts: DataFrame, ids: list[str],
                      block: int = OFFSET_BLOCK) -> DataFrame:
    """For each start row, how many distinct positions of its partition are at or above it.

    ``positions``: distinct (stream_id, partition, offset).  ``starts``:
    (stream_id, partition, next_offset, *ids).  Returns ids, stream_id,
    partition and ``unread``.
    """
    blk = F.floor(F.col("offset") / F.lit(block))
    hist = positions.groupBy(*PART, blk.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    s = starts.withColumn("sb", F.floor(F.col("next_offset") / F.lit(block)))
    above = (s.join(hist, PART).where(F.col("b") > F.col("sb"))
             .groupBy(*ids, *PART).agg(F.sum("n").alias("above")))
    edge_pos = positions.withColumn("sb", blk)
    edge = (s.join(edge_pos, [*PART, "sb"]).where(F.col("offset") >= F.col("next_offset"))
            .groupBy(*ids, *PART).agg(F.count(F.lit(1)).alias("edge")))
    return (s.select(*ids, *PART).join(above, [*ids, *PART], "left").join(edge, [*ids, *PART], "left")
            .select(*ids, *PART, (F.coalesce("above", F.lit(0)) + F.coalesce("edge", F.lit(0)))
                    .cast("bigint").alias("unread")))


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Offsets and unread messages between each group's position and the log end."""
    pos = distinct_positions(messages)
    cur = current_group_offsets(commits).select(*TRIPLE, "next_offset")
    ends = pos.groupBy(*PART).agg((F.max("offset") + 1).alias("end_offset"))
    unread = count_at_or_above(pos, cur, ["group_name"])
    return (cur.join(ends, PART, "left").join(unread, TRIPLE, "left")
            .select(*TRIPLE, "next_offset", "end_offset",
                    (F.col("end_offset") - F.col("next_offset")).alias("lag"),
                    F.coalesce("unread", F.lit(0)).cast("bigint").alias("unread")))


def _backlog(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per (stream, group) of the history: unread messages and never-read partitions."""
    pos = distinct_positions(messages)
    cur = current_group_offsets(commits).select(*TRIPLE, "next_offset")
    totals = pos.groupBy(*PART).agg(F.count(F.lit(1)).alias("total"))
    groups = commits.select("stream_id", "group_name").distinct()
    committed = count_at_or_above(pos, cur, ["group_name"])
    grid = groups.join(totals, "stream_id").join(committed, TRIPLE, "left")
    per_group = grid.groupBy("stream_id", "group_name").agg(
        F.sum(F.coalesce("unread", "total")).cast("bigint").alias("unread"),
        F.count(F.when(F.col("unread").isNull(), 1)).cast("int").alias("partitions_never_read"))
    return groups.join(per_group, ["stream_id", "group_name"], "left").select(
        "stream_id", "group_name", F.coalesce("unread", F.lit(0)).cast("bigint").alias("unread"),
        F.coalesce("partitions_never_read", F.lit(0)).cast("int").alias("partitions_never_read"))


def unread_backlog(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Unread messages of each group per stream, never-committed partitions included."""
    return _backlog(messages, commits)


def stalled_consumer_groups(messages: DataFrame, commits: DataFrame, as_of: dt.datetime | None = None,
                            idle: str = "1 hour") -> DataFrame:
    """Groups with unread messages that have not committed for longer than ``idle``."""
    if as_of is None:
        as_of = messages.agg(F.max("ts")).first()[0]
    cutoff = as_of - dt.timedelta(seconds=parse_interval_seconds(idle))
    last = commits.groupBy("stream_id", "group_name").agg(F.max("committed_at").alias("last_commit"))
    return (_backlog(messages, commits).join(last, ["stream_id", "group_name"])
            .where((F.col("unread") > 0) & (F.col("last_commit") < F.lit(cutoff)))
            .select("stream_id", "group_name", "last_commit", "unread"))


def oldest_at_or_above(positions: DataFrame, starts: DataFrame, ids: list[str],
                       block: int = OFFSET_BLOCK) -> DataFrame:
    """For each start row, the count and earliest ``ts`` of positions at or above it.

    Like ``count_at_or_above``: whole offset blocks above the start are read
    from the small per-block summary, and only the block holding the start is
    compared message by message.  ``positions``: distinct (stream_id,
    partition, offset, ts).  Returns ids, stream_id, partition, ``unread`` and
    ``oldest`` (null when nothing is unread).
    """
    blk = F.floor(F.col("offset") / F.lit(block))
    hist = positions.groupBy(*PART, blk.alias("b")).agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("t"))
    s = starts.withColumn("sb", F.floor(F.col("next_offset") / F.lit(block)))
    above = (s.join(hist, PART).where(F.col("b") > F.col("sb"))
             .groupBy(*ids, *PART).agg(F.sum("n").alias("n1"), F.min("t").alias("t1")))
    edge = (s.join(positions.withColumn("sb", blk), [*PART, "sb"])
            .where(F.col("offset") >= F.col("next_offset"))
            .groupBy(*ids, *PART).agg(F.count(F.lit(1)).alias("n2"), F.min("ts").alias("t2")))
    return (s.select(*ids, *PART).join(above, [*ids, *PART], "left").join(edge, [*ids, *PART], "left")
            .select(*ids, *PART,
                    (F.coalesce("n1", F.lit(0)) + F.coalesce("n2", F.lit(0))).cast("bigint").alias("unread"),
                    F.least("t1", "t2").alias("oldest")))


def retention_headroom(messages: DataFrame, commits: DataFrame, catalog: DataFrame,
                       as_of: dt.datetime | None = None) -> DataFrame:
    """Hours until each group's oldest unread message is expired by its stream's retention.

    A partition the group never committed is unread from its oldest retained
    message.  ``headroom_hours`` is negative when that message is already
    past its stream's retention at ``as_of`` (default: the log's latest
    publish time), i.e. the group has lost or is losing data.
    """
    if as_of is None:
        as_of = messages.agg(F.max("ts")).first()[0]
    pos = distinct_positions(messages, "ts")
    cur = current_group_offsets(commits).select(*TRIPLE, "next_offset")
    committed = oldest_at_or_above(pos, cur, ["group_name"]).withColumn("seen", F.lit(True))
    totals = pos.groupBy(*PART).agg(F.count(F.lit(1)).alias("total"), F.min("ts").alias("first_ts"))
    groups = commits.select("stream_id", "group_name").distinct()
    grid = groups.join(totals, "stream_id").join(committed, TRIPLE, "left")
    per_group = grid.groupBy("stream_id", "group_name").agg(
        F.sum(F.when(F.col("seen"), F.col("unread")).otherwise(F.col("total"))).cast("bigint").alias("unread"),
        F.min(F.when(F.col("seen"), F.col("oldest")).otherwise(F.col("first_ts"))).alias("oldest_unread_ts"))
    hours = F.coalesce(F.col("retention_hours"), F.lit(24))
    expires = F.col("oldest_unread_ts") + F.make_interval(hours=hours)
    headroom = (F.unix_micros(expires) - F.unix_micros(F.lit(as_of))) / F.lit(3_600_000_000.0)
    return (groups.join(per_group, ["stream_id", "group_name"], "left")
            .join(catalog.select("stream_id", "retention_hours").dropDuplicates(["stream_id"]),
                  "stream_id", "left")
            .select("stream_id", "group_name", F.coalesce("unread", F.lit(0)).cast("bigint").alias("unread"),
                    "oldest_unread_ts", expires.alias("expires_at"), headroom.alias("headroom_hours")))


# ---------------------------------------------------------------- jobs over a table folder

def _m(spark, tables):
    return load(spark, tables, "stream_messages")


def _c(spark, tables):
    return load(spark, tables, "group_commits")


def run_current_group_offsets(spark: SparkSession, tables: str) -> DataFrame:
    return current_group_offsets(_c(spark, tables))


def run_group_resume(spark: SparkSession, tables: str) -> DataFrame:
    return group_resume(_m(spark, tables), _c(spark, tables))


def run_fetch_page(spark: SparkSession, tables: str) -> DataFrame:
    return fetch_page(_m(spark, tables), _c(spark, tables))


def run_commit_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the commit, write it as the output, then append it to the group's offsets."""
    base = run_dir(spark, "commit_offsets")
    until = dt.datetime(2026, 2, 9, tzinfo=UTC)
    result = commit_offsets(_m(spark, tables), _c(spark, tables), DEFAULT_GROUP, until)
    out = os.path.join(base, "result")
    result.write.mode("overwrite").parquet(out)
    written = spark.read.parquet(out)
    when = next_commit_time(_c(spark, tables), DEFAULT_GROUP, until)
    (written.where("moved").select("stream_id", F.lit(DEFAULT_GROUP).alias("group_name"),
                                   F.lit(None).cast("string").alias("instance_name"), "partition",
                                   "next_offset", F.lit(when).alias("committed_at"))
     .write.mode("append").parquet(os.path.join(base, "group_commits")))
    return written


def run_drain_group_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Number the pages, write them, then append the commit made after each page."""
    base = run_dir(spark, "drain_group_pages")
    out = os.path.join(base, "pages")
    drain_group_pages(_m(spark, tables), _c(spark, tables)).write.mode("overwrite").parquet(out)
    pages = spark.read.parquet(out)
    when = next_commit_time(_c(spark, tables), DEFAULT_GROUP, dt.datetime(2026, 2, 16, tzinfo=UTC))
    page_commits(pages, DEFAULT_GROUP, when).write.mode("append") \
        .parquet(os.path.join(base, "group_commits"))
    return pages


def run_offset_regressions(spark: SparkSession, tables: str) -> DataFrame:
    return offset_regressions(_c(spark, tables))


def run_consumer_lag(spark: SparkSession, tables: str) -> DataFrame:
    return consumer_lag(_m(spark, tables), _c(spark, tables))


def run_unread_backlog(spark: SparkSession, tables: str) -> DataFrame:
    return unread_backlog(_m(spark, tables), _c(spark, tables))


def run_stalled_consumer_groups(spark: SparkSession, tables: str) -> DataFrame:
    return stalled_consumer_groups(_m(spark, tables), _c(spark, tables))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CURRENT = """
cur AS (
  SELECT stream_id, group_name, "partition",
         arg_max(next_offset, (committed_at, next_offset)) AS next_offset,
         max(committed_at) AS committed_at, count(*) AS commits
  FROM (SELECT DISTINCT * FROM group_commits) GROUP BY ALL)"""

_POS = 'pos AS (SELECT DISTINCT stream_id, "partition", "offset" FROM stream_messages)'

CURRENT_GROUP_OFFSETS_SQL = f"""
WITH {_CURRENT}
SELECT stream_id, group_name, "partition", next_offset, committed_at, commits FROM cur
"""

_GROUP = "'DefaultGroup'"

GROUP_RESUME_SQL = f"""
WITH {_CURRENT},
g AS (SELECT stream_id, "partition", next_offset FROM cur WHERE group_name = {_GROUP}),
m AS (SELECT DISTINCT stream_id, "partition", "offset", ts, key, value FROM stream_messages)
SELECT m.* FROM m LEFT JOIN g USING (stream_id, "partition")
WHERE g.next_offset IS NULL OR m."offset" >= g.next_offset
"""

COMMIT_OFFSETS_SQL = f"""
WITH {_CURRENT},
g AS (SELECT stream_id, "partition", next_offset FROM cur WHERE group_name = {_GROUP}),
m AS (SELECT DISTINCT stream_id, "partition", "offset", ts FROM stream_messages),
c AS (SELECT m.stream_id, m."partition", max(m."offset") + 1 AS consumed_next
      FROM m LEFT JOIN g USING (stream_id, "partition")
      WHERE (g.next_offset IS NULL OR m."offset" >= g.next_offset)
        AND m.ts < TIMESTAMPTZ '2026-02-09 00:00:00+00'
      GROUP BY ALL)
SELECT coalesce(g.stream_id, c.stream_id) AS stream_id,
       coalesce(g."partition", c."partition") AS "partition",
       greatest(g.next_offset, c.consumed_next) AS next_offset,
       g.next_offset IS NULL OR greatest(g.next_offset, c.consumed_next) <> g.next_offset AS moved
FROM g FULL JOIN c ON g.stream_id = c.stream_id AND g."partition" = c."partition"
"""

DRAIN_GROUP_PAGES_SQL = f"""
WITH {_CURRENT},
g AS (SELECT stream_id, "partition", next_offset FROM cur WHERE group_name = {_GROUP}),
{_POS},
u AS (SELECT pos.* FROM pos LEFT JOIN g USING (stream_id, "partition")
      WHERE g.next_offset IS NULL OR pos."offset" >= g.next_offset)
SELECT stream_id, "partition", "offset",
       CAST(ceil(row_number() OVER (PARTITION BY stream_id ORDER BY "offset", "partition") / 10.0)
            AS BIGINT) AS page
FROM u
"""

OFFSET_REGRESSIONS_SQL = """
WITH h AS (SELECT DISTINCT stream_id, group_name, "partition", committed_at, next_offset
           FROM group_commits),
l AS (SELECT *, lag(next_offset) OVER (PARTITION BY stream_id, group_name, "partition"
                                       ORDER BY committed_at, next_offset) AS previous_next_offset
      FROM h)
SELECT * FROM l WHERE next_offset < previous_next_offset
"""

CONSUMER_LAG_SQL = f"""
WITH {_CURRENT}, {_POS},
e AS (SELECT stream_id, "partition", max("offset") + 1 AS end_offset FROM pos GROUP BY ALL)
SELECT c.stream_id, c.group_name, c."partition", c.next_offset, e.end_offset,
       e.end_offset - c.next_offset AS lag,
       (SELECT count(*) FROM pos p WHERE p.stream_id = c.stream_id AND p."partition" = c."partition"
                                     AND p."offset" >= c.next_offset) AS unread
FROM cur c LEFT JOIN e USING (stream_id, "partition")
"""

_BACKLOG = f"""
{_CURRENT}, {_POS},
grp AS (SELECT DISTINCT stream_id, group_name FROM group_commits),
parts AS (SELECT DISTINCT stream_id, "partition" FROM pos),
grid AS (SELECT grp.stream_id, grp.group_name, parts."partition", cur.next_offset
         FROM grp JOIN parts USING (stream_id)
         LEFT JOIN cur ON cur.stream_id = grp.stream_id AND cur.group_name = grp.group_name
                      AND cur."partition" = parts."partition"),
b AS (SELECT grp.stream_id, grp.group_name,
             (SELECT count(*) FROM grid JOIN pos USING (stream_id, "partition")
              WHERE grid.stream_id = grp.stream_id AND grid.group_name = grp.group_name
                AND (grid.next_offset IS NULL OR pos."offset" >= grid.next_offset)) AS unread,
             (SELECT count(*) FROM grid WHERE grid.stream_id = grp.stream_id
                AND grid.group_name = grp.group_name AND grid.next_offset IS NULL) AS never
      FROM grp)"""

UNREAD_BACKLOG_SQL = f"""
WITH {_BACKLOG}
SELECT stream_id, group_name, CAST(unread AS BIGINT) AS unread,
       CAST(never AS INTEGER) AS partitions_never_read
FROM b
"""

STALLED_CONSUMER_GROUPS_SQL = f"""
WITH {_BACKLOG},
last AS (SELECT stream_id, group_name, max(committed_at) AS last_commit FROM group_commits GROUP BY ALL)
SELECT b.stream_id, b.group_name, last.last_commit, CAST(b.unread AS BIGINT) AS unread
FROM b JOIN last USING (stream_id, group_name)
WHERE b.unread > 0
  AND last.last_commit < (SELECT max(ts) FROM stream_messages) - INTERVAL 1 hour
"""


# ---------------------------------------------------------------- the consume command

def consume(messages: DataFrame, commits: DataFrame, group: str = DEFAULT_GROUP,
            null_token: str = "None") -> DataFrame:
    """What the consume command reads for ``group``: every unread distinct position.

    Adds ``line`` ('key: value' of the strictly decoded texts) and
    ``quarantined`` (key or value is not valid UTF-8; such messages get no
    line).
    """
    unread = _unread(messages, group_offsets(commits, group), "key", "value")
    key, value = codec.strict_text("key"), codec.strict_text("value")
    bad = ((F.col("key").isNotNull() & key.isNull()) | (F.col("value").isNotNull() & value.isNull()))
    return unread.select(*POSITION, bad.alias("quarantined"),
                         F.when(~bad, codec.render(key, value, null_token)).alias("line"),
                         "key", "value")


def consume_and_commit(spark: SparkSession, messages: DataFrame, commits: DataFrame, out: str,
                       group: str = DEFAULT_GROUP, committed_at: dt.datetime | None = None) -> DataFrame:
    """Run the consume command: write lines and quarantine, then commit progress.

    A run delivers into folders of its own below ``out`` (``lines``, ``quarantine``), so it
    never erases what another one delivered.  Only then is the group's new next offset (one
    above the highest delivered offset, quarantined ones included) written to
    ``out/group_commits``, dated after all earlier commits.  Those commits count besides
    ``commits``, so the next run goes on from there.  Runs are numbered by finished commits:
    after a failure the next run has the same number and replaces what the failed one left.
    """
    done = 0
    while finished(spark, f"{out}/group_commits/run={done}"):
        done += 1
    history = commits.select(*COMMIT_COLUMNS)
    for run in range(done):
        history = history.unionByName(spark.read.parquet(f"{out}/group_commits/run={run}"))
    at = {name: f"{out}/{name}/run={done}" for name in ("delivered", "lines", "quarantine", "group_commits")}
    consume(messages, history, group).write.mode("overwrite").parquet(at["delivered"])
    delivered = spark.read.parquet(at["delivered"])
    lines = delivered.where(~F.col("quarantined")).select(*POSITION, "line")
    lines.write.mode("overwrite").parquet(at["lines"])
    (delivered.where(F.col("quarantined")).select(*POSITION, "key", "value")
     .write.mode("overwrite").parquet(at["quarantine"]))
    when = next_commit_time(history, group, committed_at or dt.datetime.now(UTC))
    ends = delivered.groupBy(*PART).agg((F.max("offset") + 1).alias("next_offset"))
    group_commit(ends, group, when).write.mode("overwrite").parquet(at["group_commits"])
    return spark.read.schema(lines.schema).parquet(at["lines"])


def group_commit(ends: DataFrame, group: str, committed_at: dt.datetime) -> DataFrame:
    """Rows of the commit history that move ``group`` to ``ends`` (stream_id, partition, next_offset)."""
    return ends.select("stream_id", F.lit(group).alias("group_name"), F.lit(None).cast("string").alias("instance_name"),
                       "partition", F.col("next_offset").cast("long").alias("next_offset"),
                       F.lit(committed_at).alias("committed_at"))


# ---------------------------------------------------------------- resetting a group

def reset_group_to_time(messages: DataFrame, commits: DataFrame, at: dt.datetime = dt.datetime(2026, 2, 9, tzinfo=UTC),
                        group: str = DEFAULT_GROUP) -> DataFrame:
    """Where ``group`` must stand in every partition to read next what was published from ``at`` on.

    That is the lowest offset published at or after ``at``, or one above the highest if there
    is none.  ``read_again`` counts the messages between the new position and the old one if
    the group moves back, ``skipped`` those between the old and the new one if it moves on; a
    group without a commit stands at the oldest offset.  Only messages between the two
    positions are shuffled to leave out repeated ones.
    """
    bounds = messages.groupBy(*PART).agg(
        F.min("offset").alias("oldest"), F.max("offset").alias("newest"),
        F.min(F.when(F.col("ts") >= F.lit(at), F.col("offset"))).alias("first"))
    moves = bounds.join(group_offsets(commits, group), PART, "left").select(
        *PART, F.col("next_offset").alias("old_next_offset"),
        F.coalesce(F.col("first"), F.col("newest") + 1).alias("new_next_offset"),
        F.coalesce("next_offset", "oldest").alias("stands"))
    passed = (messages.select(*POSITION).join(moves, PART)
              .where(F.col("offset") >= F.least("stands", "new_next_offset"))
              .where(F.col("offset") < F.greatest("stands", "new_next_offset")).select(*POSITION))
    counts = distinct_positions(passed).groupBy(*PART).agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0))
    back = F.col("new_next_offset") < F.col("stands")
    return moves.join(counts, PART, "left").select(
        *PART, "old_next_offset", "new_next_offset",
        F.when(back, n).otherwise(0).cast("bigint").alias("read_again"),
        F.when(back, 0).otherwise(n).cast("bigint").alias("skipped"))


def commit_reset(messages: DataFrame, commits: DataFrame, out: str, at: dt.datetime = dt.datetime(2026, 2, 9, tzinfo=UTC),
                 group: str = DEFAULT_GROUP) -> DataFrame:
    """Reset ``group`` to ``at`` and commit its new offsets to ``out``, dated after all its commits.

    Returns the report of :func:`reset_group_to_time`.  Pass the commits in ``out`` with the
    others from then on.
    """
    spark = messages.sparkSession
    when = next_commit_time(commits, group, dt.datetime.now(UTC))
    reset_group_to_time(messages, commits, at, group).write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    ends = report.select(*PART, F.col("new_next_offset").alias("next_offset"))
    group_commit(ends, group, when).write.mode("overwrite").parquet(f"{out}/group_commits")
    return report


def run_reset_group_to_time(spark: SparkSession, tables: str) -> DataFrame:
    return commit_reset(_m(spark, tables), _c(spark, tables), run_dir(spark, "reset_group"))


def run_instance_handovers(spark: SparkSession, tables: str) -> DataFrame:
    return instance_handovers(_c(spark, tables))


def run_retention_headroom(spark: SparkSession, tables: str) -> DataFrame:
    return retention_headroom(_m(spark, tables), _c(spark, tables), load(spark, tables, "stream_catalog"))


def run_consume_cli_job(spark: SparkSession, tables: str) -> DataFrame:
    return consume_and_commit(spark, _m(spark, tables), _c(spark, tables), run_dir(spark, "consume"))


RESET_GROUP_TO_TIME_SQL = """
WITH m AS (SELECT DISTINCT stream_id, "partition", "offset", ts FROM stream_messages),
b AS (SELECT stream_id, "partition", min("offset") AS oldest,
             coalesce(min("offset") FILTER (ts >= TIMESTAMPTZ '2026-02-09 00:00:00+00'), max("offset") + 1) AS n
      FROM m GROUP BY ALL),
c AS (SELECT stream_id, "partition", max_by(next_offset, (committed_at, next_offset)) AS o
      FROM group_commits WHERE group_name = 'DefaultGroup' GROUP BY ALL)
SELECT stream_id, "partition", any_value(o) AS old_next_offset, any_value(n) AS new_next_offset,
       count(*) FILTER ("offset" >= n AND "offset" < coalesce(o, oldest)) AS read_again,
       count(*) FILTER ("offset" >= coalesce(o, oldest) AND "offset" < n) AS skipped
FROM m JOIN b USING (stream_id, "partition") LEFT JOIN c USING (stream_id, "partition")
GROUP BY ALL
"""

CONSUME_CLI_JOB_SQL = """
WITH c AS (SELECT stream_id, "partition", max_by(next_offset, (committed_at, next_offset)) AS start
           FROM group_commits WHERE group_name = 'DefaultGroup' GROUP BY ALL),
m AS (SELECT DISTINCT stream_id, "partition", "offset", key, value FROM stream_messages),
u AS (SELECT m.* FROM m LEFT JOIN c USING (stream_id, "partition")
      WHERE c.start IS NULL OR m."offset" >= c.start)
SELECT stream_id, "partition", "offset",
       coalesce(CAST(decode(key) AS VARCHAR), 'None') || ': ' || coalesce(CAST(decode(value) AS VARCHAR), 'None')
         AS line
FROM u
WHERE (key IS NULL OR try(decode(key)) IS NOT NULL) AND (value IS NULL OR try(decode(value)) IS NOT NULL)
"""

RETENTION_HEADROOM_SQL = """
WITH m AS (SELECT DISTINCT stream_id, "partition", "offset", ts FROM stream_messages),
c AS (SELECT stream_id, group_name, "partition", max_by(next_offset, (committed_at, next_offset)) AS start
      FROM (SELECT DISTINCT * FROM group_commits) GROUP BY ALL),
g AS (SELECT DISTINCT stream_id, group_name FROM group_commits),
u AS (SELECT g.stream_id, g.group_name, m.ts
      FROM g JOIN m USING (stream_id)
      LEFT JOIN c ON c.stream_id = g.stream_id AND c.group_name = g.group_name AND c."partition" = m."partition"
      WHERE c.start IS NULL OR m."offset" >= c.start),
a AS (SELECT stream_id, group_name, count(*) AS unread, min(ts) AS oldest FROM u GROUP BY ALL),
r AS (SELECT stream_id, any_value(retention_hours) AS retention_hours FROM stream_catalog GROUP BY stream_id),
t AS (SELECT max(ts) AS as_of FROM stream_messages)
SELECT g.stream_id, g.group_name, coalesce(a.unread, 0) AS unread, a.oldest AS oldest_unread_ts,
       a.oldest + to_hours(coalesce(r.retention_hours, 24)) AS expires_at,
       (epoch_us(a.oldest + to_hours(coalesce(r.retention_hours, 24))) - epoch_us(t.as_of)) / 3600000000.0
         AS headroom_hours
FROM g LEFT JOIN a USING (stream_id, group_name) LEFT JOIN r USING (stream_id), t
"""

INSTANCE_HANDOVERS_SQL = """
WITH h AS (SELECT DISTINCT stream_id, group_name, "partition", instance_name, committed_at, next_offset
           FROM group_commits WHERE instance_name IS NOT NULL),
l AS (SELECT *, lag(instance_name) OVER w AS from_instance, lag(next_offset) OVER w AS previous_next_offset
      FROM h
      WINDOW w AS (PARTITION BY stream_id, group_name, "partition"
                   ORDER BY committed_at, next_offset, instance_name))
SELECT stream_id, group_name, "partition", from_instance, instance_name AS to_instance,
       committed_at AS handed_over_at, previous_next_offset, next_offset,
       next_offset - previous_next_offset AS moved
FROM l WHERE from_instance IS NOT NULL AND from_instance <> instance_name
"""
