"""Partition routing for published messages.

A message goes to partition ``h mod P``, where ``h`` is the integer value of
the first 8 hex digits of the MD5 of its key bytes.  Equal keys therefore
always share a partition.  A message without a key hashes the decimal text of
its sequence number instead, which spreads keyless messages evenly.  The rule
is plain SQL, so any engine can reproduce where a message was routed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def route_partition(key_bytes, seq, partitions) -> Column:
    """Partition 0..partitions-1 for a binary key (or the seq when it is null)."""
    basis = F.coalesce(_c(key_bytes), F.encode(_c(seq).cast("string"), "UTF-8"))
    h = F.conv(F.substring(F.md5(basis), 1, 8), 16, 10).cast("bigint")
    p = partitions if isinstance(partitions, Column) else F.lit(int(partitions))
    return F.pmod(h, p.cast("bigint")).cast("int")
