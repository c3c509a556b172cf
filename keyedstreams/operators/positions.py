"""Distinct message positions.

A position is ``(stream_id, partition, offset)``.  Landed logs can hold
several identical copies of a position (pages landed twice), so most reports
work on distinct positions.  Because copies are identical, deduplicating on
the three position columns is enough; only the columns a report needs are
projected first, so the shuffle that removes copies never carries payloads
it does not use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION = ["stream_id", "partition", "offset"]


def distinct_positions(messages: DataFrame, *cols: str | Column, within: Sequence[str] = ()) -> DataFrame:
    """One row per position with the given extra columns (all by default).

    ``within`` names columns that copies of a position have in common.  Rows that are already
    partitioned by some of them stay where they are, and come out sorted by these columns and
    the position within each partition, which spares a later window its own shuffle and sort.
    """
    if cols:
        messages = messages.select(*POSITION, *cols)
    if not within:
        return messages.dropDuplicates(POSITION)
    by = [*within, *POSITION]       # dropDuplicates would not keep this order
    return messages.groupBy(*by).agg(*[F.first(c).alias(c) for c in messages.columns if c not in by])
