"""Strict reading of JSON objects from bytes.

Spark's own JSON functions repair or accept text that the standard does not (single
quotes, leading zeros, trailing text) and change numbers on the way, so they cannot
tell which messages are valid.  These helpers read one value; the jobs call them on
Arrow batches.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SURROGATE = re.compile("[\ud800-\udfff]")


class Number(str):
    """A JSON number as it is written, so that no digits are lost."""

    @property
    def is_integer(self) -> bool:
        return not set(self) & set(".eE")

    def as_long(self) -> int | None:
        """The number, if it is written as an integer of 64 bits."""
        digits = self.lstrip("-").lstrip("0")
        if not self.is_integer or len(digits) > 19:
            return None
        value = int(self)
        return value if -(1 << 63) <= value < 1 << 63 else None


def _refuse(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=Number, parse_float=Number, parse_constant=_refuse)


def opens_object(value) -> Column:
    """Whether the first byte of a binary column that is not JSON white space is '{'; null for null."""
    return F.decode(value, "ISO-8859-1").rlike("^[ \\t\\n\\r]*\\{")


def read_object(value: bytes) -> dict | None:
    """The members of the one JSON object that ``value`` holds, or None if it holds anything else.

    Of a repeated name the last member counts.  Numbers are ``Number``.  Objects nested
    deeper than Python can follow (about a thousand levels) count as no object.
    """
    try:
        found = _DECODER.decode(value.decode("utf-8"))
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def plain_text(text: str) -> str:
    """``text`` with each half of an escaped surrogate pair that stands alone as U+FFFD."""
    return SURROGATE.sub("�", text)
