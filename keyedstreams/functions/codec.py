"""Column expressions for keyed messages: parsing, base64 wire form, UTF-8.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors and work the same on batch and streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard base64 alphabet with optional trailing '=' padding.
# "\z" is the very end; "$" would also match before a final line break.
_B64_CHARS = r"^[A-Za-z0-9+/]*=*\z"
_B64_BODY = r"^[A-Za-z0-9+/]*\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ---------------------------------------------------------------- parsing

def line_key(line) -> Column:
    """Text before the first ':' of a line; null when there is no colon."""
    line = _c(line)
    return F.when(F.instr(line, ":") > 0, F.substring_index(line, ":", 1))


def line_value(line) -> Column:
    """Text after the first ':' of a line, or the whole line without a colon."""
    line = _c(line)
    # instr is 0 without a colon, so the value then starts at position 1.
    return line.substr(F.instr(line, ":") + 1, F.lit(2147483647))


def non_empty(line) -> Column:
    """True for a line that is not null and holds at least one character."""
    line = _c(line)
    return line.isNotNull() & (F.length(line) > 0)


# ---------------------------------------------------------------- base64

def b64_encode(col) -> Column:
    """Unbroken standard base64 of binary (or the UTF-8 bytes of text).

    Spark's ``base64`` may break long output into CRLF-separated lines, so
    those two characters are removed; they never occur in the alphabet.
    """
    return F.translate(F.base64(_c(col)), "\r\n", "")


def b64_reject_reason(col) -> Column:
    """Why a base64 text is not strict base64, or null when it is.

    'alphabet': a character outside A-Z, a-z, 0-9, '+', '/', or '=' anywhere
    but at the end.  'length': padded to a length that is not a multiple of
    four, more than two '=', or unpadded with length 1 modulo 4.
    A null input gives null.
    """
    c = _c(col)
    body = F.regexp_replace(c, r"=+\z", "")
    pad = F.length(c) - F.length(body)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(~c.rlike(_B64_CHARS) | ~body.rlike(_B64_BODY), F.lit("alphabet"))
            .when(pad > 2, F.lit("length"))
            .when((pad > 0) & (F.length(c) % 4 != 0), F.lit("length"))
            .when((pad == 0) & (F.length(c) % 4 == 1), F.lit("length")))


def b64_decode(col) -> Column:
    """Bytes of a base64 text; use only on texts without a reject reason."""
    return F.unbase64(_c(col))


# ---------------------------------------------------------------- UTF-8

def utf8_valid(col) -> Column:
    """True when the bytes are valid UTF-8; null for null."""
    return F.is_valid_utf8(_c(col).cast("string"))


def lenient_text(col) -> Column:
    """Bytes decoded as UTF-8, each ill-formed subsequence replaced by U+FFFD."""
    return F.make_valid_utf8(_c(col).cast("string"))


def strict_text(col) -> Column:
    """Bytes decoded as UTF-8, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(_c(col).cast("string"))


def utf8_bytes(col) -> Column:
    """UTF-8 bytes of a text column."""
    return F.encode(_c(col), "UTF-8")


def byte_length(col) -> Column:
    """Length in bytes, 0 for null."""
    return F.coalesce(F.octet_length(_c(col)), F.lit(0)).cast("bigint")


# ---------------------------------------------------------------- rendering

def render(key_text, value_text, null_token: str = "null") -> Column:
    """'key: value', a null part printed as ``null_token``."""
    tok = F.lit(null_token)
    return F.concat(F.coalesce(_c(key_text), tok), F.lit(": "),
                    F.coalesce(_c(value_text), tok))


def receipt_ok(error) -> Column:
    """A receipt is a success when its error code is null or empty."""
    e = _c(error)
    return e.isNull() | (F.length(e) == 0)


def receipt_report(partition, offset, error, error_message) -> Column:
    """The publish report line; a null inside the text prints as 'None'."""
    def txt(c):
        return F.coalesce(_c(c).cast("string"), F.lit("None"))
    return F.when(receipt_ok(error),
                  F.concat(F.lit("Published message to partition "), txt(partition),
                           F.lit(" , offset "), txt(offset))) \
        .otherwise(F.concat(F.lit("Error ("), txt(error), F.lit(") : "), txt(error_message)))
