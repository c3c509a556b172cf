"""Strict base64: what is rejected, and why."""

import pytest

from keyedstreams.functions import codec


@pytest.mark.parametrize("text, reason", [
    ("YWI=", None), ("YWI", None), ("", None), ("YWI\n", "alphabet"), ("YQ==\n", "alphabet"),
    ("YQ\r\n", "alphabet"), ("Y=Q=", "alphabet"), ("YQ=", "length"), ("Y", "length"), (None, None)])
def test_reject_reason(spark, text, reason):
    rows = spark.createDataFrame([(text,)], "text string")
    assert rows.select(codec.b64_reject_reason("text")).first()[0] == reason
