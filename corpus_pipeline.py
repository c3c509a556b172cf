"""From raw documents to token ids: the steps that prepare a training corpus, in order.

Each stage takes all documents that the stage before it kept, as a Parquet table, and
returns the documents it keeps; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedstreams.llm import bpe, exact_dedup, mixing, quality_classifier, set_join
from keyedstreams.llm.tables import documents, materialize
from keyedstreams.session import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels table rejects."""
    return quality_classifier.keep_good(docs, load(spark, tables, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one of several equal texts, white space aside."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return set_join.drop_near_copies(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Bring sources towards their weights by taking less of those with too many words.

    Documents are not repeated: that would undo the stages before.
    """
    return mixing.keep_mixed(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """doc_id, token ids, and the text that the ids decode to."""
    return bpe.encode_documents(docs, bpe.vocabulary())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", balance_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table of the folder ``tables``."""
    docs = documents(spark, tables)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
