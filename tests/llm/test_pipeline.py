"""The corpus pipeline stage by stage, with repeated, copied and empty documents among its input."""

import functools

from pyspark.sql import functions as F

import corpus_pipeline
from keyedstreams.llm.tables import materialize
from keyedstreams.session import load


def test_stages_keep_one_of_each_document(spark, data_root):
    tables = f"{data_root}/sf0.001"
    given = load(spark, tables, "documents")
    copies = given.where("doc_id % 9 = 1").withColumn("doc_id", F.col("doc_id") + 1_000_000)
    docs = materialize(given.unionByName(given.where("doc_id % 7 = 0")).unionByName(copies), "test-documents")
    stages = dict(corpus_pipeline.STAGES)
    run = lambda name, rows: materialize(stages[name](spark, rows, tables), "test-stage")

    good = run("quality classifier", docs)
    labelled = good.select("doc_id").distinct().join(load(spark, tables, "labels"), "doc_id")
    assert labelled.agg(F.avg("quality")).first()[0] > 0.95
    single = run("exact copies", docs)
    bare = functools.reduce(lambda text, c: F.replace(text, F.lit(c), F.lit("")), " \t\n\r", F.coalesce("text", F.lit("")))
    assert single.count() == docs.select(bare).distinct().count() == single.select("doc_id").distinct().count()
    apart = run("near copies", single)
    assert 0 < apart.count() <= single.count() and apart.exceptAll(single).isEmpty()
    mixed = run("source mix", apart)
    assert 0 < mixed.count() <= apart.count() and mixed.exceptAll(apart).isEmpty()
    assert single.columns == apart.columns == mixed.columns == docs.columns
    tokens = run("tokens", mixed)
    assert tokens.count() == mixed.count()
