"""Weak supervision: rules that err are outvoted, and junk that several rules see is not."""

import random

import pytest
from pyspark.sql import functions as F

from keyedstreams.llm import quality_rules
from keyedstreams.session import load


def test_erring_rule_is_outvoted(spark):
    """Made-up votes: "capitals" errs on one good text in 20; bad texts get most votes wrong."""
    rnd = random.Random(1)
    rules = list(quality_rules.RULES)
    rows = [tuple(int(rnd.random() >= 0.05) if r == "capitals" else int(rnd.random() > 0.002) for r in rules) + (1,)
            for _ in range(9000)]
    rows += [tuple(int(rnd.random() < 0.4) for _ in rules) + (1,) for _ in range(1000)]
    votes = spark.createDataFrame(rows, ", ".join(f"{r} int" for r in rules) + ", n int")
    prior, good, bad = quality_rules.estimate(votes.groupBy(*rules).agg(F.count(F.lit(1)).alias("n")).coalesce(1))
    assert abs(good["capitals"] - 0.95) < 0.01 and abs(good["symbols"] - 0.998) < 0.003
    assert abs(prior - 0.9) < 0.01 and all(abs(b - 0.4) < 0.06 for b in bad.values())
    lone = spark.createDataFrame([tuple(int(r != "capitals") for r in rules)], votes.drop("n").schema)
    assert lone.select(quality_rules._posterior(prior, good, bad)).first()[0] > 0.9


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_verdicts_agree_with_labels(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    judged = quality_rules.run_rule_verdicts(spark, tables).where("NOT base_failed").drop("quality").join(
        load(spark, tables, "labels"), "doc_id")
    right = judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0]
    assert right > 0.98
