"""Column functions over model outputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from arrears.functions import sigmoid, to_probabilities


def test_logits_become_probabilities(spark):
    rows = [([1.0, 2.0, 0.5],), ([1000.0, 1000.0, -1000.0],), ([-3.0],)]
    got = spark.createDataFrame(rows, "x array<double>").select("x", to_probabilities(F.col("x")).alias("p")).collect()
    for r in got:
        weights = [math.exp(v - max(r.x)) for v in r.x]
        assert r.p == pytest.approx([w / sum(weights) for w in weights])


def test_one_logit_is_the_case_of_two_states(spark):
    row = spark.range(1).select(
        sigmoid(F.lit(0.7)).alias("one"), to_probabilities(F.array(F.lit(0.0), F.lit(0.7))).alias("two")
    ).first()
    assert row.one == pytest.approx(row.two[1])
