"""Shard export, split reading, offsets, reports and sampling."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrears.plans import exports, exports_sql
from tests.oracle import assert_matches, duck

CASES = [
    (exports.export_sequence_shards, exports_sql.EXPORT_SEQUENCE_SHARDS_SQL),
    (exports.read_split_shard, exports_sql.READ_SPLIT_SHARD_SQL),
    (exports.sequence_offsets, exports_sql.SEQUENCE_OFFSETS_SQL),
    (exports.dataset_report, exports_sql.DATASET_REPORT_SQL),
    (exports.trainable_loan_counts, exports_sql.TRAINABLE_LOAN_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert assert_matches(job(spark, odd), odd, sql) > 0


def test_shard_files_are_sorted_and_loans_stay_in_one_shard(spark, odd):
    shards = exports.export_sequence_shards(spark, odd)
    assert shards.groupBy("loan_id").agg(F.countDistinct("shard").alias("k")).where("k > 1").count() == 0
    per_file = shards.withColumn("f", F.input_file_name()).toPandas()
    for _, part in per_file.groupby("f"):
        keys = list(zip(part["loan_id"], part["yyyymm"]))
        assert keys == sorted(keys)
    bad = shards.where(
        ((F.col("shard") < 40) & (F.col("train_valid_test_ind") != 0))
        | ((F.col("shard").between(40, 44)) & (F.col("train_valid_test_ind") != 1))
        | ((F.col("shard") >= 45) & (F.col("train_valid_test_ind") != 2))
    )
    assert bad.count() == 0


@pytest.mark.parametrize("ratio", [0.0, 1.5, 5.0])
def test_downsampling_keeps_exact_counts(spark, odd, ratio):
    kept = exports.downsample_negatives(spark, odd, ratio=ratio, seed=3).toPandas()
    lengths = duck(odd, exports_sql.SHARDS_CTE + " SELECT * FROM lengths WHERE length >= 24")
    assert kept["loan_id"].is_unique
    for split, group in lengths.groupby("split"):
        d = int((group["acq_def_ind"] == 1).sum())
        available = int((group["acq_def_ind"] == 0).sum())
        got = kept[kept["split"] == split]
        assert int((got["acq_def_ind"] == 1).sum()) == d
        expected = available if ratio == 0 else min(int(d * ratio), available)
        assert int((got["acq_def_ind"] == 0).sum()) == expected
    assert set(kept["loan_id"]) <= set(lengths["loan_id"])


def test_downsampling_is_repeatable_and_seeded(spark, odd):
    a = set(exports.downsample_negatives(spark, odd, ratio=1.0, seed=11).toPandas()["loan_id"])
    b = set(exports.downsample_negatives(spark, odd, ratio=1.0, seed=11).toPandas()["loan_id"])
    c = set(exports.downsample_negatives(spark, odd, ratio=1.0, seed=12).toPandas()["loan_id"])
    assert a == b
    assert a != c


def test_batches_cover_each_loan_once_and_sort_by_length(spark, odd):
    out = exports.assign_batches(spark, odd, split=0, batch_size=8, seed=5).toPandas()
    kept = exports.downsample_negatives(spark, odd, ratio=5.0, seed=5).toPandas()
    assert sorted(out["loan_id"]) == sorted(kept[kept["split"] == 0]["loan_id"])
    sizes = out.groupby("batch_id").size().sort_index()
    assert list(sizes.index) == list(range(len(sizes)))
    assert (sizes.iloc[:-1] == 8).all() and sizes.iloc[-1] <= 8
    for _, b in out.groupby("batch_id"):
        b = b.sort_values("position")
        assert list(b["position"]) == list(range(len(b)))
        assert list(zip(-b["length"], b["loan_id"])) == sorted(zip(-b["length"], b["loan_id"]))
