"""Sequence packing and training examples against reference SQL, plus their shape promises."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arrears.operators import sequences
from arrears.plans import exports, sequence_jobs, sequence_sql, stages
from tests.oracle import assert_matches

CASES = [
    (sequence_jobs.pack_sequences, sequence_sql.PACK_SEQUENCES_SQL),
    (sequence_jobs.split_history_target, sequence_sql.SPLIT_HISTORY_TARGET_SQL),
    (sequence_jobs.monthly_pd_examples, sequence_sql.MONTHLY_PD_EXAMPLES_SQL),
    (sequence_jobs.basic_horizon_examples, sequence_sql.BASIC_HORIZON_EXAMPLES_SQL),
    (sequence_jobs.indexed_horizon_examples, sequence_sql.INDEXED_HORIZON_EXAMPLES_SQL),
    (sequence_jobs.macro_examples, sequence_sql.MACRO_EXAMPLES_SQL),
    (sequence_jobs.macro_eos_examples, sequence_sql.MACRO_EOS_EXAMPLES_SQL),
    (sequence_jobs.scenario_examples, sequence_sql.SCENARIO_EXAMPLES_SQL),
    (sequence_jobs.summarize_history, sequence_sql.SUMMARIZE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd, job, sql):
    assert assert_matches(job(spark, odd), odd, sql) > 0


def test_exploding_packed_steps_gives_back_the_truncated_rows(spark, small):
    packed = sequence_jobs.pack_sequences(spark, small)
    assert packed.groupBy("loan_id").count().where("count > 1").count() == 0
    exploded = packed.select("loan_id", F.explode("steps").alias("s")).select("loan_id", "s.*")
    rows = stages.sequence_shards(spark, small).where("default_dist <= 11").join(
        packed.select("loan_id"), "loan_id", "left_semi"
    )
    cols = ["loan_id", *sequences.STEP_FIELDS]
    assert exploded.select(*cols).exceptAll(rows.select(*cols)).count() == 0
    assert rows.select(*cols).exceptAll(exploded.select(*cols)).count() == 0


@pytest.mark.parametrize(
    "job,width,k",
    [
        (sequence_jobs.basic_horizon_examples, 22, 19),
        (sequence_jobs.indexed_horizon_examples, 25, 19),
        (sequence_jobs.macro_examples, 39, 19),
        (sequence_jobs.macro_eos_examples, 29, 9),
    ],
)
def test_feature_widths_and_state_ranges(spark, small, job, width, k):
    df = job(spark, small)
    bad = df.where(
        F.exists("features", lambda f: F.size(f) != width)
        | (F.size("target") != 12)
        | F.exists("target", lambda t: (t < 0) | (t >= k))
        | (F.col("last_state") >= k)
    )
    assert df.count() > 0 and bad.count() == 0


def test_monthly_examples_have_eleven_features_and_one_label_per_month(spark, small):
    df = sequence_jobs.monthly_pd_examples(spark, small)
    bad = df.where(F.exists("features", lambda f: F.size(f) != 11) | (F.size("features") != F.size("labels")))
    assert bad.count() == 0


def test_scenario_path_is_twelve_by_fourteen(spark, small):
    df = sequence_jobs.scenario_examples(spark, small)
    bad = df.where((F.size("future_macros") != 12) | F.exists("future_macros", lambda m: F.size(m) != 14))
    assert df.count() > 0 and bad.count() == 0


def test_missing_macro_month_is_an_error(spark, small):
    macros = stages.macro_table(spark, small).where("yyyymm <> 200806")
    examples = sequences.horizon_examples(
        stages.sequence_shards(spark, small), stages.account_matrix(spark, small), "macro", 9, macros
    )
    with pytest.raises(Exception, match="missing from the macro table"):
        examples.collect()


def test_padding_to_the_longest_history_of_each_batch(spark, small):
    padded = sequence_jobs.pad_sequences(spark, small)
    rows = padded.collect()
    assert rows
    longest: dict[int, int] = {}
    for r in rows:
        longest[r.batch_id] = max(longest.get(r.batch_id, 0), r.length)
    for r in rows:
        assert r.padded_len == longest[r.batch_id]
        assert len(r.features) == r.padded_len == len(r.mask)
        assert sum(r.mask) == r.length
        assert all(v == 0.0 for f in r.features[r.length :] for v in f)
        assert all(len(f) == 29 for f in r.features)
    batches = exports.assign_batches(spark, small)
    assert padded.count() == batches.count()


def test_history_summary_ignores_later_rows(spark, small):
    panel = stages.model_inputs(spark, small)
    cut = panel.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY yyyymm)").alias("m")).first()["m"]
    changed = panel.withColumn("dlq_adj", F.when(F.col("yyyymm") > cut, F.lit(99)).otherwise(F.col("dlq_adj")))
    before = sequences.summarize_history(panel).where(F.col("yyyymm") <= cut)
    after = sequences.summarize_history(changed).where(F.col("yyyymm") <= cut)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_every_step_gets_the_vectors_of_its_loan_and_of_its_own_ids(spark):
    examples = spark.createDataFrame(
        [(1, [[1.0], [2.0], [3.0]], [1, 5], [[0], [2], [9]])],
        "loan_id long, features array<array<double>>, account_ids array<int>, step_ids array<array<int>>",
    )
    vectors = spark.createDataFrame(
        [("state", 1, [0.5, 0.25]), ("purpose", 2, [0.7]), ("msa", 0, [0.1]), ("msa", 2, [0.2])],
        "feature string, id int, vector array<double>",
    )
    out = sequences.attach_vectors(examples, vectors, ["state", "purpose"], ["msa"]).first()
    # Purpose id 5 and MSA id 9 have no vector, so they add zeros of their feature's width.
    assert out.features == [[1.0, 0.5, 0.25, 0.0, 0.1], [2.0, 0.5, 0.25, 0.0, 0.2], [3.0, 0.5, 0.25, 0.0, 0.0]]
