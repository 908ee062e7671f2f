"""Labelling, integrity checks and dictionaries against reference SQL."""

from __future__ import annotations

import pytest

from arrears.plans import labelling, labelling_sql
from tests.oracle import assert_matches

CASES = [
    (labelling.build_default_panel, labelling_sql.BUILD_DEFAULT_PANEL_SQL),
    (labelling.default_rate_by_delinquency, labelling_sql.DEFAULT_RATE_BY_DELINQUENCY_SQL),
    (labelling.first_default_month, labelling_sql.FIRST_DEFAULT_MONTH_SQL),
    (labelling.find_gapped_loans, labelling_sql.FIND_GAPPED_LOANS_SQL),
    (labelling.check_primary_keys, labelling_sql.CHECK_PRIMARY_KEYS_SQL),
    (labelling.orphan_and_empty_loans, labelling_sql.ORPHAN_AND_EMPTY_LOANS_SQL),
    (labelling.build_dictionaries, labelling_sql.BUILD_DICTIONARIES_SQL),
    (labelling.collect_labelled_loans, labelling_sql.COLLECT_LABELLED_LOANS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, job, sql):
    assert assert_matches(job(spark, odd), odd, sql) > 0


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_matches_reference_sql_on_small_tables(spark, small, job, sql):
    assert assert_matches(job(spark, small), small, sql) > 0


PANEL_CASES = [
    (labelling.split_loans, labelling_sql.SPLIT_LOANS_SQL),
    (labelling.balance_stats, labelling_sql.BALANCE_STATS_SQL),
    (labelling.build_model_inputs, labelling_sql.BUILD_MODEL_INPUTS_SQL),
    (labelling.export_account_matrix, labelling_sql.EXPORT_ACCOUNT_MATRIX_SQL),
    (labelling.category_cardinalities, labelling_sql.CATEGORY_CARDINALITIES_SQL),
]


@pytest.mark.parametrize("job,sql", PANEL_CASES, ids=[c[0].__name__ for c in PANEL_CASES])
def test_model_panel_matches_reference_sql(spark, odd, job, sql):
    assert assert_matches(job(spark, odd), odd, sql) > 0


def test_split_uniform_is_the_documented_hash(spark, small):
    row = spark.range(1).selectExpr("'100000000001' AS loan_id")
    from arrears.functions import key_uniform
    from pyspark.sql import functions as F

    r = row.select(key_uniform(F.col("loan_id"), 42).alias("r")).first().r
    assert r == 215862347 / 2**32


def test_dictionary_files_round_trip(spark, small):
    from arrears.operators.encoding import dictionary
    from arrears.plans import stages
    from arrears.session import table_path
    from arrears.sources.dictionaries import load_dictionary, write_dictionary

    for feature in ("seller_name", "zip3", "state"):
        built = dictionary(stages.dictionaries(spark, small), feature)
        path = table_path(spark, f"dictionary_text_{feature}")
        write_dictionary(built, path)
        back = load_dictionary(spark, path)
        assert sorted(back.collect()) == sorted(built.select("id", "label").collect())


ROWS = [("1", 1, "a"), ("1", 1, "a"), ("1", 1, None), (None, 1, "a")]


def assert_dealt_out_first(frame):
    """Rows are compared after the only exchange, so no task holds all rows of its file. Plans list the last step first."""
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange") :]


def test_keys_are_dealt_out_before_rows_are_compared(spark):
    from arrears.operators.quality import key_violations

    rows = spark.createDataFrame(ROWS, "loan_id string, rpt_period int, x string")
    keys = key_violations(rows, "t", ["loan_id", "rpt_period"], rows["loan_id"])
    assert_dealt_out_first(keys)
    assert {tuple(r) for r in keys.collect()} == {("t", "1", 3, 2), ("t", None, 1, 1)}


def test_loans_are_dealt_out_before_repeats_are_dropped(spark):
    from arrears.operators.labels import distinct_months

    once = distinct_months(spark.createDataFrame(ROWS, "loan_id string, rpt_period int, x string"))
    assert_dealt_out_first(once)
    assert once.count() == 3


def test_a_larger_panel_is_dealt_out_to_more_tasks(spark, monkeypatch):
    from arrears.operators import labels

    monkeypatch.setattr(labels, "TASK_MONTHS", 10)
    months = spark.range(400).selectExpr("cast(id div 2 as string) loan_id", "cast(id % 2 as int) rpt_period")
    once = labels.distinct_months(months.union(months.limit(5)))
    assert once.rdd.getNumPartitions() == 41
    assert once.count() == 400
