"""Fitted models: shapes, saved models and the benchmarks each must beat on held-out loans."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from arrears.functions import floored_log
from arrears.plans import model_jobs, model_sql, stages
from tests.oracle import assert_matches


def _mean_binary_loss(df, p) -> float:
    term = -(F.col("target") * floored_log(p) + (1 - F.col("target")) * floored_log(1 - p))
    return df.agg(F.avg(term)).first()[0]


def test_roll_forward_matches_reference_sql(spark, odd):
    assert assert_matches(model_jobs.roll_forward_forecast(spark, odd), odd, model_sql.ROLL_FORWARD_FORECAST_SQL) > 0


def test_roll_forward_probabilities_sum_to_one(spark, small):
    df = model_jobs.roll_forward_forecast(spark, small)
    sums = df.select(F.aggregate("probs", F.lit(0.0), lambda a, x: a + x).alias("s"), F.size("probs").alias("n"))
    assert sums.where((F.abs(F.col("s") - 1) > 1e-9) | (F.col("n") != 9)).count() == 0
    per_loan = df.groupBy("loan_id").count()
    assert per_loan.where("count != 12").count() == 0


def test_monthly_pd_scores_every_test_month_once_and_beats_the_prior(spark, medium):
    scored = model_jobs.fit_monthly_pd(spark, medium)
    rows = model_jobs._monthly_rows(spark, medium).where("train_valid_test_ind = 2")
    assert scored.count() == rows.count() == scored.select("loan_id", "yyyymm").distinct().count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    train = model_jobs._monthly_rows(spark, medium).where("train_valid_test_ind = 0").join(
        model_jobs._train_loans(spark, medium, 1.5), "loan_id", "left_semi"
    )
    prior = train.agg(F.avg("label")).first()[0]
    assert _mean_binary_loss(scored, F.col("score")) < _mean_binary_loss(scored, F.lit(prior))


def test_account_model_scores_unseen_ids_and_beats_the_prior(spark, medium):
    scored = model_jobs.fit_monthly_pd_with_accounts(spark, medium)
    assert scored.where(F.col("score").isNull() | (F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    train = model_jobs._account_train(spark, medium, 0.0)
    prior = train.agg(F.avg("label")).first()[0]
    assert _mean_binary_loss(scored, F.col("score")) < _mean_binary_loss(scored, F.lit(prior))
    model = model_jobs.account_pd_model(spark, medium)
    odd_row = model_jobs._account_rows(spark, medium).limit(1).withColumn("zip3_id", F.lit(99999.0))
    assert model.transform(odd_row).where(F.col("probability").isNotNull()).count() == 1


def test_category_ids_change_a_forecast(spark, medium):
    models = model_jobs.state_forecast_model(spark, medium)
    one = stages.examples(spark, medium, "indexed", 19).where("train_valid_test_ind = 2").orderBy("loan_id").limit(1)
    forecasts = lambda examples: {r.horizon: r.probs for r in model_jobs.forecast_states(models, examples).collect()}
    before = forecasts(one)
    other_state = F.transform("account_ids", lambda x, i: F.when(i == 0, x % 5 + 1).otherwise(x))
    other_servicer = F.transform("step_ids", lambda ids: F.array(ids[0], ids[1], ids[2] % 5 + 1))
    assert forecasts(one.withColumn("account_ids", other_state)) != before
    assert forecasts(one.withColumn("step_ids", other_servicer)) != before
    unseen = F.transform("account_ids", lambda x: F.lit(99999))
    assert sum(forecasts(one.withColumn("account_ids", unseen))[1]) == pytest.approx(1)


def _check_forecast(df, k: int):
    bad = df.where(
        (F.size("probs") != k) | (F.abs(F.aggregate("probs", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-6)
    )
    assert df.count() > 0 and bad.count() == 0
    assert df.groupBy("loan_id").count().where("count != 12").count() == 0


def test_class_weights_and_ignored_class_change_only_the_fit(spark, small):
    plain = model_jobs.fit_scenario_forecast(spark, small)
    weighted = model_jobs.fit_scenario_forecast(spark, small, weights=[0.1] + [1.0] * 8, ignore=8)
    _check_forecast(weighted, 9)
    assert plain.select("loan_id", "horizon", "target").exceptAll(weighted.select("loan_id", "horizon", "target")).count() == 0


def test_portfolio_scores_are_repeatable(spark, small):
    first = model_jobs.score_portfolio(spark, small)
    second = model_jobs.score_portfolio(spark, small)
    _check_forecast(first, 9)
    assert first.where(F.abs(F.col("pd_h") - (F.get("probs", 7) + F.get("probs", 8))) > 1e-12).count() == 0
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_stress_term_structure_differs_between_scenarios(spark, small):
    df = model_jobs.stress_pd_term_structure(spark, small).toPandas()
    assert set(df["scenario_id"]) == {"baseline", "adverse", "severely_adverse"}
    assert set(df["horizon"]) == set(range(1, 13))
    assert df["mean_pd"].between(0, 1).all()
    by = df.pivot(index="horizon", columns="scenario_id", values="mean_pd")
    assert (by["baseline"] != by["severely_adverse"]).any()


def test_fitted_transitions_follow_history_and_the_macro_path(spark, medium):
    rolled = model_jobs.roll_forward_fitted_transitions(spark, medium).toPandas()
    loans = model_jobs.scenario_examples(spark, medium).where("train_valid_test_ind = 2").count()
    assert len(rolled) == loans * 2 * 12
    assert all(abs(sum(p) - 1) < 1e-9 and len(p) == 9 for p in rolled["probs"])
    at = {(r.loan_id, r.feedback, r.horizon): r for r in rolled.itertuples()}
    ids = set(rolled["loan_id"])
    assert all(list(at[i, "soft", 1].probs) == pytest.approx(list(at[i, "hard", 1].probs)) for i in ids)
    # Delinquent loans in the same state differ by their history.
    late = [at[i, "soft", 1] for i in ids if at[i, "soft", 1].last_state > 0]
    same = [tuple(r.probs) for r in late if r.last_state == late[0].last_state]
    assert len(same) < 2 or len(set(same)) > 1
    harsh = model_jobs.roll_forward_fitted_transitions(spark, medium, macro_path=[[2.0] * 14] * 12).toPandas()
    other = {(r.loan_id, r.feedback, r.horizon): r for r in harsh.itertuples()}
    assert any(abs(at[k].probs[0] - other[k].probs[0]) > 1e-4 for k in at)
