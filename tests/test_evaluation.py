"""Evaluation of logged scores, forecasts and fit histories against reference SQL."""

from __future__ import annotations

import pytest

from arrears.plans import evaluation, evaluation_sql
from tests.oracle import assert_matches

CASES = [
    (evaluation.binary_log_loss, evaluation_sql.BINARY_LOG_LOSS_SQL),
    (evaluation.roc_curve, evaluation_sql.ROC_CURVE_SQL),
    (evaluation.average_precision, evaluation_sql.AVERAGE_PRECISION_SQL),
    (evaluation.auc_by_segment, evaluation_sql.AUC_BY_SEGMENT_SQL),
    (evaluation.classification_report, evaluation_sql.CLASSIFICATION_REPORT_SQL),
    (evaluation.sequence_log_loss, evaluation_sql.SEQUENCE_LOG_LOSS_SQL),
    (evaluation.predicted_path, evaluation_sql.PREDICTED_PATH_SQL),
    (evaluation.horizon_pd, evaluation_sql.HORIZON_PD_SQL),
    (evaluation.pd_term_structure, evaluation_sql.PD_TERM_STRUCTURE_SQL),
    (evaluation.one_year_pd, evaluation_sql.ONE_YEAR_PD_SQL),
    (evaluation.auc_by_state_and_horizon, evaluation_sql.AUC_BY_STATE_AND_HORIZON_SQL),
    (evaluation.find_paths, evaluation_sql.FIND_PATHS_SQL),
    (evaluation.forecast_matrix, evaluation_sql.FORECAST_MATRIX_SQL),
    (evaluation.state_distribution, evaluation_sql.STATE_DISTRIBUTION_SQL),
    (evaluation.loss_curves, evaluation_sql.LOSS_CURVES_SQL),
    (evaluation.early_stop_round, evaluation_sql.EARLY_STOP_ROUND_SQL),
    (evaluation.best_trial, evaluation_sql.BEST_TRIAL_SQL),
    (evaluation.export_predictions, evaluation_sql.EXPORT_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, job, sql):
    assert assert_matches(job(spark, odd), odd, sql) > 0


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_matches_reference_sql_on_medium_tables(spark, medium, job, sql):
    assert assert_matches(job(spark, medium), medium, sql) > 0
