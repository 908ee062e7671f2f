"""Reference SQL (DuckDB dialect) stating what the evaluation jobs return."""

BINARY_LOG_LOSS_SQL = """
SELECT run_id, count(*) AS rows,
  avg(-(target * greatest(CASE WHEN score > 0 THEN ln(score) END, -100)
      + (1 - target) * greatest(CASE WHEN score < 1 THEN ln(1 - score) END, -100))) AS log_loss
FROM monthly_scores GROUP BY run_id"""

LADDER_CTE = """
WITH per_score AS (
  SELECT run_id, score, count(CASE WHEN target = 1 THEN 1 END) AS pos, count(CASE WHEN target <> 1 THEN 1 END) AS neg
  FROM monthly_scores GROUP BY run_id, score
),
ladder AS (
  SELECT *,
    sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
    sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg,
    sum(pos) OVER (PARTITION BY run_id) AS p_total,
    sum(neg) OVER (PARTITION BY run_id) AS n_total
  FROM per_score
)"""

ROC_CURVE_SQL = LADDER_CTE + """
SELECT run_id, score AS threshold,
  CASE WHEN n_total > 0 THEN cum_neg / n_total END AS fpr,
  CASE WHEN p_total > 0 THEN cum_pos / p_total END AS tpr
FROM ladder"""

AVERAGE_PRECISION_SQL = LADDER_CTE + """
SELECT run_id, CASE WHEN max(p_total) > 0 THEN sum((pos / p_total) * (cum_pos / (cum_pos + cum_neg))) END AS average_precision
FROM ladder GROUP BY run_id"""

AUC_BY_SEGMENT_SQL = """
WITH seg AS (
  SELECT run_id, CAST(state AS VARCHAR) AS segment, score, target FROM monthly_scores WHERE state BETWEEN 0 AND 6
  UNION ALL SELECT run_id, 'all', score, target FROM monthly_scores
),
pairs AS (
  SELECT a.run_id, a.segment,
    sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS wins
  FROM seg a JOIN seg b ON a.run_id = b.run_id AND a.segment = b.segment AND a.target = 1 AND b.target <> 1
  GROUP BY a.run_id, a.segment
),
counts AS (
  SELECT run_id, segment, count(*) AS rows, count(CASE WHEN target = 1 THEN 1 END) AS positives FROM seg GROUP BY run_id, segment
)
SELECT c.run_id, c.segment, c.rows, c.positives,
  CASE WHEN c.positives > 0 AND c.rows > c.positives THEN p.wins / (c.positives * (c.rows - c.positives)) END AS auc
FROM counts c LEFT JOIN pairs p ON p.run_id = c.run_id AND p.segment = c.segment"""

CLASSIFICATION_REPORT_SQL = """
WITH seg AS (
  SELECT run_id, CAST(state AS VARCHAR) AS segment, score, target FROM monthly_scores WHERE state BETWEEN 0 AND 6
  UNION ALL SELECT run_id, 'all', score, target FROM monthly_scores
),
c AS (
  SELECT run_id, segment,
    count(CASE WHEN score > 0.5 AND target = 1 THEN 1 END) AS tp,
    count(CASE WHEN score > 0.5 AND target <> 1 THEN 1 END) AS fp,
    count(CASE WHEN score <= 0.5 AND target = 1 THEN 1 END) AS fn
  FROM seg GROUP BY run_id, segment
),
pr AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c
)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM pr"""

SEQUENCE_LOG_LOSS_SQL = """
WITH per_loan AS (
  SELECT run_id, loan_id,
    sum(-greatest(CASE WHEN probs[target + 1] > 0 THEN ln(probs[target + 1]) END, -100)) AS loss
  FROM state_forecasts GROUP BY run_id, loan_id
)
SELECT run_id, count(*) AS loans, avg(loss) AS loss FROM per_loan GROUP BY run_id"""

PREDICTED_PATH_SQL = """
WITH p AS (
  SELECT run_id, loan_id, horizon, target,
    CAST(list_position(probs, list_max(probs)) - 1 AS INTEGER) AS predicted_state
  FROM state_forecasts
)
SELECT run_id, loan_id, horizon, predicted_state,
  CAST(max(CASE WHEN predicted_state > 6 THEN 1 ELSE 0 END) OVER (PARTITION BY run_id, loan_id) AS INTEGER) AS predicted_default,
  target
FROM p"""

HORIZON_PD_SQL = """
SELECT run_id, loan_id, horizon, coalesce(list_sum(probs[8:]), 0.0) AS pd_h FROM state_forecasts"""

PD_TERM_STRUCTURE_SQL = """
SELECT run_id, horizon, count(*) AS loans, avg(coalesce(list_sum(probs[8:]), 0.0)) AS mean_pd
FROM state_forecasts GROUP BY run_id, horizon"""

ONE_YEAR_PD_SQL = """
SELECT run_id, loan_id, 1 - product(1 - coalesce(list_sum(probs[8:]), 0.0)) AS score,
  CAST(CASE WHEN max(target) >= 7 THEN 1 ELSE 0 END AS INTEGER) AS outcome
FROM state_forecasts GROUP BY run_id, loan_id"""

AUC_BY_STATE_AND_HORIZON_SQL = """
WITH s AS (
  SELECT run_id, horizon, st AS state, probs[st + 1] AS p, CASE WHEN target = st THEN 1 ELSE 0 END AS label
  FROM state_forecasts, range(0, 9) r(st)
),
pairs AS (
  SELECT a.run_id, a.horizon, a.state,
    sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins
  FROM s a JOIN s b ON a.run_id = b.run_id AND a.horizon = b.horizon AND a.state = b.state AND a.label = 1 AND b.label = 0
  GROUP BY a.run_id, a.horizon, a.state
),
counts AS (SELECT run_id, horizon, state, count(*) AS rows, sum(label) AS positives FROM s GROUP BY run_id, horizon, state)
SELECT c.run_id, c.horizon, CAST(c.state AS INTEGER) AS state, CAST(c.positives AS BIGINT) AS positives,
  CASE WHEN c.positives > 0 AND c.rows > c.positives THEN p.wins / (c.positives * (c.rows - c.positives)) END AS auc
FROM counts c LEFT JOIN pairs p ON p.run_id = c.run_id AND p.horizon = c.horizon AND p.state = c.state"""

FIND_PATHS_SQL = """
WITH p AS (
  SELECT run_id, loan_id, horizon, target, list_position(probs, list_max(probs)) - 1 AS predicted_state
  FROM state_forecasts
)
SELECT run_id, loan_id FROM p GROUP BY run_id, loan_id
HAVING max(CASE WHEN horizon = 12 AND target >= 7 THEN 1 ELSE 0 END) = 1
   AND max(CASE WHEN horizon = 12 AND predicted_state < 7 THEN 1 ELSE 0 END) = 1"""

FORECAST_MATRIX_SQL = """
WITH p AS (
  SELECT run_id, loan_id, horizon, target, list_position(probs, list_max(probs)) - 1 AS predicted_state
  FROM state_forecasts
),
chosen AS (
  SELECT run_id, loan_id FROM p GROUP BY run_id, loan_id
  HAVING max(CASE WHEN horizon = 12 AND target >= 7 THEN 1 ELSE 0 END) = 1
     AND max(CASE WHEN horizon = 12 AND predicted_state < 7 THEN 1 ELSE 0 END) = 1
),
long AS (
  SELECT f.run_id, f.loan_id, st AS state, f.horizon, f.probs[st + 1] AS p
  FROM state_forecasts f JOIN chosen c ON c.run_id = f.run_id AND c.loan_id = f.loan_id, range(0, 9) r(st)
)
SELECT run_id, loan_id, CAST(state AS INTEGER) AS state,
  max(CASE WHEN horizon = 1 THEN p END) AS h1, max(CASE WHEN horizon = 2 THEN p END) AS h2,
  max(CASE WHEN horizon = 3 THEN p END) AS h3, max(CASE WHEN horizon = 4 THEN p END) AS h4,
  max(CASE WHEN horizon = 5 THEN p END) AS h5, max(CASE WHEN horizon = 6 THEN p END) AS h6,
  max(CASE WHEN horizon = 7 THEN p END) AS h7, max(CASE WHEN horizon = 8 THEN p END) AS h8,
  max(CASE WHEN horizon = 9 THEN p END) AS h9, max(CASE WHEN horizon = 10 THEN p END) AS h10,
  max(CASE WHEN horizon = 11 THEN p END) AS h11, max(CASE WHEN horizon = 12 THEN p END) AS h12
FROM long GROUP BY run_id, loan_id, state"""

STATE_DISTRIBUTION_SQL = """
SELECT run_id, horizon, target AS state, count(*) AS rows,
  count(*) / sum(count(*)) OVER (PARTITION BY run_id, horizon) AS share
FROM state_forecasts GROUP BY run_id, horizon, target"""

LATEST_ROUNDS_CTE = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, round ORDER BY logged_at DESC) AS k FROM fit_history
  ) WHERE k = 1
)"""

LOSS_CURVES_SQL = LATEST_ROUNDS_CTE + """
SELECT run_id, round, ln(train_loss) AS log_train, ln(valid_loss) AS log_valid FROM kept"""

EARLY_STOP_ROUND_SQL = LATEST_ROUNDS_CTE + """,
w AS (
  SELECT run_id, round, valid_loss,
    avg(valid_loss) OVER (PARTITION BY run_id ORDER BY round RANGE BETWEEN 9 PRECEDING AND CURRENT ROW) AS m,
    sum(CASE WHEN isnan(valid_loss) THEN 1 ELSE 0 END)
      OVER (PARTITION BY run_id ORDER BY round RANGE BETWEEN 9 PRECEDING AND CURRENT ROW) AS nans
  FROM kept
)
SELECT run_id, CAST(count(*) AS INTEGER) AS rounds,
  CAST(min(CASE WHEN round > 10 AND nans = 0 AND valid_loss > m THEN round END) AS INTEGER) AS stop_round
FROM w GROUP BY run_id"""

BEST_TRIAL_SQL = LATEST_ROUNDS_CTE + """
SELECT run_id, round, valid_loss, learning_rate, hidden_size FROM kept
WHERE NOT isnan(valid_loss)
ORDER BY valid_loss, run_id, round LIMIT 1"""

EXPORT_PREDICTIONS_SQL = """
SELECT run_id, loan_id, CAST(year(rpt_period) * 100 + month(rpt_period) AS INTEGER) AS yyyymm, target, score, state
FROM monthly_scores"""
