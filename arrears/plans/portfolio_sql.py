"""Reference SQL (DuckDB dialect) stating what the portfolio reports return."""

from arrears.plans.labelling_sql import DEFAULT_PANEL_CTE

TRANSITION_MATRIX_REPORT_SQL = DEFAULT_PANEL_CTE + """,
states AS (
  SELECT loan_id, rpt_period,
    CASE WHEN default_dist > 0 THEN 8 WHEN dlq IS NULL THEN NULL ELSE least(greatest(dlq, 0), 8) END AS s
  FROM panel
),
pairs AS (
  SELECT year(rpt_period) AS year, s AS from_state, lead(s) OVER w AS to_state,
    datediff('month', rpt_period, lead(rpt_period) OVER w) AS gap
  FROM states WINDOW w AS (PARTITION BY loan_id ORDER BY rpt_period)
)
SELECT year, from_state, to_state, count(*) AS transitions,
  count(*) / sum(count(*)) OVER (PARTITION BY year, from_state) AS share
FROM pairs WHERE gap = 1 AND from_state IS NOT NULL AND to_state IS NOT NULL
GROUP BY year, from_state, to_state"""

VINTAGE_DEFAULT_CURVES_SQL = DEFAULT_PANEL_CTE + """,
once AS (
  SELECT loan_id, any_value(odate) AS odate FROM (SELECT DISTINCT * FROM acquisition)
  GROUP BY loan_id HAVING count(*) = 1
),
loans AS (
  SELECT year(odate) || 'Q' || quarter(odate) AS vintage, odate, datediff('month', odate, default_period) AS defaulted
  FROM (SELECT DISTINCT loan_id, default_period FROM panel) JOIN once USING (loan_id) WHERE odate IS NOT NULL
),
months AS (
  SELECT vintage, unnest(range(0, datediff('month', max(odate), (SELECT max(rpt_period) FROM panel)) + 1)) AS month_on_book
  FROM loans GROUP BY vintage
)
SELECT vintage, month_on_book, count(*) AS loans,
  count(*) FILTER (defaulted <= month_on_book) AS defaults,
  count(*) FILTER (defaulted <= month_on_book) / count(*) AS default_rate
FROM months JOIN loans USING (vintage) GROUP BY vintage, month_on_book"""

LOSS_SEVERITY_SQL = """
WITH dedup AS (SELECT DISTINCT * FROM performance),
kept AS (
  SELECT * FROM dedup
  WHERE loan_id NOT IN (SELECT loan_id FROM dedup WHERE loan_id IS NOT NULL GROUP BY loan_id, rpt_period HAVING count(*) > 1)
),
sales AS (SELECT loan_id, max(rpt_period) AS sold FROM kept WHERE zero_bal_code IN ('03', '09') GROUP BY loan_id),
balances AS (
  SELECT loan_id, arg_max(current_upb, rpt_period) AS exposure
  FROM kept JOIN sales USING (loan_id) WHERE rpt_period <= sold AND current_upb IS NOT NULL GROUP BY loan_id
),
years AS (
  SELECT year(sold) AS year, count(*) AS loans, sum(exposure::DOUBLE) AS exposure,
    sum(coalesce(foreclosure_cost, 0)::DOUBLE + coalesce(ppp_cost, 0) + coalesce(recovery_cost, 0)
      + coalesce(holding_cost, 0) + coalesce(tax_cost, 0)) AS costs,
    sum(coalesce(net_sales, 0)::DOUBLE + coalesce(credit_enh_procs, 0) + coalesce(repurchase_procs, 0)
      + coalesce(other_procs, 0)) AS proceeds
  FROM sales JOIN balances USING (loan_id) JOIN kept USING (loan_id) WHERE rpt_period = sold GROUP BY year(sold)
)
SELECT *, exposure + costs - proceeds AS net_loss,
  CASE WHEN exposure <> 0 THEN (exposure + costs - proceeds) / exposure END AS severity
FROM years"""

CALIBRATION_BY_PERIOD_SQL = """
WITH scored AS (
  SELECT run_id, score, target,
    CASE WHEN rpt_period >= DATE '2007-12-01' AND rpt_period < DATE '2010-01-01' THEN 'crisis' ELSE 'other' END AS period
  FROM monthly_scores WHERE NOT isnan(score)
),
banded AS (
  SELECT *, CAST(1 + 10 * (rank() OVER (PARTITION BY run_id, period ORDER BY score) - 1)
    // count(*) OVER (PARTITION BY run_id, period) AS INTEGER) AS band
  FROM scored
)
SELECT run_id, period, band, count(*) AS rows, min(score) AS min_score, max(score) AS max_score,
  avg(score) AS mean_score, avg(target) AS default_rate
FROM banded GROUP BY run_id, period, band"""
