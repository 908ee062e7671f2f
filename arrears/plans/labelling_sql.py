"""Reference SQL (DuckDB dialect) stating what the labelling jobs return.

Each constant reads the input tables as views named after them
(``acquisition``, ``performance``) and is used by the tests to check the
Spark jobs row by row.
"""

# Base panel and labelled panel, as common table expressions to build on.
DEFAULT_PANEL_CTE = """
WITH dedup AS (SELECT DISTINCT * FROM performance),
known AS (SELECT * FROM dedup WHERE loan_id IN (SELECT loan_id FROM acquisition)),
conflicts AS (SELECT DISTINCT loan_id FROM known GROUP BY loan_id, rpt_period HAVING count(*) > 1),
base AS (
  SELECT *, CASE WHEN trim(del) = 'X' THEN 0 ELSE TRY_CAST(trim(del) AS INTEGER) END AS dlq
  FROM known WHERE loan_id NOT IN (SELECT loan_id FROM conflicts)
),
servicers AS (
  SELECT label, CAST(row_number() OVER (ORDER BY label) AS INTEGER) AS id
  FROM (SELECT DISTINCT servicer_name AS label FROM performance WHERE servicer_name IS NOT NULL)
),
marked AS (
  SELECT *,
    last_value(servicer_name IGNORE NULLS) OVER (PARTITION BY loan_id ORDER BY rpt_period
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carried_servicer,
    CAST(max(CASE WHEN dlq >= 7 THEN 1 ELSE 0 END) OVER (PARTITION BY loan_id ORDER BY rpt_period
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS def_ind,
    CAST(row_number() OVER (PARTITION BY loan_id ORDER BY rpt_period) AS INTEGER) AS load_period_cnt,
    min(CASE WHEN dlq >= 7 THEN rpt_period END) OVER (PARTITION BY loan_id) AS default_period
  FROM base
),
panel AS (
  SELECT m.loan_id, m.rpt_period, s.id AS servicer_id, m.def_ind, m.load_period_cnt, m.default_period,
    CAST(coalesce((year(m.rpt_period) - year(m.default_period)) * 12
      + month(m.rpt_period) - month(m.default_period), -9999) AS INTEGER) AS default_dist,
    m.dlq, m.age, m.int_rate, m.current_upb, m.months_to_maturity, m.msa, m.modification_flag
  FROM marked m LEFT JOIN servicers s ON m.carried_servicer = s.label
)"""

BUILD_DEFAULT_PANEL_SQL = DEFAULT_PANEL_CTE + "\nSELECT * FROM panel"

# Loans kept for modelling and their one-year label.
COLLECTED_CTE = DEFAULT_PANEL_CTE + """,
collected AS (
  SELECT loan_id, rpt_period, servicer_id, def_ind, load_period_cnt, default_period, default_dist,
    CAST(CASE WHEN default_dist >= -12 THEN 1 ELSE 0 END AS INTEGER) AS default_1y,
    dlq, age, int_rate, current_upb, months_to_maturity, msa, modification_flag
  FROM panel
  WHERE loan_id IN (SELECT loan_id FROM panel GROUP BY loan_id HAVING count(*) >= 24 AND count(dlq) = count(*))
),
collected_gapped AS (
  SELECT DISTINCT loan_id FROM (
    SELECT loan_id, rpt_period, lag(rpt_period) OVER (PARTITION BY loan_id ORDER BY rpt_period) AS prev
    FROM collected)
  WHERE prev IS NOT NULL
    AND (year(rpt_period) - year(prev)) * 12 + month(rpt_period) - month(prev) <> 1
)"""

COLLECT_LABELLED_LOANS_SQL = COLLECTED_CTE + "\nSELECT * FROM collected"

DEFAULT_RATE_BY_DELINQUENCY_SQL = COLLECTED_CTE + """
SELECT dlq, count(*) AS rows, sum(default_1y) AS defaults, sum(default_1y) / count(*) AS rate
FROM collected
WHERE loan_id NOT IN (SELECT loan_id FROM collected_gapped) AND default_dist < 0
GROUP BY dlq"""

FIRST_DEFAULT_MONTH_SQL = DEFAULT_PANEL_CTE + """,
firsts AS (SELECT loan_id, min(rpt_period) AS default_period FROM base WHERE dlq >= 7 GROUP BY loan_id)
SELECT f.loan_id, f.default_period,
  CAST(max(CASE WHEN b.rpt_period = f.default_period THEN b.dlq END) AS INTEGER) AS default_dlq,
  count(CASE WHEN b.rpt_period < f.default_period THEN 1 END) AS rows_before
FROM firsts f JOIN base b ON b.loan_id = f.loan_id
GROUP BY f.loan_id, f.default_period"""

FIND_GAPPED_LOANS_SQL = DEFAULT_PANEL_CTE + """,
steps AS (
  SELECT loan_id, rpt_period, lag(rpt_period) OVER (PARTITION BY loan_id ORDER BY rpt_period) AS prev FROM base
),
gaps AS (
  SELECT loan_id, prev, (year(rpt_period) - year(prev)) * 12 + month(rpt_period) - month(prev) AS months
  FROM steps WHERE prev IS NOT NULL
)
SELECT loan_id, count(*) AS gaps, sum(months - 1) AS missing_months, min(prev) AS first_gap_after
FROM gaps WHERE months <> 1 GROUP BY loan_id"""

CHECK_PRIMARY_KEYS_SQL = """
WITH acq AS (
  SELECT loan_id, count(*) AS rows, count(DISTINCT a) AS distinct_rows
  FROM acquisition a GROUP BY loan_id
),
perf AS (
  SELECT loan_id, rpt_period, count(*) AS rows, count(DISTINCT p) AS distinct_rows
  FROM performance p GROUP BY loan_id, rpt_period
)
SELECT 'acquisition' AS table_name, loan_id AS key_value, rows, distinct_rows
FROM acq WHERE loan_id IS NULL OR rows > 1
UNION ALL
SELECT 'performance', loan_id || '|' || strftime(rpt_period, '%Y-%m-%d'), rows, distinct_rows
FROM perf WHERE loan_id IS NULL OR rpt_period IS NULL OR rows > 1"""

ORPHAN_AND_EMPTY_LOANS_SQL = """
WITH p AS (SELECT loan_id, count(*) AS n FROM performance GROUP BY loan_id),
a AS (SELECT loan_id, count(*) AS n FROM acquisition GROUP BY loan_id)
SELECT p.loan_id, 'no_account' AS side, p.n AS rows FROM p WHERE p.loan_id NOT IN (SELECT loan_id FROM a)
UNION ALL
SELECT a.loan_id, 'no_history', a.n FROM a WHERE a.loan_id NOT IN (SELECT loan_id FROM p)"""

BUILD_DICTIONARIES_SQL = """
WITH vals AS (
  SELECT 'state' AS feature, state AS label FROM acquisition
  UNION ALL SELECT 'purpose', purpose FROM acquisition
  UNION ALL SELECT 'mi_type', mi_type FROM acquisition
  UNION ALL SELECT 'occupancy_status', occupancy_status FROM acquisition
  UNION ALL SELECT 'product_type', product_type FROM acquisition
  UNION ALL SELECT 'property_type', property_type FROM acquisition
  UNION ALL SELECT 'seller_name', seller_name FROM acquisition
  UNION ALL SELECT 'zip3', zip3 FROM acquisition
  UNION ALL SELECT 'msa', msa FROM performance
  UNION ALL SELECT 'servicer_name', servicer_name FROM performance
)
SELECT feature, label, CAST(row_number() OVER (PARTITION BY feature ORDER BY label) AS INTEGER) AS id
FROM (SELECT DISTINCT feature, label FROM vals WHERE label IS NOT NULL)"""

# Dictionaries, split and model panel on top of the collected loans.
MODEL_INPUTS_CTE = COLLECTED_CTE + """,
dict_values AS (
  SELECT 'state' AS feature, state AS label FROM acquisition
  UNION ALL SELECT 'purpose', purpose FROM acquisition
  UNION ALL SELECT 'mi_type', mi_type FROM acquisition
  UNION ALL SELECT 'occupancy_status', occupancy_status FROM acquisition
  UNION ALL SELECT 'product_type', product_type FROM acquisition
  UNION ALL SELECT 'property_type', property_type FROM acquisition
  UNION ALL SELECT 'seller_name', seller_name FROM acquisition
  UNION ALL SELECT 'zip3', zip3 FROM acquisition
  UNION ALL SELECT 'msa', msa FROM performance
),
dicts AS (
  SELECT feature, label, CAST(row_number() OVER (PARTITION BY feature ORDER BY label) AS INTEGER) AS id
  FROM (SELECT DISTINCT feature, label FROM dict_values WHERE label IS NOT NULL)
),
split AS (
  SELECT loan_id, acq_def_ind, r,
    CAST(CASE WHEN r < 0.8 THEN 0 WHEN r < 0.9 THEN 1 ELSE 2 END AS INTEGER) AS train_valid_test_ind,
    CAST(floor(r * 50) AS INTEGER) AS shard
  FROM (
    SELECT loan_id, CAST(max(def_ind) AS INTEGER) AS acq_def_ind,
      CAST(('0x' || substr(md5('42:' || loan_id), 1, 8)) AS UBIGINT) / 4294967296.0 AS r
    FROM collected GROUP BY loan_id)
),
stats AS (
  SELECT count(CAST(current_upb AS DOUBLE)) AS n, avg(CAST(current_upb AS DOUBLE)) AS mean_upb,
    stddev_samp(CAST(current_upb AS DOUBLE)) AS sd_upb
  FROM collected
),
filled AS (
  SELECT c.*, s.r, s.train_valid_test_ind, coalesce(d.id, 0) AS msa_id,
    coalesce(
      last_value(c.age IGNORE NULLS) OVER (PARTITION BY c.loan_id ORDER BY c.rpt_period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(c.age IGNORE NULLS) OVER (PARTITION BY c.loan_id ORDER BY c.rpt_period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS age_f,
    coalesce(
      last_value(c.int_rate IGNORE NULLS) OVER (PARTITION BY c.loan_id ORDER BY c.rpt_period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(c.int_rate IGNORE NULLS) OVER (PARTITION BY c.loan_id ORDER BY c.rpt_period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS int_rate_f,
    coalesce(
      last_value(c.current_upb IGNORE NULLS) OVER (PARTITION BY c.loan_id ORDER BY c.rpt_period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(c.current_upb IGNORE NULLS) OVER (PARTITION BY c.loan_id ORDER BY c.rpt_period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS upb_f
  FROM collected c
  JOIN split s ON s.loan_id = c.loan_id
  LEFT JOIN (SELECT label, id FROM dicts WHERE feature = 'msa') d ON d.label = c.msa
  WHERE c.loan_id NOT IN (SELECT loan_id FROM collected_gapped)
),
model_inputs AS (
  SELECT train_valid_test_ind, r, CAST(loan_id AS BIGINT) AS loan_id,
    CAST(year(rpt_period) * 100 + month(rpt_period) AS INTEGER) AS yyyymm,
    CAST(coalesce(servicer_id, 0) AS INTEGER) AS servicer_id, default_1y, dlq, default_dist,
    CAST(CASE WHEN default_dist > 0 THEN default_dist + 7 ELSE dlq END AS INTEGER) AS dlq_adj,
    CAST(age_f AS INTEGER) AS age, CAST(int_rate_f AS DOUBLE) AS int_rate, CAST(upb_f AS DOUBLE) AS current_upb,
    (CAST(upb_f AS DOUBLE) - (SELECT mean_upb FROM stats)) / (SELECT sd_upb FROM stats) AS current_upb_norm,
    CAST(msa_id AS INTEGER) AS msa_id,
    CAST(CASE WHEN modification_flag = 'Y' THEN 1 ELSE 0 END AS INTEGER) AS modification_flag
  FROM filled
),
distinct_accounts AS (
  SELECT * FROM (SELECT DISTINCT * FROM acquisition)
  WHERE loan_id IN (SELECT loan_id FROM (SELECT DISTINCT * FROM acquisition) GROUP BY loan_id HAVING count(*) = 1)
),
account_matrix AS (
  SELECT CAST(a.loan_id AS BIGINT) AS loan_id, s.train_valid_test_ind, s.acq_def_ind, s.r,
    coalesce(d1.id, 0) AS state_id, coalesce(d2.id, 0) AS purpose_id, coalesce(d3.id, 0) AS mi_type_id,
    coalesce(d4.id, 0) AS occupancy_status_id, coalesce(d5.id, 0) AS product_type_id,
    coalesce(d6.id, 0) AS property_type_id, coalesce(d7.id, 0) AS seller_id, coalesce(d8.id, 0) AS zip3_id
  FROM distinct_accounts a
  JOIN split s ON s.loan_id = a.loan_id
  LEFT JOIN dicts d1 ON d1.feature = 'state' AND d1.label = a.state
  LEFT JOIN dicts d2 ON d2.feature = 'purpose' AND d2.label = a.purpose
  LEFT JOIN dicts d3 ON d3.feature = 'mi_type' AND d3.label = a.mi_type
  LEFT JOIN dicts d4 ON d4.feature = 'occupancy_status' AND d4.label = a.occupancy_status
  LEFT JOIN dicts d5 ON d5.feature = 'product_type' AND d5.label = a.product_type
  LEFT JOIN dicts d6 ON d6.feature = 'property_type' AND d6.label = a.property_type
  LEFT JOIN dicts d7 ON d7.feature = 'seller_name' AND d7.label = a.seller_name
  LEFT JOIN dicts d8 ON d8.feature = 'zip3' AND d8.label = a.zip3
  WHERE CAST(a.loan_id AS BIGINT) IN (SELECT loan_id FROM model_inputs)
)"""

SPLIT_LOANS_SQL = MODEL_INPUTS_CTE + "\nSELECT * FROM split"

BALANCE_STATS_SQL = MODEL_INPUTS_CTE + "\nSELECT * FROM stats"

BUILD_MODEL_INPUTS_SQL = MODEL_INPUTS_CTE + "\nSELECT * FROM model_inputs"

EXPORT_ACCOUNT_MATRIX_SQL = MODEL_INPUTS_CTE + "\nSELECT * FROM account_matrix"

CATEGORY_CARDINALITIES_SQL = MODEL_INPUTS_CTE + """
SELECT feature, cardinality FROM (
  SELECT CAST(max(state_id) + 1 AS INTEGER) AS state_id, CAST(max(purpose_id) + 1 AS INTEGER) AS purpose_id,
    CAST(max(mi_type_id) + 1 AS INTEGER) AS mi_type_id, CAST(max(occupancy_status_id) + 1 AS INTEGER) AS occupancy_status_id,
    CAST(max(product_type_id) + 1 AS INTEGER) AS product_type_id, CAST(max(property_type_id) + 1 AS INTEGER) AS property_type_id,
    CAST(max(seller_id) + 1 AS INTEGER) AS seller_id, CAST(max(zip3_id) + 1 AS INTEGER) AS zip3_id
  FROM account_matrix
) UNPIVOT (cardinality FOR feature IN (state_id, purpose_id, mi_type_id, occupancy_status_id,
  product_type_id, property_type_id, seller_id, zip3_id))"""
