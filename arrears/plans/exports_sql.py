"""Reference SQL (DuckDB dialect) stating what the export jobs return."""

from arrears.plans.labelling_sql import MODEL_INPUTS_CTE

SHARDS_CTE = MODEL_INPUTS_CTE + """,
shards AS (
  SELECT CAST(floor(r * 50) AS INTEGER) AS shard, train_valid_test_ind, loan_id, yyyymm, servicer_id, default_1y,
    dlq, default_dist, dlq_adj, age, int_rate, current_upb, current_upb_norm, msa_id, modification_flag
  FROM model_inputs
),
lengths AS (
  SELECT loan_id, min(train_valid_test_ind) AS split,
    max(CASE WHEN default_dist >= 0 THEN 1 ELSE 0 END) AS acq_def_ind,
    count(CASE WHEN default_dist <= 11 THEN 1 END) AS length
  FROM shards GROUP BY loan_id
)"""

EXPORT_SEQUENCE_SHARDS_SQL = SHARDS_CTE + "\nSELECT * FROM shards"

READ_SPLIT_SHARD_SQL = SHARDS_CTE + """
SELECT s.loan_id, s.yyyymm, s.shard, s.dlq_adj, s.current_upb_norm, a.seller_id, a.zip3_id
FROM shards s JOIN account_matrix a ON a.loan_id = s.loan_id
WHERE s.train_valid_test_ind = 1 AND s.shard = (SELECT min(shard) FROM shards WHERE train_valid_test_ind = 1)"""

SEQUENCE_OFFSETS_SQL = SHARDS_CTE + """,
per_loan AS (SELECT shard, loan_id, count(*) AS n FROM shards WHERE default_dist <= 11 GROUP BY shard, loan_id)
SELECT CAST(shard AS BIGINT) AS chunk_id,
  CAST(coalesce(sum(n) OVER (PARTITION BY shard ORDER BY loan_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS seq_idx_begin,
  CAST(sum(n) OVER (PARTITION BY shard ORDER BY loan_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS seq_idx_end,
  loan_id
FROM per_loan"""

DATASET_REPORT_SQL = SHARDS_CTE + """
SELECT train_valid_test_ind AS split, shard, count(DISTINCT loan_id) AS loans, count(*) AS rows
FROM shards GROUP BY ROLLUP (train_valid_test_ind, shard)"""

TRAINABLE_LOAN_COUNTS_SQL = SHARDS_CTE + """
SELECT split, count(*) AS loans_before, count(CASE WHEN length >= 24 THEN 1 END) AS loans_after,
  count(CASE WHEN acq_def_ind = 1 THEN 1 END) AS defaulters_before,
  count(CASE WHEN acq_def_ind = 1 AND length >= 24 THEN 1 END) AS defaulters_after
FROM lengths GROUP BY split"""
