"""Reference SQL (DuckDB dialect) stating what the sequence and example jobs return."""

from arrears.operators.macros import MACRO_COLUMNS
from arrears.plans.exports_sql import SHARDS_CTE
from arrears.plans.macro_sql import MACRO_LONG_CTE

_MACRO_BODY = MACRO_LONG_CTE.strip()[len("WITH"):]
_MACRO_LIST = "[" + ", ".join(f"m.{c}" for c in MACRO_COLUMNS) + "]"


def _clip(expr: str, k: int) -> str:
    return f"CAST(least(greatest({expr}, 0), {k - 1}) AS INTEGER)"


def _one_hot(expr: str, k: int) -> str:
    return "[" + ", ".join(f"CASE WHEN {expr} = {i} THEN 1.0 ELSE 0.0 END" for i in range(k)) + "]"


_BASE3 = "[CAST(age AS DOUBLE), int_rate, current_upb_norm]"
_BASE6 = (
    "[CAST(dlq_adj AS DOUBLE), CAST(age AS DOUBLE), int_rate, current_upb_norm, "
    "CAST(msa_id AS DOUBLE), CAST(servicer_id AS DOUBLE)]"
)
_IDS = "[CAST(((t.yyyymm // 100) - 2000) * 12 + (t.yyyymm % 100) - 1 AS INTEGER), msa_id, servicer_id]"
_ACCOUNT_IDS = (
    "[a.state_id, a.purpose_id, a.mi_type_id, a.occupancy_status_id, a.product_type_id, "
    "a.property_type_id, a.seller_id, a.zip3_id]"
)

PACKED_CTE = SHARDS_CTE + """,
packed_rows AS (
  SELECT loan_id, min(train_valid_test_ind) AS train_valid_test_ind,
    list({'yyyymm': yyyymm, 'dlq_adj': dlq_adj, 'age': age, 'int_rate': int_rate,
          'current_upb_norm': current_upb_norm, 'msa_id': msa_id, 'servicer_id': servicer_id} ORDER BY yyyymm) AS steps,
    CAST(count(*) AS INTEGER) AS n_steps
  FROM shards WHERE default_dist <= 11 GROUP BY loan_id
),
packed AS (
  SELECT p.loan_id, p.train_valid_test_ind, a.state_id, a.seller_id, a.zip3_id, p.n_steps, p.steps
  FROM packed_rows p JOIN account_matrix a ON a.loan_id = p.loan_id
)"""

PACK_SEQUENCES_SQL = PACKED_CTE + "\nSELECT * FROM packed"

SPLIT_HISTORY_TARGET_SQL = PACKED_CTE + f"""
SELECT loan_id, train_valid_test_ind, n_steps - 12 AS history_len,
  steps[n_steps - 12].yyyymm AS history_end,
  {_clip("steps[n_steps - 12].dlq_adj", 9)} AS last_state,
  list_transform(steps[n_steps - 11:n_steps], lambda s: {_clip("s.dlq_adj", 9)}) AS target
FROM packed WHERE n_steps >= 24"""

MONTHLY_PD_EXAMPLES_SQL = SHARDS_CTE + f"""
SELECT loan_id, min(train_valid_test_ind) AS train_valid_test_ind,
  list({_one_hot("dlq_adj", 8)} || {_BASE3} ORDER BY yyyymm) AS features,
  list(default_1y ORDER BY yyyymm) AS labels
FROM shards WHERE dlq_adj <= 7 GROUP BY loan_id"""


def _examples_cte(layout: str, k: int) -> str:
    state = _clip("t.dlq_adj", k)
    if layout == "basic":
        feature = f"{_one_hot(state, k)} || {_BASE3}"
    elif layout == "indexed":
        feature = f"{_BASE6} || {_one_hot(state, k)}"
    else:
        feature = f"{_BASE6} || {_MACRO_LIST} || {_one_hot(state, k)}"
    macro_join = "LEFT JOIN macro_table m ON m.yyyymm = t.yyyymm" if layout == "macro" else ""
    return SHARDS_CTE + "," + _MACRO_BODY + f""",
month_rows AS (
  SELECT t.loan_id, t.train_valid_test_ind, t.yyyymm, {state} AS state, {feature} AS feature, {_IDS} AS ids,
    {_MACRO_LIST if layout == "macro" else "NULL"} AS macro
  FROM shards t {macro_join}
  WHERE t.default_dist <= 11
),
per_loan AS (
  SELECT loan_id, min(train_valid_test_ind) AS train_valid_test_ind,
    list({{'state': state, 'feature': feature, 'ids': ids, 'macro': macro}} ORDER BY yyyymm) AS steps,
    count(*) AS n
  FROM month_rows GROUP BY loan_id HAVING count(*) >= 24
),
examples AS (
  SELECT p.loan_id, p.train_valid_test_ind,
    list_transform(steps[1:n - 12], lambda s: s.feature) AS features,
    list_transform(steps[1:n - 12], lambda s: s.ids) AS step_ids,
    {_ACCOUNT_IDS} AS account_ids,
    list_transform(steps[n - 11:n], lambda s: s.macro) AS future_macros,
    list_transform(steps[n - 11:n], lambda s: s.state) AS target,
    steps[n - 12].state AS last_state
  FROM per_loan p JOIN account_matrix a ON a.loan_id = p.loan_id
)"""


_BASIC = "loan_id, train_valid_test_ind, features, target, last_state"
_INDEXED = "loan_id, train_valid_test_ind, features, step_ids, account_ids, target, last_state"
_SCENARIO = "loan_id, train_valid_test_ind, features, step_ids, account_ids, future_macros, target, last_state"

BASIC_HORIZON_EXAMPLES_SQL = _examples_cte("basic", 19) + f"\nSELECT {_BASIC} FROM examples"
INDEXED_HORIZON_EXAMPLES_SQL = _examples_cte("indexed", 19) + f"\nSELECT {_INDEXED} FROM examples"
MACRO_EXAMPLES_SQL = _examples_cte("macro", 19) + f"\nSELECT {_INDEXED} FROM examples"
MACRO_EOS_EXAMPLES_SQL = _examples_cte("macro", 9) + f"\nSELECT {_INDEXED} FROM examples"
SCENARIO_EXAMPLES_SQL = _examples_cte("macro", 9) + f"\nSELECT {_SCENARIO} FROM examples"

SUMMARIZE_HISTORY_SQL = SHARDS_CTE + """
SELECT loan_id, yyyymm,
  CAST(lag(dlq_adj, 1) OVER w AS INTEGER) AS lag1,
  CAST(lag(dlq_adj, 2) OVER w AS INTEGER) AS lag2,
  CAST(lag(dlq_adj, 3) OVER w AS INTEGER) AS lag3,
  CAST(max(dlq_adj) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS INTEGER) AS max6,
  CAST(max(dlq_adj) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS INTEGER) AS max12,
  CAST(count(CASE WHEN dlq_adj > 0 THEN 1 END) OVER (w ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS INTEGER) AS dlq_months12,
  avg(current_upb_norm) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS upb_mean3
FROM model_inputs
WINDOW w AS (PARTITION BY loan_id ORDER BY yyyymm)"""
