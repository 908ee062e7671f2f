"""Reference SQL (DuckDB dialect) for the chained transition forecast.

The powers of the transition matrix are unrolled as 12 joins; each start state
is a one-hot row, so the forecast at horizon h is row ``last_state`` of T^h.
"""

from arrears.plans.sequence_sql import PACKED_CTE

_K = 9
_H = 12


def _powers() -> str:
    parts = ["p1 AS (SELECT i AS s, j, p FROM tm)"]
    for h in range(2, _H + 1):
        parts.append(
            f"p{h} AS (SELECT a.s, b.j, sum(a.p * b.p) AS p FROM p{h - 1} a JOIN tm b ON b.i = a.j GROUP BY a.s, b.j)"
        )
    return ",\n".join(parts)


_UNION = "\nUNION ALL ".join(f"SELECT s, {h} AS horizon, j, p FROM p{h}" for h in range(1, _H + 1))

ROLL_FORWARD_FORECAST_SQL = PACKED_CTE + f""",
cut AS (
  SELECT loan_id, train_valid_test_ind,
    CAST(least(greatest(steps[n_steps - 12].dlq_adj, 0), {_K - 1}) AS INTEGER) AS last_state
  FROM packed WHERE n_steps >= 24
),
states AS (
  SELECT s.loan_id, s.yyyymm, CAST(least(greatest(s.dlq_adj, 0), {_K - 1}) AS INTEGER) AS st
  FROM shards s JOIN cut c ON c.loan_id = s.loan_id
  WHERE c.train_valid_test_ind = 0 AND s.default_dist <= 11
),
pairs AS (
  SELECT lag(st) OVER (PARTITION BY loan_id ORDER BY yyyymm) AS i, st AS j FROM states
),
counts AS (SELECT i, j, count(*) AS n FROM pairs WHERE i IS NOT NULL GROUP BY i, j),
totals AS (SELECT i, sum(n) AS n FROM counts GROUP BY i),
grid AS (SELECT a.range AS i, b.range AS j FROM range({_K}) a CROSS JOIN range({_K}) b),
tm AS (
  SELECT g.i, g.j,
    CASE WHEN t.n IS NULL THEN CASE WHEN g.i = g.j THEN 1.0 ELSE 0.0 END
         ELSE coalesce(c.n, 0) / t.n END AS p
  FROM grid g LEFT JOIN counts c ON c.i = g.i AND c.j = g.j LEFT JOIN totals t ON t.i = g.i
),
{_powers()},
powers AS ({_UNION}),
rows_by_start AS (SELECT s, horizon, list(p ORDER BY j) AS probs FROM powers GROUP BY s, horizon)
SELECT c.loan_id, CAST(r.horizon AS INTEGER) AS horizon, r.probs, c.last_state
FROM cut c JOIN rows_by_start r ON r.s = c.last_state
WHERE c.train_valid_test_ind = 2"""
