"""Reference SQL (DuckDB dialect) stating what the macro table job returns."""

from arrears.operators.macros import MACRO_SERIES

_SERIES_VALUES = ", ".join(f"('{s}', {i})" for i, s in enumerate(MACRO_SERIES))
_PIVOT = ",\n  ".join(f"max(CASE WHEN series_id = '{s}' THEN z END) AS {s.lower()}" for s in MACRO_SERIES)

MACRO_LONG_CTE = f"""
WITH macro_calendar AS (
  SELECT CAST(d AS DATE) AS month, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS month_index,
    CAST(year(d) * 100 + month(d) AS INTEGER) AS yyyymm
  FROM range(DATE '2000-01-01', DATE '2018-03-02', INTERVAL 1 MONTH) t(d)
),
macro_series(series_id, pos) AS (VALUES {_SERIES_VALUES}),
macro_obs AS (
  SELECT series_id, obs_date, max(value) AS value FROM macro_observations
  WHERE value IS NOT NULL GROUP BY series_id, obs_date
),
macro_grid AS (
  SELECT s.series_id, c.month, c.month_index, c.yyyymm, o.value
  FROM macro_calendar c CROSS JOIN macro_series s LEFT JOIN macro_obs o ON o.series_id = s.series_id AND o.obs_date = c.month
),
macro_filled AS (
  SELECT series_id, month, month_index, yyyymm, coalesce(
    last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS value
  FROM macro_grid
),
macro_stats AS (SELECT series_id, avg(value) AS mean, stddev_samp(value) AS sd FROM macro_filled GROUP BY series_id),
macro_zed AS (SELECT f.*, (f.value - s.mean) / s.sd AS z FROM macro_filled f JOIN macro_stats s USING (series_id)),
macro_table AS (
  SELECT month, month_index, yyyymm,
  {_PIVOT}
  FROM macro_zed GROUP BY month, month_index, yyyymm
)"""

BUILD_MACRO_TABLE_SQL = MACRO_LONG_CTE + "\nSELECT * FROM macro_table"
