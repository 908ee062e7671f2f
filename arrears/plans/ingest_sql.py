"""Reference SQL (DuckDB dialect) stating what the ingest jobs return, generated from the layouts."""

from arrears.plans.labelling_sql import BUILD_DICTIONARIES_SQL
from arrears.sources.raw_files import ACQUISITION, PERFORMANCE, Layout


def _typed(f, raw: str) -> str:
    if f.kind == "decimal":
        return f"TRY_CAST({raw} AS DECIMAL({f.precision},{f.scale}))"
    if f.kind == "month":
        return (
            f"CASE WHEN regexp_full_match({raw}, '[0-9]{{2}}/[0-9]{{4}}') AND CAST(substr({raw}, 1, 2) AS INTEGER) BETWEEN 1 AND 12 "
            f"THEN make_date(CAST(substr({raw}, 4, 4) AS INTEGER), CAST(substr({raw}, 1, 2) AS INTEGER), 1) END"
        )
    if f.kind == "day":
        return f"CASE WHEN regexp_full_match({raw}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(TRY_STRPTIME({raw}, '%m/%d/%Y') AS DATE) END"
    return raw


def parsed_sql(layout: Layout, table: str) -> str:
    raws = ",\n    ".join(f"nullif(parts[{i + 1}], '') AS r_{f.name}" for i, f in enumerate(layout.fields))
    typed = ",\n    ".join(f"{_typed(f, 'r_' + f.name)} AS {f.name}" for f in layout.fields)
    raw_cols = ", ".join(f"r_{f.name}" for f in layout.fields)
    missing = " OR ".join(f"r_{n} IS NULL" for n in layout.required)
    too_long = " OR ".join(f"coalesce(length(r_{f.name}) > {f.width}, false)" for f in layout.fields if f.kind == "text")
    bad_num = " OR ".join(f"(r_{f.name} IS NOT NULL AND {f.name} IS NULL)" for f in layout.fields if f.kind == "decimal")
    bad_date = " OR ".join(f"(r_{f.name} IS NOT NULL AND {f.name} IS NULL)" for f in layout.fields if f.kind in ("month", "day"))
    n = len(layout.fields)
    return f"""
WITH split_lines AS (SELECT file_name, line_no, string_split(line, '|') AS parts FROM {table}),
raw_fields AS (SELECT file_name, line_no, len(parts) AS n_fields,
    {raws}
  FROM split_lines),
typed AS (SELECT file_name, line_no, n_fields, {raw_cols},
    {typed}
  FROM raw_fields),
parsed AS (SELECT *, CASE
    WHEN n_fields > {n} THEN 'too_many_fields'
    WHEN {missing} THEN 'missing_required'
    WHEN {too_long} THEN 'too_long'
    WHEN {bad_num} THEN 'bad_number'
    WHEN {bad_date} THEN 'bad_date' END AS reason
  FROM typed)"""


def good_sql(layout: Layout, table: str) -> str:
    return parsed_sql(layout, table) + f"\nSELECT file_name, line_no, {', '.join(layout.names)} FROM parsed WHERE reason IS NULL"


INGEST_ACQUISITION_FILES_SQL = good_sql(ACQUISITION, "acq_lines")

INGEST_PERFORMANCE_FILES_SQL = good_sql(PERFORMANCE, "perf_lines")

RECORD_VIOLATIONS_SQL = f"""
SELECT 'acquisition' AS feed, file_name, line_no, reason FROM ({parsed_sql(ACQUISITION, 'acq_lines')} SELECT * FROM parsed) WHERE reason IS NOT NULL
UNION ALL
SELECT 'performance', file_name, line_no, reason FROM ({parsed_sql(PERFORMANCE, 'perf_lines')} SELECT * FROM parsed) WHERE reason IS NOT NULL"""

RECONCILE_LOAD_COUNTS_SQL = f"""
SELECT 'acquisition' AS feed, file_name, count(*) AS source_lines, count(*) FILTER (WHERE reason IS NULL) AS loaded_rows,
  count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_lines, true AS balanced
FROM ({parsed_sql(ACQUISITION, 'acq_lines')} SELECT * FROM parsed) GROUP BY file_name
UNION ALL
SELECT 'performance', file_name, count(*), count(*) FILTER (WHERE reason IS NULL),
  count(*) FILTER (WHERE reason IS NOT NULL), true
FROM ({parsed_sql(PERFORMANCE, 'perf_lines')} SELECT * FROM parsed) GROUP BY file_name"""

_PERF_COLUMNS = ", ".join(PERFORMANCE.names)

UPSERT_PERFORMANCE_DELIVERY_SQL = parsed_sql(PERFORMANCE, "perf_lines") + f""",
delivery AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, rpt_period ORDER BY file_name DESC, line_no DESC) AS k
    FROM parsed WHERE reason IS NULL) WHERE k = 1
)
SELECT {_PERF_COLUMNS} FROM delivery
UNION ALL
SELECT {_PERF_COLUMNS} FROM performance p
WHERE NOT EXISTS (SELECT 1 FROM delivery d WHERE d.loan_id = p.loan_id AND d.rpt_period = p.rpt_period)"""

RESUME_PERFORMANCE_INGEST_SQL = (
    "SELECT file_name, line_no, loan_id, rpt_period, del, current_upb FROM ("
    + INGEST_PERFORMANCE_FILES_SQL
    + "\n) loaded"
)

LOAD_DICTIONARY_FILES_SQL = "WITH built AS (" + BUILD_DICTIONARIES_SQL + """),
split AS (
  SELECT left(file_name, length(file_name) - 4) AS feature, line_no, string_split(line, '|') AS parts
  FROM dictionary_lines WHERE file_name LIKE '%.csv'
),
good AS (
  SELECT feature, line_no, parts[2] AS label, TRY_CAST(parts[1] AS INTEGER) AS file_id
  FROM split
  WHERE len(parts) = 2 AND regexp_full_match(parts[1], '[0-9]+') AND TRY_CAST(parts[1] AS INTEGER) IS NOT NULL
)
SELECT feature, line_no, label, file_id, id AS built_id,
  CASE WHEN file_id IS NULL THEN 'not_in_file' WHEN id IS NULL THEN 'not_built'
    WHEN file_id = id THEN 'match' ELSE 'other_id' END AS status
FROM good FULL JOIN built USING (feature, label)"""
