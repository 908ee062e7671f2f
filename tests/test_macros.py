"""Monthly macro table against reference SQL, plus its shape promises."""

from __future__ import annotations

from pyspark.sql import functions as F

from arrears.operators.macros import MACRO_COLUMNS
from arrears.plans import macro_jobs, macro_sql
from tests.oracle import assert_matches


def test_matches_reference_sql(spark, odd):
    assert assert_matches(macro_jobs.build_macro_table(spark, odd), odd, macro_sql.BUILD_MACRO_TABLE_SQL) == 219


def test_table_is_gap_free_and_standardized(spark, small):
    table = macro_jobs.build_macro_table(spark, small)
    assert table.count() == 219
    assert table.columns[:3] == ["month", "month_index", "yyyymm"] and table.columns[3:] == MACRO_COLUMNS
    nulls = table.select(*[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in MACRO_COLUMNS]).first()
    assert all(v == 0 for v in nulls)
    stats = table.select(*[F.avg(c).alias(c) for c in MACRO_COLUMNS]).first()
    assert all(abs(v) < 1e-9 for v in stats)
