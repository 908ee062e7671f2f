"""Portfolio reports against reference SQL."""

from __future__ import annotations

import pytest

from arrears.plans import portfolio, portfolio_sql
from tests.oracle import assert_matches

CASES = [
    (portfolio.transition_matrix_report, portfolio_sql.TRANSITION_MATRIX_REPORT_SQL),
    (portfolio.vintage_default_curves, portfolio_sql.VINTAGE_DEFAULT_CURVES_SQL),
    (portfolio.loss_severity, portfolio_sql.LOSS_SEVERITY_SQL),
    (portfolio.calibration_by_period, portfolio_sql.CALIBRATION_BY_PERIOD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["odd", "medium"])
def test_matches_reference_sql(spark, request, tables, job, sql):
    base = request.getfixturevalue(tables)
    assert assert_matches(job(spark, base), base, sql) > 0
