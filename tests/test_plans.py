"""Physical plans of the core jobs: no row-at-a-time Python, no window over all rows, pushed-down scans."""

from __future__ import annotations

import re

import pytest

from arrears.plans import labelling, model_jobs, sequence_jobs, stages


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    ("default_panel", lambda s, b: stages.default_panel(s, b)),
    ("model_panel", lambda s, b: stages.model_inputs(s, b)),
    ("rates", labelling.default_rate_by_delinquency),
    ("gaps", labelling.find_gapped_loans),
    ("summaries", sequence_jobs.summarize_history),
    ("packed", sequence_jobs.pack_sequences),
    ("scenario_examples", sequence_jobs.scenario_examples),
    ("roll_forward", model_jobs.roll_forward_forecast),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_no_python_rows_and_no_global_windows(spark, small, name, job):
    plan = plan_of(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), f"window without partition key in {name}"


def test_orphan_check_scans_only_the_key(spark, small):
    plan = plan_of(labelling.orphan_and_empty_loans(spark, small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(s == "loan_id:string" for s in schemas)
