"""Physical plans: no accidental products, Python only where intended, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from classlake.plans.catalog import JOBS
from tests.conftest import data_dir

# Jobs that write tables, run streams or train models are checked elsewhere.
SKIP = {"activity_sessions_stream", "failure_rate_stream", "grade_changes_stream_merge",
        "statement_log_stream_restart", "dropout_model", "statement_failure_model", "grades_jdbc_copy",
        "grade_board_csv_export", "saved_script_replay"}
# Jobs whose plan may hold a product: both sides are fixed-size tables.
PRODUCT_OK = {"cohort_task_grid"}
# Jobs that run a Python function by design (repairs in a session's order, Unicode normalisation).
PYTHON_OK = {"error_repairs", "learner_name_normalise"}
CASES = sorted(set(JOBS) - SKIP)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", CASES)
def test_plan_shape(spark, name):
    plan = plan_text(JOBS[name](spark, data_dir("sf0.001")))
    if name not in PRODUCT_OK:
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_OK:
        assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDTF|FlatMapGroupsInPandas", plan)
    for schema in re.findall(r"statement_log\.parquet\].*?ReadSchema: (struct<[^\n]*>)", plan, re.S):
        if name not in {"purge_departed_learner_logs", "statement_sample", "statement_log_ingest",
                        "course_tables_bootstrap"}:
            assert schema.count(":") < 12, f"{name} reads every statement_log column"
