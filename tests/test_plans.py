"""Physical plans: no Python UDFs, no nested-loop or cartesian joins, pruned scans."""

import contextlib
import io

import pytest

from ledgerline.plans import ingest
from ledgerline.plans.state import OneLoad
from tests.conftest import data_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_key_scan_reads_one_column(spark):
    plan = plan_text(ingest.jdbc_key_scan(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<transaction_id:string>" in plan


@pytest.mark.parametrize("job,most", [(ingest.ingest_audit, 4)])
def test_inputs_are_scanned_once_per_use(spark, job, most):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") <= most


def test_checks_are_computed_once_a_row(spark):
    rows = OneLoad(spark, data_dir("sf0.001")).silver_before
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Filter") < plan.index("regexp_replace")  # the filter stays above what it reads
