"""Plan checks: the jobs stay in the JVM and never pair rows blindly."""

import contextlib
import io

import pytest

from starloom.plans import checks, ledger

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "PythonUDF"]


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_staging_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(ledger.stage_account_extracts(spark, sf001))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read and "extracted_at" not in read[0] and "source_file" not in read[0]
