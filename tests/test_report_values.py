"""Reports over a small ledger with worked results, and what they write."""

import datetime as dt
from decimal import Decimal

import pytest

from starloom.plans import prep, reports
from tests.test_plans import plan_text

ACCOUNTS = ("record_id bigint, batch_no int, extracted_at timestamp_ntz, source_file string, gl_string string, "
            "company_code string, account_name string, account_type string, rollup_group string, "
            "normal_side string, owner_email string, budget_text string")
LINES = ("record_id bigint, batch_no int, extracted_at timestamp_ntz, source_file string, journal_id bigint, "
         "line_no int, company_code string, gl_string string, posting_date date, modified_at timestamp_ntz, "
         "amount decimal(18,2), currency string, description string, status string, source_system string, "
         "entered_by string")


@pytest.fixture(scope="module")
def ledger_dir(spark, tmp_path_factory):
    """Made-up ledger: account A moves from ASSET to EXPENSE in the second batch."""
    folder = str(tmp_path_factory.mktemp("ledger"))
    times = {1: dt.datetime(2025, 2, 1), 2: dt.datetime(2025, 4, 1)}

    def account(rid, batch, gl, kind):
        return rid, batch, times[batch], "a.csv", gl, "1000", gl, kind, "R", "D", None, "1.0\n"

    def line(rid, batch, journal, no, gl, day, amount, currency="usd "):
        return (rid, batch, times[batch], "l.csv", journal, no, "1000", gl, day, times[batch],
                None if amount is None else Decimal(amount), currency, None, "POSTED", "GL", None)

    march, april = dt.date(2025, 3, 5), dt.date(2025, 4, 5)
    accounts = [account(1, 1, "1000-0001-001", "ASSET"), account(2, 2, "1000-0001-001", "EXPENSE")]
    lines = [line(1, 1, 1, 1, "1000-0001-001", march, "5.00"), line(2, 2, 1, 1, "1000-0001-001", march, "7.00"),
             line(3, 2, 1, 2, None, march, "-7.00"), line(4, 2, 2, 1, "1000-0001-001", april, None),
             line(5, 2, 2, 2, "1000-0001-001", april, "3.00")]
    spark.createDataFrame(accounts, ACCOUNTS).write.parquet(f"{folder}/account_extracts.parquet")
    spark.createDataFrame(lines, LINES).write.parquet(f"{folder}/journal_lines.parquet")
    return folder


def test_mart_uses_the_version_valid_at_posting(spark, ledger_dir, tmp_path):
    mart = reports.gl_balance_mart(spark, ledger_dir, f"{tmp_path}/mart")
    want = {(3, "ASSET", "USD", "7.00", 1), (3, "unknown", "USD", "-7.00", 1), (4, "EXPENSE", "USD", "3.00", 2)}
    for df in (mart, spark.read.parquet(f"{tmp_path}/mart")):
        assert {(r["posting_month"].month, r["account_type"], r["currency"], str(r["net_amount"]), r["line_count"])
                for r in df.collect()} == want


def test_reclassified_amounts_sum_to_zero(spark, ledger_dir):
    got = {(r["posting_month"].month, r["account_type"]): r["reclassified_amount"]
           for r in reports.account_reclassification_impact(spark, ledger_dir).collect()}
    assert got == {(3, "ASSET"): -7, (3, "EXPENSE"): 7, (3, "unknown"): 0, (4, "EXPENSE"): 0}


def test_reclassification_agrees_with_the_mart(spark, sf001):
    keys = ["posting_month", "company_code", "currency", "account_type", "rollup_group"]
    impact = reports.account_reclassification_impact(spark, sf001)
    months = impact.groupBy(*keys[:3]).agg({"reclassified_amount": "sum"}).toDF(*keys[:3], "total")
    assert months.where("total != 0").isEmpty()
    mart = reports.gl_balance_mart(spark, sf001).select(*keys, "net_amount")
    assert mart.exceptAll(impact.select(*keys, "posted_amount")).isEmpty()


def test_trial_balance_fills_months(spark, ledger_dir):
    got = {(r["gl_string"], r["month_end"].month): (r["period_net"], r["closing_balance"])
           for r in reports.trial_balance_by_month(spark, ledger_dir).collect()}
    assert got == {("1000-0001-001", 3): (7, 7), ("1000-0001-001", 4): (3, 10), (None, 3): (-7, -7), (None, 4): (0, -7)}


def test_missing_amounts_leave_a_journal_unbalanced(spark, ledger_dir):
    got = [tuple(r) for r in reports.unbalanced_journals(spark, ledger_dir).collect()]
    assert got == [(2, 2, Decimal("3.00"), 1)]


def test_exports_are_logged(spark, ledger_dir, tmp_path):
    out = reports.limited_journal_export(spark, ledger_dir, max_rows=2, requester="ann", log_path=f"{tmp_path}/log")
    assert [r["export_rank"] for r in out.collect()] == [1, 2]
    entry = spark.read.parquet(f"{tmp_path}/log").first()
    assert (entry["requester"], entry["row_count"]) == ("ann", 2) and "max_rows" in entry["filters"]


def test_sample_keeps_its_seed(spark, sf0001, tmp_path):
    reports.audit_sample_journal_lines(spark, sf0001, seed=7, path=f"{tmp_path}/sample")
    assert [r[0] for r in spark.read.parquet(f"{tmp_path}/sample").select("sample_seed").distinct().collect()] == [7]


def test_rejected_rows_are_quarantined(spark, ledger_dir, tmp_path):
    prep.standardize_journal_lines(spark, ledger_dir, f"{tmp_path}/bad")
    reasons = {r["record_id"]: r["reject_reason"] for r in spark.read.parquet(f"{tmp_path}/bad").collect()}
    assert reasons == {3: "null_gl_string", 4: "null_amount"}


def test_conformed_lines_are_written(spark, ledger_dir, tmp_path):
    prep.conform_journal_lines(spark, ledger_dir, f"{tmp_path}/stage")
    assert spark.read.parquet(f"{tmp_path}/stage").schema.fieldNames() == prep.JOURNAL_STAGE_SCHEMA.fieldNames()


def test_reports_read_only_their_columns(spark, sf0001):
    text = plan_text(reports.unbalanced_journals(spark, sf0001))
    assert "description" not in text and "ExistingRDD" not in text
