"""Planted odd postings are found; ordinary ones are left alone."""

import datetime as dt

import pytest

from starloom.operators.outliers import unusual_rows

SCHEMA = "id int, account string, amount double, user string, weekend boolean"


@pytest.fixture(scope="module")
def scored(spark):
    # Made-up postings: one account with steady amounts, one user and no weekend work.
    rows = [(k, "A", 100.0 + k % 40, "ann", False) for k in range(300)]
    rows += [(k, "B", 10.0 ** (k % 5), f"user{k % 30}", k % 3 == 0) for k in range(1000, 1300)]
    rows += [(k, None, 5.0, None, None) for k in range(2000, 2030)]
    rows += [(1, "C", 1.0, "eve", True), (2, "C", 1e9, "bob", False)]
    rows += [(9001, "A", 90000.0, "ann", False), (9002, "A", 110.0, "bob", False),
             (9003, "A", 110.0, "ann", True), (9004, "A", None, "ann", False)]
    out = unusual_rows(spark.createDataFrame(rows, SCHEMA), "account", "amount", ["user", "weekend"])
    got = out.collect()
    assert len(got) == len(rows)
    return got


def test_each_signal_flags_alone(scored):
    assert {r["id"]: r["reason"] for r in scored if r["score"] >= 1} == {
        9001: "amount", 9002: "user", 9003: "weekend"}


def test_missing_values_score_nothing(scored):
    assert all(r["score"] == 0 for r in scored if r["account"] is None)
    assert [r["amount_score"] for r in scored if r["id"] == 9004] == [0.0]


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert unusual_rows(empty, "account", "amount", ["user"]).collect() == []


def test_ledger_lines_are_mostly_ordinary(spark, sf001):
    from starloom.plans.profile import unusual_posting_detection
    flagged, total = unusual_posting_detection(spark, sf001).selectExpr("count_if(flagged)", "count(*)").first()
    assert total > 1000 and flagged < 0.02 * total


def test_dates_are_not_needed_in_rows(spark):
    # Made-up row with a column the scoring doesn't know.
    df = spark.createDataFrame([("A", 1.0, "ann", dt.date(2026, 1, 1))], "account string, amount double, user string, day date")
    assert unusual_rows(df, "account", "amount", ["user"]).first()["day"] == dt.date(2026, 1, 1)
