"""Line lifecycles, late accounts, access rules and budget texts on small made-up rows."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.operators.access import policy_violations
from starloom.operators.prepare import parse_amount_text
from starloom.plans.lifecycle import JournalLifecycleLoader
from starloom.plans.repairs import repair_fact

LINES = ("record_id bigint, batch_no int, extracted_at timestamp_ntz, journal_id bigint, line_no int, company_code string, amount decimal(18,2), "
         "status string, modified_at timestamp_ntz")


def _state(record, batch, journal, status, day, amount=1):
    return (record, batch, datetime(2025, batch, 1), journal, 1, "1000", Decimal(amount), status, datetime(2025, 1, day))


def test_milestones_never_move(spark, tmp_path):
    rows = [_state(1, 1, 10, "PENDING", 1), _state(2, 1, 11, "POSTED", 2), _state(3, 1, 11, "POSTED", 3),
            _state(4, 2, 10, "PENDING", 4), _state(5, 3, 10, "POSTED", 5), _state(6, 4, 10, "REVERSED", 9, 2), _state(7, 5, 10, "POSTED", 12)]
    for count in (4, 7, 7):
        loaded = JournalLifecycleLoader(spark, spark.createDataFrame(rows[:count], LINES), str(tmp_path)).run()
    at_once = JournalLifecycleLoader(spark, spark.createDataFrame(rows, LINES), str(tmp_path / "other")).run()
    found = {r.journal_id: tuple(r)[3:] for r in loaded.collect()}
    assert found == {r.journal_id: tuple(r)[3:] for r in at_once.collect()}
    day = lambda d: datetime(2025, 1, d)
    assert found[10] == (Decimal(1), "POSTED", day(1), day(5), day(9), 3, 4)
    assert found[11] == (Decimal(1), "POSTED", None, day(3), None, 0, None)


def test_late_accounts_are_found_once(spark, tmp_path):
    fact = spark.createDataFrame([(1, 1, "a", date(2025, 1, 1), -1), (2, 1, "a", date(2025, 3, 1), 7), (3, 1, "b", date(2025, 1, 1), -1),
                                  (4, 1, None, date(2025, 1, 1), -1)], "journal_id long, line_no int, gl_string string, posting_date date, account_key long")
    accounts = spark.createDataFrame([(-1, "unknown", datetime(1900, 1, 1)), (7, "a", datetime(2025, 2, 1)), (9, "a", datetime(2025, 5, 1))],
                                     "account_key long, gl_string string, effective_start_datetime timestamp_ntz")
    repaired = repair_fact(fact, accounts, str(tmp_path / "fact"))
    assert [tuple(r) for r in repaired.collect()] == [(1, 1, "a", date(2025, 1, 1), 7, datetime(2025, 2, 1))]
    published = spark.read.parquet(str(tmp_path / "fact"))
    assert {r.journal_id: r.account_key for r in published.collect()} == {1: 7, 2: 7, 3: -1, 4: -1}
    assert repair_fact(published, accounts, str(tmp_path / "again")).isEmpty()


def test_a_denial_cancels_a_grant(spark):
    principals = spark.createDataFrame([("d", 5, "ann", "S"), ("d", 6, "bob", "U"), ("d", 7, "writers", "R"), ("d", 1, "dbo", "S")],
                                       "db_name string, principal_id int, name string, type string")
    what = ("OBJECT_OR_COLUMN", 1, 0)
    permissions = spark.createDataFrame([("d", 5, "G", "SELECT", *what), ("d", 5, "W", "SELECT", *what), ("d", 7, "G", "INSERT", *what), ("d", 1, "G", "INSERT", *what)],
                                        "db_name string, grantee_principal_id int, state string, permission_name string, class_desc string, major_id int, minor_id int")
    effective = spark.createDataFrame([("d", 5, "G", "INSERT", *what, 1), ("d", 5, "W", "INSERT", *what, 2), ("d", 6, "G", "INSERT", *what, 1),
                                       ("d", 6, "D", "INSERT", *what, 0), ("d", 7, "G", "INSERT", *what, 0)],
                                      "db_name string, principal_id int, state string, permission_name string, class_desc string, major_id int, minor_id int, via int")
    found = policy_violations(permissions, principals, effective).collect()
    assert sorted((r.principal_name, r.rule, r.permission_name, r.via) for r in found) == [
        ("ann", "direct_write", "INSERT", 1), ("ann", "individual_grant", "SELECT", 0)]


def test_budget_texts_are_rounded_once_and_never_fail(spark):
    texts = {"12345678901234567": (None, True), "0.0049999999999999999999": (Decimal("0.00"), False), "-0.005": (Decimal("-0.01"), False),
             "1,250.50": (Decimal("1250.50"), False), "n/a": (None, False), "9" * 60: (None, True), "x": (None, True)}
    amount, malformed = parse_amount_text(F.col("text"))
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", amount.alias("amount"), malformed.alias("bad")).collect()
    assert {r.text: (r.amount, r.bad) for r in rows} == texts
