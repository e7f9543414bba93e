"""Held files and rejected rows never reach the dimension, the fact or the mart."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from starloom.plans.refresh import LedgerRefresh, as_of_batch, balance_history
from starloom.plans.reports import balance_mart, classify
from starloom.sources.tables import read_table


@pytest.fixture()
def tables(spark, odd_dir):
    """Made-up deliveries: f1 and f2 are in order, bad was changed on its way, and nobody announced lost."""
    def build(name, rows):
        schema = read_table(spark, odd_dir, name).schema
        return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)

    def account(record, batch, file, gl, kind, budget=None):
        return {"record_id": record, "batch_no": batch, "source_file": file, "gl_string": gl, "account_type": kind, "rollup_group": "G", "budget_text": budget,
                "extracted_at": datetime(2025, batch, 1), "company_code": "1000"}

    def line(record, batch, file, journal, amount, currency="usd "):
        return {"record_id": record, "batch_no": batch, "source_file": file, "journal_id": journal, "line_no": 1, "gl_string": "1000-2000-300",
                "amount": amount and Decimal(amount), "currency": currency, "posting_date": date(2025, 3, 9), "extracted_at": datetime(2025, batch, 1),
                "modified_at": datetime(2025, batch, 1), "company_code": "1000", "source_system": "GL", "status": "POSTED"}

    def drop(number, file, declared):
        return {"drop_id": number, "file_name": file, "partner": "p", "arrived_at": datetime(2025, 1, number), "byte_count": 1, "sha256_hex": f"{number}", "declared_sha256": declared}

    accounts = [account(1, 1, "f1", "1000-2000-300", "asset"), account(2, 2, "f2", "1000-2000-300", "income"), account(3, 2, "f2", "1000-2000-301", "income", "much"),
                account(4, 2, "bad", "1000-2000-302", "income")]
    lines = [line(1, 1, "f1", 10, "5.00"), line(1, 1, "f1", 10, "5.00"), line(2, 1, "f1", 11, None), line(3, 2, "f2", 10, "7.00"), line(4, 2, "bad", 12, "100.00"),
             line(5, 2, "lost", 10, "9.00"), line(6, 3, "f2", 13, "1.00", "dollars"), line(7, 2, "f2", 14, "0.50")]
    drops = [drop(1, "f1", "1"), drop(2, "f2", None), drop(3, "bad", "other")]
    return build("account_extracts", accounts), build("journal_lines", lines), build("file_drops", drops)


def test_only_checked_rows_are_loaded(spark, tables, tmp_path):
    refresh = LedgerRefresh(spark, str(tmp_path))
    committed = sorted(map(tuple, refresh.run(*tables).collect()))
    assert committed == [(1, 0, 0, 1, 1, 0, 2, 1, Decimal("5.00")), (2, 2, 3, 1, 1, 1, 3, 2, Decimal("7.50")), (3, 0, 0, 1, 0, 0, 3, 2, Decimal("7.50"))]
    mart = lambda batch: [tuple(r) for r in spark.read.parquet(f"{tmp_path}/gl_balance_mart/batch={batch}").select("account_type", "currency", "net_amount").collect()]
    assert mart(1) == [("asset", "USD", Decimal("5.00"))]
    assert mart(2) == [("income", "USD", Decimal("7.50"))]
    held = {(r.source_file, r.held) for r in spark.read.parquet(f"{tmp_path}/held_files/journal_lines").collect()}
    assert held == {("bad", "tampered"), ("lost", "not listed")}


def test_balances_of_every_batch_come_from_one_pass_over_the_fact(spark, tmp_path):
    """Each batch's mart equals the lines of that batch, classified one by one."""
    day = lambda month, number=1: datetime(2025, month, number)
    end = datetime(9999, 12, 31)
    versions = [("a", "asset", day(1), day(3), False, 1, 3), ("a", "income", day(3), day(4), False, 3, 4), ("a", "asset", day(4), end, True, 4, None), ("b", "unknown", day(2), end, True, 2, None)]
    accounts = spark.createDataFrame([(k, *v[:2], "G", *v[2:]) for k, v in enumerate(versions)], "account_key long, gl_string string, account_type string, rollup_group string, "
                                     "effective_start_datetime timestamp_ntz, effective_end_datetime timestamp_ntz, is_current boolean, batch_no int, until_batch int")
    spans = [(1, None), (1, 3), (2, None), (2, 4), (4, None)]
    dates = [date(2024, 12, 31), date(2025, 1, 1), date(2025, 2, 28), date(2025, 3, 1), date(2025, 4, 1), date(2025, 5, 9)]
    lines = [(gl, posted, "1000", "USD", Decimal((k * k + 1) * (-1) ** k), *span) for k, (gl, posted, span) in enumerate(product("abc", dates, spans))]
    fact = spark.createDataFrame(lines, "gl_string string, posting_date date, company_code string, currency string, amount decimal(18,2), batch_no int, until_batch int")
    balances = balance_history(accounts, fact).cache()
    refresh = LedgerRefresh(spark, str(tmp_path))
    for batch in range(1, 5):
        known = accounts.where(F.col("batch_no") <= batch).withColumn(
            "effective_end_datetime", F.when(F.col("until_batch") <= batch, F.col("effective_end_datetime")).otherwise(F.lit(end)))
        plain = balance_mart(classify(as_of_batch(fact, batch), known, F.col("posting_date").cast("timestamp_ntz")))
        found, net = refresh.publish_mart(batch, balances)
        mart = spark.read.parquet(f"{tmp_path}/gl_balance_mart/batch={batch}").select(*plain.columns)
        assert sorted(map(str, mart.collect())) == sorted(map(str, plain.collect()))
        assert found == as_of_batch(fact, batch).count()
