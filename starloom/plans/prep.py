"""Preparation jobs: conforming, cleansing, hashing, standardizing, masking."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.hashing import change_hash, hmac_sha256_hex, natural_key_hash
from starloom.functions.text import GL_STRING_PATTERN, cleanse_text
from starloom.operators.dedupe import distinct_records
from starloom.operators.prepare import conform_table, first_reason, parse_amount_text
from starloom.operators.serve import publish
from starloom.plans.ledger import ACCOUNT_TYPE1, ACCOUNT_TYPE2
from starloom.session import store_rows, work_folder
from starloom.sources.tables import read_table

# Declared staging schema of journal lines.
JOURNAL_STAGE_SCHEMA = T.StructType([
    T.StructField("source_record_id", T.LongType()),
    T.StructField("journal_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("company_code", T.StringType()),
    T.StructField("gl_string", T.StringType()),
    T.StructField("posting_datetime", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("entered_by", T.StringType()),
    T.StructField("load_datetime", T.TimestampNTZType()),
    T.StructField("last_updated_datetime", T.TimestampNTZType()),
])

CURRENCY_PATTERN = r"^[A-Z]{3}\z"
MASK_SECRET_ENV = "STARLOOM_MASK_SECRET"


def conform_journal_lines(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Raw journal lines shaped to the declared staging schema, repeats kept.

    The table is written to ``path`` (default: a fresh folder) and read from there.
    """
    lines = read_table(spark, base_dir, "journal_lines")
    conformed = conform_table(
        lines, JOURNAL_STAGE_SCHEMA,
        sources={"source_record_id": F.col("record_id"),
                 "posting_datetime": F.col("posting_date").cast("timestamp_ntz")},
        defaults={"load_datetime": F.col("extracted_at"),
                  "last_updated_datetime": F.col("extracted_at")})
    return publish(conformed, path or work_folder(spark, "journal-stage"))


def _quarantined(rows: DataFrame, path: str | None) -> DataFrame:
    """Write the rejected rows with their reason to ``path``; returns all rows.

    The checked rows are stored, so that they are made once for both.
    """
    rows = store_rows(rows)
    publish(rows.where(F.col("reject_reason").isNotNull()),
            path or work_folder(rows.sparkSession, "quarantine"))
    return rows


def cleanse_account_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hyphens become ``00`` and missing text ``unknown`` in account attributes."""
    rows = distinct_records(read_table(spark, base_dir, "account_extracts"))
    return rows.select("record_id", "batch_no", "gl_string",
                       *[cleanse_text(F.col(c)).alias(c)
                         for c in ("account_name", "account_type", "rollup_group")])


def account_change_hashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type 1 and Type 2 change hashes per account row, escaped and plain."""
    rows = distinct_records(read_table(spark, base_dir, "account_extracts"))
    schema = rows.schema
    return rows.select(
        "record_id", "gl_string",
        change_hash(ACCOUNT_TYPE1, schema).alias("type1_hash"),
        change_hash(ACCOUNT_TYPE2, schema).alias("type2_hash"),
        change_hash(ACCOUNT_TYPE1, schema, escaped=False).alias("type1_plain"),
        change_hash(ACCOUNT_TYPE2, schema, escaped=False).alias("type2_plain"))


def journal_natural_key_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """One natural-key hash per journal line key."""
    keys = read_table(spark, base_dir, "journal_lines").select("journal_id", "line_no").distinct()
    return keys.select("journal_id", "line_no",
                       natural_key_hash(["journal_id", "line_no"]).alias("nk_hash"))


def check_account_rows(rows: DataFrame) -> DataFrame:
    """Add the parsed ``budget_amount`` and a ``reject_reason``, which clean rows lack."""
    amount, malformed = parse_amount_text(F.col("budget_text"))
    gl = F.col("gl_string")
    reason = first_reason((gl.isNull(), "null_gl_string"),
                          (~gl.rlike(GL_STRING_PATTERN), "bad_gl_string"),
                          (malformed, "bad_budget"))
    return rows.select("*", amount.alias("budget_amount"), reason.alias("reject_reason"))


def check_journal_rows(rows: DataFrame) -> DataFrame:
    """Clean the ``currency`` and add a ``reject_reason``, which clean rows lack."""
    currency = F.upper(F.trim(F.col("currency")))
    gl = F.col("gl_string")
    reason = first_reason((gl.isNull(), "null_gl_string"),
                          (~gl.rlike(GL_STRING_PATTERN), "bad_gl_string"),
                          (F.col("amount").isNull(), "null_amount"),
                          (F.coalesce(~currency.rlike(CURRENCY_PATTERN), F.lit(True)),
                           "bad_currency"))
    return rows.withColumns({"reject_reason": reason, "currency": currency})


def standardize_account_extracts(spark: SparkSession, base_dir: str,
                                 quarantine: str | None = None) -> DataFrame:
    """Accounts with parsed budgets and a reject reason for bad rows.

    Rejected rows are also written to ``quarantine`` (default: a fresh folder).
    """
    rows = distinct_records(read_table(spark, base_dir, "account_extracts"))
    return _quarantined(check_account_rows(rows).select(
        "record_id", "batch_no", "gl_string", "company_code", "account_name", "account_type",
        "rollup_group", "normal_side", "owner_email", "budget_amount", "reject_reason"), quarantine)


def standardize_journal_lines(spark: SparkSession, base_dir: str,
                              quarantine: str | None = None) -> DataFrame:
    """Journal lines with clean currency codes and a reject reason for bad rows.

    Rejected rows are also written to ``quarantine`` (default: a fresh folder).
    """
    rows = distinct_records(read_table(spark, base_dir, "journal_lines"))
    return _quarantined(check_journal_rows(rows).select(
        "record_id", "batch_no", "journal_id", "line_no", "company_code", "gl_string",
        "posting_date", "modified_at", "amount", "currency", "description",
        "status", "source_system", "entered_by", "reject_reason"), quarantine)


def run_secret(secret: str | None = None) -> str:
    """The masking secret: given, else from the environment, else a fresh one.

    It is only ever held in memory for the run.
    """
    return secret or os.environ.get(MASK_SECRET_ENV) or secrets.token_hex(32)


def mask_account_owners(spark: SparkSession, base_dir: str,
                        secret: str | None = None) -> DataFrame:
    """Account rows with owner addresses replaced by keyed, joinable tokens."""
    rows = distinct_records(read_table(spark, base_dir, "account_extracts"))
    email = F.lower(F.trim(F.col("owner_email")))
    token = F.when(email.isNotNull() & (email != ""), hmac_sha256_hex(email, run_secret(secret)))
    domain = F.when(email.contains("@"), F.substring_index(email, "@", -1))
    return rows.select("record_id", "batch_no", "gl_string", "account_name",
                       token.alias("owner_token"), domain.alias("owner_domain"))
