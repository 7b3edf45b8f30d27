"""The scalar functions the layers use, applied to every raw row so each
can be inspected on real data: text, date, numeric and conditional
functions, and a deterministic preview of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import day_of_week_sunday0, year_month
from ledgerflow.functions.keys import key_text_of_time_sql, surrogate_key
from ledgerflow.functions.text import strip_white_space, trim_spaces
from ledgerflow.operators import quality as Q
from ledgerflow.operators.statements import direction_code
from ledgerflow.operators.transactions import transaction_key
from ledgerflow.profile import DEFAULT_PROFILE
from ledgerflow.session import prepare
from ledgerflow.sources.tables import ledger_raw


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return ledger_raw(spark, base_dir)


def string_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-casing, the two trims, the keyword test, key hashing and the
    base name of a path, per raw row."""
    return _raw(spark, base_dir).select(
        F.upper("direction").alias("direction_upper"),
        F.upper("currency").alias("currency_upper"),
        trim_spaces(F.col("counterparty_name")).alias("name_space_trimmed"),
        strip_white_space(F.col("counterparty_name")).alias("name_white_space_stripped"),
        F.col("description").contains(DEFAULT_PROFILE.transfer_keyword).alias("mentions_keyword"),
        F.col("description").like("%persely%").alias("like_keyword"),
        F.expr(key_text_of_time_sql("transactions_date")).alias("time_key_text"),
        transaction_key().alias("transaction_id"),
        surrogate_key(F.col("counterparty_name")).alias("counterparty_key"),
        F.substring_index(F.col("_source_file"), "/", -1).alias("source_base_name"),
    )


def date_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date parts, ISO week, Sunday-based weekday, period starts, month
    label, zone-less load time and the compact UTC stamp, per raw row."""
    d = F.col("booking_date")
    return _raw(spark, base_dir).select(
        F.to_date("transactions_date").alias("transaction_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("iso_week"),
        day_of_week_sunday0(d).alias("day_of_week"),
        F.trunc(d, "month").alias("month_start"),
        F.trunc(d, "week").alias("week_start"),
        year_month(d).alias("year_month"),
        F.col("_ingested_at").cast("timestamp_ntz").alias("ingested_at_utc"),
        F.date_format("_ingested_at", "yyyyMMdd'T'HHmmss'Z'").alias("ingested_stamp"),
    )


def numeric_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount parsing from text, rounding half away from zero, narrowing to
    int, absolute value and subtraction, per raw row."""
    amount_text = F.col("amount").cast("string")
    return _raw(spark, base_dir).select(
        amount_text.alias("amount_text"),
        amount_text.cast("decimal(38,10)").alias("amount_parsed"),
        (F.col("amount") / 2).cast("decimal(38,0)").alias("half_rounded"),
        F.col("amount").cast("int").alias("amount_int"),
        F.abs(-F.col("amount")).alias("amount_abs"),
        (F.col("amount").cast("bigint") - F.lit(1)).alias("amount_minus_one"),
    )


def conditional_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """COALESCE, CASE and IN, comparisons, null tests, the direction word
    lookup and NaN-to-NULL, per raw row."""
    df = _raw(spark, base_dir)
    return df.select(
        F.coalesce("spending_category", F.lit(DEFAULT_PROFILE.default_category)).alias("final_category"),
        F.when(F.dayofweek("booking_date").isin(1, 7), True).otherwise(False).alias("weekend"),
        (F.col("amount") > 0).alias("positive"),
        (F.col("direction").isin("IN", "OUT") & F.col("currency").isNotNull()).alias("known_direction"),
        (F.col("booking_date").isNull() | (F.col("currency") != DEFAULT_PROFILE.home_currency)).alias("needs_review"),
        direction_code(F.when(F.col("direction") == "IN", F.lit("Bejövő")).otherwise(F.lit("Kimenő"))).alias(
            "direction_round_trip"
        ),
        F.nanvl(F.col("amount").cast("double"), F.lit(None).cast("double")).alias("amount_or_null"),
    )


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five raw rows in the order of all columns."""
    return Q.preview_rows(_raw(spark, base_dir), 5)


# The first five raw rows in the order of all columns (NULLs first, as
# Spark sorts ascending).
PREVIEW_ROWS_SQL = """
SELECT * FROM ledger_raw
ORDER BY transactions_date NULLS FIRST, booking_date NULLS FIRST, transaction_type NULLS FIRST,
         direction NULLS FIRST, counterparty_name NULLS FIRST, counterparty_account_id NULLS FIRST,
         spending_category NULLS FIRST, description NULLS FIRST, account_name NULLS FIRST,
         account_number NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST,
         _source_file NULLS FIRST, _ingested_at NULLS FIRST
LIMIT 5
"""
