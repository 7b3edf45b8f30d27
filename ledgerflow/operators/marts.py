"""The star schema: transaction fact, category / counterparty / calendar
dimensions and the monthly reports.

Design notes for scale:

* The fact derives both foreign keys by hashing names, so it needs no join
  and no shuffle: it is a projection of the classified rows.
* Every report aggregates before it joins.  Monthly reports group by a
  handful of month keys with map-side partial aggregation, so the shuffle
  carries one partial row per month per task, whatever the data size.
* The category report sums the fact per (month, category_id) first and only
  then attaches names from ``dim_category``; the join sees months x
  categories rows, not fact rows.
* The calendar is generated from one aggregate of the booking dates; no
  value is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import day_of_week_sunday0, year_month
from ledgerflow.functions.keys import surrogate_key
from ledgerflow.operators.transactions import FLAG_COLUMNS
from ledgerflow.profile import NULL_KEY_PART

FACT_COLUMNS: tuple[str, ...] = (
    "transaction_id",
    "booking_date",
    "transaction_date",
    "category_id",
    "counterparty_id",
    "amount",
    "currency",
    "direction",
    "transaction_type",
    *FLAG_COLUMNS,
)

MART_NAMES: tuple[str, ...] = (
    "dim_date",
    "dim_category",
    "dim_counterparty",
    "fct_transactions",
    "fct_monthly_spending",
    "fct_monthly_saving",
    "fct_category_monthly_spending",
)


def name_key(col: Column) -> Column:
    """Dimension key of a name: MD5 of the name, NULL hashed as the sentinel."""
    return surrogate_key(col, null_part=NULL_KEY_PART)


def fct_transactions(classified: DataFrame) -> DataFrame:
    """Fact table: one row per classified row with hashed category and
    counterparty keys (a NULL name gets the sentinel's key, which no
    dimension row carries)."""
    return classified.select(
        "transaction_id",
        "booking_date",
        "transaction_date",
        name_key(F.col("final_category")).alias("category_id"),
        name_key(F.col("final_counterparty_name")).alias("counterparty_id"),
        "amount",
        "currency",
        "direction",
        "transaction_type",
        *FLAG_COLUMNS,
    )


def dim_category(classified: DataFrame) -> DataFrame:
    """One row per exact final category: key, row count, first and last
    non-NULL booking date."""
    return classified.groupBy(F.col("final_category").alias("category_name")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.min("booking_date").alias("first_seen_date"),
        F.max("booking_date").alias("last_seen_date"),
    ).select(
        name_key(F.col("category_name")).alias("category_id"),
        "category_name",
        "transaction_count",
        "first_seen_date",
        "last_seen_date",
    )


def dim_counterparty(classified: DataFrame) -> DataFrame:
    """One row per exact non-NULL counterparty name ('' included): key, first
    and last non-NULL booking date."""
    return (
        classified.where(F.col("final_counterparty_name").isNotNull())
        .groupBy(F.col("final_counterparty_name").alias("counterparty_name"))
        .agg(
            F.min("booking_date").alias("first_seen_date"),
            F.max("booking_date").alias("last_seen_date"),
        )
        .select(
            name_key(F.col("counterparty_name")).alias("counterparty_id"),
            "counterparty_name",
            "first_seen_date",
            "last_seen_date",
        )
    )


def booking_date_bounds(classified: DataFrame) -> DataFrame:
    """Exactly one row: the earliest and latest non-NULL booking date."""
    return classified.agg(
        F.min("booking_date").alias("first_booking_date"),
        F.max("booking_date").alias("last_booking_date"),
    )


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day between the bounds, both included; none when either
    bound is NULL.  The calendar covers the years 1 to 9999, so rows dated beyond them
    (statement cells with such dates are refused) can't blow it up."""
    first = F.greatest("first_booking_date", F.lit("0001-01-01").cast("date"))
    last = F.least("last_booking_date", F.lit("9999-12-31").cast("date"))
    within = bounds.where("first_booking_date IS NOT NULL AND last_booking_date IS NOT NULL").where(first <= last)
    return within.select(F.explode(F.sequence(first, last)).alias("date_day"))


def calendar_attributes(d: Column) -> list[Column]:
    """Calendar year, quarter and month of a day, ISO week (so 2021-01-03 is
    year 2021, week 53), Sunday = 0 weekday, weekend flag, month start, Monday week
    start and 'yyyy-MM'."""
    dow = day_of_week_sunday0(d)
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
        F.trunc(d, "month").alias("month_start_date"),
        F.trunc(d, "week").alias("week_start_date"),
        year_month(d).alias("year_month"),
    ]


def dim_date(spine: DataFrame) -> DataFrame:
    """Each day with its calendar attributes."""
    return spine.select("date_day", *calendar_attributes(F.col("date_day")))


def dashboard_rows(classified: DataFrame) -> DataFrame:
    """Each transaction of the fact with its calendar attributes and names.

    The calendar holds every booking date, and the dimensions hold every name under a
    key made from it, so looking them up gives what the row itself has: a
    projection takes the place of three joins."""
    return classified.select(
        "transaction_id",
        "booking_date",
        *calendar_attributes(F.col("booking_date")),
        F.col("final_category").alias("category_name"),
        F.col("final_counterparty_name").alias("counterparty_name"),
        "transaction_type",
        "direction",
        "amount",
        "currency",
        "is_expense",
        "is_income",
        "is_transfer",
    ).drop("day_of_month", "month_start_date", "week_start_date")


def _booking_month(df: DataFrame) -> list[Column]:
    d = F.col("booking_date")
    return [
        F.year(d).alias("spent_year"),
        F.month(d).alias("spent_month"),
        year_month(d).alias("year_month"),
    ]


def expenses(fact: DataFrame) -> DataFrame:
    """Fact rows flagged as expenses."""
    return fact.where(F.col("is_expense"))


def presence_counts(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """For each column, the rows a not-NULL filter on it keeps (one pass)."""
    agg = df.agg(*[F.count(F.col(c)).alias(c) for c in columns])
    return agg.unpivot([], list(columns), "column_name", "rows").select(
        "column_name", F.col("rows").cast("bigint").alias("rows")
    )


def fct_monthly_spending(fact: DataFrame) -> DataFrame:
    """Sum of expense amounts per booking month; NULL booking dates form one
    NULL month.  Months without expenses are absent."""
    return (
        expenses(fact)
        .groupBy(*_booking_month(fact))
        .agg(F.sum("amount").cast("bigint").alias("total_spent"))
    )


def fct_monthly_saving(fact: DataFrame) -> DataFrame:
    """Per booking month with any row: spending, income and saving (income
    minus spending).  Transfers count in neither."""
    amount = F.col("amount").cast("bigint")
    return (
        fact.groupBy(*_booking_month(fact))
        .agg(
            F.sum(F.when(F.col("is_expense"), amount).otherwise(F.lit(0).cast("bigint"))).alias(
                "total_spent"
            ),
            F.sum(F.when(F.col("is_income"), amount).otherwise(F.lit(0).cast("bigint"))).alias(
                "total_income"
            ),
        )
        .withColumn("total_saving", F.col("total_income") - F.col("total_spent"))
    )


def join_category(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Left join of fact rows to the category dimension (many to one)."""
    return fact.join(
        categories.select("category_id", "category_name"), "category_id", "left"
    ).select("transaction_id", "booking_date", "category_id", "category_name", "amount", "is_expense")


def fct_category_monthly_spending(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Sum of expense amounts per booking month and category name.

    Aggregates per (month, category_id) first and attaches names after, so
    the join sees one row per month and category."""
    per_key = (
        fact.where(F.col("is_expense"))
        .groupBy(*_booking_month(fact), "category_id")
        .agg(F.sum("amount").cast("bigint").alias("total_spent"))
    )
    return per_key.join(
        categories.select("category_id", "category_name"), "category_id", "left"
    ).select("spent_year", "spent_month", "year_month", "category_name", "total_spent")
