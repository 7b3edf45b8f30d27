"""Reports over classified transactions and the marts.

All reports aggregate with built-in functions (partial aggregation before
the shuffle).  Where a report joins, it joins aggregates, never raw rows:
the weekday report sums per booking day before attaching the calendar, the
share report joins two month-level tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_index, year_month


def _sum_if(cond: Column, value: str = "amount") -> Column:
    return F.sum(F.when(cond, F.col(value).cast("bigint")).otherwise(F.lit(0).cast("bigint")))


def counterparty_monthly_spending(classified: DataFrame) -> DataFrame:
    """Expense total and row count per booking month and exact counterparty
    name (NULL names and NULL months form their own groups)."""
    return (
        classified.where(F.col("is_expense"))
        .groupBy(
            year_month(F.col("booking_date")).alias("year_month"),
            F.col("final_counterparty_name").alias("counterparty_name"),
        )
        .agg(
            F.sum("amount").cast("bigint").alias("total_spent"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def top_counterparties_monthly(per_month: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-spending names of each month (ties by name).

    ``row_number() <= k`` lets Spark insert a partial per-task top-k before
    the shuffle, so each month's final sort sees at most k rows per task."""
    w = Window.partitionBy("year_month").orderBy(F.desc("total_spent"), F.asc("counterparty_name"))
    return (
        per_month.where(F.col("year_month").isNotNull() & F.col("counterparty_name").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year_month", F.col("rank").cast("int").alias("rank"), "counterparty_name", "total_spent")
    )


def weekday_spending(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expense rows and total per weekday of the booking date, via the
    calendar dimension.  Sums per booking day first; the join then sees one
    row per day."""
    per_day = (
        fact.where(F.col("is_expense") & F.col("booking_date").isNotNull())
        .groupBy("booking_date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("amount").cast("bigint")).alias("spent"))
    )
    days = calendar.select(F.col("date_day").alias("booking_date"), "day_of_week", "is_weekend")
    return (
        per_day.join(days, "booking_date")
        .groupBy("day_of_week", "is_weekend")
        .agg(F.sum("rows").cast("bigint").alias("rows"), F.sum("spent").cast("bigint").alias("total_spent"))
    )


def cumulative_saving(monthly_saving: DataFrame) -> DataFrame:
    """Running total of saving over the months with a booking date, in
    calendar order.  The input holds one row per month, so the single
    ordered window runs over a few hundred rows however large the data."""
    w = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly_saving.where(F.col("year_month").isNotNull())
        .select("year_month", "total_saving")
        .withColumn("cumulative_saving", F.sum("total_saving").over(w).cast("bigint"))
    )


def transfer_flows_monthly(classified: DataFrame) -> DataFrame:
    """Savings-pot transfers per booking month: money in (OUT), money out
    (IN), the net and the transfer count (any direction)."""
    return (
        classified.where(F.col("is_transfer"))
        .groupBy(year_month(F.col("booking_date")).alias("year_month"))
        .agg(
            _sum_if(F.col("direction") == "OUT").alias("to_savings"),
            _sum_if(F.col("direction") == "IN").alias("from_savings"),
            F.count(F.lit(1)).alias("rows"),
        )
        .select(
            "year_month",
            "to_savings",
            "from_savings",
            (F.col("to_savings") - F.col("from_savings")).alias("net_to_savings"),
            "rows",
        )
    )


def late_booking_report(classified: DataFrame) -> DataFrame:
    """Per transaction month: rows, rows booked in a later month, rows not
    booked, and the longest booking delay in days."""
    later = month_index(F.col("booking_date")) > month_index(F.col("transaction_date"))
    return classified.groupBy(year_month(F.col("transaction_date")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(later, F.lit(False))).alias("booked_later"),
        F.count_if(F.col("booking_date").isNull()).alias("booking_null"),
        F.max(F.date_diff("booking_date", "transaction_date")).cast("int").alias("max_lag_days"),
    )


def currency_mix_report(staged: DataFrame) -> DataFrame:
    """Row count and amount total per account and (upper-cased) currency."""
    return staged.groupBy("account_number", "currency").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").cast("bigint").alias("total_amount")
    )


def monthly_saving_by_account(classified: DataFrame) -> DataFrame:
    """Spending, income and saving per own account and booking month."""
    return (
        classified.groupBy("account_number", year_month(F.col("booking_date")).alias("year_month"))
        .agg(_sum_if(F.col("is_expense")).alias("total_spent"), _sum_if(F.col("is_income")).alias("total_income"))
        .withColumn("total_saving", F.col("total_income") - F.col("total_spent"))
    )


def account_activity_summary(classified: DataFrame) -> DataFrame:
    """One line per own account: activity span, distinct counterparties,
    totals spent and earned, number of transfers."""
    return classified.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.count_distinct("final_counterparty_name").alias("counterparties"),
        _sum_if(F.col("is_expense")).alias("total_spent"),
        _sum_if(F.col("is_income")).alias("total_income"),
        F.count_if(F.col("is_transfer")).alias("transfers"),
    )


def category_share_monthly(category_monthly: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each category's share of its month's spending (NULL when the month's
    total is 0)."""
    totals = monthly.where(F.col("year_month").isNotNull()).select(
        "year_month", F.col("total_spent").alias("_month_total")
    )
    return (
        category_monthly.where(F.col("year_month").isNotNull())
        .join(totals, "year_month", "left")
        .select(
            "year_month",
            "category_name",
            "total_spent",
            F.when(F.col("_month_total") != 0, F.col("total_spent") / F.col("_month_total"))
            .cast("double")
            .alias("share"),
        )
    )


def reload_report(staged: DataFrame) -> DataFrame:
    """Keys loaded more than once, with the files and load times that
    brought them.

    Two aggregation levels: rows are first counted per key *and* file, so a
    key carried by a large share of all rows is spread over the shuffle by
    file and collapses map-side; the per-key step then sees one row per
    distinct file of the key, exactly what its output array holds."""
    per_file = (
        staged.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id", "source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
    )
    return (
        per_file.groupBy("transaction_id")
        .agg(
            F.sum("rows").alias("rows"),
            F.array_sort(F.collect_list("source_file")).alias("source_files"),
            F.min("first_ingested_at").alias("first_ingested_at"),
            F.max("last_ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("rows") > 1)
    )


def statement_coverage(raw: DataFrame) -> DataFrame:
    """Each account's months with transactions, and those without any from its first
    month to the latest month of all accounts."""
    covered = raw.select("account_number", F.trunc("transactions_date", "month").alias("month")).distinct()
    latest = covered.agg(F.max("month")).scalar()
    by_account = covered.groupBy("account_number").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.sort_array(F.collect_set("month")).alias("months")
    )
    due = F.sequence("first", "latest", F.expr("INTERVAL 1 MONTH"))
    return by_account.withColumn("latest", latest).select(
        "account_number",
        year_month(F.col("first")).alias("first_month"),
        year_month(F.col("last")).alias("last_month"),
        F.size("months").alias("months_covered"),
        F.transform(F.array_except(due, "months"), year_month).alias("missing_months"),
    )
