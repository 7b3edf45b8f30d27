"""Approximate answers with bounded error from Spark's built-in sketches:
HyperLogLog++ for distinct counts and the Greenwald-Khanna quantile summary
for percentiles.  Both merge partial sketches across tasks, so memory per
group is fixed whatever the group's size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.dates import year_month

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_counterparties(classified: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct counterparty names per booking month."""
    return (
        classified.where(F.col("booking_date").isNotNull() & F.col("final_counterparty_name").isNotNull())
        .groupBy(year_month(F.col("booking_date")).alias("year_month"))
        .agg(F.approx_count_distinct("final_counterparty_name", rsd).alias("counterparties"))
    )


def approx_amount_quantiles(fact: DataFrame, categories: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of expense amounts per
    category (each an amount that occurs), with the exact row count.
    Sketches are built per category key and names attached afterwards."""
    per_key = (
        fact.where(F.col("is_expense"))
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
    )
    return per_key.join(categories.select("category_id", "category_name"), "category_id").select(
        "category_name",
        "rows",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def top_counterparties(classified: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Heavy hitters: names carrying at least ``min_share`` of all named
    expense rows.  Counts are exact (a partially aggregated count per name)
    and the total is a scalar subquery, so there is no driver round trip and
    no cross join; exact counts satisfy any approximation bound."""
    rows = classified.where(F.col("is_expense") & F.col("final_counterparty_name").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    return (
        rows.groupBy(F.col("final_counterparty_name").alias("counterparty_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") >= F.lit(min_share) * total)
    )
