"""Learned suggestions: a category for uncategorised transactions and a
next-month spending forecast per account.  Both are built from grouped
aggregates, so training and scoring are ordinary distributed Spark jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_index


def _majority(train: DataFrame, key: str, label: str = "label") -> DataFrame:
    """Most frequent label per key value (ties by label), with its support."""
    counts = train.where(F.col(key).isNotNull()).groupBy(key, label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(key).orderBy(F.desc("n"), F.asc(label))
    return (
        counts.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(key, F.col(label).alias(f"by_{key}"))
    )


BACKOFF_KEYS: tuple[str, ...] = ("final_counterparty_name", "counterparty_account_id", "type_direction")


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "type_direction",
        F.concat_ws("|", F.coalesce("transaction_type", F.lit("")), F.coalesce("direction", F.lit(""))),
    )


def fit_category_model(train: DataFrame) -> dict[str, DataFrame]:
    """Backoff lookup model: the most frequent training label of the row's
    counterparty name, else of its counterparty account id, else of its
    transaction type and direction, else the overall most frequent label.
    ``train`` has a ``label`` column."""
    feats = _features(train)
    model = {k: _majority(feats, k) for k in BACKOFF_KEYS}
    overall = (
        feats.groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("label"))
        .limit(1)
        .select(F.col("label").alias("overall"))
    )
    model["overall"] = overall
    return model


def predict_category(model: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to ``rows`` from the backoff model.

    The lookups run over the distinct combinations of the features, so a name (or
    its absence) that very many rows share is looked up once per combination;
    the rows themselves are joined once, to the result."""
    features = _features(rows)
    known = features.select(*BACKOFF_KEYS).distinct()
    for key in BACKOFF_KEYS:
        known = known.join(model[key], key, "left")
    overall = model["overall"].scalar()
    pick: Column = F.coalesce(*[F.col(f"by_{k}") for k in BACKOFF_KEYS], overall)
    picked = known.select(*[F.col(k).alias(f"_{k}") for k in BACKOFF_KEYS], pick.alias("predicted_category"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in BACKOFF_KEYS]
    return features.join(picked, same, "left").drop("type_direction", *[f"_{k}" for k in BACKOFF_KEYS])


def holdout_mask(transaction_id: Column) -> Column:
    """Rows held out for evaluation: key ending in hex digit 'f'."""
    return transaction_id.endswith("f")


def forecast_monthly_spending(classified: DataFrame, window_months: int = 3) -> DataFrame:
    """Next month's spending per account: the mean of the account's expense
    totals over its last ``window_months`` calendar months up to its latest
    booking month (months without expenses count as 0). An account with a
    shorter history is averaged over the months it has.

    Works on one row per account and month; the per-account window is
    bounded by the account's months of history."""
    monthly = (
        classified.where(F.col("is_expense") & F.col("booking_date").isNotNull())
        .groupBy("account_number", month_index(F.col("booking_date")).alias("m"))
        .agg(F.sum(F.col("amount").cast("bigint")).alias("spent"))
    )
    last = Window.partitionBy("account_number")
    span = F.least(F.lit(window_months), F.max("m").over(last) - F.min("m").over(last) + 1)
    recent = monthly.select("*", F.max("m").over(last).alias("last_m"), span.alias("span")).where(
        F.col("m") > F.col("last_m") - window_months
    )
    per_account = recent.groupBy("account_number", "last_m", "span").agg(
        F.sum("spent").alias("recent_spent"), F.count(F.lit(1)).alias("months_with_spending")
    )
    nxt = F.col("last_m") + 1

    def label(m: Column) -> Column:
        return F.date_format(F.make_date(F.floor(m / 12).cast("int"), (m % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM")

    return per_account.select(
        "account_number",
        label(F.col("last_m")).alias("last_month"),
        label(nxt).alias("forecast_month"),
        F.round(F.col("recent_spent") / F.col("span")).cast("bigint").alias("forecast_spent"),
        F.col("months_with_spending").cast("int").alias("months_with_spending"),
    )
