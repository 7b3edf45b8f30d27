"""Data-quality gates over staged and classified transactions.

A check counts violations and passes when the count is 0.  NULL passes the
uniqueness, accepted-values and expression checks, which is why each is
paired with a not-NULL check.  Uniqueness and accepted-values checks count
distinct offending values; the others count rows.

Plan shape: classification is a projection of the staged rows that keeps
every row and every staged column the checks read, so all row-level checks
of both layers are evaluated in **one** aggregate over the classified rows
(partial aggregation per task, one row shuffled per task).  Key uniqueness
needs one shuffle of the key column, and because both layers carry the same
keys row for row, one count serves both layers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.profile import DEFAULT_PROFILE, StatementProfile

STAGED = "staged"
CLASSIFIED = "classified"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Check:
    layer: str
    name: str
    kind: str  # "rows", "distinct" (accepted values) or "unique"
    column: str | None = None


def _checks(profile: StatementProfile) -> tuple[Check, ...]:
    return (
        Check(STAGED, "stg_unique_transaction_id", "unique", "transaction_id"),
        Check(STAGED, "stg_not_null_transaction_id", "rows", "transaction_id"),
        Check(STAGED, "stg_not_null_amount", "rows", "amount"),
        Check(STAGED, "stg_amount_positive", "rows", "amount"),
        Check(STAGED, "stg_not_null_transaction_date", "rows", "transaction_date"),
        Check(STAGED, "stg_not_null_direction", "rows", "direction"),
        Check(STAGED, "stg_direction_in_out", "rows", "direction"),
        Check(STAGED, "stg_not_null_currency", "rows", "currency"),
        Check(STAGED, "stg_currency_huf", "rows", "currency"),
        Check(CLASSIFIED, "int_unique_transaction_id", "unique", "transaction_id"),
        Check(CLASSIFIED, "int_not_null_transaction_id", "rows", "transaction_id"),
        Check(CLASSIFIED, "int_not_null_transaction_date", "rows", "transaction_date"),
        Check(CLASSIFIED, "int_not_null_amount", "rows", "amount"),
        Check(CLASSIFIED, "int_not_null_direction", "rows", "direction"),
        Check(CLASSIFIED, "int_accepted_direction", "distinct", "direction"),
        Check(CLASSIFIED, "int_has_direction", "rows"),
        Check(CLASSIFIED, "int_one_direction", "rows"),
        Check(CLASSIFIED, "int_transfer_exclusive", "rows"),
    )


CHECKS = _checks(DEFAULT_PROFILE)
ACCEPTED_DIRECTIONS = ("IN", "OUT")


def _violation(check: Check, profile: StatementProfile) -> Column:
    """Row predicate that is true exactly for a violating row."""
    c = F.col(check.column) if check.column else None
    name = check.name
    if "not_null" in name:
        return c.isNull()
    if name.endswith("amount_positive"):
        return F.coalesce(c <= 0, F.lit(False))
    if name.endswith("direction_in_out"):
        return F.coalesce(~c.isin(*ACCEPTED_DIRECTIONS), F.lit(False))
    if name.endswith("currency_huf"):
        return F.coalesce(c != F.lit(profile.home_currency), F.lit(False))
    if name.endswith("has_direction"):
        return ~F.col("is_inflow") & ~F.col("is_outflow")
    if name.endswith("one_direction"):
        return F.col("is_inflow") & F.col("is_outflow")
    if name.endswith("transfer_exclusive"):
        return F.col("is_transfer") & (F.col("is_expense") | F.col("is_income"))
    raise ValueError(f"no predicate for {name}")


def unaccepted_direction() -> Column:
    return F.when(~F.col("direction").isin(*ACCEPTED_DIRECTIONS), F.col("direction"))


def duplicate_keys(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Non-NULL key values carried by two or more rows, with their row count."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def duplicate_key_count(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """One row: how many non-NULL key values occur more than once.

    Counting needs only key equality, so the 32-character hex digest is
    shuffled as its 16-byte binary form (one-to-one), halving the largest
    shuffle of a refresh."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.unhex(key).alias("_k"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def row_check_counts(classified: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row holding the violation count of every non-uniqueness check of
    both layers, computed in a single pass."""
    aggs = []
    for check in _checks(profile):
        if check.kind == "rows":
            aggs.append(F.count_if(_violation(check, profile)).alias(check.name))
        elif check.kind == "distinct":
            aggs.append(F.count_distinct(unaccepted_direction()).alias(check.name))
    return classified.agg(*aggs)


def check_counts(classified: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> dict[str, int]:
    """Violation counts of all eighteen checks, as plain numbers (two small
    actions: the fused row checks and the duplicate-key count)."""
    row = row_check_counts(classified, profile).first().asDict()
    dup = int(duplicate_key_count(classified).first()["failures"])
    counts = {}
    for check in _checks(profile):
        counts[check.name] = dup if check.kind == "unique" else int(row[check.name])
    return counts


def report_rows(counts: dict[str, int], layers: tuple[str, ...], profile: StatementProfile = DEFAULT_PROFILE):
    return [
        (c.layer, c.name, int(counts[c.name]), int(counts[c.name]) == 0)
        for c in _checks(profile)
        if c.layer in layers
    ]


def quality_report(classified: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> DataFrame:
    """All eighteen checks as a lazy DataFrame (layer, check_name, failures,
    passed): the fused row checks unpivoted, plus the uniqueness count for
    each layer."""
    checks = _checks(profile)
    row_names = [c.name for c in checks if c.kind != "unique"]
    rows = row_check_counts(classified, profile).unpivot(
        [], row_names, "check_name", "failures"
    )
    dup = duplicate_key_count(classified)
    uniq = dup.select(
        F.explode(
            F.array(*[F.lit(c.name) for c in checks if c.kind == "unique"])
        ).alias("check_name"),
        "failures",
    )
    layer = F.when(F.col("check_name").startswith("stg_"), F.lit(STAGED)).otherwise(F.lit(CLASSIFIED))
    return (
        rows.unionByName(uniq)
        .select(
            layer.alias("layer"),
            "check_name",
            F.col("failures").cast("bigint").alias("failures"),
            (F.col("failures") == 0).alias("passed"),
        )
    )


def report_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def null_counts(staged: DataFrame, classified: DataFrame) -> DataFrame:
    """Rows with NULL per gated column, per layer (nine rows)."""
    names = [c for c in CHECKS if "not_null" in c.name]
    agg = classified.agg(*[F.count_if(F.col(c.column).isNull()).alias(c.name) for c in names])
    return agg.unpivot([], [c.name for c in names], "check_name", "failures").select(
        F.when(F.col("check_name").startswith("stg_"), F.lit(STAGED))
        .otherwise(F.lit(CLASSIFIED))
        .alias("layer"),
        F.regexp_extract("check_name", r"not_null_(.*)$", 1).alias("column_name"),
        F.col("failures").cast("bigint").alias("failures"),
    )


def expression_counts(staged: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> DataFrame:
    """Staged rows breaking each row-level rule (three rows)."""
    rules = {
        "amount_positive": F.coalesce(F.col("amount") <= 0, F.lit(False)),
        "direction_in_out": F.coalesce(~F.col("direction").isin(*ACCEPTED_DIRECTIONS), F.lit(False)),
        "currency_huf": F.coalesce(F.col("currency") != F.lit(profile.home_currency), F.lit(False)),
    }
    agg = staged.agg(*[F.count_if(v).alias(k) for k, v in rules.items()])
    return agg.unpivot([], list(rules), "check_name", "failures").select(
        "check_name", F.col("failures").cast("bigint").alias("failures")
    )


def flag_violations(classified: DataFrame, check_name: str) -> DataFrame:
    """Classified rows failing one of the three flag checks, with key,
    direction and flags."""
    check = next(c for c in CHECKS if c.name == check_name)
    return classified.where(_violation(check, DEFAULT_PROFILE)).select(
        "transaction_id",
        "direction",
        "is_outflow",
        "is_inflow",
        "is_expense",
        "is_income",
        "is_transfer",
    )


def accepted_value_violations(classified: DataFrame) -> DataFrame:
    """Distinct non-NULL directions other than IN and OUT, with row counts."""
    return (
        classified.where(unaccepted_direction().isNotNull())
        .groupBy("direction")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """One pass: per column its type name, non-NULL count and the row count."""
    cols = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(c)).alias(c) for c in cols],
    )
    types = F.create_map(
        *[x for c in cols for x in (F.lit(c), F.lit(df.schema[c].dataType.simpleString()))]
    )
    return agg.unpivot(["__rows"], cols, "column_name", "non_null").select(
        "column_name",
        types[F.col("column_name")].alias("data_type"),
        F.col("non_null").cast("bigint").alias("non_null"),
        F.col("__rows").cast("bigint").alias("rows"),
    )


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in the order of all columns: Spark tables have no
    row order, so a deterministic preview needs an explicit one."""
    return df.orderBy(*df.columns).limit(n)
