"""Behavioural patterns: recurring payments, unusual amounts, counterparty
names that belong together, and spelling variants of names."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from ledgerflow.functions.dates import month_index
from ledgerflow.functions.text import UNICODE_WHITE_SPACE
from ledgerflow.session import shared_root
from ledgerflow.sources.tables import broadcast_if_small, materialise


def _named_expenses(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("is_expense") & F.col("final_counterparty_name").isNotNull())


def recurring_payments(classified: DataFrame, min_streak: int = 3) -> DataFrame:
    """Account / counterparty pairs paid in at least ``min_streak``
    consecutive booking months.

    Gaps and islands: per pair the distinct months are numbered in order;
    month index minus that number is constant along a run of consecutive
    months.  The windows are per pair and see one row per month, so a
    pair's work is bounded by its months, not by its payments."""
    rows = _named_expenses(classified).where(F.col("booking_date").isNotNull())
    pair = ["account_number", F.col("final_counterparty_name").alias("counterparty_name")]
    months = rows.groupBy(*pair, month_index(F.col("booking_date")).alias("m")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast("bigint")).alias("s")
    )
    w = Window.partitionBy("account_number", "counterparty_name").orderBy("m")
    runs = (
        months.withColumn("run", F.col("m") - F.row_number().over(w))
        .groupBy("account_number", "counterparty_name", "run")
        .agg(F.count(F.lit(1)).alias("length"), F.max("m").alias("end"), F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    best = runs.groupBy("account_number", "counterparty_name").agg(
        F.max(F.struct("length", "end")).alias("best"),
        F.sum("length").alias("months_active"),
        F.sum("n").alias("n"),
        F.sum("s").alias("s"),
    )
    end = F.col("best.end")
    return best.where(F.col("best.length") >= min_streak).select(
        "account_number",
        "counterparty_name",
        F.col("best.length").cast("int").alias("longest_streak"),
        F.date_format(
            F.make_date(F.floor(end / 12).cast("int"), (end % 12 + 1).cast("int"), F.lit(1)), "yyyy-MM"
        ).alias("streak_end"),
        F.col("months_active").cast("int").alias("months_active"),
        (F.col("s") / F.col("n")).cast("double").alias("avg_amount"),
    )


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per key (mean of the two middle values for
    an even count), with the row count ``n`` and the largest value ``top``.

    Built on a frequency table (rows counted per key and value; partial
    aggregation collapses repeats before the shuffle) and a distributed
    running count that no key can concentrate in one task:

    * the frequency table is range-partitioned on the key and the value and
      written once, so a key with many distinct values spans several
      partitions, each holding a contiguous slice of its values;
    * running counts are taken per partition and key, over one slice;
    * each slice's offset is the total of the key's earlier slices, from a
      table with at most one row per key and partition;
    * the middle positions are then found by a partially aggregated sum.
    """
    freq = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = materialise(
        freq.repartitionByRange(*keys, value).withColumn("_p", F.spark_partition_id()), "median-slices"
    )
    slices = ranged.groupBy("_p", *keys).agg(F.sum("_c").alias("_s"))
    per_key = Window.partitionBy(*keys)
    earlier = per_key.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        F.col("_p").alias("_q"),
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_s").over(per_key).alias("n"),
    )
    within = Window.partitionBy("_p", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = ranged.withColumn("_run", F.sum("_c").over(within))
    same_slice = [F.col("_p") == F.col("_q")] + [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]
    placed = (
        running.join(offsets, same_slice)
        .withColumn("_hi", F.col("_off") + F.col("_run"))
        .withColumn("_lo", F.col("_hi") - F.col("_c") + 1)
    )
    first = F.floor((F.col("n") + 1) / 2)
    second = F.floor(F.col("n") / 2) + 1

    def at(pos):
        return F.sum(F.when((F.col("_lo") <= pos) & (pos <= F.col("_hi")), F.col(value)))

    return placed.groupBy(*keys, "n").agg(
        ((at(first) + at(second)) / 2).cast("double").alias("median"), F.max(value).alias("top")
    )


# Pairs holding an anomaly are broadcast to the expense rows up to this many
# (two names and a number each, about 10 MB); beyond it the join shuffles.


def amount_anomalies(classified: DataFrame, min_rows: int = 5, factor: float = 10.0) -> DataFrame:
    """Expense rows more than ``factor`` times the median amount the same
    account pays the same counterparty (pairs with at least ``min_rows``).

    Medians come from :func:`exact_medians`, which spreads a pair with many
    distinct amounts over several tasks.  Only pairs whose largest amount
    exceeds the bound can hold an anomaly; those pairs are written to the
    shared working folder and, when their measured count allows, broadcast,
    so the expense rows are filtered where they are read instead of being
    shuffled by pair."""
    rows = _named_expenses(classified)
    pair = ["account_number", "final_counterparty_name"]
    flagged = (
        exact_medians(rows, pair, "amount")
        .where((F.col("n") >= min_rows) & (F.col("top") > F.col("median") * factor))
        .select(*pair, F.col("median").alias("median_amount"))
    )
    stats = broadcast_if_small(flagged, "anomalous-pairs")
    return (
        rows.join(stats, pair)
        .where(F.col("amount") > F.col("median_amount") * factor)
        .select(
            "account_number",
            F.col("final_counterparty_name").alias("counterparty_name"),
            "transaction_id",
            "booking_date",
            "amount",
            "median_amount",
        )
    )


def counterparty_clusters(classified: DataFrame) -> DataFrame:
    """Connected components of counterparty names linked by a shared
    counterparty account id; each cluster is named by its smallest name.

    Minimum-label propagation over the bipartite name / account graph,
    entirely as DataFrame joins and aggregates.  Each round gives every
    account the smallest label among its names and every name the smallest
    label among its accounts, then lets each name jump to its label's label
    (pointer jumping), which shortens chains geometrically instead of by one
    hop per round.  Labels are checkpointed to the session's checkpoint
    directory every round, which keeps each round's plan short and makes it
    restartable after an executor loss.  The loop ends when no label
    changes; it never returns a partial answer."""
    shared_root(classified.sparkSession)
    names = classified.where(F.col("final_counterparty_name").isNotNull())
    nodes = names.select(F.col("final_counterparty_name").alias("name")).distinct()
    edges = (
        names.where(F.col("counterparty_account_id").isNotNull())
        .select(F.col("final_counterparty_name").alias("name"), F.col("counterparty_account_id").alias("acct"))
        .distinct()
        .checkpoint()
    )
    labels = nodes.select("name", F.col("name").alias("label")).checkpoint()
    while True:
        acct_label = edges.join(labels, "name").groupBy("acct").agg(F.min("label").alias("acct_label"))
        offered = edges.join(acct_label, "acct").groupBy("name").agg(F.min("acct_label").alias("offer"))
        hop = labels.join(offered, "name", "left").select(
            "name", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("_old")
        )
        parent = hop.select(F.col("name").alias("label"), F.col("label").alias("_grand"))
        updated = (
            hop.join(parent, "label", "left")
            .select("name", F.least("label", F.coalesce("_grand", "label")).alias("label"), "_old")
            .checkpoint()
        )
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.select("name", "label")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("name").alias("counterparty_name"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def normal_name_text(name: str, white_space: str = UNICODE_WHITE_SPACE) -> str:
    """NFC, full lower case, surrounding white space removed and inner runs
    of white space collapsed to one space."""
    folded = unicodedata.normalize("NFC", name).lower()
    return re.sub("[" + re.escape(white_space) + "]+", " ", folded).strip(" ")


def normal_name(col):
    """Arrow-batched normal form of a name column (Spark has no Unicode
    normalisation built in).  The batch function is self-contained so the
    Python workers need nothing but the standard library."""
    white_space = UNICODE_WHITE_SPACE

    def normalise(names: pd.Series) -> pd.Series:
        import re as re_
        import unicodedata as ud

        run = re_.compile("[" + re_.escape(white_space) + "]+")

        def one(s):
            if s is None:
                return None
            return run.sub(" ", ud.normalize("NFC", s).lower()).strip(" ")

        return names.map(one)

    return pandas_udf(normalise, "string")(col)


def name_variant_report(classified: DataFrame) -> DataFrame:
    """Normal forms shared by two or more distinct names, with the variants
    and the rows carrying any of them.  Names are reduced to distinct
    values with row counts first, so Python sees each name once."""
    per_name = (
        classified.where(F.col("final_counterparty_name").isNotNull())
        .groupBy(F.col("final_counterparty_name").alias("name"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        per_name.withColumn("normal_name", normal_name(F.col("name")))
        .groupBy("normal_name")
        .agg(
            F.array_sort(F.collect_list("name")).alias("variants"),
            F.sum("rows").cast("bigint").alias("rows"),
        )
        .where(F.size("variants") >= 2)
    )
