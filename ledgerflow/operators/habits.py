"""What accounts do over time: spending windows and subtotals, payment cycles, lasting
spending levels, refunds, and counterparty names that differ by a typing error.

Every operator reduces the rows to days, months or distinct names before it looks at them in
order, so a busy account or shop costs one row for each day or month.  Refunds need the single
transactions; these pass through a task in time order, and only unpaid expenses of the
last 90 days are held.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_index, year_month
from ledgerflow.operators.patterns import counterparty_clusters, normal_name
from ledgerflow.sources.tables import broadcast_if_small, materialise


def _booked_expenses(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("is_expense") & F.col("booking_date").isNotNull())


def rolling_spending(classified: DataFrame, days: int = 30) -> DataFrame:
    """For each account and day with an expense: the total and number of its expenses on that
    day and the ``days`` - 1 calendar days before."""
    daily = _booked_expenses(classified).groupBy("account_number", "booking_date").agg(
        F.sum(F.col("amount").cast("bigint")).alias("spent"), F.count(F.lit(1)).alias("rows"))
    recent = Window.partitionBy("account_number").orderBy(F.unix_date("booking_date")).rangeBetween(1 - days, 0)
    return daily.select(
        "account_number", "booking_date", F.sum("spent").over(recent).alias(f"spent_{days}d"), F.sum("rows").over(recent).alias(f"rows_{days}d"))


def spending_cube(classified: DataFrame) -> DataFrame:
    """Expense totals for every combination of year, month and category, subtotals and the grand
    total included.  ``by_year``, ``by_month`` and ``by_category`` tell a subtotal from a group whose value is NULL."""
    keys = {"by_year": "spent_year", "by_month": "spent_month", "by_category": "category_name"}
    cells = classified.where("is_expense").groupBy(
        F.year("booking_date").alias("spent_year"), F.month("booking_date").alias("spent_month"), F.col("final_category").alias("category_name")
    ).agg(F.sum(F.col("amount").cast("bigint")).alias("spent"), F.count(F.lit(1)).alias("n"))
    grouped = [(F.grouping(key) == 0).alias(flag) for flag, key in keys.items()]
    totals = cells.cube(*keys.values()).agg(*grouped, F.sum("spent").alias("total_spent"), F.sum("n").alias("rows"))
    return totals.select(*keys, *keys.values(), "total_spent", "rows")


def spending_restatements(classified: DataFrame) -> DataFrame:
    """How each booking month's spending grew with every month in which statements were loaded:
    what was added, and the total as it was known afterwards.  Rows without a load time came first."""
    added = classified.where("is_expense").groupBy(
        year_month(F.col("booking_date")).alias("year_month"), year_month(F.col("ingested_at")).alias("load_month")
    ).agg(F.count(F.lit(1)).alias("added_rows"), F.sum(F.col("amount").cast("bigint")).alias("added_spent"))
    known = Window.partitionBy("year_month").orderBy(F.col("load_month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return added.withColumn("total_spent", F.sum("added_spent").over(known))


#: A cycle's name, the shortest and longest gap in days between its payments, and its step.
CYCLES = (("weekly", 6, 8, "7 days"), ("monthly", 26, 35, "1 month"), ("quarterly", 85, 97, "3 months"), ("yearly", 355, 375, "12 months"))


def payment_cycles(classified: DataFrame, min_days: int = 3) -> DataFrame:
    """Account and counterparty pairs with at least ``min_days`` payment days: the median gap between
    them, the cycle that more than half of the gaps follow, if any, and when the next payment is due."""
    pair = ["account_number", "counterparty_name"]
    days = _booked_expenses(classified).where("final_counterparty_name IS NOT NULL").select(
        "account_number", F.col("final_counterparty_name").alias("counterparty_name"), "booking_date").distinct()
    before = F.lag("booking_date").over(Window.partitionBy(*pair).orderBy("booking_date"))
    gaps = days.withColumn("gap", F.date_diff("booking_date", before))
    follows = [F.count_if(F.col("gap").between(low, high)).alias(name) for name, low, high, _ in CYCLES]
    found = gaps.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"), F.median("gap").alias("median_gap"), F.max("booking_date").alias("last_paid"), *follows)
    cycle, due = F.lit(None).cast("string"), F.lit(None).cast("date")
    for name, _, _, step in CYCLES:
        most = F.col(name) * 2 > F.col("n") - 1
        cycle = F.when(most, F.lit(name)).otherwise(cycle)
        due = F.when(most, (F.col("last_paid") + F.expr(f"INTERVAL {step}")).cast("date")).otherwise(due)
    return found.where(F.col("n") >= min_days).select(
        *pair, F.col("n").cast("int").alias("payment_days"), "median_gap", cycle.alias("cycle"), "last_paid", due.alias("next_due"))


def levels(series: np.ndarray, shortest: int = 6) -> list[int]:
    """Where the lasting levels of a series begin.  Each level costs its squared distance from its
    mean plus a penalty of twice the series' variance times the logarithm of its length; the
    cheapest split is taken, of equal ones that with the fewest levels, then the earliest shifts."""
    n = len(series)
    centred = series - series.mean()
    sums, squares = np.concatenate([[0], np.cumsum(centred)]), np.concatenate([[0], np.cumsum(centred**2)])
    penalty, near = 2 * squares[-1] / n * log(n), 1e-9 * squares[-1]
    if n < 2 * shortest:
        return [0]
    # cost, number of levels and first shift of the best split from each month on
    cost, count, shift = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        total = sums[ends] - sums[start]
        costs = squares[ends] - squares[start] - total**2 / (ends - start) + penalty + cost[ends]
        equal = ends[costs <= costs.min() + near]
        best = equal[np.argmin(count[equal])]
        cost[start], count[start], shift[start] = costs[best - start - shortest], count[best] + 1, best
    starts = [0]
    while shift[starts[-1]] < n:
        starts.append(int(shift[starts[-1]]))
    return starts


def spending_level_shifts(classified: DataFrame) -> DataFrame:
    """Each account's monthly spending as lasting levels of at least six months, months without
    an expense counting as 0.  A group holds one row for each month with expenses."""
    monthly = _booked_expenses(classified).groupBy("account_number", month_index(F.col("booking_date")).alias("month")).agg(
        F.sum(F.col("amount").cast("bigint")).alias("spent"))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows["month"].min()
        series = np.zeros(rows["month"].max() - first + 1)
        series[rows["month"] - first] = rows["spent"]
        starts = levels(series)
        ends = [*starts[1:], len(series)]
        name = lambda month: f"{month // 12:04d}-{month % 12 + 1:02d}"
        return pd.DataFrame({
            "account_number": rows["account_number"].iloc[0], "level_no": range(1, len(starts) + 1),
            "first_month": [name(first + a) for a in starts], "last_month": [name(first + b - 1) for b in ends],
            "avg_spent": [series[a:b].mean() for a, b in zip(starts, ends)]})

    return monthly.groupBy("account_number").applyInPandas(split, "account_number string, level_no int, first_month string, last_month string, avg_spent double")


REFUND_DAYS = 90
_SHOP = ["account_number", "counterparty_name", "currency"]
_MATCH = ["refund_id", "refund_us", "refund_amount", "expense_id", "spent_us", "expense_amount"]
_MATCH_TYPES = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.int32()]


def _paid_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches from rows sorted by account, shop and currency, then time, income first."""
    shop, unpaid = None, []  # expenses as (time, id, amount), the latest last
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            at, amount = row["us"], row["amount"]
            if shop != (shop := tuple(row[c] for c in _SHOP)):
                unpaid = []
            if not row["is_income"]:
                unpaid.append((at, row["transaction_id"], amount))
                continue
            old = next((i for i, x in enumerate(unpaid) if x[0] >= at - REFUND_DAYS * 86_400_000_000), len(unpaid))
            del unpaid[:old]
            fits = next((i for i in range(len(unpaid) - 1, -1, -1) if unpaid[i][2] >= amount), None)
            if fits is not None:
                spent = unpaid.pop(fits)
                found.append((*shop[:2], row["transaction_id"], at, amount, spent[1], spent[0], spent[2]))
        if found:
            columns = [pa.array(x, t) for x, t in zip(zip(*found), [pa.string(), pa.string(), *_MATCH_TYPES])]
            yield pa.RecordBatch.from_arrays(columns, [*_SHOP[:2], *_MATCH])


def refund_matches(transactions: DataFrame) -> DataFrame:
    """Links each income to the latest earlier expense of the same account, counterparty and
    currency that is at least as large, at most 90 days old and not yet paid back.  ``transactions``
    are classified rows with their ``transactions_date``.

    Only counterparties that both took and gave money are looked at, which leaves out most shops;
    their names are found first, from partial aggregates."""
    rows = transactions.where("amount > 0 AND final_counterparty_name <> '' AND (is_income OR is_expense)").select(
        "account_number", F.col("final_counterparty_name").alias("counterparty_name"), "currency",
        F.unix_micros("transactions_date").alias("us"), "is_income", "transaction_id", "amount")
    both = rows.groupBy(*_SHOP).agg(F.min("is_income").alias("low"), F.max("is_income").alias("high")).where("high AND NOT low").select(*_SHOP)
    ours = rows.join(broadcast_if_small(both, "refunding-shops"), _SHOP, "left_semi")
    # an expense of the same instant comes after the income; of equal expenses the smallest id is the last
    order = [*_SHOP, F.col("us"), F.col("is_income").desc(), F.when(F.col("is_income"), F.col("transaction_id")), F.col("transaction_id").desc()]
    matches = ours.repartition(*_SHOP).sortWithinPartitions(*order).mapInArrow(
        _paid_back, "account_number string, counterparty_name string, refund_id string, refund_us long, refund_amount int, expense_id string, spent_us long, expense_amount int")
    return matches.select(
        "account_number", "counterparty_name", "refund_id", F.timestamp_micros("refund_us").alias("refunded_at"), "refund_amount",
        "expense_id", F.timestamp_micros("spent_us").alias("spent_at"), "expense_amount")


def _one_error_apart(names: DataFrame) -> DataFrame:
    """Pairs of different ``name`` values that one added, missing, replaced or swapped character
    sets apart.  Names meet on what is left when one character is taken out, together with its
    place (replaced) or its place and itself (swapped), so no other pair is ever made."""
    place = F.sequence(F.lit(1), F.length("name"))
    cut = F.explode(F.transform(place, lambda i: F.struct(
        i.alias("at"), F.concat(F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.length("name"))).alias("rest"),
        F.substring(F.col("name"), i, F.lit(1)).alias("taken"))))
    cuts = names.where("name <> ''").select("name", cut.alias("cut")).select("name", "cut.*")
    a, b, whole = cuts.alias("a"), cuts.alias("b"), names.alias("b")
    pair = lambda on, other: a.join(other, on).select(F.col("a.name").alias("x"), F.col("b.name").alias("y"))
    same = F.col("a.rest") == F.col("b.rest")
    missing = pair(F.col("a.rest") == F.col("b.name"), whole)
    replaced = pair(same & (F.col("a.at") == F.col("b.at")) & (F.col("a.taken") < F.col("b.taken")), b)
    swapped = pair(same & (F.col("a.at") + 1 == F.col("b.at")) & (F.col("a.taken") == F.col("b.taken")) & (F.col("a.name") != F.col("b.name")), b)
    return missing.union(replaced).union(swapped).select(F.least("x", "y").alias("name_a"), F.greatest("x", "y").alias("name_b")).distinct()


def similar_counterparties(classified: DataFrame) -> DataFrame:
    """Pairs of normalised counterparty names one typing error apart, with the rows that carry each."""
    spelt = classified.where("final_counterparty_name IS NOT NULL").groupBy(F.col("final_counterparty_name").alias("name")).agg(F.count(F.lit(1)).alias("rows"))
    names = spelt.groupBy(normal_name(F.col("name")).alias("name")).agg(F.sum("rows").alias("rows"))
    of = lambda side: names.select(F.col("name").alias(f"name_{side}"), F.col("rows").alias(f"rows_{side}"))
    return _one_error_apart(names.select("name")).join(of("a"), "name_a").join(of("b"), "name_b").select("name_a", "name_b", "rows_a", "rows_b")


def counterparty_mapping(classified: DataFrame) -> DataFrame:
    """``name`` and ``counterparty`` for every name as written that isn't blank: names belong together
    when their normal forms are equal or they occur with the same account id, over any number of steps."""
    used = classified.where("final_counterparty_name IS NOT NULL").select(F.col("final_counterparty_name").alias("name"), "counterparty_account_id").distinct()
    forms = materialise(used.select("name").distinct().withColumn("form", normal_name(F.col("name"))), "name-forms").where("form <> ''")
    links = used.join(forms, "name").select(F.col("form").alias("final_counterparty_name"), "counterparty_account_id")
    clusters = counterparty_clusters(links).select(F.col("counterparty_name").alias("form"), F.col("cluster_id").alias("counterparty"))
    return forms.join(clusters, "form").select("name", "counterparty")


def merged_counterparties(classified: DataFrame, mapping: DataFrame) -> DataFrame:
    """One row for each counterparty of ``mapping``: the name on most of its rows, all its names, its rows
    and what was spent with it."""
    spent = F.sum(F.when(F.col("is_expense"), F.col("amount").cast("bigint")).otherwise(F.lit(0).cast("bigint"))).alias("spent")
    written = classified.groupBy(F.col("final_counterparty_name").alias("name")).agg(F.count(F.lit(1)).alias("n"), spent)
    return written.join(mapping, "name").groupBy("counterparty").agg(
        F.min_by("name", F.struct(-F.col("n"), "name")).alias("counterparty_name"), F.array_sort(F.collect_list("name")).alias("names"),
        F.sum("n").alias("rows"), F.sum("spent").alias("total_spent")).drop("counterparty")
