"""Refunds, spending levels and similar names compared with plain versions; stored keys over
several loads.  All transactions and names are made up for the tests."""

import datetime as dt
import random
import tempfile
from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import habits
from ledgerflow.operators.patterns import normal_name_text
from ledgerflow.plans import jobs, layers, reports
from ledgerflow.session import prepare
from ledgerflow.sources.key_table import KeyTable
from tests.conftest import sf_dir

DAY = dt.timedelta(days=1)


def test_refunds_pay_back_the_latest_fitting_expense(spark):
    prepare(spark)
    pick, start = random.Random(5), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(1500):
        income = pick.random() < 0.3
        at = start + pick.choice([0.5, 1, 30]) * DAY * pick.randint(0, 12)
        rows.append((pick.choice("ab"), pick.choice(["x", "y", "only spends", "", None]), pick.choice(["HUF", "EUR"]), at, income, not income, f"{i:04d}", pick.randint(0, 5)))
    rows = [(*r[:4], r[4] and r[1] != "only spends", *r[5:]) for r in rows]
    frame = spark.createDataFrame(rows, "account_number string, final_counterparty_name string, currency string, transactions_date timestamp, is_income boolean, is_expense boolean, transaction_id string, amount int")
    want, taken = [], set()
    for refund in sorted((r for r in rows if r[4] and r[7] > 0 and r[1]), key=lambda r: (r[3], r[6])):
        fits = [r for r in rows if r[5] and r[:3] == refund[:3] and r[7] >= refund[7] and refund[3] - 90 * DAY <= r[3] < refund[3] and r[6] not in taken]
        if fits:
            latest = max(r[3] for r in fits)
            spent = min((r for r in fits if r[3] == latest), key=lambda r: r[6])
            taken.add(spent[6])
            want.append((*refund[:2], refund[6], refund[3], refund[7], spent[6], spent[3], spent[7]))
    assert len(want) > 50
    assert sorted(map(tuple, habits.refund_matches(frame).collect())) == sorted(want)


def cheapest_split(series):
    n, mean = len(series), np.mean(series)
    penalty = 2 * np.mean((series - mean) ** 2) * log(n)
    options = []
    for k in range(n // 6):
        for cuts in combinations(range(6, n - 5), k):
            edges = [0, *cuts, n]
            parts = [series[a:b] for a, b in zip(edges, edges[1:])]
            if min(map(len, parts)) >= 6:
                cost = sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)
                options.append((round(cost, 6), len(parts), edges[:-1]))
    return min(options)[2] if options else [0]


def test_levels_are_the_cheapest_split():
    pick = np.random.default_rng(6)
    shifts = 0
    for n in (1, 5, 6, 11, 12, 13, 20, 26):
        for step in (0, 3, 40):
            series = pick.integers(0, 10, n).astype(float) + step * (np.arange(n) >= n // 2)
            found = habits.levels(series)
            shifts += len(found) > 1
            assert found == cheapest_split(series)
    assert shifts and habits.levels(np.full(30, 7.0)) == [0]
    assert habits.levels(np.array([0.0] * 12 + [9.0] * 12)) == [0, 12]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_levels_cover_each_account_without_gap(spark, scale):
    rows = reports.spending_level_shifts(spark, sf_dir(scale)).orderBy("account_number", "level_no").collect()
    month = lambda text: int(text[:4]) * 12 + int(text[5:])
    for a, b in zip(rows, rows[1:]):
        assert month(a.last_month) - month(a.first_month) >= 5 or a.level_no == 1
        if a.account_number == b.account_number:
            assert (b.level_no, month(b.first_month)) == (a.level_no + 1, month(a.last_month) + 1)
        else:
            assert b.level_no == 1


def one_error(a, b):
    if len(a) == len(b):
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_similar_names(spark):
    pick = random.Random(8)
    names = ["".join(pick.choices("aabé 1", k=pick.randint(0, 5))) for _ in range(400)] + ["Bolt", " bolt", "bolt kft", "blot", "olt", "\U0001f600olt", None]
    counts = {}
    for name in names:
        if name is not None:
            counts[normal_name_text(name)] = counts.get(normal_name_text(name), 0) + 1
    want = [(a, b, counts[a], counts[b]) for a, b in combinations(sorted(counts), 2) if one_error(a, b)]
    frame = spark.createDataFrame([(n,) for n in names], "final_counterparty_name string")
    assert sorted(map(tuple, habits.similar_counterparties(frame).collect())) == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_counterparties(spark, scale):
    rows = layers.classified(spark, sf_dir(scale)).select("final_counterparty_name", "counterparty_account_id", "amount", "is_expense").collect()
    rows = [r for r in rows if r[0] is not None and normal_name_text(r[0])]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for name, account, _, _ in rows:
        parent[root(("name", name))] = root(("form", normal_name_text(name)))
        if account is not None:
            parent[root(("name", name))] = root(("account", account))
    groups = {}
    for name, _, amount, is_expense in rows:
        group = groups.setdefault(root(("name", name)), [{}, 0])
        group[0][name] = group[0].get(name, 0) + 1
        group[1] += amount * is_expense
    want = [(min(n, key=lambda x: (-n[x], x)), sorted(n), sum(n.values()), spent) for n, spent in groups.values()]
    assert sorted(map(tuple, reports.merge_counterparties(spark, sf_dir(scale)).collect())) == sorted(want)


def test_keys_are_kept_from_load_to_load(spark):
    prepare(spark)
    root = tempfile.mkdtemp(prefix="ledgerflow-test-")
    keys = KeyTable(spark, f"{root}/keys", f"{root}/catalog", buckets=4)
    load = lambda *ids: spark.createDataFrame([(f"{i:032x}",) for i in ids], "transaction_id string")
    found = lambda df: sorted((int(r.transaction_id, 16), r.new_rows, r.stored_rows) for r in df.collect())
    assert found(jobs.check_new_load(keys, load(1, 2, 3, 3), "a")) == [(3, 2, 0)]
    assert found(jobs.check_new_load(keys, load(1, 4), "b")) == [(1, 1, 1)]
    keys.remember(load(1, 4), "b")  # repeated: replaces its own keys
    other = KeyTable(spark, f"{root}/other", f"{root}/catalog", buckets=4)
    assert found(jobs.check_new_load(other, load(1), "c")) == []
    again = KeyTable(spark, f"{root}/keys", f"{root}/catalog", buckets=4)
    assert found(again.repeated(load(1, 3, 4, 5))) == [(1, 1, 2), (3, 1, 2), (4, 1, 1)]


def test_stored_keys_are_not_shuffled(spark):
    prepare(spark)
    root = tempfile.mkdtemp(prefix="ledgerflow-test-")
    keys = KeyTable(spark, f"{root}/keys", f"{root}/catalog", buckets=4)
    rows = spark.range(50_000).select(F.md5(F.col("id").cast("string")).alias("transaction_id"))
    keys.remember(rows, "history")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = keys.repeated(rows.limit(100))
        assert len(df.collect()) == 100
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    stored = plan.split("== Initial Plan ==")[0].split("SortMergeJoin")[1].rsplit("Sort [key", 1)[1]
    assert "Bucketed: true" in stored and "Exchange" not in stored
