"""Queries without reference SQL, checked against brute-force answers
computed in plain Python from the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import models as ML
from ledgerflow.operators.patterns import normal_name_text
from ledgerflow.plans import reports
from ledgerflow.plans.layers import classified, fact
from tests.conftest import sf_dir

SCALES = ["sf0.001", "odd"]


def _classified_rows(spark, base):
    return classified(spark, base).collect()


@pytest.mark.parametrize("scale", SCALES)
def test_counterparty_clusters_match_union_find(spark, scale):
    base = sf_dir(scale)
    rows = _classified_rows(spark, base)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_acct = defaultdict(set)
    for r in rows:
        name = r["final_counterparty_name"]
        if name is None:
            continue
        parent.setdefault(name, name)
        if r["counterparty_account_id"] is not None:
            by_acct[r["counterparty_account_id"]].add(name)
    for names in by_acct.values():
        names = sorted(names)
        for n in names[1:]:
            a, b = find(names[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode("utf-8"))
        for n in group:
            want[n] = (smallest, len(group))
    got = {r["counterparty_name"]: (r["cluster_id"], r["cluster_size"]) for r in reports.counterparty_clusters(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_name_variants_match_python(spark, scale):
    base = sf_dir(scale)
    counts = Counter(r["final_counterparty_name"] for r in _classified_rows(spark, base) if r["final_counterparty_name"] is not None)
    groups = defaultdict(list)
    for name in counts:
        groups[normal_name_text(name)].append(name)
    want = {
        k: (sorted(v, key=lambda s: s.encode("utf-8")), sum(counts[n] for n in v))
        for k, v in groups.items()
        if len(v) >= 2
    }
    got = {r["normal_name"]: (r["variants"], r["rows"]) for r in reports.name_variant_report(spark, base).collect()}
    assert got == want


def test_normal_name_folds_case_space_and_unicode_form():
    # Decomposed and composed spellings, odd spacing: made up for the test.
    assert normal_name_text("  NAPBOLT  KFT\t") == "napbolt kft"
    assert normal_name_text("Napbólt") == normal_name_text("Napbólt")


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_bounds(spark, scale):
    base = sf_dir(scale)
    exact = defaultdict(set)
    for r in _classified_rows(spark, base):
        if r["booking_date"] is not None and r["final_counterparty_name"] is not None:
            exact[r["booking_date"].strftime("%Y-%m")].add(r["final_counterparty_name"])
    got = {r["year_month"]: r["counterparties"] for r in reports.approx_distinct_counterparties(spark, base).collect()}
    assert set(got) == set(exact)
    for month, names in exact.items():
        n = len(names)
        assert abs(got[month] - n) <= (1 if n < 20 else 0.05 * n), month


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_rank_bounds(spark, scale):
    base = sf_dir(scale)
    names = {r["category_id"]: r["final_category"] for r in fact(spark, base).join(
        classified(spark, base).select("transaction_id", "final_category").distinct(), "transaction_id").collect()}
    amounts = defaultdict(list)
    for r in fact(spark, base).where("is_expense").collect():
        amounts[names[r["category_id"]]].append(r["amount"])
    for r in reports.approx_amount_quantiles(spark, base).collect():
        values = sorted(amounts[r["category_name"]])
        n = len(values)
        assert r["rows"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_exact_counts(spark, scale):
    base = sf_dir(scale)
    counts = Counter(
        r["final_counterparty_name"] for r in _classified_rows(spark, base)
        if r["is_expense"] and r["final_counterparty_name"] is not None
    )
    total = sum(counts.values())
    want = {k: v for k, v in counts.items() if v >= 0.01 * total}
    got = {r["counterparty_name"]: r["rows"] for r in reports.approx_top_counterparties(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_prediction_beats_bounds_on_held_out_rows(spark, scale):
    base = sf_dir(scale)
    c = classified(spark, base)
    train, held, unlabelled = reports.category_training_rows(c)
    model = ML.fit_category_model(train)
    scored = ML.predict_category(model, held).select("label", "predicted_category", "final_counterparty_name").collect()
    accuracy = sum(r["label"] == r["predicted_category"] for r in scored) / len(scored)
    train_rows = train.select("final_counterparty_name", "label").collect()
    overall = Counter(r["label"] for r in train_rows)
    top = min(overall, key=lambda k: (-overall[k], k))
    per_name = defaultdict(Counter)
    for r in train_rows:
        if r["final_counterparty_name"] is not None:
            per_name[r["final_counterparty_name"]][r["label"]] += 1
    def baseline(name):
        if name is None or name not in per_name:
            return top
        cnt = per_name[name]
        return min(cnt, key=lambda k: (-cnt[k], k))
    base_acc = sum(baseline(r["final_counterparty_name"]) == r["label"] for r in scored) / len(scored)
    assert accuracy >= 0.60
    assert accuracy >= base_acc - 0.02
    out = reports.predict_category(spark, base)
    assert out.count() == unlabelled.count()
    assert out.where(F.col("predicted_category").isNull()).count() == 0
    labels = {r["label"] for r in train_rows}
    assert {r["predicted_category"] for r in out.collect()} <= labels


def test_forecast_is_mean_of_last_three_months(spark):
    base = sf_dir("sf0.001")
    monthly = defaultdict(lambda: defaultdict(int))
    for r in _classified_rows(spark, base):
        if r["is_expense"] and r["booking_date"] is not None:
            m = r["booking_date"].year * 12 + r["booking_date"].month - 1
            monthly[r["account_number"]][m] += r["amount"]
    got = {r["account_number"]: r for r in reports.forecast_monthly_spending(spark, base).collect()}
    assert set(got) == set(monthly)
    for acct, months in monthly.items():
        last = max(months)
        want = round(sum(months.get(last - i, 0) for i in range(3)) / min(3, last - min(months) + 1))
        assert abs(got[acct]["forecast_spent"] - want) <= 1
        nxt = last + 1
        assert got[acct]["forecast_month"] == f"{nxt // 12:04d}-{nxt % 12 + 1:02d}"


def test_recurring_streaks_by_hand(spark):
    base = sf_dir("sf0.001")
    months = defaultdict(set)
    for r in _classified_rows(spark, base):
        if r["is_expense"] and r["booking_date"] is not None and r["final_counterparty_name"] is not None:
            months[(r["account_number"], r["final_counterparty_name"])].add(r["booking_date"].year * 12 + r["booking_date"].month - 1)
    want = {}
    for pair, ms in months.items():
        best, end, run, prev = 0, None, 0, None
        for m in sorted(ms):
            run = run + 1 if prev is not None and m == prev + 1 else 1
            prev = m
            if run >= best:
                best, end = run, m
        if best >= 3:
            want[pair] = (best, f"{end // 12:04d}-{end % 12 + 1:02d}", len(ms))
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in reports.recurring_payments(spark, base).collect()}
    assert got == want


def test_clusters_follow_long_chains(spark):
    from ledgerflow.operators.patterns import counterparty_clusters

    # A made-up chain n00 - a0 - n01 - a1 - ... - n39, plus a lone name.
    rows = [(f"n{i:02d}", f"a{i}") for i in range(39)] + [(f"n{i + 1:02d}", f"a{i}") for i in range(39)]
    rows.append(("zz", None))
    df = spark.createDataFrame(rows, "final_counterparty_name string, counterparty_account_id string")
    got = {r["counterparty_name"]: (r["cluster_id"], r["cluster_size"]) for r in counterparty_clusters(df).collect()}
    assert got["zz"] == ("zz", 1)
    assert {v for k, v in got.items() if k != "zz"} == {("n00", 40)}


def test_exact_medians_by_hand(spark):
    from ledgerflow.operators.patterns import exact_medians

    # Made-up amounts: odd count, even count, repeats, a single value.
    data = [("a", v) for v in (5, 1, 3)] + [("b", v) for v in (4, 1, 2, 10)] + [("c", v) for v in (7, 7, 7, 9)] + [("d", 42)]
    df = spark.createDataFrame(data, "k string, v int")
    got = {r["k"]: (r["n"], r["median"]) for r in exact_medians(df, ["k"], "v").collect()}
    assert got == {"a": (3, 3.0), "b": (4, 3.0), "c": (4, 7.0), "d": (1, 42.0)}


def test_exact_medians_of_a_key_spread_over_partitions(spark):
    import random
    import statistics

    from ledgerflow.operators.patterns import exact_medians

    # Made-up data: one key holds most rows with many distinct values, so its
    # sorted values span several range partitions; small keys and a NULL key
    # sit beside it.
    rnd = random.Random(7)
    data = [("hot", rnd.randint(-500, 5000)) for _ in range(3001)]
    data += [("a", v) for v in (3, 3, 8, 1)] + [(None, v) for v in (10, 20, 30)] + [("b", 6)]
    df = spark.createDataFrame(data, "k string, v int").repartition(4)
    # Keep all range partitions of this small input apart (adaptive
    # execution would merge them into one), so the hot key spans several.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = {r["k"]: (r["n"], r["median"]) for r in exact_medians(df, ["k"], "v").collect()}
    finally:
        spark.conf.set(key, before)
    want = {}
    for k in {k for k, _ in data}:
        vals = [v for kk, v in data if kk == k]
        want[k] = (len(vals), float(statistics.median(vals)))
    assert got == want
