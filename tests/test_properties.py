"""Invariants of the layers and marts over randomly generated raw tables
(the generated rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow import schemas
from ledgerflow.operators import marts as M
from ledgerflow.operators import reports as R
from ledgerflow.operators import transactions as X
from ledgerflow.session import prepare

START = dt.datetime(2020, 1, 1)

raw_row = st.tuples(
    st.integers(0, 800 * 24 * 3600).map(lambda s: START + dt.timedelta(seconds=s)),
    st.one_of(st.none(), st.integers(-5, 60)),
    st.sampled_from([None, "Kártyatranzakció", "Átutalás"]),
    st.sampled_from(["IN", "OUT", "OUT", "in", "X"]),
    st.sampled_from([None, "", "Napbolt Kft", "NAPBOLT KFT", " Napbolt Kft", "Villamos Zrt"]),
    st.sampled_from([None, "HU-1", "HU-2", "HU-3"]),
    st.sampled_from([None, "Élelmiszer", "Élelmiszer ", "Rezsi", ""]),
    st.sampled_from([None, "persely", "to Persely", "perselyből", "bolt", ""]),
    st.sampled_from([None, "Fő számla"]),
    st.sampled_from(["00000001", "99900117", "00000002"]),
    st.integers(0, 50_000).map(decimal.Decimal),
    st.sampled_from(["HUF", "huf", "EUR"]),
)


def _frame(spark, rows):
    data = []
    for r in rows:
        ts = r[0]
        booking = None if r[1] is None else (ts + dt.timedelta(days=r[1])).date()
        data.append((ts, booking, *r[2:], "statement.xlsx", dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(data, schemas.RAW)


def _by_month(rows, value="total_spent"):
    return {r["year_month"]: r[value] for r in rows}


PROPERTY_SETTINGS = settings(
    max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


@PROPERTY_SETTINGS
@given(st.lists(raw_row, min_size=0, max_size=40))
def test_report_invariants(spark, rows):
    prepare(spark)
    raw = _frame(spark, rows)
    classified = X.classified_from_raw(raw)
    fact = M.fct_transactions(classified)
    categories = M.dim_category(classified)
    c_rows = classified.collect()

    # Every row with a known direction is exactly one of expense, income, transfer.
    for r in c_rows:
        classes = [r["is_expense"], r["is_income"], r["is_transfer"]]
        assert all(x is not None for x in classes)
        if r["direction"] in ("IN", "OUT"):
            assert sum(classes) == 1

    spending = _by_month(M.fct_monthly_spending(fact).collect())
    saving = M.fct_monthly_saving(fact).collect()
    by_category = defaultdict(int)
    for r in M.fct_category_monthly_spending(fact, categories).collect():
        by_category[r["year_month"]] += r["total_spent"]
    assert dict(by_category) == spending
    for r in saving:
        assert r["total_spent"] == spending.get(r["year_month"], 0)
        assert r["total_saving"] == r["total_income"] - r["total_spent"]

    by_account = defaultdict(lambda: [0, 0])
    for r in R.monthly_saving_by_account(classified).collect():
        by_account[r["year_month"]][0] += r["total_spent"]
        by_account[r["year_month"]][1] += r["total_income"]
    assert {k: tuple(v) for k, v in by_account.items()} == {
        r["year_month"]: (r["total_spent"], r["total_income"]) for r in saving
    }

    by_name = defaultdict(int)
    for r in R.counterparty_monthly_spending(classified).collect():
        by_name[r["year_month"]] += r["total_spent"]
    assert dict(by_name) == spending

    assert sum(r["transaction_count"] for r in categories.collect()) == len(c_rows)

    days = [r["date_day"] for r in M.dim_date(M.date_spine(M.booking_date_bounds(classified))).collect()]
    booked = [r["booking_date"] for r in c_rows if r["booking_date"] is not None]
    if booked:
        assert len(days) == len(set(days)) == (max(booked) - min(booked)).days + 1
    else:
        assert days == []


@PROPERTY_SETTINGS
@given(st.lists(raw_row, min_size=1, max_size=40), st.integers(1, 7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    prepare(spark)
    raw = _frame(spark, rows)
    one = M.fct_monthly_saving(M.fct_transactions(X.classified_from_raw(raw.repartition(1)))).collect()
    many = M.fct_monthly_saving(M.fct_transactions(X.classified_from_raw(raw.repartition(parts)))).collect()
    assert sorted(map(tuple, one), key=str) == sorted(map(tuple, many), key=str)
