"""The nine-row golden statement through ingestion, layers and marts."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import marts as M
from ledgerflow.operators import quality as Q
from ledgerflow.operators import statements as S
from ledgerflow.operators import transactions as X
from ledgerflow.session import prepare
from tests.statements import golden_frames

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    prepare(spark)
    files, rows = golden_frames(spark)
    raw = S.accepted_statement_rows(files, rows, F.lit("2021-04-05 08:00:00").cast("timestamp"))
    raw = spark.createDataFrame(raw.collect(), raw.schema)
    classified = X.classified_from_raw(raw)
    fact = M.fct_transactions(classified)
    return {"raw": raw, "classified": classified, "fact": fact, "categories": M.dim_category(classified)}


def test_eight_rows_after_in_file_deduplication(golden):
    assert golden["raw"].count() == 8
    assert golden["classified"].count() == 8
    assert golden["fact"].count() == 8


def test_lineage_and_cleaning(golden):
    rows = golden["raw"].collect()
    assert {r["_source_file"] for r in rows} == {"golden.xlsx"}
    assert {r["account_number"] for r in rows} == {"00123456"}
    names = sorted(r["counterparty_name"] for r in rows if r["counterparty_name"] is not None)
    assert names == ["", "Acme Kft", "Acme Kft", "Corner Shop", "Corner Shop"]
    amounts = sorted(int(r["amount"]) for r in rows)
    assert amounts == [700, 1000, 2501, 10000, 12000, 30000, 400000, 500000]


def test_transaction_keys(golden):
    ids = {r["transaction_id"] for r in golden["classified"].collect()}
    for text in (
        "2020-12-30 09:00:00+00-500000-HU-111",
        "2020-12-31 20:00:00+00-2501-_dbt_utils_surrogate_key_null_",
        "2021-01-05 12:00:00.25+00-1000-HU-222",
    ):
        assert hashlib.md5(text.encode()).hexdigest() in ids


def test_classification(golden):
    by_desc = {r["description"]: r for r in golden["classified"].collect()}
    assert by_desc["to persely"]["is_transfer"] and not by_desc["to persely"]["is_expense"]
    assert by_desc["perselyből"]["is_transfer"] and not by_desc["perselyből"]["is_income"]
    assert by_desc["Persely top-up"]["is_expense"] and not by_desc["Persely top-up"]["is_transfer"]
    assert by_desc["to persely"]["final_category"] == "Nem kategorizált"


def test_monthly_saving(golden):
    got = {tuple(r) for r in M.fct_monthly_saving(golden["fact"]).collect()}
    assert got == {
        (2020, 12, "2020-12", 12000, 500000, 488000),
        (2021, 1, "2021-01", 3501, 0, -3501),
        (2021, 2, "2021-02", 0, 0, 0),
        (2021, 4, "2021-04", 0, 400000, 400000),
        (None, None, None, 700, 0, -700),
    }


def test_monthly_spending(golden):
    got = {tuple(r) for r in M.fct_monthly_spending(golden["fact"]).collect()}
    assert got == {(2020, 12, "2020-12", 12000), (2021, 1, "2021-01", 3501), (None, None, None, 700)}


def test_category_monthly_spending(golden):
    got = {tuple(r) for r in M.fct_category_monthly_spending(golden["fact"], golden["categories"]).collect()}
    assert got == {
        (2020, 12, "2020-12", "Groceries", 12000),
        (2021, 1, "2021-01", "Groceries", 2501),
        (2021, 1, "2021-01", "Nem kategorizált", 1000),
        (None, None, None, "Travel", 700),
    }


def test_dimensions(golden):
    cats = {r["category_name"]: r for r in golden["categories"].collect()}
    assert {k: (v[2], v[3], v[4]) for k, v in cats.items()} == {
        "Salary": (2, D(2020, 12, 30), D(2021, 4, 1)),
        "Groceries": (2, D(2020, 12, 31), D(2021, 1, 3)),
        "Nem kategorizált": (3, D(2021, 1, 4), D(2021, 2, 1)),
        "Travel": (1, None, None),
    }
    assert cats["Salary"]["category_id"] == hashlib.md5(b"Salary").hexdigest()
    cps = {r["counterparty_name"]: (r[2], r[3]) for r in M.dim_counterparty(golden["classified"]).collect()}
    assert cps == {
        "Acme Kft": (D(2020, 12, 30), D(2021, 4, 1)),
        "Corner Shop": (D(2020, 12, 31), D(2021, 1, 3)),
        "": (None, None),
    }
    orphan = [r for r in golden["fact"].collect() if r["counterparty_id"] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"]
    assert len(orphan) == 3


def test_calendar(golden):
    cal = M.dim_date(M.date_spine(M.booking_date_bounds(golden["classified"])))
    rows = {r["date_day"]: tuple(r) for r in cal.collect()}
    assert len(rows) == 93
    assert rows[D(2020, 12, 30)] == (D(2020, 12, 30), 2020, 4, 12, 53, 30, 3, False, D(2020, 12, 1), D(2020, 12, 28), "2020-12")
    assert rows[D(2021, 1, 3)] == (D(2021, 1, 3), 2021, 1, 1, 53, 3, 0, True, D(2021, 1, 1), D(2020, 12, 28), "2021-01")
    assert rows[D(2021, 1, 4)] == (D(2021, 1, 4), 2021, 1, 1, 1, 4, 1, False, D(2021, 1, 1), D(2021, 1, 4), "2021-01")


def test_all_checks_pass(golden):
    counts = Q.check_counts(golden["classified"])
    assert len(counts) == 18
    assert all(v == 0 for v in counts.values())
