"""Cell forms, short histories, failed publishing and late cells."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount
from ledgerflow.functions.dates import parse_booking_date, parse_transaction_time
from ledgerflow.operators.models import forecast_monthly_spending
from ledgerflow.operators.marts import MART_NAMES, date_spine
from ledgerflow.session import prepare


def test_cells_with_line_breaks_and_long_serials(spark):
    prepare(spark)
    cells = ["44201\n", "2021-01-05\n", "-500\n", "2958465", "12345678", "2100000000", "9" * 30, "44201"]
    got = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string").select(
        "i", parse_booking_date(F.col("c")).isNotNull(), parse_transaction_time(F.col("c")).isNotNull(), parse_amount(F.col("c")).isNotNull()
    ).orderBy("i").collect()
    assert [tuple(r)[1:] for r in got] == [(False, False, False)] * 3 + [(True, True, True), (False, False, True), (False, False, True), (False, False, False), (True, True, True)]


def test_forecast_of_short_histories(spark):
    months = [("one", 5, 900), ("two", 4, 100), ("two", 5, 300), *(("five", m, 100 * m) for m in range(1, 6)), ("gap", 1, 300), ("gap", 5, 300)]
    rows = spark.createDataFrame(months, "account_number string, month int, amount int").select(
        "account_number", "amount", F.lit(True).alias("is_expense"), F.make_date(F.lit(2024), "month", F.lit(9)).alias("booking_date"))
    got = {r.account_number: r.forecast_spent for r in forecast_monthly_spending(rows).collect()}
    assert got == {"one": 900, "two": 200, "five": 400, "gap": 100}


def _scratch():
    return tempfile.mkdtemp(prefix="ledgerflow-test-")
