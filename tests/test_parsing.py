"""Cell parsing and cleaning against plain-Python parsers, on generated
text (made up for the test, including malformed cells)."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import parse_amount
from ledgerflow.functions.dates import parse_booking_date, parse_transaction_time
from ledgerflow.functions.text import UNICODE_WHITE_SPACE, strip_white_space
from ledgerflow.session import prepare

EPOCH = dt.datetime(1899, 12, 30)


def py_time(cell):
    if cell is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?", cell)
    if m:
        try:
            base = dt.datetime(*map(int, m.groups()[:6]))
        except ValueError:
            return None
        return base + dt.timedelta(microseconds=int((m.group(7) or "0").ljust(6, "0")))
    m = re.fullmatch(r"(\d{4})\.(\d{2})\.(\d{2})\. (\d{2}):(\d{2}):(\d{2})", cell)
    if m:
        try:
            return dt.datetime(*map(int, m.groups()))
        except ValueError:
            return None
    if re.fullmatch(r"\d+(\.\d+)?", cell):
        millis = (decimal.Decimal(cell) * 86_400_000).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
        return EPOCH + dt.timedelta(milliseconds=int(millis))
    return None


def py_day(cell):
    if cell is None:
        return None
    for pattern in (r"(\d{4})-(\d{2})-(\d{2})", r"(\d{4})\.(\d{2})\.(\d{2})\."):
        m = re.fullmatch(pattern, cell)
        if m:
            try:
                return dt.date(*map(int, m.groups()))
            except ValueError:
                return None
    if re.fullmatch(r"\d+", cell):
        return (EPOCH + dt.timedelta(days=int(cell))).date()
    return None


def py_amount(cell):
    if cell is None or not re.fullmatch(r"-?\d+(\.\d+)?", cell):
        return None
    return decimal.Decimal(cell).quantize(decimal.Decimal("1e-10"), rounding=decimal.ROUND_HALF_UP)


digits = st.integers
time_cells = st.one_of(
    st.none(),
    st.builds(lambda y, mo, d, h, mi, s, f: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}" + (f".{f}" if f else ""),
              digits(1990, 2030), digits(1, 13), digits(1, 31), digits(0, 23), digits(0, 59), digits(0, 59),
              st.sampled_from(["", "5", "25", "123", "000100", "999999", "1234567"])),
    st.builds(lambda y, mo, d, h, mi, s: f"{y:04d}.{mo:02d}.{d:02d}. {h:02d}:{mi:02d}:{s:02d}",
              digits(1990, 2030), digits(1, 12), digits(1, 31), digits(0, 23), digits(0, 59), digits(0, 59)),
    st.builds(lambda n, f: f"{n}" + (f".{f}" if f else ""), digits(30000, 50000), st.sampled_from(["", "5", "25", "427083333336", "0001"])),
    st.sampled_from(["not a date", "2021-01-05", "2021-1-5 10:00:00", " 2021-01-05 10:00:00", "44196,5", "-1", ""]),
)
day_cells = st.one_of(
    st.none(),
    st.builds(lambda y, mo, d: f"{y:04d}-{mo:02d}-{d:02d}", digits(1990, 2030), digits(1, 13), digits(1, 31)),
    st.builds(lambda y, mo, d: f"{y:04d}.{mo:02d}.{d:02d}.", digits(1990, 2030), digits(1, 12), digits(1, 31)),
    st.builds(str, digits(30000, 50000)),
    st.sampled_from(["44196.5", "2021.01.05", "05/01/2021", ""]),
)
amount_cells = st.one_of(
    st.none(),
    st.builds(lambda s, i, f: f"{s}{i}" + (f".{f}" if f else ""), st.sampled_from(["", "-"]), digits(0, 10**9), st.sampled_from(["", "5", "50", "0001"])),
    st.sampled_from(["1 234,50", "+5", "1e3", ".5", "5.", "--1", ""]),
)

PARSE_SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@PARSE_SETTINGS
@given(st.lists(st.tuples(time_cells, day_cells, amount_cells), min_size=1, max_size=60))
def test_parsers_match_python(spark, cells):
    prepare(spark)
    df = spark.createDataFrame(cells, "t string, d string, a string")
    got = df.select(
        parse_transaction_time(F.col("t")).alias("t"),
        parse_booking_date(F.col("d")).alias("d"),
        parse_amount(F.col("a")).alias("a"),
    ).collect()
    for (t, d, a), row in zip(cells, got):
        assert row["t"] == py_time(t), t
        assert row["d"] == py_day(d), d
        assert row["a"] == py_amount(a), a


names = st.text(alphabet=st.sampled_from(list("ab Éő") + list(UNICODE_WHITE_SPACE) + ["\x1c"]), max_size=12)


@PARSE_SETTINGS
@given(st.lists(st.one_of(st.none(), names), min_size=1, max_size=60))
def test_strip_matches_unicode_white_space(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_white_space(F.col("v"))).collect()]
    assert got == [None if v is None else v.strip(UNICODE_WHITE_SPACE) for v in values]
