"""The scalar-function queries agree, row for row, with the same functions
written in plain Python over the raw Parquet rows."""

from __future__ import annotations

import datetime as dt
import decimal
import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerflow.plans import functions
from ledgerflow.profile import DEFAULT_PROFILE
from tests.conftest import sf_dir

P = DEFAULT_PROFILE


def raw_rows(scale: str) -> list[dict]:
    return pq.read_table(os.path.join(sf_dir(scale), "ledger_raw.parquet")).to_pylist()


def and3(a, b):
    """SQL AND over True, False and None (unknown)."""
    if a is False or b is False:
        return False
    if a is None or b is None:
        return None
    return True


def or3(a, b):
    """SQL OR over True, False and None (unknown)."""
    if a is True or b is True:
        return True
    if a is None or b is None:
        return None
    return False


def naive_utc(t: dt.datetime | None) -> dt.datetime | None:
    return None if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def time_key_text(t: dt.datetime | None) -> str | None:
    if t is None:
        return None
    t = naive_utc(t)
    text = t.strftime("%Y-%m-%d %H:%M:%S")
    if t.microsecond:
        text += "." + f"{t.microsecond:06d}".rstrip("0")
    return text + "+00"


def md5_key(*parts) -> str:
    text = "-".join(P.null_key_part if p is None else p for p in parts)
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def expected_strings(r: dict) -> tuple:
    name, desc, amount = r["counterparty_name"], r["description"], r["amount"]
    key = md5_key(time_key_text(r["transactions_date"]), None if amount is None else str(amount), r["counterparty_account_id"])
    return (
        None if r["direction"] is None else r["direction"].upper(),
        None if r["currency"] is None else r["currency"].upper(),
        None if name is None else name.strip(" "),
        None if name is None else name.strip(),
        None if desc is None else P.transfer_keyword in desc,
        None if desc is None else "persely" in desc,
        time_key_text(r["transactions_date"]),
        key,
        md5_key(name),
        None if r["_source_file"] is None else r["_source_file"].rsplit("/", 1)[-1],
    )


def expected_dates(r: dict) -> tuple:
    d = r["booking_date"]
    t = naive_utc(r["transactions_date"])
    loaded = naive_utc(r["_ingested_at"])
    parts = (None,) * 9
    if d is not None:
        parts = (
            d.year,
            (d.month - 1) // 3 + 1,
            d.month,
            d.day,
            d.isocalendar()[1],
            d.isoweekday() % 7,
            d.replace(day=1),
            d - dt.timedelta(days=d.weekday()),
            d.strftime("%Y-%m"),
        )
    return (
        None if t is None else t.date(),
        *parts,
        loaded,
        None if loaded is None else loaded.strftime("%Y%m%dT%H%M%SZ"),
    )


def expected_numbers(r: dict) -> tuple:
    a = r["amount"]
    if a is None:
        return (None,) * 6
    half = (a / 2).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
    return (str(a), a, half, int(a), abs(a), int(a) - 1)


def expected_conditions(r: dict) -> tuple:
    d, a, direction, currency = r["booking_date"], r["amount"], r["direction"], r["currency"]
    in_list = None if direction is None else direction in ("IN", "OUT")
    differs = None if currency is None else currency != P.home_currency
    return (
        r["spending_category"] if r["spending_category"] is not None else P.default_category,
        d is not None and d.isoweekday() in (6, 7),
        None if a is None else a > 0,
        and3(in_list, currency is not None),
        or3(d is None, differs),
        "IN" if direction == "IN" else "OUT",
        None if a is None else float(a),
    )


def norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    return v


def as_counter(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


CASES = {
    "string_functions": (functions.string_functions, expected_strings),
    "date_functions": (functions.date_functions, expected_dates),
    "numeric_functions": (functions.numeric_functions, expected_numbers),
    "conditional_functions": (functions.conditional_functions, expected_conditions),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_function_query_matches_python(spark, name, scale):
    query, expected = CASES[name]
    got = as_counter(query(spark, sf_dir(scale)).collect())
    want = as_counter(expected(r) for r in raw_rows(scale))
    assert want
    assert sum(got.values()) == sum(want.values())
    extra, missing = got - want, want - got
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
