"""Ingestion against a plain-Python model of the per-file rules, on randomly
generated statements (made up for the test: bad cells, misspelt directions,
padding, exact copies and over-long text included)."""

from __future__ import annotations

import decimal
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerflow.functions.text import UNICODE_WHITE_SPACE
from ledgerflow.operators import statements as S
from ledgerflow.session import prepare
from tests.statements import HEADERS, statement_frames
from tests.test_parsing import py_amount, py_day, py_time

DIRECTIONS = {"Bejövő": "IN", "Kimenő": "OUT"}

cell_row = st.tuples(
    st.sampled_from(["2021-03-01 10:00:00", "2021-03-02 11:30:00.5", "2021.03.03. 08:00:00", "44260.25"] * 6 + ["bad"]),
    st.sampled_from(["2021-03-01", None, "44260"]),
    st.sampled_from([None, "Átutalás"] * 6 + ["x" * 51]),
    st.sampled_from(["Bejövő", "Kimenő"] * 6 + ["bejövő", "OUT"]),
    st.sampled_from([None, "Napbolt Kft", "  Napbolt Kft\t", " ", "Villamos"]),
    st.sampled_from([None, "HU-1"]),
    st.sampled_from([None, "Élelmiszer"]),
    st.sampled_from([None, " to persely ", "bolt"]),
    st.sampled_from(["Fő számla"]),
    st.sampled_from(["00000001"] * 8 + [None]),
    st.sampled_from(["-2500.5", "100", "0.4", "-3", "2.5"] * 4 + ["1 234,50"]),
    st.sampled_from(["HUF", "huf"]),
)

files_strategy = st.lists(
    st.lists(cell_row, min_size=0, max_size=6).flatmap(
        lambda rows: st.just(rows + rows[:1])  # an exact copy inside the file
    ),
    min_size=1,
    max_size=4,
)


def model(files):
    """Expected accepted raw rows (without lineage time) of each file."""
    out = Counter()
    for file_id, rows in enumerate(files, start=1):
        typed = []
        bad = False
        for r in rows:
            t, d, a = py_time(r[0]), py_day(r[1]), py_amount(r[10])
            bad |= (r[0] is not None and t is None) or (r[1] is not None and d is None) or (r[10] is not None and a is None)
            typed.append((t, d, r[2], DIRECTIONS.get(r[3]), *r[4:10], a, r[11]))
        if bad:
            continue
        groups = set(typed)
        clean = []
        for g in groups:
            name = None if g[4] is None else g[4].strip(UNICODE_WHITE_SPACE)
            desc = None if g[7] is None else g[7].strip(UNICODE_WHITE_SPACE)
            amount = None if g[10] is None else abs(g[10]).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
            clean.append((g[0], g[1], g[2], g[3], name, g[5], g[6], desc, g[8], g[9], amount, g[11]))
        violates = any(
            c[0] is None or c[3] is None or c[9] is None or c[10] is None or c[11] is None
            or (c[2] is not None and len(c[2]) > 50)
            for c in clean
        )
        if violates:
            continue
        for c in clean:
            out[(*c, f"file{file_id}.xlsx")] += 1
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files_strategy)
def test_ingestion_matches_model(spark, files):
    prepare(spark)
    frames = [(i, f"/inbox/2021-04-0{i}/file{i}.xlsx", HEADERS, [list(r) for r in rows]) for i, rows in enumerate(files, start=1)]
    exported, cells = statement_frames(spark, frames)
    accepted = S.accepted_statement_rows(exported, cells, F.lit("2021-04-10 00:00:00").cast("timestamp"))
    got = Counter(tuple(r)[:12] + (r["_source_file"],) for r in accepted.collect())
    want = model(files)
    assert got == want


@settings(max_examples=1, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.just([[("2021-03-01 10:00:00", "2021-03-01", None, "Kimenő", "  Napbolt Kft\t", None, None, None,
                  "Fő számla", "00000001", "-2.5", "huf")] * 2]))
def test_model_accepts_a_clean_file(spark, files):
    assert sum(model(files).values()) == 1
    test_ingestion_matches_model.hypothesis.inner_test(spark, files)
