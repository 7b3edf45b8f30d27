"""Each failure case is the golden statement with one change (invented
data); every gate must be seen to fail at least once."""

from __future__ import annotations

import copy

import pytest
from pyspark.errors import ArithmeticException, PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.operators import marts as M
from ledgerflow.operators import quality as Q
from ledgerflow.operators import statements as S
from ledgerflow.operators import transactions as X
from ledgerflow.session import prepare
from tests.statements import GOLDEN, HEADERS, golden_frames, statement_frames


def _at():
    return F.lit("2021-04-05 08:00:00").cast("timestamp")


def _golden(change=None):
    rows = copy.deepcopy(GOLDEN)
    if change:
        change(rows)
    return rows


def _load(spark, rows=None, headers=None, strict=False):
    prepare(spark)
    files, cells = golden_frames(spark, rows, headers)
    return S.accepted_statement_rows(files, cells, _at(), strict=strict)


def _reason(spark, rows=None, headers=None):
    files, cells = golden_frames(spark, rows, headers)
    out = S.file_rejections(files, cells).collect()
    return (out[0]["reason"], out[0]["bad_rows"]) if out else None


def test_missing_required_header_rejects_file(spark):
    headers = [h for h in HEADERS if h != "Összeg"]
    assert _load(spark, headers=headers).count() == 0
    assert _reason(spark, headers=headers) == ("header", 0)
    files, _ = golden_frames(spark, headers=headers)
    v = S.validate_headers(files).first()
    assert v["missing"] == ["Összeg"] and v["unknown"] == [] and not v["ok"]


def test_unknown_header_rejects_file(spark):
    headers = HEADERS + ["Megjegyzés", "Megjegyzés"]
    assert _load(spark, headers=headers).count() == 0
    v = S.validate_headers(golden_frames(spark, headers=headers)[0]).first()
    assert v["unknown"] == ["Megjegyzés"] and v["missing"] == []


def test_empty_header_list_misses_all_required(spark):
    v = S.validate_headers(golden_frames(spark, headers=[])[0]).first()
    assert len(v["missing"]) == 8


def test_optional_header_loads_but_fails_strict_contract(spark):
    headers = [h for h in HEADERS if h != "Típus"]
    rows = _golden(lambda r: [x.__setitem__(2, None) for x in r])
    assert _load(spark, rows, headers).count() == 8
    assert _load(spark, rows, headers, strict=True).count() == 0


@pytest.mark.parametrize("column, value", [(10, "1 234,50"), (0, "not a date"), (1, "2021.13.01.")])
def test_bad_cell_loads_nothing(spark, column, value):
    rows = _golden(lambda r: r[0].__setitem__(column, value))
    assert _load(spark, rows).count() == 0
    assert _reason(spark, rows) == ("cell", 1)


@pytest.mark.parametrize("word", ["bejövő", "IN", "Kimeno", "Bejövő ", "Bejövő"])
def test_misspelt_direction_rejects_file(spark, word):
    rows = _golden(lambda r: r[0].__setitem__(3, word))
    assert _load(spark, rows).count() == 0
    assert _reason(spark, rows) == ("contract", 1)


def test_too_long_text_rejects_file(spark):
    rows = _golden(lambda r: r[0].__setitem__(2, "x" * 51))
    assert _load(spark, rows).count() == 0


def test_strict_contract_rejects_null_booking_date(spark):
    assert _load(spark, strict=True).count() == 0
    files, cells = golden_frames(spark)
    judged = S.contract_verdicts(S.clean_values(S.dedup_rows(S.coerce_types(S.scan_statements(files, cells)))), strict=True)
    assert tuple(judged.first()) == (1, 8, 1, False)


def test_other_date_styles_parse(spark):
    prepare(spark)
    rows = _golden(
        lambda r: (
            r[0].__setitem__(0, "2020.12.30. 09:00:00"),
            r[0].__setitem__(1, "2020.12.30."),
            r[1].__setitem__(0, "44196.427083333336"),
            r[1].__setitem__(1, "44196"),
        )
    )
    files, cells = golden_frames(spark, rows)
    typed = {r["row_no"]: r for r in S.coerce_types(S.scan_statements(files, cells)).collect()}
    assert str(typed[2]["transactions_date"]) == "2020-12-30 09:00:00"
    assert str(typed[2]["booking_date"]) == "2020-12-30"
    assert str(typed[3]["transactions_date"]) == "2020-12-31 10:15:00"
    assert str(typed[3]["booking_date"]) == "2020-12-31"


def test_reload_repeats_every_key(spark):
    prepare(spark)
    files, cells = statement_frames(
        spark, [(1, "/inbox/a/golden.xlsx", HEADERS, GOLDEN), (2, "/inbox/b/golden copy.xlsx", HEADERS, GOLDEN)]
    )
    raw = S.accepted_statement_rows(files, cells, _at())
    assert raw.count() == 16
    staged = X.stage_transactions(raw)
    dups = Q.duplicate_keys(staged).collect()
    assert len(dups) == 8 and {r["rows"] for r in dups} == {2}
    counts = Q.check_counts(X.classify_transactions(staged))
    assert counts["stg_unique_transaction_id"] == 8


def test_sign_twin_survives_deduplication(spark):
    twin = list(GOLDEN[0])
    twin[10] = "-500000"
    raw = _load(spark, _golden(lambda r: r.append(twin)))
    assert raw.count() == 9
    assert Q.duplicate_keys(X.stage_transactions(raw)).count() == 1


def test_amount_rounding_to_zero_fails_positive_check(spark):
    raw = _load(spark, _golden(lambda r: r[0].__setitem__(10, "0.4")))
    counts = Q.check_counts(X.classified_from_raw(raw))
    assert counts["stg_amount_positive"] == 1


def test_half_rounds_away_from_zero(spark):
    raw = _load(spark, _golden(lambda r: r[0].__setitem__(10, "-2.5")))
    assert 3 in {int(r["amount"]) for r in raw.collect()}


def test_foreign_currency_fails_huf_check(spark):
    raw = _load(spark, _golden(lambda r: r[0].__setitem__(11, "EUR")))
    assert Q.check_counts(X.classified_from_raw(raw))["stg_currency_huf"] == 1


def test_int_overflow_fails_staging(spark):
    raw = _load(spark, _golden(lambda r: r[0].__setitem__(10, "2147483648")))
    assert raw.count() == 8
    with pytest.raises((ArithmeticException, PySparkException)):
        X.stage_transactions(raw).collect()


def test_broken_flags_fail_each_flag_check(spark):
    prepare(spark)
    # Hand-built classified rows with impossible flag combinations.
    base = dict(transaction_id="k", direction="OUT", is_outflow=False, is_inflow=False, is_expense=False, is_income=False, is_transfer=False)
    rows = [
        Row(**{**base, "transaction_id": "neither"}),
        Row(**{**base, "transaction_id": "both", "is_outflow": True, "is_inflow": True}),
        Row(**{**base, "transaction_id": "transfer_expense", "is_outflow": True, "is_transfer": True, "is_expense": True}),
    ]
    df = spark.createDataFrame(rows)
    assert [r["transaction_id"] for r in Q.flag_violations(df, "int_has_direction").collect()] == ["neither"]
    assert [r["transaction_id"] for r in Q.flag_violations(df, "int_one_direction").collect()] == ["both"]
    assert [r["transaction_id"] for r in Q.flag_violations(df, "int_transfer_exclusive").collect()] == ["transfer_expense"]


def test_empty_raw_gives_empty_marts_with_schemas(spark):
    prepare(spark)
    raw = spark.createDataFrame([], schemas.RAW)
    classified = X.classified_from_raw(raw)
    fact = M.fct_transactions(classified)
    for df in (
        fact,
        M.dim_category(classified),
        M.dim_counterparty(classified),
        M.dim_date(M.date_spine(M.booking_date_bounds(classified))),
        M.fct_monthly_spending(fact),
        M.fct_monthly_saving(fact),
        M.fct_category_monthly_spending(fact, M.dim_category(classified)),
    ):
        assert df.count() == 0 and len(df.columns) > 0
    counts = Q.check_counts(classified)
    assert all(v == 0 for v in counts.values())
    bounds = M.booking_date_bounds(classified).collect()
    assert len(bounds) == 1 and bounds[0][0] is None


def test_contract_violations_count_after_in_file_deduplication(spark):
    long_type = "x" * 51
    first = list(GOLDEN[0])
    first[2] = long_type
    padded = list(first)
    padded[4] = " Acme Kft"
    # Three copies of one violating row and one copy differing only in padding.
    rows = [first, list(first), list(first), padded] + [list(r) for r in GOLDEN[1:]]
    assert _reason(spark, rows) == ("contract", 2)
