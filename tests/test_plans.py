"""Physical plan shapes that matter at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import marts as M
from ledgerflow.operators import statements as S
from ledgerflow.plans import layers, reports
from ledgerflow.plans.jobs import cleaned_snapshot_rows, only_new_rows, repeated_digests, typed_snapshot_rows
from ledgerflow.sources.tables import export_files, export_rows, ledger_raw, materialise
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    """The plan as it ran, with what adaptive execution changed."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    return plan.split("== Initial Plan ==")[0]


def test_fact_needs_no_shuffle(spark):
    plan = _plan(layers.fct_transactions(spark, sf_dir("sf0.001")))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_monthly_report_prunes_columns_and_aggregates_partially(spark):
    df = layers.fct_monthly_spending(spark, sf_dir("sf0.001"))
    plan = _plan(df)
    assert "partial_sum" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    # Only the booking date, the amount and what the expense flag reads.
    assert "ReadSchema: struct<booking_date:date,direction:string,description:string,amount:decimal(38,0)>" in scan


def test_ingestion_stage_one_does_not_shuffle_statement_rows(spark):
    import datetime as dt

    base = sf_dir("sf0.001")
    snap = typed_snapshot_rows(export_files(spark, base), export_rows(spark, base), dt.datetime(2024, 1, 1))
    plan = _final_plan(snap)
    # No shuffle keyed by file; a small single-file input may be spread
    # round-robin over the cores before parsing.
    assert "Exchange hashpartitioning" not in plan
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_deduplication_is_the_one_skew_safe_shuffle(spark):
    import datetime as dt

    base = sf_dir("sf0.001")
    snap = typed_snapshot_rows(export_files(spark, base), export_rows(spark, base), dt.datetime(2024, 1, 1))
    plan = _plan(cleaned_snapshot_rows(snap))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1
    # Keyed by the file and all values, not by the file alone, so one large
    # file spreads over many partitions; copies collapse before the shuffle.
    assert "file_id" in exchanges[0] and "description" in exchanges[0] and "amount" in exchanges[0]
    assert plan.count("HashAggregate") >= 2


def _without_guessed_broadcasts(spark, build) -> tuple[str, list]:
    """The final plan and the rows when only measured tables are broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = build()
        return _final_plan(df), df.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_new_rows_are_found_without_shuffling_them(spark):
    raw = ledger_raw(spark, sf_dir("sf0.001"))
    known = raw.where("amount % 2 = 0")
    plan, rows = _without_guessed_broadcasts(spark, lambda: only_new_rows(raw, known))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert 0 < len(rows) < raw.count()


def test_only_rows_with_a_copy_are_shuffled(spark):
    import datetime as dt

    base = sf_dir("sf0.001")
    snap = typed_snapshot_rows(export_files(spark, base), export_rows(spark, base), dt.datetime(2024, 1, 1))
    snap = materialise(snap.union(snap.limit(20)), "test-rows")
    plan, rows = _without_guessed_broadcasts(spark, lambda: cleaned_snapshot_rows(snap, repeated_digests(snap)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan and plan.count("Exchange hashpartitioning") == 1
    assert sorted(rows, key=str) == sorted(cleaned_snapshot_rows(snap).collect(), key=str)


def test_lazy_ingestion_never_windows_over_files(spark):
    base = sf_dir("sf0.001")
    accepted = S.accepted_statement_rows(export_files(spark, base), export_rows(spark, base), F.lit("2024-01-01").cast("timestamp"))
    assert "Window" not in _plan(accepted)


def test_category_report_joins_after_aggregating(spark):
    df = layers.fct_category_monthly_spending(spark, sf_dir("sf0.01"))
    plan = _final_plan(df)
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan
    join_line = next(i for i, line in enumerate(plan.splitlines()) if "Join" in line)
    agg_line = max(i for i, line in enumerate(plan.splitlines()) if "HashAggregate" in line and "sum" in line)
    assert agg_line > join_line  # the aggregate sits below (before) the join


def test_top_k_uses_partial_group_limit(spark):
    plan = _plan(reports.top_counterparties_monthly(spark, sf_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_raw_filter_reaches_the_scan(spark):
    df = layers.classified(spark, sf_dir("sf0.001")).where(F.col("account_number") == "99900117")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(account_number), EqualTo(account_number,99900117)]" in plan


def test_calendar_collects_nothing_to_the_driver(spark):
    cal = M.dim_date(M.date_spine(M.booking_date_bounds(layers.classified(spark, sf_dir("sf0.001")))))
    plan = _plan(cal)
    assert "Generate explode" in plan


def test_category_join_broadcasts_the_measured_dimension(spark):
    plan = _final_plan(layers.join_category(spark, sf_dir("sf0.01")))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "SortMergeJoin" not in plan


def test_anomalies_filter_expense_rows_without_shuffling_them(spark):
    # The flagged pairs are written first; the final join broadcasts them to
    # the expense rows as they are read, so no exchange touches the rows.
    plan = _final_plan(reports.amount_anomalies(spark, sf_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
