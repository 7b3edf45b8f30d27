"""Staged and classified transactions.

Both layers are single projections of the raw table: every raw row stays,
nothing is joined or aggregated, so they run inside the scan's stage and
are recomputed cheaply rather than cached.

Each layer is written once, as a list of Spark SQL select expressions: the
DataFrame functions apply it with ``selectExpr`` and the published catalog
views (which must re-read the raw table on every query) use the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.keys import key_text_of_time_sql, sql_string, surrogate_key_sql
from ledgerflow.profile import DEFAULT_PROFILE, StatementProfile

FLAG_COLUMNS: tuple[str, ...] = ("is_outflow", "is_inflow", "is_expense", "is_income", "is_transfer")


def transaction_key_sql(profile: StatementProfile = DEFAULT_PROFILE) -> str:
    """The transaction key over raw columns: MD5 of the UTC time text (with
    '+00'), the whole amount and the counterparty account id, joined by '-'
    with NULL parts replaced.  Distinct transactions may share a key."""
    parts = [
        key_text_of_time_sql(c) if c == "transactions_date" else c for c in profile.key_columns
    ]
    return surrogate_key_sql(parts, profile.null_key_part)


def transaction_key(profile: StatementProfile = DEFAULT_PROFILE) -> Column:
    return F.expr(transaction_key_sql(profile))


def staged_select(profile: StatementProfile = DEFAULT_PROFILE) -> list[str]:
    """Select list of the staged layer over the raw table: add the key, take
    the UTC date of the transaction time, narrow the amount to int (an
    amount above 2147483647 fails the query), upper-case direction and
    currency, trim U+0020 spaces from name and description, and rename the
    lineage columns."""
    return [
        f"{transaction_key_sql(profile)} AS transaction_id",
        "to_date(transactions_date) AS transaction_date",
        "cast(booking_date AS date) AS booking_date",
        "transaction_type",
        "upper(direction) AS direction",
        "btrim(counterparty_name, ' ') AS counterparty_name",
        "counterparty_account_id",
        "spending_category",
        "btrim(description, ' ') AS description",
        "account_name",
        "account_number",
        "cast(amount AS int) AS amount",
        "upper(currency) AS currency",
        "_source_file AS source_file",
        "cast(_ingested_at AS timestamp_ntz) AS ingested_at",
    ]


def classified_select(profile: StatementProfile = DEFAULT_PROFILE) -> list[str]:
    """Select list of the classified layer over staged rows: default labels
    and the five flags.  A transfer is a description containing the keyword
    (case-sensitive; NULL is not a transfer) and ignores direction; expense
    and income are outflow and inflow that are not transfers.  Flags are
    never NULL."""
    transfer = f"coalesce(contains(description, {sql_string(profile.transfer_keyword)}), false)"
    outflow = "(direction <=> 'OUT')"
    inflow = "(direction <=> 'IN')"
    return [
        "transaction_id",
        "transaction_date",
        "booking_date",
        "transaction_type",
        "direction",
        "counterparty_name",
        "counterparty_name AS final_counterparty_name",
        "counterparty_account_id",
        "spending_category",
        f"coalesce(spending_category, {sql_string(profile.default_category)}) AS final_category",
        "description",
        "account_name",
        "account_number",
        "amount",
        "currency",
        "source_file",
        "ingested_at",
        f"{outflow} AS is_outflow",
        f"{inflow} AS is_inflow",
        f"{outflow} AND NOT {transfer} AS is_expense",
        f"{inflow} AND NOT {transfer} AS is_income",
        f"{transfer} AS is_transfer",
    ]


def stage_transactions(raw: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> DataFrame:
    """Standardise raw rows; keeps every row."""
    return raw.selectExpr(*staged_select(profile))


def classify_transactions(staged: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> DataFrame:
    """Label each staged row as income, expense or savings transfer."""
    return staged.selectExpr(*classified_select(profile))


def classified_from_raw(raw: DataFrame, profile: StatementProfile = DEFAULT_PROFILE) -> DataFrame:
    return classify_transactions(stage_transactions(raw, profile), profile)
