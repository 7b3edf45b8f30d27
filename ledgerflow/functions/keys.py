"""Deterministic, NULL-safe hash keys.

A key is the lower-case hex MD5 of its parts' text joined by '-', with a
NULL part replaced by a fixed sentinel first (``concat_ws`` would otherwise
skip it and shift the remaining parts).  Keys are written as Spark SQL
expressions so the same text serves DataFrames (``F.expr``) and catalog
views.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.profile import NULL_KEY_PART


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def key_text_of_time_sql(column: str) -> str:
    """A timestamp as key text: UTC 'yyyy-MM-dd HH:mm:ss', then '.' and the
    fraction without trailing zeros when not whole, then '+00'.

    Spark's string form of a timestamp in a UTC session is exactly the
    first two parts, so the key needs the session zone pinned to UTC."""
    return f"concat(cast({column} AS string), '+00')"


def surrogate_key_sql(parts: list[str], null_part: str = NULL_KEY_PART) -> str:
    """MD5 over the parts' text joined by '-', NULL parts replaced."""
    texts = [f"coalesce(cast({p} AS string), {sql_string(null_part)})" for p in parts]
    return f"md5(concat_ws('-', {', '.join(texts)}))"


def surrogate_key(*parts: Column, null_part: str = NULL_KEY_PART) -> Column:
    """Column form of :func:`surrogate_key_sql`."""
    texts = [F.coalesce(p.cast("string"), F.lit(null_part)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
