"""Builders for small, hand-made statement inputs used across tests.

Every statement row here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import schemas
from ledgerflow.profile import DEFAULT_PROFILE

HEADERS = list(DEFAULT_PROFILE.header_names)

# The nine-row golden statement, fields in header order (invented data).
GOLDEN = [
    ["2020-12-30 09:00:00", "2020-12-30", "transfer", "Bejövő", "Acme Kft", "HU-111", "Salary", "december pay", "Main", "00123456", "500000", "HUF"],
    ["2020-12-31 10:15:00", "2020-12-31", "card", "Kimenő", "  Corner Shop\t", None, "Groceries", None, "Main", "00123456", "-12000", "HUF"],
    ["2020-12-31 10:15:00", "2020-12-31", "card", "Kimenő", "  Corner Shop\t", None, "Groceries", None, "Main", "00123456", "-12000", "HUF"],
    ["2020-12-31 20:00:00", "2021-01-03", "card", "Kimenő", "Corner Shop", None, "Groceries", " bread ", "Main", "00123456", "-2500.5", "huf"],
    ["2021-01-04 12:00:00", "2021-01-04", "transfer", "Kimenő", None, "HU-222", None, "to persely", "Main", "00123456", "-30000", "HUF"],
    ["2021-01-05 12:00:00.25", "2021-01-05", "transfer", "Kimenő", None, "HU-222", None, "Persely top-up", "Main", "00123456", "-1000", "HUF"],
    ["2021-02-01 07:30:00", "2021-02-01", "transfer", "Bejövő", None, "HU-222", None, "perselyből", "Main", "00123456", "10000", "HUF"],
    ["2021-02-02 18:00:00", None, "card", "Kimenő", "   ", None, "Travel", "pending", "Main", "00123456", "-700", "HUF"],
    ["2021-04-01 09:00:00", "2021-04-01", "transfer", "Bejövő", "Acme Kft", "HU-111", "Salary", None, "Main", "00123456", "400000", "HUF"],
]

ARRIVED = dt.datetime(2021, 4, 5, 8, 0, 0)


def statement_frames(
    spark: SparkSession,
    files: list[tuple[int, str, list[str], list[list]]],
) -> tuple[DataFrame, DataFrame]:
    """(export_files, export_rows) for workbooks given as
    (file_id, path, headers, rows in known-header order)."""
    file_rows = []
    cell_rows = []
    for file_id, path, headers, rows in files:
        file_rows.append((file_id, path, ARRIVED, 1000, "Tranzakciók", headers))
        for i, row in enumerate(rows):
            cell_rows.append((file_id, i + 2, *row))
    return (
        spark.createDataFrame(file_rows, schemas.EXPORT_FILES),
        spark.createDataFrame(cell_rows, schemas.EXPORT_ROWS),
    )


def golden_frames(spark: SparkSession, rows=None, headers=None, path="/inbox/2021-04-05/golden.xlsx"):
    headers = HEADERS if headers is None else headers
    rows = GOLDEN if rows is None else rows
    return statement_frames(spark, [(1, path, headers, rows)])
