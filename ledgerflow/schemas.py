"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

CELL_COLUMNS: tuple[str, ...] = (
    "transactions_date",
    "booking_date",
    "transaction_type",
    "direction",
    "counterparty_name",
    "counterparty_account_id",
    "spending_category",
    "description",
    "account_name",
    "account_number",
    "amount",
    "currency",
)

LINEAGE_COLUMNS: tuple[str, ...] = ("_source_file", "_ingested_at")

# One row per workbook that arrived in the inbox.
EXPORT_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("byte_size", T.LongType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
    ]
)

# One row per data row of a workbook's first sheet; every cell is text.
EXPORT_ROWS = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("row_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in CELL_COLUMNS]
)

# Typed statement rows, amount still signed with decimals (snapshots).
TYPED_AMOUNT = T.DecimalType(38, 10)
RAW_AMOUNT = T.DecimalType(38, 0)


def _raw_like(amount_type: T.DataType) -> T.StructType:
    fields = [
        T.StructField("transactions_date", T.TimestampType()),
        T.StructField("booking_date", T.DateType()),
    ]
    for c in CELL_COLUMNS[2:10]:
        fields.append(T.StructField(c, T.StringType()))
    fields += [
        T.StructField("amount", amount_type),
        T.StructField("currency", T.StringType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("_ingested_at", T.TimestampType()),
    ]
    return T.StructType(fields)


# The raw transaction table: fourteen columns, lineage last.
RAW = _raw_like(RAW_AMOUNT)
RAW_COLUMNS: tuple[str, ...] = tuple(RAW.fieldNames())

# Snapshot rows: raw layout, amount not yet rounded.
SNAPSHOT = _raw_like(TYPED_AMOUNT)
