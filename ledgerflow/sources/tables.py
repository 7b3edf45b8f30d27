"""A table directory: each table is stored as ``<base_dir>/<name>.parquet``
(a Parquet file or a folder of Parquet files).

Tables with a declared layout are read with that schema, so a column the
stored files lack (rows written before the lineage columns existed) reads
as NULL instead of breaking the read or depending on which file is listed
first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.session import run_folder

EXPORT_FILES = "export_files"
EXPORT_ROWS = "export_rows"
LEDGER_RAW = "ledger_raw"
LEDGER_RAW_V1 = "ledger_raw_v1"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Workbooks listed in the inbox."""
    return read_table(spark, base_dir, EXPORT_FILES, schemas.EXPORT_FILES)


def export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded first-sheet rows of the workbooks, all cells as text."""
    return read_table(spark, base_dir, EXPORT_ROWS, schemas.EXPORT_ROWS)


def ledger_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw transaction table."""
    return read_table(spark, base_dir, LEDGER_RAW, schemas.RAW)


def read_raw_paths(spark: SparkSession, *paths: str) -> DataFrame:
    """Raw rows from any number of folders or files in one scan, with the
    fourteen-column layout; older twelve-column batches get NULL lineage.
    Folders are read recursively (batch sub-folders are data, not
    partition columns)."""
    return (
        spark.read.schema(schemas.RAW)
        .option("recursiveFileLookup", "true")
        .parquet(*paths)
    )


def raw_with_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current fourteen-column raw rows and the older twelve-column batches
    read together as one table."""
    return read_raw_paths(
        spark, table_path(base_dir, LEDGER_RAW), table_path(base_dir, LEDGER_RAW_V1)
    )


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder in the session's shared working
    directory and read it back: later jobs start from the written files
    (lineage cut, one computation), and its row count is read from the
    Parquet footers."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


#: A table is broadcast only up to this measured size.
BROADCAST_BYTES = 64_000_000


def is_small(df: DataFrame) -> bool:
    """Whether the table's text form, which is larger than its rows in memory for
    all but very short values, is within ``BROADCAST_BYTES``."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))) + 16)).first()[0]
    return (size or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, purpose: str) -> DataFrame:
    """Materialise a table (see :func:`materialise`) and hint it for broadcast
    only when its measured size allows; beyond that the join it takes part
    in stays a shuffle join."""
    kept = materialise(df, purpose)
    return F.broadcast(kept) if is_small(kept) else kept


def broadcast_if_few(df: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, for a cheap projection of a stored table
    (one row per file, say): nothing is written."""
    return F.broadcast(df) if is_small(df) else df
