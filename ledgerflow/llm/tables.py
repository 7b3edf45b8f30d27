"""Reading documents, and cutting lineage between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import shared_root
from ledgerflow.sources.tables import read_table

#: Rows whose ``crc32(doc_id) mod 5`` is 0 are never learned from.
HELD_OUT_FOLDS = 5


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder: later steps
    read the files, also after executors are lost."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept out of every training set."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0
