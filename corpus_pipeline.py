"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  :func:`run` writes every stage's
result under the shared checkpoint folder and reads it back for the next one, so a
lost executor costs at most the stage that is running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import language_id
from ledgerflow.llm.decontamination import benchmark_matches
from ledgerflow.llm.line_dedup import apply_drops, line_drops
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.packing import VOCABULARY, pack
from ledgerflow.llm.tables import documents
from ledgerflow.session import run_folder
from ledgerflow.sources.tables import read_table


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language_id.with_clear_language(docs, language_id.model_of(spark, docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier document holds; documents left without text go."""
    # the other columns travel in one, as they may have the names of what is added here
    packed = docs.select("doc_id", "text", F.struct(*(f"`{name}`" for name in docs.columns if name != "text")).alias("row"))
    left = apply_drops(packed, line_drops(packed)).where("lines_dropped = 0 OR trim(text) <> ''")
    changed = {"text": F.col("text"), "n_chars": F.char_length("text")}
    return left.select(*((changed[name] if name in changed else F.col(f"row.`{name}`")).cast(kind).alias(name) for name, kind in docs.dtypes))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies. Rows without an id stay."""
    extra = near_duplicates(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    left = docs.alias("d").join(extra.alias("e"), F.col("d.doc_id") == F.col("e.copy_id"), "left_anti")
    return left.dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows without text or ``doc_id`` stay; of rows that
    share a ``doc_id`` all go when one of them contains an item."""
    found = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("match_id")).distinct()
    return docs.alias("d").join(found.alias("m"), F.col("d.doc_id") == F.col("m.match_id"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 1024 tokens. A row without text is packed as
    its end token alone; rows without ``doc_id`` and repeated ones are packed each."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("language", keep_clear_language),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs, folder = documents(spark, sf_dir), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
