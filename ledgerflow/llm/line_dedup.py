"""Drop lines that other documents already hold.

Every line is reduced to a key (white space stripped at both ends, A-Z in lower
case) and a 128-bit hash of it.  The hashes are range-partitioned and sorted by
document and position within each hash, so that the first occurrence is read
off the sorted stream.  The text itself takes no part in that: the result is a
compressed bitmap of the dropped lines of each document, which
:func:`apply_drops` joins to the text.  Built-in functions only.

Defined results for odd rows: a null or empty text is one empty line; a row
without ``doc_id`` is no document that others could refer to and stays whole;
rows that repeat a ``doc_id`` count as one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import documents

#: Keys with fewer characters are never dropped.
MIN_KEY_CHARS = 10
#: A hash held by many documents is first resolved within so many slices of them.
SLICES = 64
BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text) -> F.Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_drops(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """For each document that loses lines: ``doc_id``, ``text_hash`` and ``drops``,
    its dropped lines as 64-line words ``(word, bits)``; words without a dropped
    line are left out.

    A key of at least ``min_chars`` characters that two or more documents hold
    stays in the one with the smallest ``doc_id``.
    """
    key = F.translate(F.btrim(F.col("line"), F.lit(BLANKS)), UPPER, LOWER)
    lines = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
        .withColumn("key", key)
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"))
    )
    # A hash that a third of all documents hold is spread over the slices; what is
    # left of it after the first pass is one document for each slice.
    order = ("doc_id", "text_hash", "pos")
    in_slice = Window.partitionBy("h1", "h2", "slice").orderBy(*order)
    later = (
        lines.repartitionByRange("h1", "h2", "slice")
        .withColumn("later", F.col("doc_id") > F.first("doc_id").over(in_slice))
        .withColumn("tier", F.when(F.col("later"), F.col("slice")).otherwise(-1))
    )
    overall = Window.partitionBy("h1", "h2", "tier").orderBy(*order)
    dropped = later.withColumn("first_doc", F.first("doc_id").over(overall)).where("later OR doc_id > first_doc")
    return (
        dropped.groupBy("doc_id", "text_hash", F.expr("CAST(pos DIV 64 AS INT)").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("drops"))
    )


def apply_drops(docs: DataFrame, drops: DataFrame) -> DataFrame:
    """``docs`` without the dropped lines; the others stay, joined by line feeds.
    Adds ``lines_before`` and ``lines_dropped`` after the columns of ``docs``."""
    gap = "IF(i = 0, w.word, w.word - drops[i - 1].word - 1)"
    bitmaps = drops.select(
        "doc_id", "text_hash",
        F.expr(f"flatten(transform(drops, (w, i) -> concat(array_repeat(0L, {gap}), array(w.bits))))").alias("bits"),
        F.expr("aggregate(drops, 0L, (n, w) -> n + bit_count(w.bits))").alias("n"),
    ).alias("b")
    same = (F.col("d.doc_id") == F.col("b.doc_id")) & (F.xxhash64(F.col("d.text")) == F.col("b.text_hash"))
    text = F.coalesce(F.col("d.text"), F.lit(""))
    kept = F.array_join(
        F.filter(_lines(text), lambda _, i: F.coalesce(
            F.getbit(F.get(F.col("b.bits"), F.floor(i / 64).cast("int")), i % 64), F.lit(0)) == 0), "\n")
    columns = [F.when(F.col("b.n").isNull(), text).otherwise(kept).alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    return docs.alias("d").join(bitmaps, same, "left").select(
        *columns,
        F.size(_lines(text)).cast("long").alias("lines_before"),
        F.coalesce(F.col("b.n"), F.lit(0)).cast("long").alias("lines_dropped"),
    )


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document: how many lines it has, how many of them an earlier
    document already holds, and a digest of the text without those."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    return apply_drops(docs, line_drops(docs)).select(
        "doc_id", F.col("lines_before").alias("n_lines"), F.col("lines_dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
