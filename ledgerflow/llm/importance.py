"""Draw documents that resemble a target text collection (importance resampling).

Both collections are counted as bags of hashed n-grams.  A document's weight is the
log ratio of its n-grams' smoothed frequencies in the target and in the source, and
adding Gumbel noise to the weights turns "take the highest" into a random draw by weight.

To find n-grams, separators are collapsed to single spaces; one pattern with look-around at
the word edges, matched with overlaps, then gives the span of every run of words, ready for
its checksum.

Defined results for odd rows: a text that is null or has no word has weight 0 and no n-gram;
rows without ``doc_id`` have no score and are never drawn, but count; rows that repeat a
``doc_id`` are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import documents, stored
from ledgerflow.sources.tables import read_table

#: ASCII characters other than digits and lower-case letters separate words.
SEPARATORS = regex.compile(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class Resampling:
    """``longest`` words make the longest n-gram. ``percent`` of the documents with at least
    ``min_words`` words are drawn."""

    longest: int = 2
    buckets: int = 10_000
    percent: int = 10
    min_words: int = 20
    seed: int = 0


def ngram_patterns(longest: int) -> list[regex.Pattern]:
    """For each number of words a pattern for such runs in a text with single spaces."""
    return [regex.compile(rb"(?<![^ ])[^ ]+" + rb" [^ ]+" * more + rb"(?![^ ])") for more in range(longest)]


def ngram_buckets(text: str, patterns: list[regex.Pattern], buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each of its n-grams."""
    plain = SEPARATORS.sub(b" ", text.encode().lower()).strip(b" ")  # bytes.lower changes A-Z only
    found = [[crc32(m.group()) for m in pattern.finditer(plain, overlapped=True)] for pattern in patterns]
    return len(found[0]), np.array([x for sums in found for x in sums], np.uint32) % np.uint32(buckets)


def bucketed(docs: DataFrame, how: Resampling) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``buckets`` of all n-grams of each row of ``docs``
    (``doc_id``, ``text``), as little-endian unsigned 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = ngram_patterns(how.longest)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                found = [ngram_buckets(text or "", patterns, how.buckets) for text in part["text"].to_pylist()]
                n, numbers = pa.array([n for n, _ in found], pa.int64()), pa.array([x.astype("<u4").tobytes() for _, x in found], pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"], n, numbers], ["doc_id", "n_words", "buckets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, buckets binary")


def bucket_counts(rows: DataFrame, buckets: int) -> list[int]:
    """How many n-grams of all rows fall into each bucket: summed in each task first, so
    only one number for each bucket reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for numbers in batch["buckets"]:
                total += np.bincount(np.frombuffer(numbers.as_buffer(), "<u4"), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    out = [0] * buckets
    for bucket, n in rows.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(source: list[int], target: list[int]) -> np.ndarray:
    """What an n-gram of each bucket adds to a weight, in thousandths."""
    s_all, t_all = float(sum(source) + len(source)), float(sum(target) + len(target))
    return np.array([floor(1000 * log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source, target)], np.int64)


def gumbel(seed: int, doc_id: int) -> int:
    """Gumbel noise in thousandths, the same for a document in every run."""
    h = int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((h + 0.5) / 2**32)))


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with their ``rank`` by ``eligible``, then ``score``, highest first, then
    ``doc_id``. The sorted rows are numbered slice by slice, so no task holds them all."""
    order = [F.col("eligible").desc(), F.col("score").desc_nulls_last(), F.col("doc_id").asc()]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    # that id is the partition's number, then 33 bits for the row's place there
    placed = placed.withColumn("slice", F.shiftright("place", 33))
    sizes = placed.groupBy("slice").count()  # one row for each partition
    before = Window.partitionBy(F.lit(0)).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return placed.join(F.broadcast(starts), "slice").withColumn("rank", F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1).drop("slice", "start", "place")


def resampled(docs: DataFrame, target: DataFrame, how: Resampling = Resampling()) -> DataFrame:
    """Scores every row of ``docs`` (``doc_id``, ``text``) by its likeness to the texts of
    ``target``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which is 1
    for the first document drawn and null for those that are not."""
    rows = stored(bucketed(docs, how))
    wanted = bucketed(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), how)
    gain = docs.sparkSession.sparkContext.broadcast(gains(bucket_counts(rows, how.buckets), bucket_counts(wanted, how.buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(numbers.as_buffer(), "<u4") for numbers in batch["buckets"]]
            weight = [int(gain.value[numbers].sum()) for numbers in found]
            ids = batch["doc_id"].to_pylist()
            score = [None if i is None else w + gumbel(how.seed, i) for i, w in zip(ids, weight)]
            eligible = [i is not None and n >= how.min_words for i, n in zip(ids, batch["n_words"].to_pylist())]
            columns = [pa.array(x, pa.int64()) for x in (ids, [len(x) for x in found], weight, score)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(eligible)], ["doc_id", "n_features", "weight", "score", "eligible"])

    ranked = _ranked(rows.mapInArrow(weigh, "doc_id long, n_features long, weight long, score long, eligible boolean"))
    drawn = how.percent * rows.where(F.col("doc_id").isNotNull() & (F.col("n_words") >= how.min_words)).count() // 100
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))


def benchmark_like(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble those of the benchmark."""
    return resampled(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"), Resampling(longest=1, seed=2024))
