"""Exact search for the vectors with the largest inner products, as a Voronoi join.

Pivots divide the vectors into cells. A cell's summary (its size, its radius and the
vectors' largest norm) bounds the inner products that a query can have there:
for the pivot ``p`` and radius ``r``, they differ from ``<q, p>`` by at most ``|q| r``.
Cells taken by their lower bounds until they hold enough vectors give a score
that the answer reaches for certain; only cells whose upper bound reaches it too get
the query. They are solved block by block, and the best of all blocks remain.

Defined results for odd rows: vectors that are null, or hold a null or non-finite
component, take no part; shorter vectors count as filled up with zeros; rows that
repeat a ``vec_id`` count as one vector, the largest in array order; rows without
``vec_id`` take no part. Scores are exact while they stay below 2**53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored
from ledgerflow.sources.tables import read_table

SCALE = 64
PIVOTS = 128
#: A task holds at most about so many vectors and so many queries at a time.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 4096


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v``, the components times ``SCALE`` rounded down."""
    finite = "embedding IS NOT NULL AND vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(finite)
        .groupBy("vec_id").agg(F.max("embedding").alias("v"))
        .select("vec_id", F.expr(f"transform(v, x -> double(floor({SCALE} * x)))").alias("v"))
    )


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """A row of ``size`` components for each vector."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _top(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each query the columns of its best ``k`` scores; ``ids`` are sorted, so equal
    scores go to the smaller id."""
    scores[ids == own[:, None]] = -np.inf
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    for i, row in enumerate(scores):
        near = np.flatnonzero((row >= least[i]) & (row > -np.inf))
        yield i, near[np.argsort(-row[near], kind="stable")[:k]]


def largest_products(vectors: DataFrame, is_query: F.Column, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: for each row of ``vectors``
    (``vec_id``, ``v``) with ``is_query``, the ``k`` other rows with the largest
    inner products, equal ones by the smaller ``vec_id``."""
    vectors = stored(vectors)
    size = vectors.agg(F.max(F.size("v"))).first()[0] or 0
    sample = vectors.select("v").distinct().orderBy(F.xxhash64("v")).limit(PIVOTS).collect()
    pivots = np.zeros((max(1, len(sample)), size))
    for row, (v,) in zip(pivots, sample):
        row[: len(v)] = v

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            m = _matrix(batch["v"], size)
            distance = (m**2).sum(axis=1)[:, None] - 2 * m @ pivots.T + (pivots**2).sum(axis=1)
            cell = distance.argmin(axis=1)
            radius = np.sqrt(((m - pivots[cell]) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], pa.array(cell), pa.array(radius)], ["vec_id", "v", "cell", "radius"])

    cells = stored(vectors.mapInArrow(assign, "vec_id long, v array<double>, cell long, radius double"))
    summary = {r.cell: r for r in cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("radius").alias("radius")).collect()}
    # a cell that holds a large part of all vectors is several blocks
    parts = {cell: -(-r.n // BLOCK_ROWS) for cell, r in summary.items()}
    numbers = sorted(summary)
    centre, radius = pivots[numbers], np.array([summary[c].radius for c in numbers])
    count = np.array([summary[c].n for c in numbers], np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every block that it has to see."""
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                q = _matrix(part["v"], size)
                middle, slack = q @ centre.T, np.sqrt((q**2).sum(axis=1))[:, None] * radius * (1 + 1e-9) + 1e-6
                order = np.argsort(slack - middle, axis=1)
                # one more than k, as the query itself may be among them
                enough = (np.cumsum(count[order], axis=1) > k).argmax(axis=1)
                reached = np.take_along_axis(middle - slack, order, 1)[np.arange(len(q)), enough]
                if count.sum() <= k:
                    reached[:] = -np.inf
                query, cell = np.nonzero(middle + slack >= reached[:, None])
                times = np.array([parts[numbers[c]] for c in cell], np.int64)
                slices = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                chosen = part.take(pa.array(np.repeat(query, times)))
                yield pa.RecordBatch.from_arrays([chosen["vec_id"], chosen["v"], pa.array(np.repeat(np.array(numbers)[cell], times)), pa.array(slices)], ["vec_id", "v", "cell", "part"])

    queries = cells.where(is_query)
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("long").alias("query_block")
    asked = queries.select("vec_id", "v").mapInArrow(spread, "vec_id long, v array<double>, cell long, part long").select("*", block)
    n_parts = F.element_at(F.create_map(*[F.lit(x).cast("long") for item in parts.items() for x in item]), F.col("cell")) if parts else F.lit(1)
    there = cells.select("vec_id", "v", "cell", F.pmod(F.xxhash64("vec_id", F.lit(1)), n_parts).alias("part"),
                         F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("query_block"))

    def solve(asked: pa.Table, there: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if asked.num_rows and there.num_rows:
            there = there.sort_by("vec_id").combine_chunks()
            ids, own = there["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
            m, q = _matrix(there["v"].combine_chunks(), size), _matrix(asked["v"].combine_chunks(), size)
            for start in range(0, len(q), 256):
                scores = q[start : start + 256] @ m.T
                for i, best in _top(scores, ids, own[start : start + 256], k):
                    for column, values in zip(out, (np.full(len(best), own[start + i]), ids[best], scores[i, best])):
                        column.append(values)
        return pa.table([np.concatenate(c) for c in out], ["query_id", "vec_id", "score"])

    key = ["cell", "part", "query_block"]
    found = asked.groupBy(*key).cogroup(there.groupBy(*key)).applyInArrow(solve, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 largest inner products for every vector whose id is divisible by 20."""
    return largest_products(whole_vectors(read_table(spark, base_dir, "embeddings")), F.col("vec_id") % 20 == 0, 20)
