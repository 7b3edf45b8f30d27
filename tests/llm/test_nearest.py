import numpy as np
from pyspark.sql import functions as F

from ledgerflow.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, v string, cell int"


def expected(rows, k, every):
    best = {}
    for vec_id, v in rows:
        if vec_id is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            best[vec_id] = max(best.get(vec_id, []), v)
    size = max(map(len, best.values()), default=0)
    m = {i: np.floor(64 * np.array([*v, *[0.0] * (size - len(v))], np.float32).astype(float)).astype(int) for i, v in best.items()}
    return sorted((q, rank, i, -s) for q in m if q % every == 0 for rank, (s, i) in enumerate(sorted((-int(m[q] @ m[i]), i) for i in m if i != q)[:k], 1))


def check(spark, rows, k=20, every=5):
    vectors = nearest.whole_vectors(spark.createDataFrame([(i, v, 0, "x", 1) for i, v in rows], SCHEMA))
    got = nearest.largest_products(vectors, F.col("vec_id") % every == 0, k).collect()
    assert sorted(map(tuple, got)) == expected(rows, k, every)


def test_clusters_ties_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 50)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 30)
    random = np.random.default_rng(5)
    centres = random.normal(0, 3, (8, 6))
    rows = [(i, (centres[i % 8] + random.normal(0, 0.1, 6)).astype(np.float32).tolist()) for i in range(400)]
    check(spark, rows + [(1000 + i, [1.0] * 6) for i in range(300)], k=7)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    check(spark, [(0, [1.0, 2.0]), (5, None), (10, [1.0, None]), (15, [nan, 1.0]), (20, [inf, 1.0]), (None, [1.0, 1.0]),
                  (25, [-0.01, 0.5]), (25, [-0.01, 0.5]), (30, [3.0]), (31, [])])
    check(spark, [])
    check(spark, [(5, [1.0])])


def test_whole_table(spark, mid_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{mid_dir}/embeddings.parquet").collect()]
    assert sorted(map(tuple, nearest.nearest_vectors(spark, mid_dir).collect())) == expected(rows, 20, 20)
