"""Importance resampling compared with a plain count of all n-grams."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

from ledgerflow.llm.importance import Resampling, resampled

HOW = Resampling(longest=3, buckets=50, percent=30, min_words=4, seed=7)


def ngrams(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % HOW.buckets for n in range(1, HOW.longest + 1) for i in range(len(words) - n + 1)]


def brute_force(docs, target):
    source, wanted = Counter(), Counter()
    for _, text in docs:
        source.update(ngrams(text)[1])
    for text in target:
        wanted.update(ngrams(text)[1])
    gain = [floor(1000 * log((wanted[b] + 1) * (source.total() + 50) / ((source[b] + 1) * (wanted.total() + 50)))) for b in range(50)]
    rows = []
    for doc_id, text in docs:
        n, found = ngrams(text)
        weight = sum(gain[b] for b in found)
        h = int(sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = None if doc_id is None else weight + floor(-1000 * log(-log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(found), weight, score, None, n])
    able = sorted((r for r in rows if r[0] is not None and r[5] >= 4), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[: 30 * len(able) // 100], 1):
        row[4] = place
    return sorted(map(str, (tuple(r[:5]) for r in rows)))


def run(spark, docs, target):
    left = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS rank", "'x' AS buckets")
    right = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    return sorted(str(tuple(r)) for r in resampled(left, right, HOW).collect())


def test_scores_and_ranks(spark):
    docs = [(i, " ".join(f"W{(i * j) % 17}é-{j % 5}" for j in range(i % 9))) for i in range(200)]
    docs += [(500, None), (501, ""), (502, "..!"), (None, "one two three four five"), (7, docs[7][1]), (503, "A b\x7fC\x00d" * 40_000)]
    target = ["w1é 1 w2é 2", None, "", "one TWO three"]
    assert run(spark, docs, target) == brute_force(docs, target)


def test_empty_tables(spark):
    assert run(spark, [], ["a"]) == []
    docs = [(1, "a b c d"), (2, "e f g h"), (3, "a b"), (4, "i j k l"), (5, "a a a a")]
    assert run(spark, docs, []) == brute_force(docs, [])
