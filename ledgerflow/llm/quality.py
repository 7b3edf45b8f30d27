"""Text quality by a factorisation machine.

Features are hashed words, shares of character classes, repetition, and the length of the
text. Besides a weight, each feature has a short vector, and every pair of
features adds the product of their vectors. With the sum-of-squares identity
that takes time in proportion to the features, not to their pairs.

Defined results for odd rows: null and empty texts have length and class features
only and get the score the model gives those; without labelled rows to learn from
every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import words
from ledgerflow.llm.labelled import training_sample
from ledgerflow.llm.tables import documents, held_out
from ledgerflow.sources.tables import read_table

#: Training takes about so many documents of each label.
SAMPLE = 4000
WORD_BITS, FACTORS, BINS = 15, 8, 16
#: Passes over the sample, or more of them for that many steps.
EPOCHS, STEPS, BATCH, RATE, DECAY = 8, 500, 128, 0.05, 1e-5
THRESHOLD = 0.3

#: Classes of characters by their first byte.
CLASSES = ["upper", "lower", "digit", "space", "line", "stop", "mark", "bar", "symbol", "other"]
_CLASS = np.full(256, 9, np.int64)
for _number, _letters in enumerate([range(65, 91), range(97, 123), range(48, 58), b" \t", b"\n\r", b".,;:'\"()-", b"!?", b"|", b"#$%&*+/<=>@[\\]^_`{}~"]):
    _CLASS[list(_letters)] = _number
N_MEASURES = len(CLASSES) + 3
N_FEATURES = (1 << WORD_BITS) + N_MEASURES * BINS


@dataclass(frozen=True)
class Rows:
    """Features of documents: those of document ``i`` begin at ``begins[i]``."""

    feature: np.ndarray
    value: np.ndarray
    begins: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.begins, axis=-1)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.begins)), np.diff(self.begins, append=len(self.feature)))


def features(data: np.ndarray, offsets: np.ndarray) -> Rows:
    """The features of a block of documents."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    hashes, begins = words.word_hashes(data, offsets)
    counts = np.diff(begins)
    ids, lengths = [], np.zeros(n, int)
    for d in range(n):
        found = np.unique(hashes[begins[d] : begins[d + 1]] >> np.uint64(64 - WORD_BITS))
        ids.append(found.astype(np.int64))
        lengths[d] = len(found)
    classes = np.bincount(np.repeat(np.arange(n) * len(CLASSES), sizes) + _CLASS[data], minlength=n * len(CLASSES)).reshape(n, -1)
    measures = np.column_stack([
        np.sqrt(classes / np.maximum(1, sizes)[:, None]),
        lengths / np.maximum(1, counts),
        np.log2(sizes + 1) / 24,
        np.sqrt(sizes / np.maximum(1, counts) / 64),
    ])
    measured = (1 << WORD_BITS) + np.arange(N_MEASURES) * BINS + np.clip(measures * BINS, 0, BINS - 1).astype(np.int64)
    share = np.sqrt(1 / np.maximum(1, lengths))
    return Rows(
        np.concatenate([x for d in range(n) for x in (ids[d], measured[d])]),
        np.concatenate([x for d in range(n) for x in (np.full(lengths[d], share[d]), np.full(N_MEASURES, 0.5))]),
        np.concatenate([[0], np.cumsum(lengths + N_MEASURES)[:-1]]),
    )


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray  # a row for each factor

    def scores(self, rows: Rows) -> np.ndarray:
        """The probability of label 1."""
        return 1 / (1 + np.exp(-self._logits(rows)[0]))

    def _logits(self, rows: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = self.vectors[:, rows.feature] * rows.value
        sums = rows.sums(parts)
        pairs = 0.5 * (sums**2 - rows.sums(parts**2)).sum(axis=0)
        return self.bias + rows.sums(self.weights[rows.feature] * rows.value) + pairs, parts, sums

    @classmethod
    def fit(cls, batches: list[tuple[Rows, np.ndarray]]) -> FactorisationMachine:
        """Logistic loss, Adagrad steps. Labels weigh as often as they occur."""
        random = np.random.default_rng(7)
        self = cls(0.0, np.zeros(N_FEATURES), random.normal(0, 0.01, (FACTORS, N_FEATURES)))
        seen_w, seen_v, seen_b = np.full(N_FEATURES, 1e-6), np.full((FACTORS, N_FEATURES), 1e-6), 1e-6
        for _ in range(max(EPOCHS, STEPS // len(batches))):
            for i in random.permutation(len(batches)):
                rows, (label, weight) = batches[i]
                logits, parts, sums = self._logits(rows)
                error = (1 / (1 + np.exp(-logits)) - label) * weight / weight.sum()
                by_entry = error[rows.owner()] * rows.value
                step = np.bincount(rows.feature, by_entry, N_FEATURES) + DECAY * self.weights
                seen_w += step**2
                self.weights -= RATE * step / np.sqrt(seen_w)
                inner = sums[:, rows.owner()] - parts
                step = np.stack([np.bincount(rows.feature, by_entry * x, N_FEATURES) for x in inner]) + DECAY * self.vectors
                seen_v += step**2
                self.vectors -= RATE * step / np.sqrt(seen_v)
                seen_b += error.sum() ** 2
                self.bias -= RATE * error.sum() / np.sqrt(seen_b)
        return self


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine | None:
    """Learn ``labels.quality`` from a sample that the driver can hold; it gets
    hashed features, not texts."""
    good = F.col("quality") != 0
    totals = dict(labels.where(~held_out() & good.isNotNull()).groupBy(good.alias("good")).count().collect())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in words.blocks(batch["text"]):
                rows = features(data, offsets)
                cut = [*rows.begins, len(rows.feature)]
                parts = [(rows.feature[a:b].astype(np.int32).tobytes(), rows.value[a:b].astype(np.float32).tobytes()) for a, b in zip(cut, cut[1:])]
                yield pa.RecordBatch.from_arrays([batch["label"].slice(first, len(parts)), pa.array([x for x, _ in parts]), pa.array([x for _, x in parts])], ["label", "feature", "value"])

    chosen = training_sample(docs, labels, "quality", sample)
    found = chosen.select("text", "label").mapInArrow(run, "label int, feature binary, value binary").collect()
    if not found:
        return None
    taken = {k: sum((r.label != 0) == k for r in found) for k in (False, True)}
    order = np.random.default_rng(7).permutation(len(found))
    batches = []
    for i in range(0, len(found), BATCH):
        part = [found[k] for k in sorted(order[i : i + BATCH])]
        arrays = [np.frombuffer(r.feature, np.int32) for r in part]
        rows = Rows(np.concatenate(arrays).astype(np.int64), np.concatenate([np.frombuffer(r.value, np.float32) for r in part]).astype(float), np.cumsum([0, *map(len, arrays)])[:-1])
        label = np.array([r.label != 0 for r in part], float)
        # the sample has more of the rarer label than the table
        weight = np.array([totals.get(bool(x), 1) / taken[bool(x)] for x in label])
        batches.append((rows, (label, weight)))
    return FactorisationMachine.fit(batches)


def quality(docs: DataFrame, model: FactorisationMachine | None) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, for each row."""
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in words.blocks(batch["text"]):
                score = shared.value.scores(features(data, offsets))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(score)), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    docs = documents(spark, base_dir)
    scored = quality(docs, train(docs, read_table(spark, base_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
