"""Toxic text by non-negative positive-unlabelled learning.

Confirmed toxic documents are few, and what is not confirmed isn't therefore clean.
So the classifier learns from the confirmed ones and from unlabelled text. The share
of toxic documents (the class prior) corrects the risk: what toxic documents add to the loss
on unlabelled text is taken off again. That estimate of the loss on clean text
can't be negative; where a batch makes it so, the step goes the other way.

Features are byte sequences that are much more frequent in toxic documents, so that
words are also recognised within others and in any language.

Defined results for odd rows: null and empty texts have no features and get the
lowest score; without confirmed toxic documents to learn from, every score is 0.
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

#: Training takes about so many confirmed and so many unlabelled documents.
CONFIRMED, UNLABELLED = 3000, 6000
GRAM, N_FEATURES = 5, 2048
#: Passes over the sample, or more of them for that many steps.
EPOCHS, STEPS, BATCH, RATE, DECAY = 60, 800, 512, 0.05, 1e-5
THRESHOLD = 0.5


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``GRAM`` bytes, A-Z lower-cased, and its document."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.maximum(0, np.diff(offsets) - GRAM + 1))
    if not len(owner):
        return np.zeros(0, np.uint64), owner
    first = np.searchsorted(owner, np.arange(len(offsets) - 1))
    starts = np.arange(len(owner)) - first[owner] + offsets[owner]
    packed = np.zeros(len(data) - GRAM + 1, np.uint64)
    for k in range(GRAM):  # the bytes side by side in one number
        packed |= words.ASCII_LOWER[data[k : len(packed) + k]].astype(np.uint64) << np.uint64(8 * k)
    return words.mix(packed[starts]), owner


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.features >> np.uint64(44)] = True

    def present(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document and feature number, once for each feature that a document has."""
        hashes, owner = grams(data, offsets)
        some = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.features, hashes[some]), len(self.features) - 1)
        right = self.features[at] == hashes[some]
        return np.divmod(np.unique(owner[some[right]] * len(self.features) + at[right]), len(self.features))

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        doc, feature = self.present(data, offsets)
        return 1 / (1 + np.exp(-self.bias - np.bincount(doc, self.weights[feature], len(offsets) - 1)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier from feature matrices of confirmed and
    unlabelled rows, by the non-negative risk estimator with sigmoid loss."""
    random = np.random.default_rng(9)
    x = [np.column_stack([m, np.ones(len(m))]).astype(np.float32) for m in (positive, unlabelled)]
    w = np.zeros(x[0].shape[1])
    mean, square, t = np.zeros_like(w), np.zeros_like(w), 0
    steps = -(-len(x[1]) // BATCH)
    for _ in range(max(EPOCHS, STEPS // steps)):
        orders = [random.permutation(len(m)) for m in x]
        for p, u in zip(np.array_split(orders[0], steps), np.array_split(orders[1], steps)):
            if not len(p):
                p = orders[0]
            p, u = x[0][p], x[1][u]
            on_p, on_u = 1 / (1 + np.exp(-p @ w)), 1 / (1 + np.exp(-u @ w))
            # the loss of a clean row is its score, that of a toxic one what the score lacks to 1
            slope_p, slope_u = on_p * (1 - on_p), on_u * (1 - on_u)
            clean = u.T @ slope_u / len(u) - prior * (p.T @ slope_p) / len(p)
            clean_risk = on_u.mean() - prior * on_p.mean()
            step = -clean if clean_risk < 0 else clean - prior * (p.T @ slope_p) / len(p)
            step = step + DECAY * w
            t += 1
            mean, square = 0.9 * mean + 0.1 * step, 0.999 * square + 0.001 * step**2
            w -= RATE * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> ToxicityModel | None:
    """Learn from the documents that ``labels.toxic`` confirms and from unlabelled
    ones. Without a given ``prior`` it is the share of toxic rows among the labels."""
    seen = labels.where(~held_out()).agg(F.avg((F.col("toxic") != 0).cast("int"))).first()[0]
    if not seen:
        return None
    prior = seen if prior is None else prior
    sample = training_sample(docs, labels, "toxic", CONFIRMED, UNLABELLED).select("text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            confirmed = batch["label"].is_valid().to_numpy(zero_copy_only=False)
            for first, data, offsets in words.blocks(batch["text"]):
                hashes, owner = grams(data, offsets)
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (np.diff(hashes) != 0) | (np.diff(owner) != 0)
                found, number = np.unique(hashes[new], return_inverse=True)
                toxic = np.bincount(number, confirmed[first + owner[new]], len(found)).astype(np.int64)
                every = np.bincount(number, minlength=len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(toxic), pa.array(every - toxic)], ["gram", "toxic", "other"])

    sizes = sample.agg(F.count("label"), F.count("*")).first()
    n_toxic, n_other = sizes[0], sizes[1] - sizes[0]
    if not n_toxic or not n_other:
        return None
    # standard errors by which a sequence is more frequent in confirmed documents
    rate = (F.col("toxic") + F.col("other") + 1) / (n_toxic + n_other + 1)
    lift = (F.col("toxic") / n_toxic - F.col("other") / n_other) / F.sqrt(rate * (1 / n_toxic + 1 / n_other))
    # A sequence that only toxic text has is in unlabelled text as often as the prior
    # explains; up to twice that is let pass.
    pure = F.col("other") / n_other <= 2 * prior * F.col("toxic") / n_toxic + 1 / n_other
    best = (
        sample.mapInArrow(count, "gram long, toxic long, other long").groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((lift > 4) & pure).orderBy(lift.desc(), "gram").limit(N_FEATURES).select("gram").collect()
    )
    if not best:
        return None
    model = ToxicityModel(np.sort(np.array([r.gram for r in best], np.int64).view(np.uint64)), np.zeros(len(best)), 0.0)

    def matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in words.blocks(batch["text"]):
                has = np.zeros((len(offsets) - 1, len(model.features)), np.uint8)
                has[model.present(data, offsets)] = 1
                yield pa.RecordBatch.from_arrays([batch["label"].slice(first, len(has)), pa.array([np.packbits(x).tobytes() for x in has])], ["label", "bits"])

    rows = sample.mapInArrow(matrix, "label int, bits binary").collect()
    bits = np.unpackbits(np.array([np.frombuffer(r.bits, np.uint8) for r in rows]), axis=1)[:, : len(model.features)]
    confirmed = np.array([r.label is not None for r in rows])
    model.weights, model.bias = fit(bits[confirmed], bits[~confirmed], prior)
    return model


def toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score``, how likely the text is toxic, for each row."""
    if model is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in words.blocks(batch["text"]):
                score = shared.value.scores(data, offsets)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(score)), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of four fifths of them."""
    docs = documents(spark, base_dir)
    scored = toxicity(docs, train(docs, read_table(spark, base_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
