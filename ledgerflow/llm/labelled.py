"""Bounded samples of documents to train classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import held_out, stored

_PARTS = 1_000_000


def _some(rows: DataFrame, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of the id; all, if there are fewer."""
    n = rows.count()
    return rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)) < _PARTS * min(1.0, most / max(1, n)))


def training_sample(docs: DataFrame, labels: DataFrame, column: str, labelled: int, unlabelled: int = 0) -> DataFrame:
    """``text`` and ``label`` of about ``labelled`` documents of each label, and with
    a null label of about ``unlabelled`` documents of any kind. Held-out documents
    take no part; a document with several labels has the largest."""
    known = labels.where(F.col(column).isNotNull() & ~held_out()).groupBy("doc_id").agg(F.max(column).cast("int").alias("label"))
    chosen = _some(known.where("label = 0"), labelled).union(_some(known.where("label <> 0"), labelled))
    docs = docs.select("doc_id", "text")
    # the chosen ids are few, by the bound
    out = docs.join(F.broadcast(chosen), "doc_id").select("text", "label")
    if unlabelled:
        out = out.where("label <> 0").union(_some(docs.where(~held_out()), unlabelled).select("text", F.lit(None).cast("int").alias("label")))
    return stored(out)
