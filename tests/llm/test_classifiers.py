import os

import numpy as np
import pytest

from ledgerflow.llm import quality as q
from ledgerflow.llm import toxicity as t

LABELS = "doc_id long, quality int, toxic int"


def test_pairs_in_linear_time():
    random = np.random.default_rng(2)
    model = q.FactorisationMachine(0.3, random.normal(size=9), random.normal(size=(4, 9)))
    rows = q.Rows(np.array([0, 3, 5, 8, 2]), random.random(5), np.array([0, 4]))
    for i, entries in enumerate((range(4), range(4, 5))):
        x = [(rows.feature[e], rows.value[e]) for e in entries]
        plain = 0.3 + sum(model.weights[f] * v for f, v in x)
        plain += sum(model.vectors[:, f] @ model.vectors[:, g] * v * w for k, (f, v) in enumerate(x) for g, w in x[k + 1 :])
        assert np.isclose(model.scores(rows)[i], 1 / (1 + np.exp(-plain)))


@pytest.mark.parametrize("module, score, label, recall", [(q, q.document_quality, "quality", 0.95), (t, t.document_toxicity, "toxic", 0.7)])
def test_held_out_accuracy(spark, mid_dir, module, score, label, recall):
    tables = os.path.join(os.path.dirname(mid_dir), "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(f"{label} IS NOT NULL")
    rows = score(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    positive = [r.predicted for r in rows if r[label]]
    negative = [r.predicted for r in rows if not r[label]]
    assert np.mean(positive) >= recall and np.mean(negative) <= 0.15


@pytest.mark.parametrize("module, score", [(q, q.quality), (t, t.toxicity)])
def test_odd_rows(spark, docs_of, prose, module, score):
    docs = docs_of([(i, prose(60) + (" vilest vilest" if i % 4 == 0 else "")) for i in range(120)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0), int(i % 4 == 0)) for i in range(80)] + [(3, 0, 0), (None, 1, 1), (81, None, None), (900, 1, 1)], LABELS)
    model = module.train(docs, labels)
    rows = [(1, None), (2, ""), (3, "x"), (4, "wörd " * 90_000), (None, prose(9)), (1, None)]
    got = score(docs_of(rows), model).collect()
    assert sorted(str(r.doc_id) for r in got) == ["1", "1", "2", "3", "4", "None"] and all(0 <= r.score <= 1 for r in got)
    assert score(docs_of([]), model).count() == 0
    nothing = module.train(docs, labels.limit(0))
    assert nothing is None and len({r.score for r in score(docs, nothing).collect()}) == 1


def test_toxic_words_within_others(spark, docs_of, prose):
    docs = docs_of([(i, f"{prose(60)} vile{prose(1)} {prose(5)}" if i % 4 == 0 else prose(66)) for i in range(400)])
    labels = spark.createDataFrame([(i, 1, int(i % 8 == 0)) for i in range(300)], LABELS)  # half of them unconfirmed
    scores = {r.doc_id: r.score for r in t.toxicity(docs, t.train(docs, labels, prior=0.25)).collect()}
    assert np.mean([scores[i] > 0.5 for i in range(0, 400, 4)]) > 0.9
    assert np.mean([scores[i] > 0.5 for i in range(400) if i % 4]) < 0.1
