import os
import re
from fractions import Fraction
from math import log

import numpy as np

from ledgerflow.llm import language_id as l
from ledgerflow.llm.tables import documents

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], l.VOCABULARY)


def test_forward_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "b", "ab", "aba", "▁ab"]
    p = np.random.default_rng(1).random((len(pieces) + 1, 2))
    number = {x: i for i, x in enumerate(pieces)}

    def total(word):
        if not word:
            return np.ones(2)
        out = sum((p[number[word[:n]]] * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in number), np.zeros(2))
        return out if word[0] in number else out + p[-1] * total(word[1:])

    words = ["a", "ab", "abab", "zab", "babaabaz"]
    lattice = l.Lattice(l.Pieces(pieces), words)
    assert np.allclose(np.exp(lattice.log_probabilities(p)), [total("▁" + w) for w in words])
    # every segmentation covers each letter once
    counts = lattice.expected_counts(p, 0, np.ones(len(words)))
    assert np.isclose(counts @ [*map(len, pieces), 1], sum(len(w) + 1 for w in words))


def log_probability(word, pieces, p):
    """The sum over all segmentations, letter by letter in exact fractions."""
    number, ways = {x: i for i, x in enumerate(pieces)}, [Fraction(1)]
    for end in range(1, len(word) + 1):
        known = [(ways[i], number[word[i:end]]) for i in range(max(0, end - 20), end) if word[i:end] in number]
        stray = 0 if word[end - 1] in number else ways[-1] * Fraction(p[-1])
        ways.append(sum((before * Fraction(p[n]) for before, n in known), stray))
    return log(ways[-1].numerator) - log(ways[-1].denominator)


def test_words_of_any_length():
    pieces = ["▁", "▁a", "a", "b", "ab", "aba", "▁ab", "babab"]
    p = np.random.default_rng(1).random((len(pieces) + 1, 2)) / 1e6
    words = ["ab", "abba" * 100, "z" * 300, "bab" * 7 + "z" * 40 + "ab" * 40]  # far below the smallest float
    lattice = l.Lattice(l.Pieces(pieces), words)
    assert np.allclose(lattice.log_probabilities(p), [[log_probability("▁" + w, pieces, p[:, k]) for k in (0, 1)] for w in words])
    counts = lattice.expected_counts(p, 1, np.ones(len(words)))
    assert np.isclose(counts @ [*map(len, pieces), 1], sum(len(w) + 1 for w in words))


def test_scores_of_whole_texts(docs_of):
    model = l.train(docs_of([(1, "the house and the garden", "en"), (2, "das haus und der garten", "de")]), VOCABULARY)
    texts = ["The HAUS, and 12 der-garten", "thehouseanddasgartenhaus" * 12, "ไ" * 400 + " the", "undand"]
    for row in l.languages(docs_of(list(enumerate(texts))), model).collect():
        runs = re.findall(r"[^\W\d_]+", texts[row.doc_id].lower())
        logs = [sum(log_probability("▁" + run, model.pieces, p) for run in runs) for p in model.probabilities.T]
        assert row.lang_pred == model.languages[int(np.argmax(logs))]
        assert np.isclose(row.score, 1 / sum(np.exp(x - max(logs)) for x in logs))


def test_odd_rows(docs_of):
    english, german = "the house and the garden were quiet", "das haus und der garten waren ganz still"
    model = l.train(docs_of([(i, english, "en") for i in range(5)] + [(9, german, "de"), (10, None, "fr"), (11, "texte", None)]), VOCABULARY)
    assert model.languages == ["de", "en"]
    rows = [(1, "The GARDEN!"), (2, "der garten"), (3, None), (4, ""), (5, "12 ³ .. _"), (6, "ß" * 5000), (None, "the house"), (1, "The GARDEN!")]
    got = {(r.doc_id, r.lang_pred) for r in l.languages(docs_of(rows), model).collect()}
    assert got == {(1, "en"), (2, "de"), (3, "und"), (4, "und"), (5, "und"), (6, "de"), (None, "en")}
    assert {r.doc_id for r in l.with_clear_language(docs_of(rows), model).collect()} == {1, 2, 6, None}
    assert l.languages(docs_of([]), model).count() == 0


def test_nothing_to_learn_from(docs_of):
    model = l.train(docs_of([(1, None, "en")]), VOCABULARY)
    assert [r.lang_pred for r in l.languages(docs_of([(1, "text")]), model).collect()] == ["und"]
    assert [r.doc_id for r in l.with_clear_language(docs_of([(1, "ß 1"), (2, "12 .."), (3, None)]), None).collect()] == [1]


def test_held_out_accuracy(spark, mid_dir):
    found = l.document_languages(spark, mid_dir).where("held_out")
    rows = found.join(documents(spark, mid_dir).select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
