import numpy as np

from ledgerflow.llm import decontamination as d


def items_of(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string, doc_id string")


def test_search_returns_all_items_above_the_threshold(prose):
    index = d.ItemIndex([(i, prose(5 + i % 40)) for i in range(300)])
    for _ in range(40):
        terms = np.flatnonzero(np.isin(index.terms, d._hashes(prose(30))))
        scores = np.zeros(300)
        for t in terms:
            scores[index.postings[t][0]] += index.postings[t][1]
        for threshold in (0.3, 0.5, 0.7):
            assert {n for n, _ in index.search(terms, threshold)} == set(np.flatnonzero(scores >= threshold))


def test_planted_items_are_found(spark, docs_of, prose):
    items = [(i, f"{prose(20)}? {prose(6 + i)}", "x") for i in range(30)]
    rows = [(i, f"{prose(37 * i)} {items[i][1].upper() if i % 2 else items[i][1]} {prose(11 * i)}") for i in range(30)]
    rows += [(100 + i, prose(200)) for i in range(50)]  # clean
    rows += [(200, items[3][1].split("?")[0]), (201, items[4][1].split("?")[1])]  # only the question, only the answer
    rows += [(300, None), (301, ""), (None, items[0][1]), (5, rows[5][1])]
    got = {(r.doc_id, r.item_id) for r in d.benchmark_matches(docs_of(rows), items_of(spark, items)).collect()}
    assert got == {(i, i) for i in range(30)}


def test_punctuation_and_a_changed_word(spark, docs_of, prose):
    question = prose(20)
    items = [(1, f"{question}? kant los mird tuv reing.", "x")]
    rows = [(1, f"so {question}? kant los mird tuv reing.%%% on"), (2, f"“{question}” kant los, other tuv reing!!"), (3, f"{question}? kant other mird more reing."),
            (4, f"{question}? {prose(12)}"), (5, f"{question.upper()}: KANT LOS MIRD TUV REING&&&")]
    assert {r.doc_id for r in d.benchmark_matches(docs_of(rows), items_of(spark, items)).collect()} == {1, 2, 5}


def test_words_without_punctuation_at_their_edges():
    same = lambda a, b: d._hashes(a).tolist() == d._hashes(b).tolist()
    assert same("(Don't) - stop... 3.14!", "don't stop 3.14") and not same("dont", "don't") and len(d._hashes("?! --")) == 0
    data = np.frombuffer(b"one..two", np.uint8)
    assert d.bare_words(data, np.array([0, 4, 8]))[0].tolist() == d._hashes("one two").tolist()


def test_odd_items(spark, docs_of, prose):
    text = prose(30)
    items = [(1, None, "x"), (2, "", "x"), (None, text, "x"), (3, text, "x"), (4, text, "x"), (5, "lone", "x")]
    got = d.benchmark_matches(docs_of([(1, f"begin {text}"), (2, "a lone word"), (3, prose(30))]), items_of(spark, items))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 3), (1, 4), (2, 5)}
    assert d.benchmark_matches(docs_of([(1, text)]), items_of(spark, [])).count() == 0
    assert d.benchmark_matches(docs_of([]), items_of(spark, items)).count() == 0


def test_items_beyond_one_index(spark, docs_of, prose, monkeypatch):
    items = [(i, prose(20), "x") for i in range(20)]
    monkeypatch.setattr(d, "INDEX_BYTES", 500)
    got = d.benchmark_matches(docs_of([(i, text) for i, text, _ in items]), items_of(spark, items)).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(20)}


def test_changed_words_all_over_a_long_item(spark, docs_of, prose):
    words = prose(80).split(" ")
    changed = lambda every: " ".join(f"other{i}" if i % every == 0 else word for i, word in enumerate(words))
    got = d.benchmark_matches(docs_of([(1, changed(8)), (2, changed(3))]), items_of(spark, [(1, " ".join(words), "x")]))
    assert [r.doc_id for r in got.collect()] == [1]
