import random
import re

from ledgerflow.llm import near_duplicates as near_duplicates_module
from ledgerflow.llm.near_duplicates import near_duplicates
from ledgerflow.llm.tables import documents


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size):
    """Components by comparing all pairs."""
    sets = {d: shingles(t, size) for d, t in rows}
    root = {d: d for d in sets}
    find = lambda x: x if root[x] == x else find(root[x])
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 5 * min(len(x), len(y)) >= 4 * max(len(x), len(y)) and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((d, len(s), find(d)) for d, s in sets.items())


def check(docs, rows, size):
    assert sorted(map(tuple, near_duplicates(docs, size).collect())) == expected(rows, size)


def test_odd_rows(docs_of, prose):
    base = prose(80).split()
    edited = lambda *places: " ".join("zzz" if i in places else w for i, w in enumerate(base))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "two words"), (5, "TWO\twords"), (6, "two words more"), (9, edited()), (7, edited(0)),
            (8, edited(0, 40)), (10, edited(20, 40, 60)), (11, edited().upper()), (12, "É x y z w"), (13, "é x y z w"), (14, "a " * 5000), (15, "a " * 40)]
    check(docs_of(rows), rows, 4)


def test_chain_of_small_edits(docs_of, prose):
    words, rows = prose(60).split(), []
    for i in range(40):
        words[(7 * i) % 60] = f"w{i}"
        rows.append((100 - i, " ".join(words)))
    check(docs_of(rows), rows, 5)


def test_dense_region(docs_of, prose):
    """Most copies of one text are too far from each other; what links them are few."""
    source, base = random.Random(3), prose(400).split()
    rows = []
    for i in range(600):
        words = list(base)
        for at in source.sample(range(400), source.choice([1, 6, 7, 8, 9, 9, 9, 9])):
            words[at] = f"w{i}"
        rows.append((i, " ".join(words)))
    check(docs_of(rows), rows, 4)


def test_large_group_around_one_template(docs_of, prose, monkeypatch):
    """The copies are linked with the template only, not with each other."""
    monkeypatch.setattr(near_duplicates_module, "PART", 200_000)
    source, base = random.Random(5), prose(100).split()
    rows = [(0, " ".join(base))]
    for i in range(1, 3_000):
        words = list(base)
        for at in source.sample(range(4, 96), 2):
            words[at] = f"w{i}"
        rows.append((i, " ".join(words)))
    assert [r.component_id for r in near_duplicates(docs_of(rows), 4).select("component_id").distinct().collect()] == [0]


def test_links_hidden_among_almost_similar_rows(docs_of, prose):
    """Each text is linked with one other; hundreds are only a little less similar."""
    base, rows = prose(203), []
    for i in range(600):
        own, common = " ".join(f"w{i}x{k}" for k in range(21)), " ".join(f"p{i % 300}x{k}" for k in range(5))
        rows.append((i, f"{base} {own} {common}"))
    got = near_duplicates(docs_of(rows), 4).collect()
    assert sum(r.component_id == r.doc_id % 300 for r in got) == 600


def test_repeated_and_missing_rows(docs_of, prose):
    text = prose(30)
    got = near_duplicates(docs_of([(3, text), (3, text), (None, text), (4, text)])).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(3, 3), (3, 3), (4, 3)]
    assert near_duplicates(docs_of([])).count() == 0


def test_whole_table(spark, mid_dir):
    docs = documents(spark, mid_dir)
    check(docs, [tuple(r) for r in docs.select("doc_id", "text").collect()], 4)
