import hashlib
from collections import defaultdict

from ledgerflow.llm.line_dedup import apply_drops, deduplicated_lines, line_drops
from ledgerflow.llm.tables import documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows):
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 10:
                holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or not (h := holders.get(key(x))) or doc_id == min(h)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def check(spark, docs_of, rows):
    docs = docs_of(rows)
    got = apply_drops(docs, line_drops(docs)).select("doc_id", "lines_before", "lines_dropped", "text").collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_odd_rows(spark, docs_of):
    line = "A line that is long enough"
    check(spark, docs_of, [
        (5, line), (3, f" {line.upper()}\t\r\nshort\n{line}"), (9, f"x\n{line}\n\n{line} \nown line of nine"),
        (7, None), (8, ""), (11, "\n\n"), (None, line), (3, f"{line}\nanother text under the same id"),
        (12, "ten chars!\nÉÉÉÉÉÉÉÉÉÉ"), (13, "ten chars!\néééééééééé"), (12, "ten chars!\nÉÉÉÉÉÉÉÉÉÉ"),
    ])


def test_long_documents_and_hot_lines(spark, docs_of):
    many = "\n".join(f"line number {i % 150:06d}" for i in range(300))
    check(spark, docs_of, [(i, f"the line that everybody has\nown line {i:09d}\n{many if i % 40 == 0 else ''}") for i in range(200)])


def test_no_rows(spark, docs_of):
    docs = docs_of([])
    assert apply_drops(docs, line_drops(docs)).count() == 0


def test_whole_table(spark, mid_dir):
    rows = [tuple(r) for r in documents(spark, mid_dir).select("doc_id", "text").collect()]
    got = sorted(map(tuple, deduplicated_lines(spark, mid_dir).collect()), key=str)
    assert got == sorted([(d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, n, k, t in expected(rows)], key=str)
    assert sum(r[2] for r in got) > 0


def test_plan_runs_built_in_functions_only(spark, mid_dir):
    plan = deduplicated_lines(spark, mid_dir)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
