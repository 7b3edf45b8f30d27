import shutil

import pytest

import corpus_pipeline


@pytest.mark.parametrize("rows", [0, 60])
def test_stages_keep_the_columns_of_documents(spark, docs_of, prose, tmp_path, odd_dir, rows):
    shutil.copy(f"{odd_dir}/benchmark.parquet", tmp_path)
    made = [(i, prose(90)) for i in range(rows)]
    docs = docs_of(made + [(None, None), (900, ""), (901, "12 34")] + made[:9] + [(100 + i, f"{text} more") for i, text in made[:5]] if rows else [])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == columns
    assert {r.doc_id for r in docs.collect()} == set(range(rows))  # one row of each repeated or near copy
    assert docs.count() == rows
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert packed.select("doc_id").distinct().count() == rows


def test_line_stage_with_columns_named_like_its_counts(spark, docs_of, tmp_path):
    line = "a line that two documents hold"
    docs = docs_of([(1, line), (2, f"{line}\nown"), (None, None)]).selectExpr("*", "7 AS lines_dropped", "8 AS lines_before", "9 AS n", "10 AS `row`")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    assert left.dtypes == docs.dtypes
    assert sorted(((r.doc_id, r.text, r.n_chars, r.lines_dropped, r.row) for r in left.collect()), key=str) == [
        (1, line, 30, 7, 10), (2, "own", 3, 7, 10), (None, "", 0, 7, 10)]


def test_whole_tables_with_nulls(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 500
