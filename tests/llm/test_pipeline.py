"""The whole pipeline on the small test tables: schemas, decisions and the decoded text."""

import hashlib
import os

import corpus_pipeline

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_all_stages(spark, tmp_path):
    docs = spark.read.parquet(f"{FOLDER}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, FOLDER).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
        assert 0 < docs.count() <= kept
        kept = docs.count()
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, FOLDER).collect()
    assert {r.doc_id: r.text_sha256 for r in rows} == {
        i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items()}
    assert corpus_pipeline.run(spark, FOLDER).count() == len(texts)


def test_rows_with_missing_and_repeated_ids(spark, tmp_path):
    copied, other, question = (" ".join(f"{w}{i}" for i in range(60)) for w in ("copy", "other", "question"))
    rows = [(7, copied), (7, copied), (3, copied + " more"), (None, copied), (None, other), (None, other), (None, question)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    once = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(map(tuple, once.collect()), key=str) == sorted([rows[2], rows[4], rows[6]], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(rows[:6], key=str)


def test_odd_rows_and_clashing_columns(spark):
    """Every stage but the last keeps columns of any name as they are, and copes with no rows."""
    names = ["score", "n_lines", "n_deleted", "key", "row", "others", "component_id", "_lines"]
    schema = "doc_id long, text string, " + ", ".join(f"{name} string" for name in names)
    rows = [(i, text, *names) for i, text in enumerate([None, "", "a b c " * 40_000, "Some words.\nAnd some more."])]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, FOLDER)
        assert kept.columns == docs.columns
        assert set(map(tuple, kept.collect())) <= set(rows)
        assert stage(spark, docs.limit(0), FOLDER).count() == 0
    assert corpus_pipeline.encode_tokens(spark, docs, FOLDER).count() == len(rows)
    assert corpus_pipeline.encode_tokens(spark, docs.limit(0), FOLDER).count() == 0
