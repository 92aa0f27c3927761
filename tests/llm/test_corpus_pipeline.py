import random

import pytest
from made_up import DOCS, documents, prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_drop_toxic_texts_and_copies(spark, tmp_path):
    rng = random.Random(12)
    texts = {i: ". ".join(prose(rng, 12, 400) for _ in range(5)) for i in range(400)}
    for i in range(0, 400, 4):
        texts[i] += ". you grobble!"  # made-up bad word
    copies = {1_000 + i: texts[i] for i in range(1, 100, 4)} | {2_001: None, 2_002: None, 2_003: ""}
    documents(spark, texts | copies).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:2]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.dtypes == spark.createDataFrame([], DOCS).dtypes
        ids.append({r.doc_id for r in docs.collect()})
    assert ids[0] == {i for i in texts | copies if i >= 400 or i % 4}
    assert ids[1] == ids[0] - {i for i in copies if i < 2_000}
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in result.select("doc_id").collect()} <= ids[1]
    assert result.where("n_tokens > 0").count() > 100


def test_near_copies_with_null_and_repeated_ids(spark, tmp_path):
    rng = random.Random(13)
    a, b, c, d, e = (prose(rng, 60) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (3, c), (3, c), (3, d), (5, e), (4, e), (None, e), (6, None), (None, "")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted([(None, a), (None, b), (3, c), (3, d), (4, e), (6, None), (None, "")], key=str)


def test_columns_of_any_name_stay(spark, tmp_path):
    rng = random.Random(14)
    docs = documents(spark, {i: prose(rng, 40) for i in range(20)})
    docs = docs.selectExpr("*", "7.5 score", "'keep' offending", "doc_id predicted", "'r' _row", "'p' _place", "1 `a.b`", "2 row")
    spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs.write.parquet(f"{tmp_path}/documents")
    docs = spark.read.parquet(f"{tmp_path}/documents")
    before = {r.doc_id: r for r in docs.collect()}
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert all(before[r.doc_id] == r for r in kept.collect())
    assert kept.count() == 20


def test_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
