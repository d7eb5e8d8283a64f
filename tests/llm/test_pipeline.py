"""The corpus pipeline as a whole, over a table and over nothing."""

import os

import corpus_pipeline


def test_every_stage_leaves_its_mark(spark, small):
    docs = {r.doc_id: r for r in spark.read.parquet(os.path.join(small, "documents.parquet")).collect()}
    toxic = {r.doc_id for r in spark.read.parquet(os.path.join(small, "labels.parquet")).where("toxic = 1").collect()}
    kept = corpus_pipeline.run(spark, small).collect()
    ids = [r.doc_id for r in kept]
    assert len(set(ids)) == len(ids) and set(ids) < set(docs)
    assert all(r.agrees and r.restored and r.n_ids == len(r.ids) > 0 for r in kept)
    assert all(any(c.isalpha() for c in docs[i].text) for i in ids)
    # One of each group of equal texts stays.
    assert len({docs[i].text for i in ids}) == len(ids)
    assert len(toxic & set(ids)) <= 0.1 * len(toxic)


def test_an_empty_table_beside_labels(spark, small, tmp_path):
    for name, rows in (("documents", "false"), ("labels", "true")):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).where(rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
