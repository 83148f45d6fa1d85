from __future__ import annotations

import corpus_pipeline

from .support import documents, prose


def test_stages_keep_clean_documents_and_all_columns(spark, tmp_path):
    passage = prose(900, 70)
    clean = [prose(i, 150) for i in range(30)]
    clean[3] += " " + passage
    junk = [" ".join(f"{w}###" for w in prose(50, 60).split()), "12 34", None]
    docs = documents(spark, [*clean, clean[0], f"{prose(60, 150)} {passage}", *junk])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert sorted(texts) == [*range(30), 31]
    assert all(texts[i] == clean[i] for i in range(30))
    assert texts[31].split() == prose(60, 150).split()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == set(texts)
