"""Toxicity scores on made-up texts whose words are harmless alone and labelled together."""

from __future__ import annotations

import random
import zlib

from millrace.llm.toxicity import document_toxicity, fit, score

from .support import documents, prose

LABELS = "doc_id long, toxic int"


def _labelled(n: int) -> list[tuple[str, int]]:
    """Made-up texts: toxic only where an insult meets a mention of a group."""
    draw, rows = random.Random(5), []
    for i in range(n):
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        extra = ["Snark!"] * insult + ["(glorbs)"] * group
        words = [*prose(i, 40).split(), *extra]
        draw.shuffle(words)
        rows.append((" ".join(words), int(insult and group)))
    return rows


def test_pairs_of_terms_decide(spark):
    rows = _labelled(600)
    labels = [(i, toxic) for i, (_, toxic) in enumerate(rows)]
    labels += [(len(rows), 1), (len(rows) + 1, None), (None, 1), (10**6, 0)]
    model = fit(documents(spark, [*[text for text, _ in rows], None, "x"], toxic=1),
                spark.createDataFrame(labels, LABELS))
    texts = ["a snark b", "a glorbs b", "SNARK, a glorbs", "w1 w2", "", None, "a b " * 50_000]
    found = {r["doc_id"]: r["score"] for r in score(documents(spark, texts, size=1), model)
             .collect()}
    assert found[2] > 0.9
    assert max(found[i] for i in (0, 1, 3, 4, 5, 6)) < 0.3
    assert found[3] == found[4] == found[5] == found[6]


def test_missing_labels(spark):
    docs = documents(spark, ["a", None])
    none = fit(docs, spark.createDataFrame([], LABELS))
    assert all(r["score"] < 0.01 for r in score(docs, none).collect())
    only = fit(docs, spark.createDataFrame([(0, 1)], LABELS))
    assert all(r["score"] > 0.99 for r in score(docs, only).collect())
    absent = fit(docs, spark.createDataFrame([(8, 1), (9, 0)], LABELS))
    assert len(score(docs, absent).collect()) == 2
    assert score(docs.limit(0), none).count() == 0


def test_labels_of_held_out_documents_are_not_read(spark, tmp_path):
    """All held-out labels are turned round; learning from them would spoil the scores."""
    rows = _labelled(600)
    held = [zlib.crc32(str(i).encode()) % 3 == 1 for i in range(len(rows))]
    documents(spark, [text for text, _ in rows]).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 0, 1 - toxic if held[i] else toxic) for i, (_, toxic) in enumerate(rows)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    found = document_toxicity(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    assert all(r["held_out"] == held[r["doc_id"]] for r in found)
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in found)
    right = sum(r["predicted"] == rows[r["doc_id"]][1] for r in found)
    assert right > 0.97 * len(rows)
