"""Similarity join and repeated passages, compared with all pairs of small corpora."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import jaccard_join
from millrace.llm.jaccard_join import choose_boundary, join_similar
from millrace.llm.words import mix, ngram_hashes, word_hashes

from .support import documents, prose, words


def _edited(text: str, share: float, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"new{seed}" if draw.random() < share else w for w in text.split())


def _groups(texts: list[str | None], n: int, percent: int) -> list[tuple[int, int, int]]:
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    group, links = list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
                links[i] += 1
                links[j] += 1
    return [(len(s), g, k) for s, g, k in zip(sets, group, links, strict=True)]


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_groups_and_links_equal_those_of_all_pairs(spark, monkeypatch, n, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK", 500)  # so that the larger groups take several
    texts: list[str | None] = [None, "", "one two", "One  two", "three"]
    for i in range(14):
        base = prose(i, [8, 9, 12, 16, 20, 30, 60, 200, 700][i % 9])
        texts += [base, base.upper(), base + " end", "start " + base,
                  *(_edited(base, 0.02, 10 * i + k) for k in range(5))]
    line = prose(77, 40)
    texts += [f"{line} {prose(500 + i, 60)}" for i in range(40)]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"])
             for r in join_similar(documents(spark, texts, size=1), n, percent).collect()}
    assert [found[i] for i in range(len(texts))] == _groups(texts, n, percent)


def test_a_repeated_document_counts_once_with_its_longest_text(spark):
    docs = documents(spark, [prose(1, 60), prose(1, 60), prose(2, 40)])
    odd = docs.union(docs).union(docs.filter("doc_id = 1").withColumn("text", F.lit("two words")))
    found = join_similar(odd).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["component_id"], r["n_links"]) for r in found] == [
        (0, 0, 1), (1, 0, 1), (2, 2, 0)]
    assert join_similar(odd, count_links=False).columns == found[0].__fields__[:3]


def test_a_link_counts_wherever_its_differences_fall(spark):
    """The added words have the smallest hash of their part of all hashes, which is rare by chance."""
    pool = [f"w{i}" for i in range(60_000)]
    grams, _ = ngram_hashes(*word_hashes(pa.array([" ".join(pool)])), 1)
    value = mix(grams ^ np.uint64(0x5851F42D4C957F2D))
    smallest = {int(v >> np.uint64(57)): w for v, w in sorted(zip(value, pool), reverse=True)}
    added = list(smallest.values())[:95]
    text = " ".join([w for w in pool if w not in smallest.values()][:400])
    found = join_similar(documents(spark, [text, f"{text} {' '.join(added)}"]), 1, 80).collect()
    assert {(r["component_id"], r["n_links"]) for r in found} == {(0, 1)}


def test_only_keys_of_several_documents_leave_the_first_exchange(spark):
    docs = documents(spark, [prose(1, 60), f"{prose(1, 60)} end", prose(2, 60)])
    sets = jaccard_join.describe_sets(docs, 4)
    assert "keys" not in sets.columns
    keys = jaccard_join.shared_keys(docs, sets, 4, 85)
    assert {tuple(r) for r in keys.select("doc_id", "least").collect()} == {(0, 0), (1, 0)}
    plan = keys._jdf.queryExecution().sparkPlan().toString()
    assert (plan.count("Window ["), plan.count("Aggregate")) == (1, 0)


def test_no_documents_to_join(spark):
    assert join_similar(documents(spark, [])).count() == 0


def test_the_boundary_follows_the_cost():
    sizes = dict.fromkeys(range(1, 49), 100)
    assert choose_boundary(sizes, 1.0, 85) <= choose_boundary(sizes, 1000.0, 85)
