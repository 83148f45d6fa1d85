from __future__ import annotations

import numpy as np
import pytest

from millrace.llm.ball_tree import top_inner_products

SCHEMA = "id long, vector array<long>, score string"


@pytest.mark.parametrize("shard_rows", [40, 10_000])
def test_best_matches_equal_a_full_scan(spark, shard_rows):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-9, 10, (400, 6))
    vectors[100:180] = vectors[100]  # many ties
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows + rows[:3], SCHEMA)
    found = top_inner_products(df, df.filter("id % 20 = 0"), 5, shard_rows, 7).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found}
    for q in range(0, 400, 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        assert [got.pop((q, k)) for k in range(1, 6)] == [(i, -s) for s, i in best]
    assert not got


def test_few_candidates_other_lengths_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1, 2], ""), (2, [3, 4], ""), (3, [5], "")], SCHEMA)
    assert [tuple(r) for r in top_inner_products(df, df.filter("id <> 2")).collect()] \
        == [(1, 1, 2, 11)]
    assert top_inner_products(df.limit(0), df.limit(0)).count() == 0
