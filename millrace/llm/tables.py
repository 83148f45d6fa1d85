"""Helpers shared by the operators: saved intermediate tables, id filters, graph components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

FILTER_BITS = 1 << 24


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to the shared work folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_filter(ids: DataFrame) -> np.ndarray:
    """Bits that tell which ids (one long column) may occur, to thin out a scan before a join.

    The filter has a fixed size of 2 MB however many ids there are; with very many it lets more
    rows pass, and the join that follows still decides.
    """
    buckets = ids.select(F.pmod(F.col(ids.columns[0]), F.lit(FILTER_BITS)).alias("bucket"))
    found = buckets.groupBy(F.expr("int(bucket div 32)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(bucket % 32)))").alias("bits")).toPandas()
    words = np.zeros(FILTER_BITS // 32, np.uint32)
    words[found["word"].to_numpy(int)] = found["bits"].to_numpy(np.uint32)
    return words


def may_contain(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    bucket = ids % FILTER_BITS
    return (bits[bucket // 32] >> (bucket % 32).astype(np.uint32)) & np.uint32(1) == 1


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): rows (id, component), the smallest id reachable.

    Alternates two steps until nothing changes: every id hands its larger neighbours, then its
    smaller ones, to the smallest id it knows. Only minimums are gathered per id, so an id with
    many links is no heavier than others. Ids without a link are not listed.
    """
    edges = saved(links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                  .filter("low < high").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("high", "low")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.filter("other > node").join(least, "node") \
            .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high")
        edges = saved(small.select("least", F.explode(F.array("low", "high")).alias("high"))
                      .filter("least < high").distinct().toDF("low", "high"), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))) \
            .first()
        if state == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        before = state
