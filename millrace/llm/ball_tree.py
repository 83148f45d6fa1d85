"""Exact top-k search by inner product: a ball tree per shard, searched by branch and bound."""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from .tables import saved

LEAF_ROWS = 64


class BallTree:
    """Vectors split in halves along their widest direction, each node with a centre and radius."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.nodes: list[tuple] = []  # centre, radius, smallest id, children or rows
        self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        points = self.vectors[rows]
        centre = points.mean(axis=0)
        radius = math.sqrt(((points - centre) ** 2).sum(axis=1).max())
        at = len(self.nodes)
        self.nodes.append(())
        spread = points.max(axis=0) - points.min(axis=0)
        if len(rows) <= LEAF_ROWS or not spread.any():
            self.nodes[at] = (centre, radius, self.ids[rows[0]], None, rows)
            return at
        half = np.argpartition(points[:, int(spread.argmax())], len(rows) // 2)
        left = self._build(np.sort(rows[half[:len(rows) // 2]]))
        right = self._build(np.sort(rows[half[len(rows) // 2:]]))
        self.nodes[at] = (centre, radius, self.ids[rows[0]], (left, right), None)
        return at

    def search(self, query: np.ndarray, own: int, k: int, floor: float) -> list[tuple[float, int]]:
        """The best (score, id) in this tree with a score of at least ``floor``.

        Nodes are opened by falling upper bound; one is skipped when neither a higher score
        nor an equal score with a smaller id is possible in it.
        """
        length = math.sqrt(float(query @ query))
        slack = 1e-9 * length

        def bound(node: int) -> float:
            centre, radius = self.nodes[node][:2]
            reach = float(query @ centre) + length * radius
            return reach + slack * (radius + 1) + 1e-9 * abs(reach)

        best: list[tuple[float, int]] = []  # heap: lowest score, then largest id, first
        queue = [(-bound(0), 0)]
        while queue:
            reach, node = heapq.heappop(queue)
            worst = best[0] if len(best) == k else (floor, -math.inf)
            if -reach < worst[0]:
                break
            _, _, smallest, children, rows = self.nodes[node]
            if len(best) == k and math.floor(-reach) <= worst[0] and smallest > -worst[1]:
                continue
            if children:
                for child in children:
                    heapq.heappush(queue, (-bound(child), child))
                continue
            scores = self.vectors[rows] @ query
            for i in np.flatnonzero(scores >= worst[0]):
                if self.ids[rows[i]] == own:
                    continue
                found = (float(scores[i]), -int(self.ids[rows[i]]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return [(score, -minus) for score, minus in best]


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def search_shards(shards: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Top k of each query within the shards it visits, as (query_id, vec_id, score).

    Both inputs have (shard, dim, id, vector); queries also ``floor``, a score that k rows are
    already known to reach.
    """

    def visit(key, rows: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[tuple[int, int, int]] = []
        if rows.num_rows and asked.num_rows:
            rows, asked = rows.combine_chunks(), asked.combine_chunks()
            tree = BallTree(rows["id"].to_numpy(), _matrix(rows["vector"].combine_chunks()))
            vectors = _matrix(asked["vector"].combine_chunks())
            for own, floor, query in zip(asked["id"].to_pylist(), asked["floor"].to_pylist(),
                                         vectors, strict=True):
                least = -math.inf if floor is None else floor
                out += [(own, vec, int(score))
                        for score, vec in tree.search(query, own, k, least)]
        columns = list(zip(*out, strict=True)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns],
                        names=["query_id", "vec_id", "score"])

    queries = queries.toDF(*queries.columns)  # columns of its own, as both come from one table
    return (shards.groupBy("shard", "dim").cogroup(queries.groupBy("shard", "dim"))
            .applyInArrow(visit, "query_id long, vec_id long, score long"))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int = 5,
                       shard_rows: int = 8192, block_rows: int = 8192) -> DataFrame:
    """The k candidates with the highest inner product for each query, ties to the smaller id.

    Inputs have ``id`` long and ``vector`` array of whole numbers; a candidate with the query's
    own id is left out and vectors of different lengths are never compared. Each query first
    searches one shard; the k-th score found there is the floor below which all other shards
    skip nodes. Shards and blocks of queries have a bounded number of rows. Scores are exact
    while they stay below 2^53. Repeated rows count as one candidate or query; empty inputs give
    an empty result.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return df.select("id", "vector").distinct().withColumn("dim", F.size("vector"))

    rows, asked = prepared(candidates), prepared(queries)
    n_shards = max(1, math.ceil(rows.count() / shard_rows))
    n_blocks = max(1, math.ceil(asked.count() / block_rows))
    hashed = F.pmod(F.xxhash64("id"), F.lit(n_shards))
    # shard number = candidate shard * n_blocks + query block
    placed = rows.withColumn("home", hashed).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).withColumn(
        "shard", F.col("home") * n_blocks + F.col("shard")).drop("home")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_blocks))) \
        .withColumn("home", hashed)
    first = search_shards(placed, asked.select(
        (F.col("home") * n_blocks + F.col("block")).alias("shard"), "dim", "id", "vector",
        F.lit(None).cast("double").alias("floor")), k)
    if n_shards == 1:
        return _best(first, k).select("query_id", "rank", "vec_id", "score")
    first = saved(_best(first, k), "first_shard")
    floors = first.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score")).cast("double").alias("floor"))
    others = asked.join(floors, "id", "left").withColumn(
        "visit", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))) \
        .filter("visit <> home") \
        .select((F.col("visit") * n_blocks + F.col("block")).alias("shard"), "dim", "id",
                "vector", "floor")
    found = first.select("query_id", "vec_id", "score").unionByName(
        search_shards(placed, others, k))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others.

    Components are scaled by 256 and rounded down, so scores are whole numbers. Vectors that are
    NULL or hold NULL or non-finite components take no part.
    """
    usable = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").filter(usable).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_inner_products(rows, rows.filter("id % 50 = 0")).select(
        "query_id", "rank", "vec_id", "score")
