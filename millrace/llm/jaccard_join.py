"""Size-aware similarity join of documents on their sets of word n-grams.

Two sets link when their intersection is at least a given share of their union. Sets with the same
n-grams are joined first and take part once. Small sets that link share a large subset, so they
list all subsets that lack few enough elements and meet in one of them. Large sets scan inverted
lists: in an order that puts widespread n-grams last, two linked sets share one of their first
elements. The size at which one way takes over from the other is where it gets cheaper.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import ceil, comb, log
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import components, id_filter, may_contain, saved
from .words import mix, ngram_hashes, slices, word_hashes

SAMPLE = 8  # one document in so many is read to find widespread n-grams
WIDESPREAD = 3  # documents of the sample
TABLE = 1 << 24
PARITY = 1024
LARGEST_SMALL = 24
BLOCK = 1 << 17  # n-grams of the sets that are compared with each other at a time


def lacking(size: int, percent: int) -> int:
    """Most elements of a set of this size that a linked set may lack."""
    return size * (100 - percent) // 100


def _first(size: int, percent: int) -> int:
    """How many first elements of a set must be looked up to meet every linked set."""
    return size - ceil(size * percent / 100) + 1


def choose_boundary(sizes: dict[int, int], list_length: float, percent: int) -> int:
    """Largest size of the small sets: the one with the least work over all sets.

    Listing costs one entry per subset; scanning costs the length of each inverted list.
    """
    def cost(boundary: int) -> float:
        return sum(n * ((sum(comb(s, k) for k in range(lacking(s, percent) + 1))
                         if s * percent <= 100 * boundary else 0)
                        + (_first(s, percent) * list_length if s > boundary else 0))
                   for s, n in sizes.items() if s <= 2 * LARGEST_SMALL)

    return min(range(LARGEST_SMALL + 1), key=cost)


def _sets(batch: pa.RecordBatch, n: int):
    """The distinct n-gram hashes of each row."""
    words, counts = word_hashes(batch["text"])
    grams, row = ngram_hashes(words, counts, n)
    ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
    return [np.unique(grams[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _widespread(docs: DataFrame, n: int) -> tuple[np.ndarray, dict[int, int], float]:
    """From a sample: bits of widespread n-grams, set sizes and the mean length of a list."""
    def run(batches):
        for batch in slices(batches):
            sets = _sets(batch, n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(sets).view(np.int64)),
                 pa.array(np.repeat([len(s) for s in sets], [len(s) for s in sets]))],
                ["gram", "size"])

    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0) \
        .mapInArrow(run, "gram long, size long")
    sample = saved(sample.groupBy("gram").agg(F.count("*").alias("n"), F.sum(
        1 / F.col("size")).alias("sets"), F.min("size").alias("size")), "sample")
    bits = id_filter(sample.filter(F.col("n") >= WIDESPREAD).select("gram"))
    sizes = {r["size"]: ceil(r["n"]) for r in sample.filter(
        F.col("size") <= 2 * LARGEST_SMALL).groupBy("size").agg(F.sum("sets").alias("n")).collect()}
    length = sample.filter(F.col("n") < WIDESPREAD).agg(F.avg("n")).first()[0]
    return bits, sizes, SAMPLE * ((length or 1.0) - 1) + 1


def _keys(grams: np.ndarray, common: np.ndarray, boundary: int, percent: int) -> np.ndarray:
    """The subsets and first elements under which a set looks for linked ones."""
    size, keys = len(grams), []
    if size * percent <= 100 * boundary:
        own = mix(grams)
        total = own.sum(dtype=np.uint64)
        for k in range(lacking(size, percent) + 1):
            for out in combinations(own, k):
                keys.append(total - np.array(out, np.uint64).sum(dtype=np.uint64))
    if size > boundary:
        order = np.argsort(may_contain(common, grams.view(np.int64)), kind="stable")
        keys += list(mix(grams[order[:_first(size, percent)]] + np.uint64(1)))
    return np.array(keys, np.uint64)


def _bits(grams: np.ndarray) -> np.ndarray:
    """Parities of the set: whether it has an odd number of elements in each of 1,024 buckets.

    Each element that only one of two sets has flips one bit, so the sets differ in at least as many
    elements as in bits.
    """
    bucket = (mix(grams ^ np.uint64(0x2545F4914F6CDD1D)) % np.uint64(PARITY)).astype(np.int64)
    return np.packbits((np.bincount(bucket, minlength=PARITY) & 1).astype(np.uint8)).view(np.int64)


def describe_sets(docs: DataFrame, n: int) -> DataFrame:
    """Rows (doc_id, size, low, high, bits); low and high identify equal sets."""
    def run(batches):
        for batch in slices(batches):
            sets = _sets(batch, n)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0
                          for s in sets], pa.int64()),
                pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0
                          for s in sets], pa.int64()),
                pa.array([_bits(s) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "size", "low", "high", "bits"])

    return docs.mapInArrow(run, "doc_id long, size long, low long, high long, bits array<long>")


def shared_keys(docs: DataFrame, firsts: DataFrame, n: int, percent: int) -> DataFrame:
    """Rows (key, doc_id, least): keys that several of ``firsts`` have, with the smallest of them.

    Most keys belong to one document only. They are by far the largest data of the join, so they
    are made where the texts are read, and cross the network once, without anything beside them.
    """
    common, sizes, length = _widespread(docs, n)
    boundary = choose_boundary(sizes, length, percent)
    wanted = id_filter(firsts.select(F.col("doc_id").bitwiseXOR(F.col("low"))))

    def run(batches):
        for batch in slices(batches):
            sets = _sets(batch, n)
            low = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            ids = batch["doc_id"].to_numpy()
            # A few other documents pass; they only add keys, and the join below drops them
            some = np.flatnonzero(may_contain(wanted, ids ^ low) & [len(s) > 0 for s in sets])
            keys = [np.unique(_keys(sets[i], common, boundary, percent)) for i in some]
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.repeat(ids[some], [len(k) for k in keys]))], ["key", "doc_id"])

    order = Window.partitionBy("key").orderBy("doc_id")
    keys = docs.filter("doc_id is not null").mapInArrow(run, "key long, doc_id long") \
        .withColumn("least", F.min("doc_id").over(order)) \
        .withColumn("next", F.lead("doc_id").over(order))
    return keys.filter("least < doc_id or next > doc_id").drop("next").join(
        firsts.select("doc_id"), "doc_id", "left_semi").select("key", "doc_id", "least")


def _near(percent: int) -> Column:
    """Whether two sets (bits_a, bits_b, size_a, size_b) can link, by their sizes and parities.

    Linked sets differ in no more parities than they may differ in elements, so no link is lost.
    """
    differing = reduce(add, [F.bit_count(F.col("bits_a")[i].bitwiseXOR(F.col("bits_b")[i]))
                             for i in range(PARITY // 64)])
    return F.expr(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)") & (
        differing * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent))


def _grams(ids: DataFrame, firsts: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    """Rows (doc_id, grams): the n-gram sets, as bytes, of the documents with the given ids."""
    wanted = id_filter(ids)

    def elements(batches):
        for batch in slices(batches):
            batch = batch.filter(pa.array(may_contain(wanted, batch["doc_id"].to_numpy())))
            if batch.num_rows:
                sets = _sets(batch, n)
                low = [int(s.sum(dtype=np.uint64).view(np.int64)) if len(s) else 0 for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], pa.array(low, pa.int64()),
                     pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["doc_id", "low", "grams"])

    own = firsts.select("doc_id", F.col("low").alias("own"))
    return saved(docs.mapInArrow(elements, "doc_id long, low long, grams binary")
                 .join(own, "doc_id").filter("low = own").select("doc_id", "grams")
                 .dropDuplicates(["doc_id"]), "grams")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose n-gram sets link, counted on the sets themselves."""
    def run(batches):
        for batch in slices(slices(batches, "grams_a"), "grams_b"):
            keep = []
            for a, b in zip(batch["grams_a"], batch["grams_b"], strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            keep = pa.array(keep, pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch["a"].filter(keep), batch["b"].filter(keep)], ["a", "b"])

    return pairs.join(sets.toDF("a", "grams_a"), "a").join(sets.toDF("b", "grams_b"), "b") \
        .select("a", "b", "grams_a", "grams_b").mapInArrow(run, "a long, b long")


def links_in_meeting(sets: list[np.ndarray], copies: np.ndarray, side: np.ndarray, percent: int
                     ) -> np.ndarray:
    """How many documents each set links with when two blocks meet, counted with their copies.

    ``side`` tells the block of a set, 1 or 2; where it is 0, one block meets itself.
    """
    size = np.array([len(s) for s in sets])
    start = np.cumsum(size) - size
    code = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked, found = np.zeros(len(code), bool), np.zeros(len(sets), np.int64)
    for i in np.flatnonzero(side < 2):
        own = code[start[i]:start[i] + size[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[code], start, dtype=np.int64)
        marked[own] = False
        linked = (100 * shared >= percent * (size + size[i] - shared)) & (side != 1)
        if side[i]:
            found[linked] += copies[i]
        else:
            linked[i] = False
        found[i] += copies[linked].sum()
    return found


def _count_links(group: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rows (id, degree): how many documents with other n-grams each set of a component links with.

    Linked sets are in one component and differ little in size. So each component is parted by
    size and each part into blocks of bounded total size. Every two blocks of one part or of
    neighbouring ones meet in a group of their own, which gives back counts, not pairs.
    """
    width = log(100 / min(percent, 99)) * 1.000001
    members = saved(group.join(classes.select(F.col("first").alias("id"), "size", "copies"), "id")
                    .withColumn("part", F.floor(F.log("size") / width)), "members")
    blocks = members.groupBy("component", "part").agg(
        F.ceil(F.sum("size") / BLOCK).alias("blocks"))
    others = blocks.withColumn("there", F.expr(
        "transform(sequence(0L, blocks - 1), x -> struct(part, x as number))")).select(
        "component", F.explode(F.expr("array(part - 1, part, part + 1)")).alias("part"), "there")
    here = F.struct("part", F.pmod(F.xxhash64("id"), "blocks").alias("number"))
    meetings = members.join(blocks, ["component", "part"]).withColumn("here", here) \
        .join(others, ["component", "part"]).withColumn("there", F.explode("there")).select(
        "id", "copies", "component", F.least("here", "there").alias("one"),
        F.greatest("here", "there").alias("two"),
        F.expr("case when here = there then 0 when here < there then 1 else 2 end").alias("side"))

    def run(table: pa.Table) -> pa.Table:
        found = links_in_meeting(
            [np.frombuffer(x.as_buffer(), np.uint64) for x in table["grams"]],
            table["copies"].to_numpy(), table["side"].to_numpy(), percent)
        return pa.table({"id": table["id"], "degree": found})

    return meetings.join(sets.toDF("id", "grams"), "id").groupBy("component", "one", "two") \
        .applyInArrow(run, "id long, degree long").groupBy("id").agg(
        F.sum("degree").alias("degree"))


def join_similar(docs: DataFrame, n: int = 4, percent: int = 85,
                 count_links: bool = True) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id, n_links) of documents (doc_id, text).

    Documents link when ``100 * intersection >= percent * union`` of their sets of n-word
    shingles; a shorter text is one shingle, and a text without words has none and no links.
    ``component_id`` is the smallest doc_id reachable over links. First, every set is compared
    with the smallest document under each of its keys; then only pairs that are not connected yet
    are, so groups of copies never form all their pairs. ``n_links`` is how many documents one
    links with, its copies among them; without ``count_links`` it is not worked out and left away.
    Of rows that repeat a doc_id, the one with the most shingles counts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = saved(describe_sets(docs, n), "sets")
    texts = saved(sets.groupBy("doc_id").agg(F.max(F.struct("size", "low", "high")).alias("text"))
                  .select("doc_id", "text.*"), "texts")
    classes = saved(texts.filter("size > 0").groupBy("size", "low", "high").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")), "classes")
    own = classes.select(F.col("first").alias("doc_id"), F.col("low").alias("own"))
    firsts = saved(sets.join(own, "doc_id").filter("low = own").drop("own")
                   .dropDuplicates(["doc_id"]), "firsts")
    shared = saved(shared_keys(docs, firsts, n, percent), "lists")

    stars = shared.filter("least < doc_id").select(
        F.col("least").alias("a"), F.col("doc_id").alias("b")).distinct()
    side = firsts.select("doc_id", "size", "bits")
    likely = saved(stars.join(side.toDF("a", "size_a", "bits_a"), "a").join(
        side.toDF("b", "size_b", "bits_b"), "b").filter(_near(percent)).select("a", "b"), "stars")
    ends = F.explode(F.array("a", "b")).alias("doc_id")
    grams = _grams(likely.select(ends).distinct(), firsts, docs, n)
    links = saved(_verified(likely, grams, percent), "star_links")
    group = components(links)
    placed = shared.join(group, shared["doc_id"] == group["id"], "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")) \
        .filter("x < y").select("key")
    placed = saved(placed.join(mixed, "key", "left_semi").join(
        firsts.select("doc_id", "size", "bits"), "doc_id").select(
        "key", "doc_id", "size", "component", "bits"), "placed")
    one, two = (placed.toDF("key", x, *[f"{c}_{x}" for c in placed.columns[2:]]) for x in "ab")
    rest = one.join(two, "key").filter((F.col("a") < F.col("b")) & _near(percent)
                                       & (F.col("component_a") != F.col("component_b"))) \
        .select("a", "b").distinct().join(stars, ["a", "b"], "left_anti")
    likely = saved(rest, "rest")
    more_grams = _grams(likely.select(ends).distinct(), firsts, docs, n)
    group = components(links.union(_verified(likely, more_grams, percent)))
    found = classes.join(group, classes["first"] == group["id"], "left").drop("id").withColumn(
        "component_id", F.coalesce("component", "first"))
    columns = ["doc_id", F.col("size").alias("n_shingles"),
               F.coalesce("component_id", "doc_id").alias("component_id")]
    if count_links:
        grams = grams.union(more_grams.join(grams.select("doc_id"), "doc_id", "left_anti"))
        degree = _count_links(group, classes, grams, percent)
        found = found.join(degree, found["first"] == degree["id"], "left").withColumn(
            "n_links", F.coalesce("degree", F.lit(0)) + F.col("copies") - 1)
        columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return texts.join(found.drop("first", "copies"), ["size", "low", "high"], "left") \
        .select(*columns)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 85 percent of four-word shingles in common."""
    return join_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"))
