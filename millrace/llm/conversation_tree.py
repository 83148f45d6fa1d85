"""Tree of conversation prefixes: what conversations share from their first turn on.

A conversation becomes a string of turn ids of fixed width, so that strings sort like sequences of
turns. The sorted strings are cut into blocks, and an adaptive radix tree over each block yields the
prefixes that end with a whole turn. A prefix whose conversations all lie in one block is complete
there; only those on the edge between two blocks are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .radix_tree import RadixTree
from .tables import saved
from .words import slices

# A turn id: the text's length in bytes (4 bytes, big-endian), then a checksum of role and text.
WIDTH = 16
BLOCK_BYTES = 1 << 20
EMPTY_DIGEST = hashlib.sha256(b"").hexdigest()

BLOCKS = ("part int, low binary, high binary, before binary, after binary, "
          "paths array<binary>, convs array<long>")
NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, ends_sha256 string, node binary, parent binary, "
         "ids binary, first_end long")
NODE_FIELDS = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[
    kind]) for name, kind in (field.split() for field in NODES.split(", "))])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row (conv_id, path) per conversation: the ids of its turns in order, joined."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    size = F.lpad(F.hex(F.octet_length(text)), 8, "0")
    mark = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", F.concat(size, F.substring(mark, 1, 2 * WIDTH - 8)).alias("id"))
        .alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
                                .distinct(), allowMissingColumns=True)
    ids = F.array_sort(F.collect_list("turn"))["id"]
    return rows.filter("conv_id is not null").groupBy("conv_id").agg(
        F.unhex(F.array_join(ids, "")).alias("path"))


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Sorted rows as one row per block, with the paths just before and after it."""
    part, before, held = TaskContext.get().partitionId(), None, None

    def row(block: pa.RecordBatch, before: bytes | None, after: bytes | None) -> pa.RecordBatch:
        paths = block["path"]
        values = [part, paths[0].as_py(), paths[-1].as_py(), before, after]
        kinds = [pa.int32()] + [pa.binary()] * 4
        ends = pa.array([0, len(paths)], pa.int32())
        return pa.RecordBatch.from_arrays(
            [*[pa.array([v], kind) for v, kind in zip(values, kinds, strict=True)],
             pa.ListArray.from_arrays(ends, paths), pa.ListArray.from_arrays(ends, block["conv_id"])],
            ["part", "low", "high", "before", "after", "paths", "convs"])

    for block in slices(batches, "path", size):
        if held is not None:
            yield row(held, before, block["path"][0].as_py())
            before = held["path"][-1].as_py()
        held = block
    if held is not None:
        yield row(held, before, None)


def _shared_turns(a: bytes | None, b: bytes) -> int:
    """How many first turns two paths have in common; -1 without the other path."""
    if a is None:
        return -1
    low, high = 0, min(len(a), len(b)) // WIDTH
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * WIDTH] == b[:middle * WIDTH]:
            low = middle
        else:
            high = middle - 1
    return low


def _marks(path: bytes, turns: int) -> list[bytes]:
    """Checksums of a path's first 0, 1, ... ``turns`` turns."""
    total, out = hashlib.blake2b(digest_size=16), []
    for depth in range(turns + 1):
        out.append(total.copy().digest())
        total.update(path[depth * WIDTH:(depth + 1) * WIDTH])
    return out


def block_nodes(paths: list[bytes], convs: list[int], before: bytes | None, after: bytes | None,
                first_conv: int) -> list[tuple]:
    """Rows of ``NODES`` for the sorted paths of one block.

    Prefixes that the path before or after the block has too get a mark (``node``); their figures
    cover this block only, and add up over blocks.
    """
    tree, start = RadixTree(), 0
    for stop in range(1, len(paths) + 1):
        if stop == len(paths) or paths[stop] != paths[start]:
            tree.insert(paths[start], (start, stop))
            start = stop
    parent, size, ends = [], [], []
    for above, turn, value in tree.aligned(WIDTH):
        parent.append(above)
        size.append(int.from_bytes(turn[:4], "big"))
        ends.append(value)
    rows = len(parent)
    depth = [0] * rows
    for i in range(1, rows):
        depth[i] = depth[parent[i]] + 1

    # Sorted first, the first path runs along the first rows; the last path ends with the last row.
    left, right = _shared_turns(before, paths[0]), _shared_turns(after, paths[-1])
    node: dict[int, bytes] = dict(enumerate(_marks(paths[0], left))) if left >= 0 else {}
    if right >= 0:
        marks, i = _marks(paths[-1], right), rows - 1
        while i >= 0:
            if depth[i] <= right:
                node[i] = marks[depth[i]]
            i = parent[i]

    members, children, leaves, spared = ([0] * rows for _ in range(4))
    inner = set(parent)
    digest: list[str | None] = [None] * rows
    ids: list[bytes | None] = [None] * rows
    low: list[int | None] = [None] * rows
    for i in range(rows - 1, -1, -1):
        if ends[i]:
            start, stop = ends[i]
            members[i] += stop - start
            low[i] = convs[start] if low[i] is None else min(low[i], convs[start])
            text = ",".join(map(str, convs[start:stop])).encode()
            if (start == 0 and before == paths[0]) or (stop == len(paths) and after == paths[-1]):
                ids[i] = text
            else:
                digest[i] = hashlib.sha256(text).hexdigest()
        here = i > left
        if i not in inner and not (i == rows - 1 and right == depth[i]):
            leaves[i] = 1
        spared[i] += (members[i] - here) * size[i]
        above = parent[i]
        if above >= 0:
            members[above] += members[i]
            low[above] = low[i] if low[above] is None else min(low[above], low[i])
            children[above] += here
            leaves[above] += leaves[i]
            spared[above] += spared[i]
    return [(low[i], depth[i], None if i == 0 else first_conv if depth[i] == 1 else
             None if parent[i] in node else low[parent[i]], members[i], children[i], leaves[i],
             spared[i], digest[i], node.get(i), node.get(parent[i]) if depth[i] > 1 else None,
             ids[i], convs[ends[i][0]] if ids[i] else None) for i in range(rows)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Checksums of all ids of each node, whose pieces follow each other in order."""
    node, total = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([node], pa.binary()), pa.array([total.hexdigest()])], ["node", "all_ends"])

    for batch in batches:
        for own, ids in zip(batch["node"], batch["ids"], strict=True):
            if own.as_py() == node:
                total.update(b",")
            else:
                if node is not None:
                    yield row()
                node, total = own.as_py(), hashlib.sha256()
            total.update(ids.as_buffer())
    if node is not None:
        yield row()


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Nodes of the tree of all conversations' prefixes, from the empty one on.

    ``turns`` has a row per turn (conv_id, turn, role, text); ``conversations`` (conv_id) may list
    conversations without turns. Turns are taken in the order of ``turn``, NULL first, and equal
    ones in the order of their ids; a repeated row is a turn of its own. A NULL role or text counts
    as empty, rows without conv_id are left out, and without conversations there are no nodes.

    One row per distinct sequence of first turns: conv_id (the smallest conversation that starts
    with it), depth (its turns), parent_conv_id (conv_id of the sequence without its last turn),
    n_convs, n_children, n_leaves (sequences below it, or itself, that no conversation continues),
    saved_tokens (bytes of text that need not be stored again below and at it) and ends_sha256
    (checksum of the ids of conversations that end there, ascending and joined by commas; a list
    itself could be as long as the table). A task holds about ``block_bytes`` of paths, 16 bytes a turn, or
    a single longer conversation.
    """
    paths = saved(conversation_paths(turns, conversations), "conversation_paths")
    first = paths.agg(F.min("conv_id")).first()[0]
    blocks = saved(paths.select("path", "conv_id").repartitionByRange("path", "conv_id")
                   .sortWithinPartitions("path", "conv_id")
                   .mapInArrow(lambda rows: _blocks(rows, block_bytes), BLOCKS), "blocks")
    # One row per partition, to see over the edges between partitions.
    ordered = Window.orderBy("part")
    edges = blocks.groupBy("part").agg(F.min("low").alias("low"), F.max("high").alias("high")) \
        .select("part", F.lag("high").over(ordered).alias("edge_before"),
                F.lead("low").over(ordered).alias("edge_after"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows = block_nodes(*(batch[name][i].as_py() for name in (
                    "paths", "convs", "before", "after")), first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in
                     zip(zip(*rows, strict=True), NODE_FIELDS, strict=True)], schema=NODE_FIELDS)

    nodes = saved(blocks.join(edges, "part").select(
        "paths", "convs", F.coalesce("before", "edge_before").alias("before"),
        F.coalesce("after", "edge_after").alias("after")).mapInArrow(build, NODES), "prefix_nodes")
    pieces = nodes.filter("ids is not null").select("node", "first_end", "ids") \
        .repartition("node").sortWithinPartitions("node", "first_end") \
        .mapInArrow(_digests, "node binary, all_ends string")
    figures = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    shared = nodes.filter("node is not null").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.max("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in figures],
        F.max("ends_sha256").alias("ends_sha256"), F.max("parent").alias("parent")) \
        .join(pieces, "node", "left") \
        .withColumn("ends_sha256", F.coalesce("all_ends", "ends_sha256"))
    names = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    columns = ["conv_id", "depth", "parent_conv_id", *figures, "ends_sha256", "parent"]
    rows = nodes.filter("node is null").select(columns).union(shared.select(columns))
    below = rows.filter("parent is not null").join(names, "parent", "left") \
        .withColumn("parent_conv_id", F.col("above"))
    return rows.filter("parent is null").select(columns[:-1]).union(below.select(columns[:-1])) \
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY_DIGEST)))
