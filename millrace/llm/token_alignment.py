"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end, the text falls into
groups; within a group, every token is linked with the other tokenizer's tokens whose bytes it
shares. How often two ids are linked over all texts tells which id of one vocabulary stands for
which of the other.

Neither tokenizer joins bytes over a single space between two other characters, so texts are cut
there and each distinct part is encoded and aligned once per slice of texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import saved
from .words import slices, text_column

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
SLICE_BYTES = 8 << 20
CACHED_PARTS = 300_000

# White space that may stand beside a space: ASCII's, and first bytes of longer characters some of
# which are white space.
_BLANK = np.zeros(256, bool)
_BLANK[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def byte_tokens(tokenizer_json: str) -> list[bytes]:
    """Bytes of each id of a byte-level vocabulary, which writes them as printable characters."""
    from tokenizers import Tokenizer

    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    value = {chr(c): b for c, b in zip([*plain, *range(256, 256 + len(others))], plain + others,
                                       strict=True)}
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True)
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(value.get(c, 0) for c in token)
    return tokens


def piece_tokens(model: bytes) -> list[bytes]:
    """Bytes of each id of a sentencepiece vocabulary; U+2581 stands for a space."""
    from sentencepiece import SentencePieceProcessor

    coder = SentencePieceProcessor(model_proto=model)
    return [bytes([int(coder.id_to_piece(i)[3:5], 16)]) if coder.is_byte(i)
            else coder.id_to_piece(i).replace("▁", " ").encode()
            for i in range(coder.vocab_size())]


class Encoders(dict):
    """Ids by both tokenizers of parts of texts, as little-endian 32-bit bytes.

    A part starts with a space, which the piece tokenizer adds by itself. A part that either
    tokenizer does not give back byte by byte has no ids.
    """

    def __init__(self, tokenizer_json: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        super().__init__()
        self.bytewise = Tokenizer.from_str(tokenizer_json)
        self.bytewise.encode_special_tokens = True
        self.piecewise = SentencePieceProcessor(model_proto=model)
        self.tokens = byte_tokens(tokenizer_json), piece_tokens(model)

    def add(self, parts: list[bytes]) -> None:
        texts = [part.decode() for part in parts]
        found = zip(parts, self.bytewise.encode_batch_fast(texts, add_special_tokens=False),
                    self.piecewise.encode([text[1:] for text in texts], num_threads=1),
                    strict=True)
        for part, first, second in found:
            both = first.ids, second
            if all(b"".join([tokens[i] for i in ids]) == part
                   for ids, tokens in zip(both, self.tokens, strict=True)):
                self[part] = tuple(pack(f"<{len(ids)}I", *ids) for ids in both)
            else:
                self[part] = b"", b""

    def encode(self, parts: list[bytes]) -> tuple[list[bytes], list[bytes]]:
        """Ids of each part by the first and by the second tokenizer."""
        if len(self) > CACHED_PARTS:
            self.clear()
        new = [part for part in parts if part not in self]
        for start in range(0, len(new), 4096):
            self.add(new[start:start + 4096])
        first, second = zip(*map(self.__getitem__, parts), strict=True)
        return first, second


@lru_cache(maxsize=1)
def _encoders(tokenizer_json: str, model: bytes) -> Encoders:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoders(tokenizer_json, model)


def text_parts(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Parts of all texts in order, each text with a space put before it, and parts per text."""
    column = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), text_column(column),
                                         pa.scalar(" ", pa.large_string()))
    offsets = np.frombuffer(column.buffers()[1], np.int64)[:len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[:offsets[-1]]
    blank = _BLANK[data]
    cut = data == 0x20
    cut[:3] = cut[-1] = False
    cut[3:-1] &= ~(blank[2:-2] | blank[4:])
    # The character before the space may be white space of two or three bytes.
    cut[3:] &= (data[2:-1] < 0x80) | ~(blank[1:-2] | blank[:-3])
    cut[offsets[:-1]] = True
    starts = np.flatnonzero(cut)
    parts = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts),
        [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), column.buffers()[2]])
    return parts, np.diff(np.searchsorted(starts, offsets))


def gallop(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For every value, the first place in ``ends`` that is not below it; both are ascending.

    Each value starts at the place of one found before it, doubles its steps until it has passed
    the value and halves the last step. All values of one distance from a found one move together.
    ``ends`` must reach the last value.
    """
    place = np.zeros(len(values), np.int64)
    stride = 1 << len(values).bit_length()
    while stride:
        rows = np.arange(0 if stride > len(values) else stride, len(values), 2 * stride)
        low = place[np.maximum(rows - stride, 0)]
        high, wanted, step = low.copy(), values[rows], 1
        below = np.flatnonzero(ends[high] < wanted)
        while len(below):
            low[below] = high[below] + 1
            high[below] = np.minimum(high[below] + step, len(ends) - 1)
            step *= 2
            below = below[ends[high[below]] < wanted[below]]
        apart = np.flatnonzero(low < high)
        while len(apart):
            middle = (low[apart] + high[apart]) // 2
            less = ends[middle] < wanted[apart]
            low[apart[less]] = middle[less] + 1
            high[apart[~less]] = middle[~less]
            apart = apart[low[apart] < high[apart]]
        place[rows] = low
        stride //= 2
    return place


def align(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links between tokens given by their ends, and which ends both lists have.

    Returns the places of linked tokens in either list, in order, and for each list whether a
    token ends a group. The shorter list is searched for in the longer one; the tokens between
    the places found for its neighbouring ends are those that a token overlaps.
    """
    if len(first) > len(second):
        j, i, ends_j, ends_i = align(second, first)
        return i, j, ends_i, ends_j
    place = gallop(first, second)
    same = second[place] == first
    start = np.concatenate([[0], (place + same)[:-1]]).astype(np.int64)[:len(first)]
    overlaps = place - start + 1
    i = np.repeat(np.arange(len(first)), overlaps)
    j = np.arange(len(i)) - np.repeat(np.cumsum(overlaps) - overlaps - start, overlaps)
    common = np.zeros(len(second), bool)
    common[place[same]] = True
    return i, j, same, common


def _pack(values: np.ndarray) -> bytes:
    """Small numbers in little space: their lowest bytes first, then the next ones, compressed."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T) \
        .view("<i4").ravel()


FIELDS = ("sizes", "parts", "ids_a", "counts_a", "ids_b", "counts_b")


class Slice:
    """The aligned distinct parts of one slice of texts.

    ``sizes`` has the parts of each text, ``parts`` their numbers in order, ``ids`` the ids of all
    distinct parts in a row and ``counts`` how many ids each has; ``lengths`` are the bytes of each
    id of both vocabularies."""

    def __init__(self, fields: list[np.ndarray], lengths: tuple[np.ndarray, np.ndarray]):
        self.sizes, self.parts, self.a, self.counts_a, self.b, self.counts_b = fields
        self.link_a, self.link_b, self.last_a, self.last_b = align(
            np.cumsum(lengths[0][self.a]), np.cumsum(lengths[1][self.b]))
        self.pairs = self.a[self.link_a].astype(np.int64) * len(lengths[1]) + self.b[self.link_b]
        self.part_a = np.repeat(np.arange(len(self.counts_a)), self.counts_a)

    def pair_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Linked id pairs in ascending order and how many links of the slice's texts have them."""
        often = np.bincount(self.parts, minlength=len(self.counts_a))[self.part_a[self.link_a]]
        pairs, place = np.unique(self.pairs, return_inverse=True)
        links = np.bincount(place, often, len(pairs)).astype(np.int64)
        return pairs[links > 0], links[links > 0]

    def per_text(self, per_part: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(per_part[self.parts])])
        ends = np.cumsum(self.sizes)
        return total[ends] - total[ends - self.sizes]

    def groups(self, ids: pa.Array) -> pa.Array:
        """Each text's groups as text: ids of both tokenizers, parted by ``,``, ``|`` and ``;``."""
        size = len(ids) // 3
        group_a = np.cumsum(self.last_a) - self.last_a
        group_b = np.cumsum(self.last_b) - self.last_b
        before_a = np.concatenate([[0], np.cumsum(np.bincount(group_b))]).astype(np.int64)
        before_b = np.cumsum(np.bincount(group_a)).astype(np.int64)
        order = np.zeros(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + before_a[group_a]] = self.a + size * self.last_a
        order[np.arange(len(self.b)) + before_b[group_b]] = self.b + 2 * size * self.last_b
        written = ids.take(pa.array(order))
        ends = np.concatenate([[0], np.cumsum(self.counts_a + self.counts_b)])
        offsets = np.frombuffer(written.buffers()[1], np.int64)[ends]
        parts = pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(offsets),
                                                 written.buffers()[2]).take(pa.array(self.parts))
        ends = np.concatenate([[0], np.cumsum(self.sizes)])
        offsets = np.frombuffer(parts.buffers()[1], np.int64)[ends]
        return pc.ascii_rtrim(pa.LargeStringArray.from_buffers(
            len(self.sizes), pa.py_buffer(offsets), parts.buffers()[2]), ";").cast(pa.string())


def _encoded_slices(docs: DataFrame, key: str, tokenizer_json: str, model: bytes,
                    lengths: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """One row per slice of texts: its fields (see ``Slice``), and its linked id pairs in ascending
    order with the number of links of each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _encoders(tokenizer_json, model)
        number = count(TaskContext.get().partitionId() << 32)
        for batch in slices(batches, "text", SLICE_BYTES):
            parts, sizes = text_parts(batch["text"])
            coded = parts.dictionary_encode()
            ids = coder.encode(coded.dictionary.to_pylist())
            counts = [np.array([len(x) // 4 for x in own], np.int32) for own in ids]
            place = coded.indices.to_numpy()
            whole = np.minimum.reduceat(counts[0][place] > 0, np.cumsum(sizes) - sizes)
            whole &= pc.binary_length(text_column(batch["text"])).to_numpy() > 0
            place = place[np.repeat(whole, sizes)]
            ids = [np.frombuffer(b"".join(own), "<i4") for own in ids]
            fields = [sizes * whole, place, ids[0], counts[0], ids[1], counts[1]]
            pairs, links = Slice(fields, lengths).pair_counts()
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                     for x in (batch[key], pa.array(pairs), pa.array(links))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([next(number)]), *lists,
                 *[pa.array([_pack(x)], pa.binary()) for x in fields]],
                ["slice", "docs", "pair", "links", *FIELDS])

    kind = docs.schema[key].dataType.simpleString()
    return docs.mapInArrow(run, f"slice long, docs array<{kind}>, pair array<long>, "
                                "links array<long>, "
                                + ", ".join(f"{name} binary" for name in FIELDS))


def align_documents(df: DataFrame, tokenizer_file: str, model_file: str, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Align a byte-level BPE (tokenizers file) with a sentencepiece model over all texts.

    One row per input row: key, n_a and n_b (tokens), n_groups, n_links, n_best (links whose id
    pair is linked most often among all pairs of its second id, over all texts), count_sum (over
    the text's links, how often their id pair is linked over all texts) and groups (their ids:
    ``a1,a2|b1;a3|b2,b3``). Texts that are NULL or empty, or that either tokenizer does not give
    back byte by byte, have no tokens. Repeated rows count and return repeatedly.

    What goes to every task is bounded by the vocabularies: one number per id.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(model_file, "rb") as file:
        model = file.read()
    tokens = byte_tokens(tokenizer_json), piece_tokens(model)
    lengths = tuple(np.array([len(x) for x in own]) for own in tokens)
    second = len(lengths[1])
    encoded = saved(_encoded_slices(df.select(key, F.col(text).cast("string").alias("text")), key,
                                    tokenizer_json, model, lengths), "encoded_slices")

    # Every slice has a pair at most once, so no pair's rows outnumber the slices.
    linked = saved(encoded.select("slice", F.explode(F.arrays_zip("pair", "links")).alias("p"))
                   .select("slice", "p.pair", F.sum("p.links").over(Window.partitionBy("p.pair"))
                           .alias("links")), "linked_pairs")
    most = linked.groupBy((F.col("pair") % second).cast("int").alias("id")).agg(
        F.max("links").alias("links")).toPandas()
    best = np.zeros(second, np.int64)
    best[most["id"].to_numpy(int)] = most["links"].to_numpy(np.int64)
    ids = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(max(map(len, lengths)))],
                   pa.large_string())
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, n_a long, n_b long, " \
        "n_groups long, n_links long, n_best long, count_sum long, groups string"

    def finish(left: pa.Table, right: pa.Table) -> pa.Table:
        own = Slice([_unpack(left[name][0].as_py()) for name in FIELDS], lengths)
        pair, links = (right[name].to_numpy() for name in ("pair", "links"))
        order = np.argsort(pair)
        place = np.searchsorted(pair[order], own.pairs)
        links = np.append(links[order], 0)[place]
        parts = len(own.counts_a)
        part = own.part_a[own.link_a]

        def total(weights: np.ndarray) -> np.ndarray:
            ends = np.searchsorted(part, np.arange(parts + 1))
            run = np.concatenate([[0], np.cumsum(weights)])
            return own.per_text(run[ends[1:]] - run[ends[:-1]])

        groups = np.bincount(own.part_a[own.last_a], minlength=parts)
        return pa.Table.from_arrays(
            [left["docs"].combine_chunks().flatten(),
             *[pa.array(x) for x in (
                 own.per_text(own.counts_a), own.per_text(own.counts_b), own.per_text(groups),
                 total(np.ones(len(part), np.int64)),
                 total((links == best[own.pairs % second]).astype(np.int64)), total(links))],
             own.groups(ids)],
            [key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return encoded.drop("pair", "links").groupBy("slice").cogroup(linked.groupBy("slice")) \
        .applyInArrow(finish, schema)


def aligned_documents(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How two public tokenizers agree on every document, with a digest of the aligned groups."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    found = align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                            os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
    return found.withColumn("groups_sha256", F.when(F.col("n_a") == 0, "").otherwise(
        F.sha2(F.col("groups").cast("binary"), 256))).drop("groups")
