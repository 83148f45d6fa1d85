"""Token sequences: cut documents into pieces and pack the pieces into full sequences.

Packing works on the histogram of piece lengths, which has at most as many entries as a sequence
has tokens, whatever the number of pieces. Lengths that fill a gap exactly, alone or as a pair or
triple, are looked up in an index of their sums and used up while pieces of those lengths last;
what is left goes in by best fit. Pieces are then numbered within their length and take the places
planned for that length.
"""

from __future__ import annotations

import os
from functools import lru_cache
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from .words import slices, text_column

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 600_000


class WordIds(dict):
    """Ids of words as little-endian 32-bit bytes; white space never reaches into a token.

    Most words are letters and perhaps a mark after them. Their ids come from the tokenizer's own
    merges through tiktoken, which is several times faster; all other words go to the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        # The vocabulary writes bytes as printable characters: printable ones as themselves, the
        # others from 256 on. The byte 255, which no text has, stands for the mark of a word's end.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(c): b for b, c in zip(plain + others, plain + [
            256 + i for i in range(len(others))], strict=True)}
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            body = token.removesuffix("</w>") or token
            ranks[bytes(byte[c] for c in body) + b"\xff" * (body != token)] = rank
        self.piece = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks,
                                       special_tokens={})._core_bpe.encode_single_piece

    def _simple(self, word: str) -> list[int] | None:
        """Ids of letters with at most one mark behind them; None for any other word."""
        word = word.lower()
        mark = word[-1:] if word[-1:] in ".,;:!?" else ""
        letters = word[:-1] if mark else word
        if not letters.isalpha() or len(word) > 60 or "\u03c2" in word \
                or not is_normalized("NFC", word):
            return None
        ids = self.piece(letters.encode() + b"\xff")
        return ids + self.piece(mark.encode() + b"\xff") if mark else ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. New words of all texts are encoded in one call."""
        rows = [text.encode().split() for text in texts]
        words = set().union(*rows)
        if len(self) > CACHED_WORDS:
            self.clear()
        other = []
        for word in words.difference(self):
            ids = self._simple(word.decode())
            if ids is None:
                other.append(word)
            else:
                self[word] = pack(f"<{len(ids)}I", *ids)
        if other:
            found = self.tokenizer.encode_batch_fast([w.decode() for w in other],
                                                     add_special_tokens=False)
            for word, encoding in zip(other, found, strict=True):
                self[word] = pack(f"<{len(encoding.ids)}I", *encoding.ids)
        return [b"".join(map(self.__getitem__, row)) for row in rows]


@lru_cache(maxsize=1)
def _words(tokenizer_json: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 end_id: int = 0) -> DataFrame:
    """Token ids of (doc_id, text) rows followed by ``end_id``, cut into pieces.

    Rows: doc_id, piece (from 0), start, length, ids (binary, little-endian unsigned 32-bit).
    Only documents of more than ``capacity`` tokens are cut. NULL and empty texts are one piece
    with the end id; repeated rows give repeated pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def run(batches):
        coder = _words(tokenizer_json)
        for batch in slices(batches):
            out = []
            texts = coder.encode(text_column(batch["text"]).to_pylist())
            for doc, ids in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                ids += end
                out += [(doc, n, at // 4, len(ids[at:at + width]) // 4, ids[at:at + width])
                        for n, at in enumerate(range(0, len(ids), width))]
            doc, piece, start, length, ids = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(ids, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


class LengthIndex:
    """Available lengths and which sums one, two or three of them reach."""

    def __init__(self, available: np.ndarray):
        self.left = available
        self.refresh()

    def refresh(self) -> None:
        size = len(self.left)
        self.one = self.left > 0
        lengths = np.flatnonzero(self.one)
        self.two = np.zeros(size, bool)
        for length in lengths:
            self.two[length:] |= self.one[:size - length]
        self.three = np.zeros(size, bool)
        for length in lengths:
            self.three[length:] |= self.two[:size - length]

    def filling(self, gap: int) -> list[list[int]]:
        """Combinations of up to three lengths whose sum is the gap, fewest pieces first."""
        found = [[gap]] if self.one[gap] else []
        if self.two[gap]:
            a = np.flatnonzero(self.one[:gap // 2 + 1] & self.one[gap - np.arange(gap // 2 + 1)])
            found += [[int(x), gap - int(x)] for x in a[np.argsort(
                -np.minimum(self.left[a], self.left[gap - a]), kind="stable")][:4]]
        if self.three[gap]:
            for c in np.flatnonzero(self.one[:gap + 1] & self.two[gap - np.arange(gap + 1)])[:4]:
                rest = gap - int(c)
                a = np.flatnonzero(self.one[:rest // 2 + 1]
                                   & self.one[rest - np.arange(rest // 2 + 1)])
                found += [[int(c), int(x), rest - int(x)] for x in a[-2:]]
        return found


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Sequence layouts: (lengths in order, number of sequences), using up all counts."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    index, plan = LengthIndex(left), []

    def use(lengths: list[int]) -> int:
        kinds, times = np.unique(lengths, return_counts=True)
        n = int((left[kinds] // times).min())
        if n:
            left[kinds] -= n * times
            plan.append((lengths, n))
            if (left[kinds] == 0).any():
                index.refresh()
        return n

    if left[capacity]:
        use([capacity])
    for length in range(capacity - 1, 0, -1):
        used = True
        while left[length] and used:
            used = any(use([length, *rest]) for rest in index.filling(capacity - length))
    while left.any():
        lengths = [int(np.flatnonzero(left)[-1])]
        left[lengths[0]] -= 1
        gap = capacity - lengths[0]
        while gap and left[:gap + 1].any():
            exact = next((x for x in index.filling(gap)
                          if all(left[k] >= x.count(k) for k in x)), None)
            more = exact or [int(np.flatnonzero(left[:gap + 1])[-1])]
            for x in more:
                left[x] -= 1
            lengths += more
            gap -= sum(more)
        kinds, times = np.unique(lengths, return_counts=True)
        n = 1 + int((left[kinds] // times).min())
        left[kinds] -= (n - 1) * times
        plan.append((lengths, n))
        if (left[kinds] == 0).any():
            index.refresh()
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    All columns are kept, so leave out wide ones. The rows are written once to the shared work
    folder, numbered by length within their task; an empty input gives an empty result.
    """
    names = pieces.columns

    def number(batches):
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch["length"].to_numpy()
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nth)], [*names, "_nth"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    path = work_dir(pieces.sparkSession, "packing")
    pieces.mapInArrow(number, f"{schema}, _nth long") \
        .withColumn("_task", F.spark_partition_id()).write.parquet(path)
    rows = pieces.sparkSession.read.parquet(path)
    by_task = rows.groupBy("length", "_task").agg(F.count("*").alias("_n"))
    before = by_task.withColumn("_before", F.sum("_n").over(
        Window.partitionBy("length").orderBy("_task")) - F.col("_n")).drop("_n")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(
        F.sum("_n").alias("n")).collect()}  # at most ``capacity`` rows

    places, used, sequence = [], dict.fromkeys(counts, 0), 0
    for lengths, n in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length << 44 | used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    places = np.array(sorted(places), np.int64).reshape(-1, 3)

    def place(batches):
        for batch in batches:
            key = batch["length"].to_numpy() << 44 | batch["_rank"].to_numpy()
            at = np.searchsorted(places[:, 0], key, side="right") - 1
            kept = [batch[name] for name in names]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(places[at, 1] + key - places[at, 0]), pa.array(places[at, 2])],
                [*names, "sequence_id", "offset"])

    ranked = rows.join(before, ["length", "_task"]).select(
        *names, (F.col("_nth") + F.col("_before")).alias("_rank"))
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of all documents with a checksum of their ids and their place in a sequence."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_pieces(token_pieces(docs, tokenizer_file)
                .withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
