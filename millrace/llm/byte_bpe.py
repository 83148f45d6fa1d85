"""Byte-level BPE: encode texts with tiktoken and a local rank file, decode ids to bytes."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import slices, text_column

# Split pattern that belongs to the rank files.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PART_CHARS = 1 << 16

# No match of the pattern reaches over a single space between two other characters, so a text
# may be cut before such a space without changing its tokens.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")

# A long run of white space is too deep for the pattern's look-ahead. All of it but the last
# character is one match, or all of it at the end of a text.
_LONG_BLANK = re.compile(
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes, pattern: str):
    import tiktoken

    table = {base64.b64decode(token): int(rank)
             for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return [tiktoken.Encoding("local", pat_str=own, mergeable_ranks=table, special_tokens={})
            for own in (pattern, r"(?s:.+)")]


def text_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """Cut a long text at safe boundaries into parts of about ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def text_ids(text: str, coder, whole) -> list[int]:
    """Ids of a text of any length; ``whole`` encodes a text as a single match of the pattern."""
    ids, start = [], 0
    for blank in _LONG_BLANK.finditer(text):
        stop = blank.end() - (blank.end() < len(text))
        for part in text_parts(text[start:blank.start()]):
            ids += coder.encode_ordinary(part)
        ids += whole.encode_ordinary(text[blank.start():stop])
        start = stop
    for part in text_parts(text[start:]):
        ids += coder.encode_ordinary(part)
    return ids


def encode(df: DataFrame, rank_file: str, text: str = "text", key: str = "doc_id",
           pattern: str = PATTERN) -> DataFrame:
    """One row (key, ids array<int>) per input row, in no order.

    NULL and empty texts have no ids; repeated rows give repeated results; other columns are
    not read. The rank file is read once, by the caller's process, and sent with the job.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def run(batches):
        coders = _encoding(ranks, pattern)
        for batch in slices(batches, "text"):
            ids = [text_ids(value, *coders) for value in text_column(batch["text"]).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch[key], pa.array(ids, pa.list_(pa.int32()))], [key, "ids"])

    rows = df.select(key, F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, ids array<int>")


def decode(df: DataFrame, rank_file: str, key: str = "doc_id",
           pattern: str = PATTERN) -> DataFrame:
    """Rows (key, ids, decoded binary): the raw bytes that each row's ids stand for.

    NULL ids give no bytes.
    """
    with open(rank_file, "rb") as file:
        ranks = file.read()

    def run(batches):
        coder, _ = _encoding(ranks, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [coder.decode_bytes(ids or []) for ids in part["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part[key], part["ids"], pa.array(texts, pa.binary())],
                    [key, "ids", "decoded"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, "ids").mapInArrow(run, f"`{key}` {kind}, ids array<int>, decoded binary")


def document_token_digests(spark: SparkSession, sf_dir: str,
                           rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode(spark.read.parquet(f"{sf_dir}/documents.parquet"), rank_file)
    return decode(encoded, rank_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
