"""Byte-level BPE and packing of token sequences."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from millrace.llm import byte_bpe, packing

from .support import documents, prose

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "a  b\n\n c", "l'été İ ΣΑΣ ß, don't <|endoftext|>", "x" * 3000,
       "日本語。 \u0000 \U0001F600", "a" * 70_000 + " b " + " " * 500 + "c"]


def test_ids_are_those_of_the_whole_text_and_decode_to_it(spark):
    path = os.path.join(FOLDER, byte_bpe.RANK_FILE)
    texts = [*ODD, prose(1, 30_000)]
    rows = byte_bpe.decode(byte_bpe.encode(documents(spark, texts, ids="clash"), path),
                           path).collect()
    with open(path, "rb") as file:
        coder, _ = byte_bpe._encoding(file.read(), byte_bpe.PATTERN)
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == coder.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


def test_pieces_hold_the_ids_of_the_tokenizer(spark):
    path = os.path.join(FOLDER, packing.TOKENIZER_FILE)
    texts = [*ODD, prose(2, 5000)]
    found = defaultdict(list)
    for row in packing.token_pieces(documents(spark, texts), path).collect():
        found[row["doc_id"]].append(row)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        pieces = sorted(found[i], key=lambda r: r["piece"])
        ids = b"".join(bytes(p["ids"]) for p in pieces)
        assert np.frombuffer(ids, "<u4").tolist() \
            == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p["start"] for p in pieces] == [2048 * n for n in range(len(pieces))]
        assert all(p["length"] == 2048 for p in pieces[:-1])


@pytest.mark.parametrize("seed", range(4))
def test_sequences_are_gapless_full_and_few(spark, seed):
    lengths = np.random.default_rng(seed).geometric(1 / 30, 3000).clip(1, 100).tolist()
    df = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "id long, length long") \
        .repartition(5)
    sequences = defaultdict(list)
    rows = packing.pack_pieces(df, capacity=100).collect()
    assert Counter(r["length"] for r in rows) == Counter(lengths)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 100
    assert len(sequences) <= -(-sum(lengths) // 100) + 1


def test_an_empty_table_packs_to_nothing(spark):
    assert packing.pack_documents(documents(spark, [])).count() == 0


def test_checksums_are_of_little_endian_ids(spark):
    row = packing.pack_documents(documents(spark, [None])).first()
    assert (row["length"], row["ids_crc32"]) == (1, zlib.crc32(b"\0\0\0\0"))


def test_white_space_of_any_length():
    with open(f"{os.environ['TOKENIZER_DIR']}/{byte_bpe.RANK_FILE}", "rb") as file:
        coders = byte_bpe._encoding(file.read(), byte_bpe.PATTERN)
    for text in ("a" + " " * 5000 + "b", "a" + "\n" * 5000 + "b", " " * 5000, "\r\n" * 4000 + " x",
                 "a 　" + "\t " * 4000 + "b c  " + " " * 6000 + "."):
        assert byte_bpe.text_ids(text, *coders) == coders[0].encode_ordinary(text)
    ids = byte_bpe.text_ids(" " * 10_000_000 + "x", *coders)
    assert coders[0].decode_bytes(ids) == b" " * 10_000_000 + b"x"
