"""Aligned tokens against a plain computation on whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from millrace.llm.token_alignment import (BYTE_FILE, PIECE_FILE, align, align_documents,
                                          aligned_documents, byte_tokens, gallop, piece_tokens)

from .support import documents, prose

FOLDER = os.environ.get("TOKENIZER_DIR", "")
ODD = [None, "", " ", "  two  spaces ", "tabs\t and\n lines \n\n", "a b <|endoftext|> c <s>",
       "don't can't 's 's", "naïve café  x  y « z »", "mark ▁ here", "日本語 テキスト。 終",
       "🙂 🙂🙂  🙂", "x\u0000y \u0085 z", " lead", "trail ", "…", "a" * 3000, " " * 5000 + "end",
       "same text", "same text", "1 22 333 4444 !!! ???", "　wide　 space", "\r\n \r\n"]


@pytest.mark.parametrize(("few", "many"), [(0, 0), (1, 1), (4, 9), (90, 100), (20, 3000)])
def test_galloping_finds_overlaps(few, many):
    draw = np.random.default_rng(few + many)
    a, b = (np.unique(np.append(draw.integers(1, 9999, n), 9999)) if n else np.zeros(0, np.int64)
            for n in (few, many))
    assert (gallop(a, b) == np.searchsorted(b, a)).all()
    i, j, last_a, last_b = align(b, a)
    begin = {id(x): [0, *x[:-1]] for x in (a, b)}
    assert [*zip(i, j, strict=True)] == sorted(
        (x, y) for y in range(len(a)) for x in np.flatnonzero(
            (b > begin[id(a)][y]) & (np.array(begin[id(b)][:len(b)], int) < a[y])))
    assert (last_a == np.isin(b, a)).all() and (last_b == np.isin(a, b)).all()


def _plain(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    with open(f"{FOLDER}/{BYTE_FILE}", encoding="utf-8") as file:
        json = file.read()
    with open(f"{FOLDER}/{PIECE_FILE}", "rb") as file:
        model = file.read()
    first, second = Tokenizer.from_str(json), SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    tokens = byte_tokens(json), piece_tokens(model)
    aligned, count = [], Counter()
    for text in texts:
        ids = [first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)] \
            if text else [[], []]
        if any(b"".join(t[i] for i in x) != (" " + text).encode() for t, x in zip(tokens, ids)
               if text):
            ids = [[], []]
        ends = [np.cumsum([len(t[i]) for i in x]).tolist() for t, x in zip(tokens, ids)]
        links, groups, at = [], [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [e.index(end) + 1 for e in ends]
            groups.append([x[s:e] for x, s, e in zip(ids, at, stop)])
            spans = [[(([0] + e)[k], e[k], x[k]) for k in range(s, t)]
                     for x, e, s, t in zip(ids, ends, at, stop)]
            links += [(x, y) for s, e, x in spans[0] for u, v, y in spans[1] if s < v and u < e]
            at = stop
        aligned.append((ids, groups, links))
        count.update(links)
    best = Counter()
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    return [(len(ids[0]), len(ids[1]), len(groups), len(links),
             sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
             ";".join("|".join(",".join(map(str, x)) for x in g) for g in groups))
            for ids, groups, links in aligned]


@pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of tokenizer files")
def test_alignment_equals_that_of_whole_texts(spark, tmp_path):
    draw = random.Random(3)
    words = [x for text in ODD for x in (text or "").split(" ")][:80]
    texts = ODD + [prose(i, 80) for i in range(5)] + [
        "".join(draw.choices([*words, " ", "  ", "\n"], k=30)) for _ in range(40)]
    want = _plain(texts)
    docs = documents(spark, texts, n_a=1, slice=2)
    found = {r["doc_id"]: tuple(r)[1:] for r in align_documents(
        docs.repartition(3), f"{FOLDER}/{BYTE_FILE}", f"{FOLDER}/{PIECE_FILE}").collect()}
    assert [found[i] for i in range(len(texts))] == want
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    digests = {r["doc_id"]: r["groups_sha256"]
               for r in aligned_documents(spark, str(tmp_path)).collect()}
    assert [digests[i] for i in range(len(texts))] == [
        hashlib.sha256(w[-1].encode()).hexdigest() if w[0] else "" for w in want]
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert aligned_documents(spark, f"{tmp_path}/none").count() == 0
