"""Language identification and language-model scores on invented languages."""

from __future__ import annotations

import math
import random

import numpy as np

from millrace.llm.language_mixture import fit as fit_languages
from millrace.llm.language_mixture import identify

from .support import DOCS, documents

SYLLABLES = {"xa": "ka to mi ru ne", "xb": "schl pfer ung zig bau", "xc": "é ção ñe lha õi"}


def _sentence(language: str, seed: int, n: int) -> str:
    draw = random.Random(seed)
    parts = SYLLABLES[language].split()
    return " ".join("".join(draw.choices(parts, k=3)) for _ in range(n))


def test_languages_of_unseen_texts(spark):
    rows = [(i, _sentence(x, i, 30), x, "", 0) for i, x in enumerate([*SYLLABLES] * 30)]
    model = fit_languages(spark.createDataFrame([*rows, (900, "ka", None, "", 0)], DOCS))
    texts = [_sentence(x, 500 + i, 20) for i, x in enumerate([*SYLLABLES] * 5)]
    mixed = _sentence("xa", 1, 60) + " " + _sentence("xb", 2, 40)
    odd = [None, "", " ", "12 !?", mixed]
    found = {r["doc_id"]: r for r in identify(documents(spark, texts + odd), model).collect()}
    assert [found[i]["lang_pred"] for i in range(15)] == [*SYLLABLES] * 5
    assert all(0.8 < found[i]["score"] <= 1 for i in range(15))
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in range(15, 19)] == [("und", 0.0)] * 4
    assert (found[19]["lang_pred"], found[19]["languages"]) == ("xa", ["xa", "xb"])


def test_no_labelled_texts(spark):
    model = fit_languages(documents(spark, [None]))
    assert identify(documents(spark, ["abc"]), model).first()["lang_pred"] == "und"


def _linked_words(seed: int, n: int) -> str:
    """Words of which each makes some others likelier to follow."""
    draw, out = random.Random(seed), [0]
    for _ in range(n):
        out.append((7 * out[-1] + draw.randrange(6)) % 90)
    return " ".join(f"w{i}" for i in out)
