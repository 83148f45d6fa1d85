"""Small made-up corpora and plain computations that the operators are compared with."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return WORD.findall(lower(text))


def prose(seed: int, n: int, vocabulary: int = 3000) -> str:
    """Invented words, a few of them frequent."""
    draw = random.Random(seed)
    return " ".join(f"w{int(vocabulary * draw.random() ** 3)}" for _ in range(n))


def documents(spark, texts: list[str | None], **columns):
    """A documents table with ids from 0; ``columns`` adds others by a constant."""
    rows = [(i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, DOCS)
    for name, value in columns.items():
        from pyspark.sql import functions as F
        df = df.withColumn(name, F.lit(value))
    return df
