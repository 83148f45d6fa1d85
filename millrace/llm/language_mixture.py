"""Language identification by mixture inference over character n-grams.

Each language has smoothed likelihoods of byte trigrams. A document is a mixture: expectation
maximisation estimates the share of each language among its words, and the set of languages is
the one with the highest likelihood after a charge for every further language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import SLICE_BYTES, slices, text_column

BUCKETS = 1 << 16
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A"):ord("Z") + 1] += 32
_FOLD[0x09:0x0E] = 0x20


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets by byte, the first byte of each word, and the number of words of each row.

    Rows are parted by a space, so no trigram or word reaches into the next row.
    """
    column = pc.binary_join_element_wise(text_column(column), pa.scalar("", pa.large_string()),
                                         pa.scalar(" ", pa.large_string()))
    rows = len(column)
    edges = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + rows + 1]
    data = _FOLD[np.frombuffer(column.buffers()[2], np.uint8)[edges[0]:edges[-1]]]
    around = np.concatenate([[0x20], data, [0x20]]).astype(np.uint32)
    code = around[:-2] * np.uint32(0x9E3779B1) + around[1:-1] * np.uint32(0x85EBCA6B) \
        + around[2:] * np.uint32(0xC2B2AE35)
    code ^= code >> np.uint32(15)
    solid = data != 0x20
    starts = np.flatnonzero(solid & (around[:-2] == 0x20))
    counts = np.diff(np.searchsorted(starts, edges - edges[0]))
    return (code * np.uint32(0x27D4EB2F)) >> np.uint32(16), starts, counts


def fit(labelled: DataFrame, documents_per_language: int = 2000,
        languages: str = "lang") -> tuple[list[str], np.ndarray]:
    """Log-likelihoods of trigram buckets per language, learned from (text, lang) rows.

    At most about ``documents_per_language`` rows of each language are read, chosen by a hash of
    the text. The result has 65,536 numbers for each language. Rows without text or language are
    left out; without any row there are no languages.
    """
    rows = labelled.filter(f"text is not null and {languages} is not null") \
        .select("text", F.col(languages).alias("lang"))
    share = {r["lang"]: min(1.0, documents_per_language / r["n"])
             for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    names = sorted(share)
    if not names:
        return [], np.zeros((0, BUCKETS), np.float32)
    limit = F.create_map(*[F.lit(x) for name in names for x in (name, share[name])])[F.col("lang")]
    rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < limit * 1_000_000)
    number = {name: i for i, name in enumerate(names)}

    def count(batches):
        total = np.zeros((len(names), BUCKETS), np.int64)
        for batch in slices(batches):
            codes, starts, words = _trigrams(batch["text"])
            ends = np.cumsum(pc.binary_length(text_column(batch["text"])).to_numpy() + 1)
            for i, name in enumerate(batch["lang"].to_pylist()):
                own = codes[ends[i - 1] if i else 0:ends[i]]
                total[number[name]] += np.bincount(own, minlength=BUCKETS)
        lang, bucket = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang), pa.array(bucket), pa.array(total[lang, bucket])], ["l", "b", "n"])

    counts = rows.mapInArrow(count, "l long, b long, n long").groupBy("l", "b") \
        .agg(F.sum("n").alias("n")).toPandas()
    table = np.full((len(names), BUCKETS), 0.5)
    table[counts["l"].to_numpy(int), counts["b"].to_numpy(int)] += counts["n"].to_numpy(float)
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def _mixture(likelihood: np.ndarray, row: np.ndarray, starts: np.ndarray, allowed: np.ndarray,
             rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each row, and the log-likelihood of its words."""
    share = allowed / allowed.sum(axis=1, keepdims=True)
    words = np.diff(np.append(starts, len(row)))[:, None]
    for _ in range(rounds):
        joint = likelihood * share[row]
        joint /= joint.sum(axis=1, keepdims=True) + 1e-300
        share = (np.add.reduceat(joint, starts, axis=0) + 0.5 * allowed / allowed.sum(
            axis=1, keepdims=True)) / (words + 0.5)
    return share, np.add.reduceat(np.log((likelihood * share[row]).sum(axis=1) + 1e-300), starts)


def infer(column: pa.Array, table: np.ndarray, rounds: int = 8, most: int = 3,
          charge: float = 3.0) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each language over all languages and over the chosen set, for each row."""
    codes, starts, counts = _trigrams(column)
    rows, n = len(counts), len(table)
    spread, chosen = np.zeros((rows, n)), np.zeros((rows, n))
    full = np.flatnonzero(counts)
    if not len(full):
        return spread, chosen
    likelihood = np.stack([np.add.reduceat(language[codes], starts) for language in table], axis=1)
    likelihood = np.exp((likelihood - likelihood.max(axis=1, keepdims=True)).astype(np.float64))
    likelihood = np.maximum(likelihood, 1e-6)
    row = np.repeat(np.arange(len(full)), counts[full])
    first = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
    share, _ = _mixture(likelihood, row, first, np.ones((len(full), n)), rounds)
    spread[full] = share
    place = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
    best = np.full(len(full), -np.inf)
    for size in range(1, min(most, n) + 1):
        some, fitness = _mixture(likelihood, row, first, (place < size).astype(float),
                                 rounds if size > 1 else 1)
        fitness = fitness - charge * size * np.log(counts[full] + 1.0)
        better = fitness > best
        best[better] = fitness[better]
        chosen[full[better]] = some[better]
    return spread, chosen


def identify(df: DataFrame, model: tuple[list[str], np.ndarray], key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """Rows (key, lang_pred, score, languages): main language, its share, and the chosen set.

    ``lang_pred`` is ``und`` and the score 0 for texts that are NULL or have no letter, and for
    all texts when the model knows no language. Repeated rows give repeated results.
    """
    names, table = model
    slice_bytes = SLICE_BYTES * 4 // max(4, len(names))

    def run(batches):
        for batch in slices(batches, "text", slice_bytes):
            letters = pc.match_substring_regex(text_column(batch["text"]), r"\p{L}").to_numpy(
                zero_copy_only=False)
            if names:
                spread, chosen = infer(batch["text"], table)
                main = chosen.argmax(axis=1)
                known = letters & (chosen.max(axis=1) > 0)
                score = np.where(known, np.minimum(spread[np.arange(len(main)), main], 1.0), 0.0)
                pred = [names[i] if ok else UNKNOWN for i, ok in zip(main, known, strict=True)]
                sets = [[names[i] for i in np.flatnonzero(c)] if ok else []
                        for c, ok in zip(chosen > 0.0, known, strict=True)]
            else:
                score, pred = np.zeros(batch.num_rows), [UNKNOWN] * batch.num_rows
                sets = [[]] * batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch[key], pa.array(pred, pa.string()), pa.array(score),
                 pa.array(sets, pa.list_(pa.string()))], [key, "lang_pred", "score", "languages"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, F.col(text).alias("text")).mapInArrow(
        run, f"`{key}` {kind}, lang_pred string, score double, languages array<string>")


def held_out(column: str = "doc_id") -> Column:
    """Whether a document is kept out of learning: one in four, by a checksum of its id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; the model learns from labelled, not held-out ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify(docs, fit(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
