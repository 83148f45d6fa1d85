"""Toxicity scores from a factorization machine over hashed terms.

Every text is the set of its terms, hashed into 24 bits. The score adds a weight for each term and,
for each pair of terms, the product of their factors. The pairs let the model tell an insult aimed
at a group from the same words apart, which additive weights cannot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import saved
from .words import slices, text_column, word_hashes

TERM_BITS = 24
FACTORS = 6
THRESHOLD = 0.7

# Bytes outside terms: all of ASCII but letters and digits.
_APART = np.arange(256, dtype=np.uint8)
_APART[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def term_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashed terms of a text column, every term once per row, ordered by row."""
    column = text_column(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:
                                                           column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = _APART[np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]]
    plain = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(column),
        [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(letters)])
    words, counts = word_hashes(plain.view(pa.large_string()))
    terms = (words >> np.uint64(64 - TERM_BITS)).astype(np.int64)
    pairs = np.unique(np.repeat(np.arange(len(column)), counts) << TERM_BITS | terms)
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


@dataclass
class Machine:
    """A fitted model: the hashed terms it knows, in order, with their weights and factors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def find(self, row: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries whose term the model knows, as rows and places in ``terms``."""
        known = np.zeros(1 << 16, bool)
        known[self.terms & 0xFFFF] = True
        keep = np.flatnonzero(known[terms & 0xFFFF])
        keep = keep[np.isin(terms[keep], self.terms)]
        return row[keep], np.searchsorted(self.terms, terms[keep])

    def scores(self, row: np.ndarray, place: np.ndarray, rows: int) -> np.ndarray:
        """Chance that each row is toxic; a row without known terms gets the same base chance."""
        total = self.bias + np.bincount(row, self.weights[place], rows)
        for factor in self.factors.T:
            own = factor[place]
            total += 0.5 * (np.bincount(row, own, rows) ** 2 - np.bincount(row, own * own, rows))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def learn(row: np.ndarray, place: np.ndarray, toxic: np.ndarray, size: int, steps: int = 600,
          batch: int = 2048, rate: float = 0.05, decay: float = 1e-5, seed: int = 1) -> Machine:
    """Weights and factors of ``size`` terms that fit the labels, by Adam on parts of the rows.

    ``row`` (ascending) and ``place`` name the terms of each row; ``toxic`` has a label per row.
    """
    draw = np.random.default_rng(seed)
    state = np.concatenate([np.zeros(1 + size), draw.normal(0, 0.1, size * FACTORS)])
    first, second = np.zeros_like(state), np.zeros_like(state)
    parts = max(1, -(-len(toxic) // batch))
    part = draw.permutation(len(toxic)) % parts
    chosen = []
    for number in range(parts):
        rows = np.flatnonzero(part == number)
        entries = np.flatnonzero(part[row] == number)
        chosen.append((np.searchsorted(rows, row[entries]), place[entries], toxic[rows]))
    for step in range(1, steps + 1):
        row, place, labels = chosen[step % parts]
        rows = len(labels)
        model = Machine(np.arange(size), state[0], state[1:size + 1],
                        state[size + 1:].reshape(size, FACTORS))
        wrong = (model.scores(row, place, rows) - labels) / rows
        slope = decay * state
        slope[0] = wrong.sum()
        slope[1:size + 1] += np.bincount(place, wrong[row], size)
        pairs = slope[size + 1:].reshape(size, FACTORS)
        for k, factor in enumerate(model.factors.T):
            others = np.bincount(row, factor[place], rows)[row] - factor[place]
            pairs[:, k] += np.bincount(place, wrong[row] * others, size)
        first += 0.1 * (slope - first)
        second += 0.001 * (slope * slope - second)
        state = state - rate * (first / (1 - 0.9 ** step)) / (
            np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return Machine(np.arange(size), float(state[0]), state[1:size + 1],
                   state[size + 1:].reshape(size, FACTORS))


def _evidence(positive: Column, negative: Column, share: float) -> Column:
    """Log-likelihood ratio of a term's rows by label against ``share`` of positive ones."""
    def part(n: Column, expected: float) -> Column:
        return F.when(n > 0, n * F.log(n / ((positive + negative) * expected))).otherwise(0.0)

    return 2 * (part(positive, share) + part(negative, 1 - share))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        row, terms = term_sets(batch["text"])
        ends = np.searchsorted(row, np.arange(batch.num_rows + 1))
        yield pa.RecordBatch.from_arrays(
            [batch["key"], batch["toxic"],
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(terms, pa.int32()))],
            ["key", "toxic", "terms"])


def fit(docs: DataFrame, labels: DataFrame, documents_per_label: int = 20_000,
        most_terms: int = 1 << 14, least_evidence: float = 11.0) -> Machine:
    """Learn from texts (doc_id, text) and labels (doc_id, toxic 0 or 1).

    About ``documents_per_label`` rows of each label at most are used, chosen by a hash of the id,
    so the labels fit in every task's memory and texts are not shuffled; equal texts count once.
    The model keeps the terms that differ most between the labels: those with a log-likelihood ratio
    of ``least_evidence`` or more, ``most_terms`` at most. NULL texts and labels are left out. Where
    one label or both are missing, no term is known and every text scores close to 0, or to 1 if
    all rows are toxic.
    """
    rows = labels.filter("doc_id is not null and toxic is not null").select(
        "doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    count = {r["toxic"]: r["n"] for r in
             rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(count) < 2:
        return Machine(np.zeros(0, np.int64), 30.0 if 1 in count else -30.0, np.zeros(0),
                       np.zeros((0, FACTORS)))
    share = [min(1.0, documents_per_label / count[label]) for label in (0, 1)]
    chance = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    rows = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < chance * 1_000_000)
    texts = docs.filter("text is not null").select("doc_id", "text").join(
        F.broadcast(rows), "doc_id").select("text", "toxic", F.xxhash64("text").alias("key"))
    bags = saved(texts.mapInArrow(_bags, "key long, toxic int, terms array<int>")
                 .dropDuplicates(["key"]), "term_sets")
    size, positive = bags.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    a, b = F.col("a"), F.col("b")
    telling = bags.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(
        F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).filter(a + b > 2) \
        .withColumn("evidence", _evidence(a, b, min(max(positive / max(size, 1), 1e-9), 1 - 1e-9))) \
        .filter(F.col("evidence") >= least_evidence) \
        .orderBy(F.desc("evidence"), "term").limit(most_terms).toPandas()
    model = Machine(np.sort(telling["term"].to_numpy(np.int64)), 0.0, np.zeros(0), np.zeros(0))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch["terms"].offsets.to_numpy())
            row, place = model.find(np.repeat(np.arange(len(lengths)), lengths),
                                    batch["terms"].flatten().to_numpy().astype(np.int64))
            ends = np.searchsorted(row, np.arange(len(lengths) + 1))
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(place, pa.int32()))], ["toxic", "places"])

    found = bags.select("toxic", "terms").mapInArrow(known, "toxic int, places array<int>") \
        .toPandas()
    row = np.repeat(np.arange(len(found)), found["places"].map(len))
    place = np.concatenate([np.zeros(0, np.int64), *found["places"]]).astype(np.int64)
    fitted = learn(row, place, found["toxic"].to_numpy(float), len(model.terms))
    # The labels were thinned out by different shares, which had shifted the chance of either.
    return Machine(model.terms, fitted.bias + float(np.log(share[0] / share[1])),
                   fitted.weights, fitted.factors)


def score(df: DataFrame, model: Machine, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, score): how likely each text is toxic, from 0 to 1.

    NULL and empty texts score as texts without any known term; repeated rows give repeated
    results; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, place = model.find(*term_sets(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch[key], pa.array(model.scores(row, place, batch.num_rows))], [key, "score"])

    rows = df.select(key, F.col(text).alias("text"))
    return rows.mapInArrow(run, f"`{key}` {df.schema[key].dataType.simpleString()}, score double")


def held_out(column: str = "doc_id") -> Column:
    """Whether a document's label is kept out of learning: one in three, by its id's checksum."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; the model learns from labels that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out())
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
