"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Everything is expressed in DataFrame functions. The statistics of each document form a vector;
for every language and source a minimum-covariance-determinant estimate of its centre and spread
comes from the half of the documents that lie closest together, and documents far from it by
Mahalanobis distance are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import saved

WINDOW = 8
# Medians of the chi-squared distribution with 0 to 4 degrees of freedom.
MEDIANS = [1.0, 0.455, 1.386, 2.366, 3.357]
# Squared distance of an outlier: one in 10^6 by the chi-squared distribution with 4 degrees.
FAR = 33.4
SPACE = r"[ \x09-\x0D]+"
# Least standard deviation, for features that do not vary among the ordinary documents of a group:
# most have no symbols or repeats at all, so that a few are no outlier yet.
LEAST_SPREAD = {"f0": 0.2, "f1": 0.1, "f2": 0.15, "f3": 0.15}
STYLE_WORDS = 500  # from about this length on, word lengths differ by style more than by chance


def _bind(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to a function that refers to it repeatedly."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in runs of ``window`` words found twice or more in the text."""
    runs = F.when(F.size(words) >= window, F.transform(
        F.sequence(F.lit(1), F.size(words) - (window - 1)),
        lambda i: F.xxhash64(F.slice(words, i, window)))).otherwise(F.array().cast("array<long>"))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(
            F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window)))), F.lit(0),
            lambda a, b: a + b)

    def places(ranked: Column) -> Column:
        same = F.transform(ranked, lambda x, i: F.when(
            (x["run"] == F.get(ranked, i - 1)["run"]) | (x["run"] == F.get(ranked, i + 1)["run"]),
            x["at"]))
        return F.sort_array(F.filter(same, lambda x: x.isNotNull()))

    def count(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda x, i: F.struct(
            x.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(
            _bind(_bind(ranked, places), covered))

    return _bind(runs, count)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words).

    NULL texts have no words.
    """
    rows = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select(
        "doc_id", "lang", "source", "text",
        F.filter(F.split("text", SPACE), lambda x: x != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]")).alias("lines"))
    return rows.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def _features() -> list[Column]:
    """Statistics on scales where ordinary documents spread evenly."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [F.log(words).alias("f0"),
            F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words).alias("f1"),
            F.sqrt(F.col("n_symbols") / words).alias("f2"),
            F.sqrt((F.col("n_repeat_words") + F.col("n_dup_lines")) / words).alias("f3")]


def _spread(rows: DataFrame, names: list[str]) -> DataFrame:
    """Means and covariances per pool, then the triangular factors l_ij and variances d_i."""
    moments = [F.avg(x).alias(f"m_{x}") for x in names] + [
        F.coalesce(F.covar_pop(x, y), F.lit(0.0)).alias(f"c_{i}_{j}")
        for i, x in enumerate(names) for j, y in enumerate(names) if j <= i]
    stats = rows.groupBy("pool").agg(*moments)
    for i, x in enumerate(names):
        for j in range(i):
            inner = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
                           * F.col(f"d_{k}"), range(j), F.col(f"c_{i}_{j}"))
            stats = stats.withColumn(f"l_{i}_{j}", inner / F.col(f"d_{j}"))
        own = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") ** 2 * F.col(f"d_{k}"), range(i),
                     F.col(f"c_{i}_{i}"))
        stats = stats.withColumn(f"v_{i}", own > LEAST_SPREAD[x] ** 2) \
            .withColumn(f"d_{i}", F.greatest(own, F.lit(LEAST_SPREAD[x] ** 2)))
    return stats.select("pool", *[f"m_{x}" for x in names],
                        *[f"{c}_{i}" for c in "dv" for i in range(len(names))],
                        *[f"l_{i}_{j}" for i in range(len(names)) for j in range(i)])


def _distance(rows: DataFrame, stats: DataFrame, names: list[str]) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance to the pool's centre.

    ``estimated`` is its part from the ``degrees`` features whose spread was estimated.
    """
    rows = rows.join(stats, "pool")
    total = estimated = F.lit(0.0)
    for i, x in enumerate(names):
        rest = reduce(lambda a, j: a - F.col(f"l_{i}_{j}") * F.col(f"z_{j}"), range(i),
                      F.col(x) - F.col(f"m_{x}"))
        rows = rows.withColumn(f"z_{i}", rest)
        part = F.col(f"z_{i}") ** 2 / F.col(f"d_{i}")
        total += part
        estimated += F.when(F.col(f"v_{i}"), part).otherwise(0.0)
    return rows.withColumns({"distance": total, "estimated": estimated, "degrees": reduce(
        lambda a, i: a + F.col(f"v_{i}").cast("int"), range(len(names)), F.lit(0))})


def robust_distances(rows: DataFrame, names: list[str], share: float = 0.5,
                     steps: int = 3, far: float = FAR) -> DataFrame:
    """Rows with ``distance`` from the minimum-covariance-determinant centre of their ``pool``.

    Starts from all rows' medians and absolute deviations; every concentration step estimates
    centre and covariance from the ``share`` of rows nearest to the last estimate. The estimated
    covariance is scaled so that the median distance is that of normally distributed rows. As half
    of the rows say little about the tails, two more estimates are from all rows within ``far``.
    """
    columns = ["pool", *names]

    def medians(of: DataFrame, prefix: str, value) -> DataFrame:
        return of.groupBy("pool").agg(*[F.percentile_approx(value(x), 0.5, 1000).alias(
            f"{prefix}_{x}") for x in names])

    def away(x: str) -> Column:
        return F.abs(F.col(x) - F.col(f"m_{x}"))

    near = rows.join(saved(medians(rows, "m", F.col), "medians"), "pool")
    near = near.join(saved(medians(near, "s", away), "deviations"), "pool").withColumn(
        "distance", reduce(lambda a, x: a + away(x) / F.greatest(
            F.col(f"s_{x}"), F.lit(LEAST_SPREAD[x])), names, F.lit(0.0)))
    for _ in range(steps):
        limit = near.groupBy("pool").agg(F.percentile_approx("distance", share, 1000)
                                         .alias("limit"))
        closest = near.join(limit, "pool").filter("distance <= limit").select(*columns)
        near = _distance(rows, saved(_spread(closest, names), "spread"), names)
    usual = F.element_at(F.array(*map(F.lit, MEDIANS)), F.first("degrees") + 1)
    scale = saved(near.groupBy("pool").agg(F.greatest(F.lit(1.0), F.percentile_approx(
        "estimated", 0.5, 1000) / usual).alias("scale")), "scale")
    near = near.join(scale, "pool").withColumn("distance", F.col("distance") - F.col("estimated")
                                               + F.col("estimated") / F.col("scale"))
    for _ in range(2):
        ordinary = near.filter(F.col("distance") <= far).select(*columns)
        near = _distance(rows, saved(_spread(ordinary, names), "spread"), names)
    return near


def _steady_word_length(rows: DataFrame) -> DataFrame:
    """Word length as its difference from the pool's median, in units of what chance allows.

    The mean over few words varies more, so short documents would seem to be outliers.
    """
    middle = saved(rows.groupBy("pool").agg(F.percentile_approx("f1", 0.5, 1000).alias("middle")),
                   "word_length")
    return rows.join(middle, "pool").withColumn("f1", (F.col("f1") - F.col("middle")) / F.sqrt(
        1 / F.col("n_words") + 1 / STYLE_WORDS)).drop("middle")


def judge(docs: DataFrame, least_words: int = 20, most_repeated: int = 30,
          least_documents: int = 200, far: float = FAR) -> DataFrame:
    """Statistics and verdict of each document.

    ``base_failed``: under ``least_words`` words, or over ``most_repeated`` percent of them in
    repeated runs. ``kept``: not failed, and no outlier among the documents of its language and
    source. Sources with under ``least_documents`` usable documents in a language are judged with
    the whole language, small languages with all documents. NULL languages and sources count as
    groups of their own; repeated rows give repeated results.
    """
    rows = text_statistics(docs).withColumn("base_failed", (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    rows = saved(rows, "statistics").select("*", *_features())
    names = list(LEAST_SPREAD)
    sizes = saved(rows.filter("not base_failed").groupBy(
        F.col("lang").alias("l"), F.col("source").alias("s")).agg(F.count("*").alias("n")), "sizes")
    by_lang = sizes.groupBy(F.col("l").alias("all_l")).agg(F.sum("n").alias("n_lang"))
    pools = sizes.join(by_lang, F.col("l").eqNullSafe(F.col("all_l"))).select(
        "l", "s", F.when(F.col("n") >= least_documents, F.to_json(F.struct("l", "s")))
        .when(F.col("n_lang") >= least_documents, F.to_json(F.struct("l")))
        .otherwise("all").alias("pool"))
    usable = rows.filter("not base_failed")
    pooled = usable.join(pools, F.col("lang").eqNullSafe(F.col("l"))
                         & F.col("source").eqNullSafe(F.col("s")))
    judged = robust_distances(_steady_word_length(pooled), names, far=far)
    output = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "base_failed"]
    return judged.select(*output, (F.col("distance") <= far).alias("kept"), "distance").unionByName(
        rows.filter("base_failed").select(*output, F.lit(False).alias("kept"),
                                          F.lit(None).cast("double").alias("distance")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge(spark.read.parquet(f"{sf_dir}/documents.parquet"))
