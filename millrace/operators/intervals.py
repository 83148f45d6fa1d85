"""Interval and run operators: covered time per key and longest runs of consecutive days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.temporal import micros_between
from .ordered import sort_key, time_bucket, with_running_max_before


def covered_length(df: DataFrame, keys: Sequence[str], start: Column, end: Column,
                   bucket: Column | None = None) -> DataFrame:
    """Length of the union of each key's intervals [start, end), overlaps counted once.

    ``start`` and ``end`` are numbers (e.g. microseconds). Sorted by (start, end), an interval
    adds what reaches beyond every earlier interval: max(0, end - max(start, reach)), where
    reach is the largest earlier end. Only a running maximum is needed, computed per
    (key, ``bucket`` of start) and stitched across buckets, so a key holding most of the rows
    is still spread over many tasks. Returns ``keys`` + ``covered``."""
    rows = df.select(*keys, start.alias("__s"), end.alias("__e"),
                     (F.lit(0) if bucket is None else bucket).alias("__b"))
    order = sort_key(F.col("__s"), F.col("__e"))
    reached = with_running_max_before(rows, keys, order, F.col("__e"), F.col("__b"), "__reach")
    gain = F.greatest(F.lit(0), F.col("__e") - F.greatest(F.col("__s"), F.col("__reach")))
    return reached.groupBy(*keys).agg(F.sum(gain).alias("covered"))


def longest_runs(df: DataFrame, key: str, day: str) -> DataFrame:
    """Longest run of consecutive calendar days per key over distinct (key, day) pairs.

    Consecutive days share ``day - row_number``, so runs are found with one window and one
    aggregation. A key has at most one row per calendar day, so its window stays small however
    many rows the key holds. Returns ``key``, ``days``, ``longest``, ``run_start`` (the
    earliest start among the longest runs)."""
    days = df.select(key, F.col(day).cast("date").alias("__day")).distinct()
    w = Window.partitionBy(key).orderBy("__day")
    grouped = days.withColumn("__grp", F.date_sub(F.col("__day"), F.row_number().over(w)))
    runs = (grouped.groupBy(key, "__grp")
            .agg(F.count(F.lit(1)).alias("__len"), F.min("__day").alias("__start")))
    best = F.min(F.struct((-F.col("__len")).alias("neg_len"), F.col("__start").alias("start")))
    return (runs.groupBy(key)
            .agg(F.sum("__len").alias("days"), best.alias("__best"))
            .select(key, "days", (-F.col("__best.neg_len")).cast("int").alias("longest"),
                    F.col("__best.start").alias("run_start")))


def sessions(df: DataFrame, key: str, time: str, counted: str, longest_break_minutes: int,
             bucket_hours: int = 24) -> DataFrame:
    """Cut each key's rows, in the order of ``time``, into sessions parted by longer breaks.

    A break of exactly ``longest_break_minutes`` does not end a session. Returns ``key``,
    ``session_start``, ``session_end``, ``rows`` and ``different``, the number of distinct
    ``counted`` values. Rows are first cut within buckets of time; only the pieces, whose number
    per key is bounded by the time they span, are then put together over the buckets' edges."""
    def starts(before: Column, start: Column) -> Column:
        return F.coalesce(micros_between(before, start) > longest_break_minutes * 60_000_000,
                          F.lit(False)).cast("int")

    rows = df.select(key, F.col(time).alias("__t"), F.col(counted).alias("__c"),
                     time_bucket(F.col(time), bucket_hours).alias("__b"))
    inside = Window.partitionBy(key, "__b").orderBy("__t")
    pieces = rows.withColumn("__new", starts(F.lag("__t").over(inside), F.col("__t"))) \
        .withColumn("__n", F.sum("__new").over(inside)).groupBy(key, "__b", "__n").agg(
        F.min("__t").alias("__s"), F.max("__t").alias("__e"), F.count(F.lit(1)).alias("__rows"),
        F.collect_set("__c").alias("__set"))
    across = Window.partitionBy(key).orderBy("__s")
    return pieces.withColumn("__new", starts(F.lag("__e").over(across), F.col("__s"))) \
        .withColumn("__n", F.sum("__new").over(across)).groupBy(key, "__n").agg(
        F.min("__s").alias("session_start"), F.max("__e").alias("session_end"),
        F.sum("__rows").alias("rows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("__set")))).cast("long")
        .alias("different")).drop("__n")
