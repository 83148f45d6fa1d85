"""Neighbour values in a per-key order that stay parallel when one key holds most rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts each key inside one task, so a key with a
third of the table becomes a third of the job in one task. Here rows are windowed within
(key, bucket), where the bucket is a coarse, order-preserving function of the leading sort
column (a day of a timestamp, a range of a number). Each bucket is a separate window partition,
so a hot key spreads over many tasks. What a row needs from outside its bucket - the first row
of the next non-empty bucket, the last row of the previous one, or the running maximum of all
earlier buckets - comes from one row per (key, bucket): a small aggregate whose own window runs
over buckets, joined back on (key, bucket), which the rows are already partitioned by.

The sort order is a struct of ascending fields; build NULLS LAST with ``sort_key``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.temporal import micros_between, micros_since_epoch

# Bucket for rows whose leading sort value is NULL; they sort first, as NULLs do ascending.
_NULL_BUCKET = -(2 ** 62)


def sort_key(*fields: Column, nulls_last: Sequence[bool] | None = None) -> Column:
    """A struct that orders like the given ascending fields; a field marked in ``nulls_last``
    is preceded by its NULL flag so that NULL sorts after every value."""
    parts = []
    flags = list(nulls_last or [False] * len(fields))
    for i, (field, last) in enumerate(zip(fields, flags)):
        if last:
            parts.append(field.isNull().alias(f"n{i}"))
        parts.append(field.alias(f"f{i}"))
    return F.struct(*parts)


def time_bucket(ts: Column, width_hours: int = 24) -> Column:
    """Order-preserving bucket of a timestamp: whole ``width_hours`` periods since the epoch."""
    micros = micros_since_epoch(ts)
    return F.floor(micros / F.lit(width_hours * 3_600_000_000)).cast("long")


def number_bucket(value: Column, width: int) -> Column:
    """Order-preserving bucket of a number: ranges of ``width``."""
    return F.floor(value / F.lit(width)).cast("long")


def _key(keys: Sequence[str]) -> str:
    """Name of the key's struct; it tells in plans what windows are split by."""
    return re.sub(r"\W", "_", "__key_" + "_".join(keys))


def _prepare(df: DataFrame, keys: Sequence[str], order: Column, bucket: Column) -> DataFrame:
    """Add the key as one struct, which is never NULL itself, so that windows, aggregates and joins
    share one partitioning and NULL keys still meet."""
    return df.withColumns({_key(keys): F.struct(*keys) if keys else F.struct(F.lit(0)), "__ord": order,
                           "__bkt": F.coalesce(bucket.cast("long"), F.lit(_NULL_BUCKET))})


def _in_bucket(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(_key(keys), "__bkt").orderBy("__ord")


def _finish(rows: DataFrame, per_bucket: DataFrame, keys: Sequence[str], name: str,
            merged: Column) -> DataFrame:
    """Join each bucket's value from outside (``__edge``) to its rows and merge it with ``__in``."""
    return rows.join(per_bucket, [_key(keys), "__bkt"], "left").withColumn(name, merged).drop(
        _key(keys), "__ord", "__bkt", "__in", "__edge")


def with_next(df: DataFrame, keys: Sequence[str], order: Column, value: Column, bucket: Column,
              name: str) -> DataFrame:
    """Add ``name``: a struct (``v``: the next row's ``value``) for the following row in
    ``order`` within the key, NULL for the key's last row."""
    item = F.struct(value.alias("v"))
    rows = _prepare(df, keys, order, bucket)
    firsts = rows.groupBy(_key(keys), "__bkt").agg(F.min_by(item, "__ord").alias("__first"))
    buckets = Window.partitionBy(_key(keys)).orderBy("__bkt")
    after = firsts.select(_key(keys), "__bkt", F.lead("__first").over(buckets).alias("__edge"))
    return _finish(rows.withColumn("__in", F.lead(item).over(_in_bucket(keys))), after, keys, name,
                   F.coalesce("__in", "__edge"))


def with_previous(df: DataFrame, keys: Sequence[str], order: Column, value: Column,
                  bucket: Column, name: str) -> DataFrame:
    """Add ``name``: a struct (``v``: the previous row's ``value``) for the preceding row in
    ``order`` within the key, NULL for the key's first row."""
    item = F.struct(value.alias("v"))
    rows = _prepare(df, keys, order, bucket)
    lasts = rows.groupBy(_key(keys), "__bkt").agg(F.max_by(item, "__ord").alias("__last"))
    buckets = Window.partitionBy(_key(keys)).orderBy("__bkt")
    before = lasts.select(_key(keys), "__bkt", F.lag("__last").over(buckets).alias("__edge"))
    return _finish(rows.withColumn("__in", F.lag(item).over(_in_bucket(keys))), before, keys, name,
                   F.coalesce("__in", "__edge"))


def with_running_max_before(df: DataFrame, keys: Sequence[str], order: Column, value: Column,
                            bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over all rows before this one in ``order`` within
    the key (NULL for the first row)."""
    rows = _prepare(df, keys, order, bucket)
    peaks = rows.groupBy(_key(keys), "__bkt").agg(F.max(value).alias("__peak"))
    buckets = Window.partitionBy(_key(keys)).orderBy("__bkt").rowsBetween(
        Window.unboundedPreceding, -1)
    before = peaks.select(_key(keys), "__bkt", F.max("__peak").over(buckets).alias("__edge"))
    inside = F.max(value).over(_in_bucket(keys).rowsBetween(Window.unboundedPreceding, -1))
    return _finish(rows.withColumn("__in", inside), before, keys, name, F.greatest("__in", "__edge"))


def as_of_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
               right_time: str, within_hours: float, prefer: Sequence[str] = (),
               bucket_hours: int = 1) -> DataFrame:
    """Add to every left row the last right row of the same key at or before its time.

    ``right`` has the key columns and others that ``left`` lacks; these are NULL where no right row
    is at most ``within_hours`` old. Of right rows of one time, the one with the smallest ``prefer``
    columns counts. Every left row stays once; NULL keys and times find nothing.

    Both sides meet in windows of ``bucket_hours``, so a key with most of the rows is many tasks;
    what a window needs from earlier ones is one row per key and window."""
    found = [c for c in right.columns if c not in keys]
    usable = right.where(F.col(right_time).isNotNull())
    for key in keys:
        usable = usable.where(F.col(key).isNotNull())
    order = F.struct((-micros_since_epoch(right_time)).alias("age"), *prefer)
    rights = usable.select(F.struct(*keys).alias("__key"), F.col(right_time).alias("__time"),
                           order.alias("__tie"), F.struct(*found).alias("__found"))
    lefts = left.select(F.struct(*keys).alias("__key"), F.col(left_time).alias("__time"),
                        F.struct(*left.columns).alias("__row"))
    both = rights.unionByName(lefts, allowMissingColumns=True).withColumn(
        "__bkt", F.coalesce(time_bucket(F.col("__time"), bucket_hours), F.lit(_NULL_BUCKET)))
    # At one time right rows come first, the preferred one last of them.
    inside = Window.partitionBy("__key", "__bkt").orderBy(
        "__time", F.col("__row").isNotNull(), F.col("__tie").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    buckets = Window.partitionBy("__key").orderBy("__bkt").rowsBetween(
        Window.unboundedPreceding, -1)
    before = both.groupBy("__key", "__bkt").agg(F.min_by("__found", "__tie").alias("__last")) \
        .select("__key", "__bkt", F.last("__last", ignorenulls=True).over(buckets).alias("__edge"))
    rows = both.withColumn("__in", F.last("__found", ignorenulls=True).over(inside)) \
        .where(F.col("__row").isNotNull()).join(before, ["__key", "__bkt"], "left") \
        .select("__row", F.coalesce("__in", "__edge").alias("__found"))
    age = micros_between(F.col("__found")[right_time], F.col("__row")[left_time])
    near = age <= F.lit(int(within_hours * 3_600_000_000))
    return rows.select("__row.*", *[F.when(near, F.col("__found")[c]).alias(c) for c in found])
