"""Per-group checks. Each is one hash aggregation: partial aggregates are built map-side, so a
group holding most of the rows costs no more shuffle than a small one."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.temporal import ntz_literal, shift


def check_has_value(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups in which ``column`` has no non-NULL value, with ``value_count`` (always 0).
    Ungrouped, an empty table fails too."""
    counted = (df.groupBy(*group_by) if group_by else df.groupBy()).agg(
        F.count(F.col(column)).alias("value_count"))
    return counted.where(F.col("value_count") == 0)


def check_not_constant(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose non-NULL values take exactly one distinct value, with ``distinct_values``
    (always 1). All-NULL groups pass. ``min = max`` over the non-NULL values decides it without
    a distinct-count shuffle."""
    c = F.col(column)
    stats = (df.groupBy(*group_by) if group_by else df.groupBy()).agg(
        F.count(c).alias("__n"), F.min(c).alias("__lo"), F.max(c).alias("__hi"))
    return (stats.where((F.col("__n") > 0) & (F.col("__lo") == F.col("__hi")))
            .select(*group_by, F.lit(1).cast("bigint").alias("distinct_values")))


def check_fill_rate(df: DataFrame, column: str, at_least: float, at_most: float = 1.0,
                    group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose share of non-NULL values (NaN is a value) lies outside
    [at_least, at_most], with ``fill_rate``. An empty table passes."""
    rate = F.try_divide(F.count(F.col(column)).cast("double"), F.count(F.lit(1)).cast("double"))
    stats = (df.groupBy(*group_by) if group_by else df.groupBy()).agg(rate.alias("fill_rate"))
    r = F.col("fill_rate")
    return stats.where((r < F.lit(at_least)) | (r > F.lit(at_most)))


def check_freshness(df: DataFrame, field: str, datepart: str, interval: int,
                    as_of: dt.datetime | str, ignore_time_component: bool = False,
                    group_by: Sequence[str] = ()) -> DataFrame:
    """Groups whose latest ``field`` (``most_recent``) is strictly before ``threshold`` =
    as_of minus ``interval`` ``datepart`` units. With ``ignore_time_component`` both are
    compared as dates. Empty and all-NULL groups pass."""
    threshold = shift(ntz_literal(as_of), datepart, -interval)
    most_recent = F.max(F.col(field))
    if ignore_time_component:
        threshold = threshold.cast("date")
        most_recent = most_recent.cast("date")
    stats = (df.groupBy(*group_by) if group_by else df.groupBy()).agg(
        most_recent.alias("most_recent"))
    stats = stats.withColumn("threshold", threshold)
    return stats.where(F.col("most_recent") < F.col("threshold"))


def check_unique_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key combinations found on more than one row, with ``n_records``; NULLs group together."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))
