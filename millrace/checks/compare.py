"""Checks that compare two relations: orphans, row counts per group and set differences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_orphans(child: DataFrame, column: str, parent: DataFrame, field: str,
                  from_condition: str | Column | None = None,
                  to_condition: str | Column | None = None) -> DataFrame:
    """Non-NULL child keys with no equal parent key, one row per child row, as ``id``.

    Each side is filtered first. A left anti join never multiplies rows and, given runtime
    sizes, AQE may broadcast a small parent side instead of shuffling the child."""
    if from_condition is not None:
        child = child.where(from_condition)
    if to_condition is not None:
        parent = parent.where(to_condition)
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    kids = child.select(F.col(column).alias("id")).where(F.col("id").isNotNull())
    return kids.join(keys, kids["id"] == keys["__parent_key"], "left_anti")


def _group_counts(a: DataFrame, b: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Row counts of a and b per group; a side lacking a group counts 0.

    Both sides are tagged and unioned, then aggregated once: grouping puts NULL keys together
    (NULL matches NULL) and partial counts are built map-side, so there is a single shuffle and
    no join, and a hot group costs one row per task."""
    keys = [F.col(g) for g in group_by]
    ta = a.select(*keys, F.lit(1).alias("__in_a"), F.lit(0).alias("__in_b"))
    tb = b.select(*keys, F.lit(0).alias("__in_a"), F.lit(1).alias("__in_b"))
    both = ta.unionByName(tb)
    grouped = both.groupBy(*group_by) if group_by else both.groupBy()
    return grouped.agg(
        F.coalesce(F.sum("__in_a"), F.lit(0)).cast("bigint").alias("count_a"),
        F.coalesce(F.sum("__in_b"), F.lit(0)).cast("bigint").alias("count_b"))


def _matched(counts: DataFrame, skip_unmatched: bool) -> DataFrame:
    if not skip_unmatched:
        return counts
    return counts.where((F.col("count_a") > 0) & (F.col("count_b") > 0))


def check_equal_rowcount(a: DataFrame, b: DataFrame, group_by: Sequence[str] = (),
                         skip_unmatched: bool = False) -> DataFrame:
    """Every group with ``count_a``, ``count_b`` and ``diff_count`` = |count_a - count_b|.
    The check's score is the sum of ``diff_count``; a group on one side counts 0 on the other,
    unless ``skip_unmatched`` leaves out groups missing from either side."""
    counts = _matched(_group_counts(a, b, group_by), skip_unmatched)
    return counts.withColumn("diff_count", F.abs(F.col("count_a") - F.col("count_b")))


def check_fewer_rows(a: DataFrame, b: DataFrame, group_by: Sequence[str] = (),
                     skip_unmatched: bool = False) -> DataFrame:
    """Every group with ``row_count_delta``: count_a - count_b when a has more rows, 1 when the
    counts are equal, else 0. The score is its sum; a passes only with fewer rows everywhere.
    ``skip_unmatched`` leaves out groups missing from either side."""
    counts = _matched(_group_counts(a, b, group_by), skip_unmatched)
    ca, cb = F.col("count_a"), F.col("count_b")
    delta = F.when(ca > cb, ca - cb).when(ca == cb, F.lit(1)).otherwise(F.lit(0))
    return counts.withColumn("row_count_delta", delta.cast("bigint"))


def _one_sided(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows over ``cols`` with flags ``__in_a`` / ``__in_b``, from one tagged union
    and one grouping (NULL equals NULL), in place of two set differences."""
    ta = a.select(*cols, F.lit(True).alias("__in_a"), F.lit(False).alias("__in_b"))
    tb = b.select(*cols, F.lit(False).alias("__in_a"), F.lit(True).alias("__in_b"))
    return ta.unionByName(tb).groupBy(*cols).agg(
        F.max("__in_a").alias("__in_a"), F.max("__in_b").alias("__in_b"))


def check_tables_equal(a: DataFrame, b: DataFrame,
                       compare_columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of a missing from b (``which_diff`` = 'a_minus_b') and of b missing from a
    ('b_minus_a'), as sets: duplicates count once and NULL equals NULL."""
    cols = list(compare_columns) if compare_columns else list(a.columns)
    flagged = _one_sided(a, b, cols)
    which = F.when(~F.col("__in_b"), F.lit("a_minus_b")).otherwise(F.lit("b_minus_a"))
    return (flagged.where(F.col("__in_a") != F.col("__in_b"))
            .select(which.alias("which_diff"), *cols))


def check_value_counts(a: DataFrame, column: str, b: DataFrame, field: str) -> DataFrame:
    """(value, ``num_rows``) pairs found in one histogram but not the other, untagged; NULL is a
    value. A value whose counts differ appears once per count."""
    ha = a.groupBy(F.col(column).alias(column)).agg(F.count(F.lit(1)).alias("num_rows"))
    hb = b.groupBy(F.col(field).alias(column)).agg(F.count(F.lit(1)).alias("num_rows"))
    flagged = _one_sided(ha, hb, [column, "num_rows"])
    return flagged.where(F.col("__in_a") != F.col("__in_b")).select(column, "num_rows")
