"""Checks over ordered rows: overlapping ranges and broken sequences.

Each row is compared with its neighbour in a per-key order. With ``bucket`` (an order-preserving
coarse function of the leading sort column, such as ``time_bucket`` or ``number_bucket``) the
neighbour is found per (key, bucket) and stitched across buckets, so a key holding most rows is
still spread over many tasks; without it, each key is one window partition. A check without keys
takes the whole table as one sequence and always needs a bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ..functions._cols import ColumnOrName, to_col
from ..functions.temporal import shift
from ..operators.ordered import sort_key, with_next, with_previous

_GAPS = ("allowed", "not_allowed", "required")


def check_no_overlap(df: DataFrame, lower_bound_column: str, upper_bound_column: str,
                     partition_by: Sequence[str] = (), gaps: str = "allowed",
                     zero_length_range_allowed: bool = False,
                     tie_breakers: Sequence[ColumnOrName] = (),
                     bucket: Column | None = None) -> DataFrame:
    """Rows whose range is empty or inverted, or that overlap (or, per ``gaps``, fail to touch or
    to leave a gap before) the next range of the same partition.

    Rows are ordered by lower bound, then upper bound (NULL last), then ``tie_breakers``
    (ascending); the next row's lower bound is added as ``next_<lower>``. A row passes only when
    lower < upper (<= with zero-length ranges allowed) and, unless it is the last, upper is
    <= / = / < the next lower for gaps 'allowed' / 'not_allowed' / 'required'. A NULL bound
    makes the test unknown, which fails."""
    if gaps not in _GAPS:
        raise ValueError(f"gaps must be one of {_GAPS}, not {gaps!r}")
    if not partition_by and bucket is None:
        raise ValueError("an overlap check of a whole table needs a bucket to spread it")
    lo, hi = F.col(lower_bound_column), F.col(upper_bound_column)
    ties = [to_col(t) for t in tie_breakers]
    next_name = f"next_{lower_bound_column}"
    if bucket is None:
        w = Window.partitionBy(*partition_by).orderBy(lo.asc(), hi.asc_nulls_last(),
                                                      *[t.asc() for t in ties])
        marked = df.withColumn("__next", F.lead(F.struct(lo.alias("v"))).over(w))
    else:
        order = sort_key(lo, hi, *ties, nulls_last=[False, True] + [False] * len(ties))
        marked = with_next(df, partition_by, order, lo, bucket, "__next")
    nxt = F.col("__next.v")
    is_last = F.col("__next").isNull()
    valid = (lo <= hi) if zero_length_range_allowed else (lo < hi)
    touches = {"allowed": hi <= nxt, "not_allowed": hi == nxt, "required": hi < nxt}[gaps]
    ok = valid & (is_last | touches)
    return (marked.withColumn(next_name, nxt)
            .where(~F.coalesce(ok, F.lit(False)))
            .drop("__next"))


def check_sequence(df: DataFrame, column: str, interval: int = 1, datepart: str | None = None,
                   group_by: Sequence[str] = (), tie_breakers: Sequence[ColumnOrName] = (),
                   bucket: Column | None = None) -> DataFrame:
    """Rows whose value is not the previous value (``previous_<column>``, ordered by value then
    ``tie_breakers`` ascending) plus ``interval`` (in ``datepart`` units for dates and
    timestamps). Repeated values fail on the later row; first rows and NULL values pass."""
    if not group_by and bucket is None:
        raise ValueError("a sequence check of a whole table needs a bucket to spread it")
    c = F.col(column)
    ties = [to_col(t) for t in tie_breakers]
    if bucket is None:
        w = Window.partitionBy(*group_by).orderBy(c.asc(), *[t.asc() for t in ties])
        marked = df.withColumn("__prev", F.lag(F.struct(c.alias("v"))).over(w))
    else:
        marked = with_previous(df, group_by, sort_key(c, *ties), c, bucket, "__prev")
    prev_name = f"previous_{column}"
    prev = F.col(prev_name)
    is_date = isinstance(df.schema[column].dataType, DateType)
    expected = (shift(prev, datepart, interval, is_date=is_date) if datepart
                else prev + F.lit(interval))
    return (marked.withColumn(prev_name, F.col("__prev.v")).drop("__prev")
            .where(F.coalesce(c != expected, F.lit(False))))
