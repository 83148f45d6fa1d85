"""Row-level checks. Each returns the violating rows as a lazy DataFrame; an empty result passes.

Every check here is a filter (plus at most one aggregation), so it runs as one pass over the
table with the predicate evaluated in generated code and pushed into the scan where possible."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions._cols import ColumnOrName, to_col


def _bound(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def range_violation(column: ColumnOrName, min_value=None, max_value=None,
                    inclusive: bool = True) -> Column:
    """True when the value lies outside the bounds (which may be columns). NULL values pass;
    NaN is above every number. Without bounds nothing fails."""
    c = to_col(column)
    tests = []
    if min_value is not None:
        tests.append(c < _bound(min_value) if inclusive else c <= _bound(min_value))
    if max_value is not None:
        tests.append(c > _bound(max_value) if inclusive else c >= _bound(max_value))
    if not tests:
        return F.lit(False)
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return F.coalesce(out, F.lit(False))


def check_range(df: DataFrame, column: str, min_value=None, max_value=None,
                inclusive: bool = True) -> DataFrame:
    """Rows whose value lies outside [min_value, max_value] (exclusive bounds when not
    ``inclusive``). NULL passes; a check without bounds returns no rows."""
    return df.where(range_violation(column, min_value, max_value, inclusive))


def expression_violation(expression: str | Column, column_name: str | None = None) -> Column:
    """True only where the predicate is false; a NULL (unknown) result passes. With
    ``column_name`` the expression is a suffix such as ``'>= 1'``."""
    if isinstance(expression, str):
        text = f"`{column_name}` {expression}" if column_name else expression
        predicate = F.expr(text)
    else:
        predicate = expression
    return F.coalesce(~predicate, F.lit(False))


def check_expression(df: DataFrame, expression: str | Column,
                     column_name: str | None = None) -> DataFrame:
    """Rows for which the predicate is false."""
    return df.where(expression_violation(expression, column_name))


def check_not_blank(df: DataFrame, column: str, trim_whitespace: bool = True) -> DataFrame:
    """Values equal to '' (after trimming surrounding spaces, by default); NULL passes. Only the
    checked column is returned, one row per violating row."""
    c = F.col(column)
    value = F.trim(c) if trim_whitespace else c
    return df.where(value == F.lit("")).select(column)


def check_forbidden_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """The distinct values of ``column`` found in a deny list, as ``value_field``."""
    return (df.where(F.col(column).isin(list(values)))
            .select(F.col(column).alias("value_field")).distinct())


def check_allowed_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Each non-NULL value outside an allow list with its row count ``n_records``."""
    c = F.col(column)
    return (df.where(c.isNotNull() & ~c.isin(list(values)))
            .groupBy(c.alias("value_field")).agg(F.count(F.lit(1)).alias("n_records")))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is NULL."""
    return df.where(F.col(column).isNull())
