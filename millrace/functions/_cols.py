from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_col(c: ColumnOrName) -> Column:
    """Accept a column name, a Column, or a SQL expression string containing operators."""
    if isinstance(c, Column):
        return c
    return F.col(c)
