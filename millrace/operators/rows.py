"""Row-selection operators: first row per key, top values, ordering and a broadcast scalar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions._cols import ColumnOrName, to_col


def deduplicate(df: DataFrame, partition_by: Sequence[ColumnOrName],
                order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in the given order (keys and order may be expressions).

    A NULL key is a key like any other and rows with NULLs are never lost. Spark plans the
    ``row_number() = 1`` filter with a partial group limit before the shuffle, so each map task
    sends at most one row per key, which also tames a key that holds most of the rows."""
    keys = [to_col(c) for c in partition_by]
    w = Window.partitionBy(*keys).orderBy(*order_by)
    rn = "__millrace_rn"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def top_values(df: DataFrame, column: str, max_records: int | None = None,
               where: str | Column | None = None, count_name: str = "n",
               order_by: Column | None = None) -> DataFrame:
    """Distinct values of ``column`` (NULL is a value) with their row counts, ranked by
    ``order_by`` (an aggregate, descending; default the row count), ties by value ascending with
    NULL last; optionally filtered and cut to the first ``max_records``. The aggregates are
    built map-side before the shuffle and a limit on a sort is planned as one top-k, so only
    k rows per task travel."""
    if where is not None:
        df = df.where(where)
    aggs = [F.count(F.lit(1)).alias(count_name)]
    rank = F.col(count_name)
    if order_by is not None:
        aggs.append(order_by.alias("__rank"))
        rank = F.col("__rank")
    counts = df.groupBy(column).agg(*aggs)
    ranked = counts.orderBy(rank.desc(), F.col(column).asc_nulls_last())
    if order_by is not None:
        ranked = ranked.drop("__rank")
    return ranked.limit(max_records) if max_records is not None else ranked


def column_values(spark: SparkSession, table: str, column: str, max_records: int | None = None,
                  where: str | Column | None = None, order_by: Column | None = None,
                  default: Sequence | None = None) -> DataFrame:
    """``top_values`` of a catalog table by name. A missing table gives the ``default`` values
    (as a one-column DataFrame), or an error when there is no default."""
    if not spark.catalog.tableExists(table):
        if default is None:
            raise ValueError(f"table {table!r} does not exist and no default was given")
        return spark.createDataFrame([(v,) for v in default], f"`{column}` string").withColumn(
            "n", F.lit(None).cast("bigint"))
    return top_values(spark.table(table), column, max_records, where, order_by=order_by)


def attach_scalar(df: DataFrame, query: DataFrame, name: str, default=None) -> DataFrame:
    """Attach the first cell of ``query`` to every row of ``df`` as column ``name``, or
    ``default`` when ``query`` has no rows (a NULL cell stays NULL).

    The value is a scalar subquery: it is computed once and handed to every task, and the
    relations are never joined."""
    first = query.select(F.struct(F.col(f"`{query.columns[0]}`").alias("v")).alias("s")).limit(1)
    cell = first.scalar()
    value = F.when(cell.isNull(), F.lit(default)).otherwise(cell.getField("v"))
    return df.withColumn(name, value)


def order_rows(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Total order by the given keys; a range-partitioned sort, so no single task sorts all."""
    return df.orderBy(*order_by)
