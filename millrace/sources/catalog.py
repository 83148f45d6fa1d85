"""Publishing results under names, and reading groups of catalog tables chosen by pattern."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators.union import union_tables


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query so later steps can read it with ``spark.table(name)``; nothing is computed."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def like_to_regex(pattern: str) -> re.Pattern[str]:
    """SQL LIKE pattern ('%' any text, '_' any one character) as a case-insensitive regex."""
    parts = []
    for ch in pattern:
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        else:
            parts.append(re.escape(ch))
    return re.compile("^" + "".join(parts) + "$", re.IGNORECASE | re.DOTALL)


def tables_like(spark: SparkSession, table_pattern: str, exclude: str = "",
                database: str | None = None, schema_pattern: str | None = None) -> list[str]:
    """Tables and views matching ``table_pattern`` (ILIKE) minus those matching ``exclude``,
    sorted. With ``schema_pattern`` every database whose name matches it is searched and the
    names come back qualified (``db.table``); otherwise ``database`` (default: the current one,
    plus temporary views) is searched and bare names are returned. Only catalog metadata is
    listed."""
    match = like_to_regex(table_pattern)
    skip = like_to_regex(exclude) if exclude else None

    def wanted(name: str) -> bool:
        return bool(match.match(name)) and not (skip and skip.match(name))

    if schema_pattern is not None:
        schemas = like_to_regex(schema_pattern)
        names = set()
        for db in spark.catalog.listDatabases():
            if schemas.match(db.name):
                names.update(f"{db.name}.{t.name}" for t in spark.catalog.listTables(db.name)
                             if not t.isTemporary and wanted(t.name))
        return sorted(names)
    tables = spark.catalog.listTables(database) if database else spark.catalog.listTables()
    return sorted({t.name for t in tables if wanted(t.name)})


def union_by_pattern(spark: SparkSession, table_pattern: str, exclude: str = "",
                     database: str | None = None, include: Sequence[str] = (),
                     column_override: dict[str, str] | None = None,
                     source_column: str = "source_table",
                     schema_pattern: str | None = None) -> DataFrame:
    """Read every table whose name matches the pattern as one table (UNION ALL by name), with
    ``source_column`` holding each row's table name in lower case (qualified by its database
    when matched through ``schema_pattern``)."""
    names = tables_like(spark, table_pattern, exclude, database, schema_pattern)
    if not names:
        raise ValueError(f"no table matches {table_pattern!r}")
    qualified = [f"{database}.{n}" if database and schema_pattern is None else n for n in names]
    relations = {n.lower(): spark.table(q) for n, q in zip(names, qualified)}
    return union_tables(relations, include=include, column_override=column_override,
                        source_column=source_column)


def union_by_prefix(spark: SparkSession, prefix: str, exclude: str = "",
                    database: str | None = None, include: Sequence[str] = (),
                    column_override: dict[str, str] | None = None,
                    source_column: str = "source_table",
                    schema_pattern: str | None = None) -> DataFrame:
    """``union_by_pattern`` with the pattern ``prefix%``; an '_' in the prefix still matches any
    one character."""
    return union_by_pattern(spark, prefix + "%", exclude, database, include, column_override,
                            source_column, schema_pattern)
