"""UNION ALL of several relations by column name."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def union_tables(relations: Mapping[str, DataFrame], include: Sequence[str] = (),
                 exclude: Sequence[str] = (), column_override: Mapping[str, str] | None = None,
                 source_column: str | None = "source_table",
                 where: str | Column | None = None) -> DataFrame:
    """UNION ALL by name over all columns, NULL-filling the columns a relation lacks.

    Columns appear in first-seen order (names compared ignoring case) after the optional
    ``source_column``, which holds each row's relation name. A column takes the type it has
    where first seen unless ``column_override`` names another. ``include`` / ``exclude`` pick
    columns ignoring case and are mutually exclusive. ``where`` filters each relation before its
    columns are cast. Every branch is cast explicitly, so mixed types never reach the union."""
    if include and exclude:
        raise ValueError("include and exclude are mutually exclusive")
    if not relations:
        raise ValueError("union_tables needs at least one relation")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    order: list[str] = []
    types: dict[str, DataType | str] = {}
    for df in relations.values():
        for field in df.schema.fields:
            key = field.name.lower()
            if key not in types:
                order.append(field.name)
                types[key] = override.get(key, field.dataType)
    wanted = {c.lower() for c in include}
    dropped = {c.lower() for c in exclude}
    columns = [c for c in order
               if (not wanted or c.lower() in wanted) and c.lower() not in dropped]
    if not columns:
        raise ValueError("union_tables selected no column")
    branches = []
    for name, df in relations.items():
        present = {f.name.lower(): f.name for f in df.schema.fields}
        if where is not None:
            df = df.where(where)
        projection = [F.lit(name).alias(source_column)] if source_column else []
        for c in columns:
            dtype = types[c.lower()]
            if c.lower() in present:
                projection.append(F.col(f"`{present[c.lower()]}`").cast(dtype).alias(c))
            else:
                projection.append(F.lit(None).cast(dtype).alias(c))
        branches.append(df.select(projection))
    result = branches[0]
    for branch in branches[1:]:
        result = result.unionByName(branch)
    return result
