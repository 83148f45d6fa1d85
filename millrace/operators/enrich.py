"""Table-level enrichments: each takes a DataFrame and returns it with one derived column.

They wrap the column functions of ``millrace.functions`` so jobs can chain them with
``DataFrame.transform``; every derived column is a native expression inside generated code."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import functions as M
from ..functions._cols import ColumnOrName


def with_age_months(df: DataFrame, column: str, as_of: dt.date | str,
                    name: str = "months_since") -> DataFrame:
    """Whole months from ``column`` to ``as_of``, truncated toward zero."""
    return df.withColumn(name, M.months_since(as_of, column))


def with_load_time(df: DataFrame, as_of: dt.datetime | None = None,
                   name: str = "processed_at") -> DataFrame:
    """One load time on every row: ``as_of``, or the time the query runs."""
    stamp = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return df.withColumn(name, stamp)


def with_surrogate_key(df: DataFrame, fields: Sequence[ColumnOrName], name: str = "surrogate_key",
                       legacy_null: bool = False) -> DataFrame:
    """MD5 of the fields' text joined by '-', NULL fields replaced by a placeholder."""
    return df.withColumn(name, M.surrogate_key(fields, legacy_null=legacy_null))


def with_set_metrics(df: DataFrame, weight: str = "weight_kg", reps: str = "reps") -> DataFrame:
    """``volume`` = weight x reps and ``estimated_1rm`` (Brzycki, 2 places, 0 without reps)."""
    w = M.weight_decimal(weight)
    return (df.withColumn("volume", M.set_volume(w, F.col(reps)))
            .withColumn("estimated_1rm", M.estimated_1rm(w, F.col(reps))))


def with_safe_sum(df: DataFrame, fields: Sequence[ColumnOrName], name: str) -> DataFrame:
    return df.withColumn(name, M.safe_sum(fields))


def with_safe_difference(df: DataFrame, fields: Sequence[ColumnOrName], name: str) -> DataFrame:
    return df.withColumn(name, M.safe_difference(fields))


def with_safe_ratio(df: DataFrame, numerator: ColumnOrName, denominator: ColumnOrName,
                    name: str) -> DataFrame:
    return df.withColumn(name, M.safe_ratio(numerator, denominator))


def with_bucket(df: DataFrame, column: str, min_value: float, max_value: float, num_buckets: int,
                name: str = "bucket") -> DataFrame:
    return df.withColumn(name, M.bucket(column, min_value, max_value, num_buckets))


def with_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, unit: str = "mi",
                  name: str = "distance") -> DataFrame:
    return df.withColumn(name, M.haversine_distance(lat1, lon1, lat2, lon2, unit))


def with_url_host(df: DataFrame, column: str, name: str = "url_host") -> DataFrame:
    return df.withColumn(name, M.url_host(column))


def with_url_path(df: DataFrame, column: str, name: str = "url_path") -> DataFrame:
    return df.withColumn(name, M.url_path(column))


def with_url_parameter(df: DataFrame, column: str, parameter: str, name: str | None = None,
                       exact: bool = False) -> DataFrame:
    return df.withColumn(name or parameter, M.url_parameter(column, parameter, exact))
