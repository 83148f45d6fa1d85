"""Generated relations: a number series and a calendar spine, both from ``spark.range``.

``spark.range`` is split across tasks and needs no shuffle, so even a long spine is generated in
parallel; no row passes through the driver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.temporal import shift

_UNITS = ("year", "quarter", "month", "week", "day", "hour", "minute", "second")


def number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` = 1 .. upper_bound. A bound below 1 is an error."""
    if upper_bound < 1:
        raise ValueError(f"number_series needs a positive upper bound, got {upper_bound}")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


def _as_datetime(value: dt.date | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime(value.year, value.month, value.day)


def _truncate(value: dt.datetime, unit: str) -> dt.datetime:
    if unit == "year":
        return value.replace(month=1, day=1, hour=0, minute=0, second=0, microsecond=0)
    if unit == "quarter":
        return value.replace(month=(value.month - 1) // 3 * 3 + 1, day=1, hour=0, minute=0,
                             second=0, microsecond=0)
    if unit == "month":
        return value.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    if unit == "week":
        day = value.replace(hour=0, minute=0, second=0, microsecond=0)
        return day - dt.timedelta(days=day.weekday())
    if unit == "day":
        return value.replace(hour=0, minute=0, second=0, microsecond=0)
    if unit == "hour":
        return value.replace(minute=0, second=0, microsecond=0)
    if unit == "minute":
        return value.replace(second=0, microsecond=0)
    return value.replace(microsecond=0)


def periods_between(start: dt.date | dt.datetime, end: dt.date | dt.datetime, unit: str) -> int:
    """Number of ``unit`` boundaries crossed from start to end (both truncated to the unit)."""
    if unit not in _UNITS:
        raise ValueError(f"unknown datepart {unit!r}; expected one of {_UNITS}")
    a, b = _truncate(_as_datetime(start), unit), _truncate(_as_datetime(end), unit)
    if unit in ("year", "quarter", "month"):
        months = (b.year - a.year) * 12 + (b.month - a.month)
        return {"year": months // 12, "quarter": months // 3, "month": months}[unit]
    seconds = int((b - a).total_seconds())
    per = {"week": 7 * 86400, "day": 86400, "hour": 3600, "minute": 60, "second": 1}[unit]
    return seconds // per


def date_spine(spark: SparkSession, datepart: str, start: dt.date | dt.datetime,
               end: dt.date | dt.datetime) -> DataFrame:
    """One row ``date_<datepart>`` per period: start, start + 1 unit, ... while before end.

    Dates stay dates for day grain or coarser. An empty or inverted range is an error."""
    n = periods_between(start, end, datepart)
    if n < 1:
        raise ValueError(f"date_spine range from {start} to {end} holds no {datepart}")
    keep_date = (not isinstance(start, dt.datetime) and not isinstance(end, dt.datetime)
                 and datepart in ("year", "quarter", "month", "week", "day"))
    start_col = F.lit(_as_datetime(start).isoformat(sep=" ")).cast("timestamp_ntz")
    value = shift(start_col, datepart, F.col("id"))
    name = f"date_{datepart}"
    spine = spark.range(n).select(value.alias(name))
    if keep_date:
        spine = spine.select(F.col(name).cast("date").alias(name))
    return spine
