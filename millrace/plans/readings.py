"""Building blocks shared by the sensor jobs: the landed-reading schema, validity rules and the
per-sensor metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, StringType, StructField, StructType,
                               TimestampNTZType)

from ..functions.temporal import parse_event_time
from ..operators.enrich import with_load_time
from ..operators.rows import deduplicate

__all__ = ["READING_SCHEMA", "FAULT_STATUS", "OK_STATUS", "TEMPERATURE_HIGH", "TEMPERATURE_LOW",
           "latest_per_id", "normalised_status", "sensor_metrics", "valid_readings",
           "valid_temperature", "with_event_time", "with_load_time"]

# Declared schema of one landed reading: the device's fields plus landing metadata.
READING_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("id", StringType()),
    StructField("sensor_id", StringType()),
    StructField("timestamp", StringType()),
    StructField("temperature", DoubleType()),
    StructField("pressure", DoubleType()),
    StructField("status", StringType()),
    StructField("received_at", TimestampNTZType()),
])

# Plausible temperature range of the devices, Celsius, both ends included.
TEMPERATURE_LOW = -50.0
TEMPERATURE_HIGH = 100.0
FAULT_STATUS = "SENSOR_ERROR"
OK_STATUS = "OPERATIONAL"


def valid_temperature(column: str = "temperature", low: float = TEMPERATURE_LOW,
                      high: float = TEMPERATURE_HIGH) -> Column:
    """True for a temperature that is not NULL, not NaN and within [low, high]."""
    t = F.col(column)
    return F.coalesce(~F.isnan(t) & t.between(F.lit(low), F.lit(high)), F.lit(False))


def valid_readings(df: DataFrame, column: str = "temperature", low: float = TEMPERATURE_LOW,
                   high: float = TEMPERATURE_HIGH) -> DataFrame:
    """Keep readings with a usable temperature; the device status is ignored. The bounds reach
    the Parquet scan as pushed filters."""
    t = F.col(column)
    return df.where(t.isNotNull() & (t >= F.lit(low)) & (t <= F.lit(high)) & ~F.isnan(t))


def sensor_metrics(df: DataFrame, key: str = "sensor_id", value: str = "temperature",
                   id_column: str = "id") -> DataFrame:
    """Per sensor: mean and maximum value and the number of rows with a non-NULL id. One hash
    aggregation with map-side partials, so a hot sensor costs one row per task."""
    return df.groupBy(key).agg(F.avg(value).alias("avg_temp"), F.max(value).alias("max_temp"),
                               F.count(F.col(id_column)).alias("reading_count"))


def with_event_time(df: DataFrame, text_column: str = "timestamp",
                    column: str = "event_time") -> DataFrame:
    """Add the strictly parsed event time (NULL when the text is not a real ISO time)."""
    return df.withColumn(column, parse_event_time(F.col(text_column)))


def normalised_status(column: str = "status") -> Column:
    """Device status with surrounding spaces trimmed and upper-cased."""
    return F.upper(F.trim(F.col(column)))


def latest_per_id(df: DataFrame) -> DataFrame:
    """One row per non-NULL reading id: the latest received_at, ties to the greatest file_name."""
    return deduplicate(df.where(F.col("id").isNotNull()), ["id"],
                       [F.col("received_at").desc(), F.col("file_name").desc()])
