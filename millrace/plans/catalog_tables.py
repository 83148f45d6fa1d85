"""Reading groups of the data set's tables found by name in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.catalog import union_by_pattern, union_by_prefix
from ..sources.tables import register_tables


def readings_tables_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog table whose name ends in 'readings', read as one table of id, sensor and
    time text, tagged with the source table."""
    register_tables(spark, data_dir)
    return union_by_pattern(spark, "%readings", include=["id", "sensor_id", "timestamp"],
                            column_override={"id": "string", "sensor_id": "string",
                                             "timestamp": "string"})


def sensor_tables_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog table whose name starts with 'sensor_' ('_' matching any character), read
    as one table of sensor ids tagged with the source table."""
    register_tables(spark, data_dir)
    return union_by_prefix(spark, "sensor_", include=["sensor_id"])
