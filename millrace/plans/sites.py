"""Site reports that bring sensor readings together with machines, tickets and older loggers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.temporal import micros_between, parse_day_first_minutes
from ..functions.text import decimal_text_to_double
from ..operators.ordered import as_of_join
from ..session import work_dir
from ..sources.tables import Layers, read_table
from .readings import latest_per_id, valid_readings, with_event_time


def ticket_site_temperature(spark: SparkSession, data_dir: str, within_hours: int = 24) -> DataFrame:
    """Each maintenance ticket with the last valid temperature at its machine's site before it was
    opened, at most ``within_hours`` old."""
    registry = read_table(spark, data_dir, "sensor_registry").select("sensor_id", "site_code")
    landed = valid_readings(read_table(spark, data_dir, "sensor_readings")).select(
        "file_name", "sensor_id", "timestamp", "temperature").distinct()
    readings = with_event_time(landed, column="reading_time").join(registry, "sensor_id").select(
        "site_code", "file_name", "reading_time", "temperature")
    machines = read_table(spark, data_dir, "machines").select("machine_code", "site_code").distinct()
    tickets = read_table(spark, data_dir, "maintenance_log").select(
        "ticket_id", "machine_code", "opened_at").join(machines, "machine_code", "left")
    found = as_of_join(tickets, readings, ["site_code"], "opened_at", "reading_time", within_hours,
                       prefer=["file_name"])
    return found.select("ticket_id", "site_code", "file_name", "reading_time", "temperature",
                        (micros_between("reading_time", "opened_at") / F.lit(60_000_000.0))
                        .alias("minutes_before"))


def _daily(readings: DataFrame, old: bool) -> DataFrame:
    """Figures per sensor and day of the readings that count, marked as old or landed."""
    return valid_readings(readings).where(F.col("event_time").isNotNull()).groupBy(
        F.upper(F.trim("sensor_id")).alias("sensor_id"), F.to_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("total"),
        F.min("temperature").alias("low"), F.max("temperature").alias("high")) \
        .withColumn("old", F.lit(old))


def site_climate(landed: DataFrame, old: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily temperatures per site. Where a sensor has landed readings on a day, its old ones of
    that day are left out. Both sources shrink to one row per sensor and day before they meet."""
    days = _daily(with_event_time(latest_per_id(landed)), False).unionByName(_daily(old, True))
    figures = F.struct("readings", "total", "low", "high")
    chosen = days.groupBy("sensor_id", "day").agg(
        F.min("old").alias("old"), F.min_by(figures, "old").alias("f"))
    sites = registry.select("sensor_id", "site_code")
    return chosen.join(sites, "sensor_id").groupBy("site_code", "day").agg(
        F.count(F.lit(1)).alias("sensors"), F.sum("f.readings").alias("readings"),
        F.sum(F.when(F.col("old"), F.col("f.readings")).otherwise(0)).alias("old_readings"),
        (F.sum("f.total") / F.sum("f.readings")).alias("avg_temp"),
        F.min("f.low").alias("min_temp"), F.max("f.high").alias("max_temp"))


def run_site_climate_job(spark: SparkSession, data_dir: str, layers: Layers) -> DataFrame:
    """Rebuild the gold table ``site_climate`` in full from the landed feed and both exports of the
    previous logger. Returns the table."""
    old = read_table(spark, data_dir, "legacy_readings").unionByName(
        read_table(spark, data_dir, "logger_handover")).select(
        "sensor_id", parse_day_first_minutes("timestamp").alias("event_time"),
        decimal_text_to_double("temperature").alias("temperature"))
    table = site_climate(read_table(spark, data_dir, "sensor_readings"), old,
                         read_table(spark, data_dir, "sensor_registry"))
    return layers.overwrite(table, "gold", "site_climate")


def site_climate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site climate job run into a fresh folder of the shared work area."""
    return run_site_climate_job(spark, data_dir, Layers(spark, work_dir(spark, "site_climate")))
