"""The lab's configured data-quality checks and its quality report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import checks as C
from ..operators.ordered import number_bucket, time_bucket
from ..sources.tables import read_table
from .readings import TEMPERATURE_HIGH, TEMPERATURE_LOW

# Run time the freshness check measures against, and the allowed silence per sensor.
FRESHNESS_AS_OF = dt.datetime(2025, 5, 1)
FRESHNESS_LIMIT_DAYS = 1
# Machine statuses the inventory accepts, and statuses that must not appear, compared exactly.
ALLOWED_MACHINE_STATUSES = ("Active", "Service", "Out of order")
FORBIDDEN_MACHINE_STATUSES = ("Scrapped", "Retired")
# Minimum share of readings per sensor that carry a temperature.
MIN_TEMPERATURE_FILL = 0.95
# Bucket widths that split one machine's tickets over many window partitions: a day of opening
# time for overlap checks, a range of visit numbers for sequence checks.
TICKET_BUCKET_HOURS = 24
VISIT_BUCKET_WIDTH = 64
RECORD_BUCKET_WIDTH = 10_000
# A failure share up to this fraction of a table's rows is a warning, above it an error.
WARN_SHARE = 0.01


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def readings_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_range(_t(spark, data_dir, "sensor_readings"), "temperature",
                         TEMPERATURE_LOW, TEMPERATURE_HIGH).select(
        "file_name", "id", "sensor_id", "temperature")


def tickets_closed_before_opened(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_expression(_t(spark, data_dir, "maintenance_log"),
                              "closed_at >= opened_at").select(
        "ticket_id", "opened_at", "closed_at")


def blank_machine_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_not_blank(_t(spark, data_dir, "machines"), "brand")


def forbidden_machine_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_forbidden_values(_t(spark, data_dir, "machines"), "status",
                                    FORBIDDEN_MACHINE_STATUSES)


def unexpected_machine_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_allowed_values(_t(spark, data_dir, "machines"), "status",
                                  ALLOWED_MACHINE_STATUSES)


def readings_without_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_not_null(_t(spark, data_dir, "sensor_readings"), "id").select(
        "file_name", "sensor_id", "received_at")


def readings_of_unknown_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor ids of readings, one per reading, that no registry row names (exact match)."""
    return C.check_orphans(_t(spark, data_dir, "sensor_readings"), "sensor_id",
                           _t(spark, data_dir, "sensor_registry"), "sensor_id")


def feed_rowcount_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_equal_rowcount(_t(spark, data_dir, "sensor_readings"),
                                  _t(spark, data_dir, "legacy_readings"), ["sensor_id"])


def legacy_fewer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_fewer_rows(_t(spark, data_dir, "legacy_readings"),
                              _t(spark, data_dir, "sensor_readings"), ["sensor_id"])


def users_without_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_has_value(_t(spark, data_dir, "workout_sets"), "rpe", ["user_id"])


def stuck_pressure_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_not_constant(_t(spark, data_dir, "sensor_readings"), "pressure",
                                ["sensor_id"])


def low_temperature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_fill_rate(_t(spark, data_dir, "sensor_readings"), "temperature",
                             MIN_TEMPERATURE_FILL, 1.0, ["sensor_id"])


def silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors whose latest landed reading is more than a day before the run time."""
    return C.check_freshness(_t(spark, data_dir, "sensor_readings"), "received_at", "day",
                             FRESHNESS_LIMIT_DAYS, FRESHNESS_AS_OF, group_by=["sensor_id"])


def repeated_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_unique_key(_t(spark, data_dir, "sensor_readings"), ["sensor_id", "id"])


def overlapping_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets that are empty, inverted or overlap the next ticket of the same machine."""
    return C.check_no_overlap(_t(spark, data_dir, "maintenance_log"), "opened_at", "closed_at",
                              ["machine_code"], gaps="allowed",
                              zero_length_range_allowed=False, tie_breakers=["ticket_id"],
                              bucket=time_bucket(F.col("opened_at"), TICKET_BUCKET_HOURS)).select(
        "ticket_id", "machine_code", "opened_at", "closed_at", "next_opened_at")


def broken_visit_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets whose visit number is not the machine's previous visit number plus one."""
    return C.check_sequence(_t(spark, data_dir, "maintenance_log"), "visit_no", 1,
                            group_by=["machine_code"], tie_breakers=["ticket_id"],
                            bucket=number_bucket(F.col("visit_no"), VISIT_BUCKET_WIDTH)).select(
        "ticket_id", "machine_code", "visit_no", "previous_visit_no")


def machines_differing_by_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory rows that change when brand, model and status are upper-cased, both ways."""
    a = _t(spark, data_dir, "machines")
    b = a.withColumns({c: F.upper(F.col(c)) for c in ("brand", "model", "status")})
    return C.check_tables_equal(a, b, ["machine_code", "brand", "model", "status"])


def sensor_histogram_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.check_value_counts(_t(spark, data_dir, "sensor_readings"), "sensor_id",
                                _t(spark, data_dir, "legacy_readings"), "sensor_id")


def lab_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lab's quality report: seven checks with failure counts and pass / warn / error.

    The row-level rules of each table are fused into a single aggregation of that table."""
    readings = _t(spark, data_dir, "sensor_readings")
    machines = _t(spark, data_dir, "machines")
    sets = _t(spark, data_dir, "workout_sets")
    tickets = _t(spark, data_dir, "maintenance_log")
    tables = {"sensor_readings": readings, "machines": machines, "workout_sets": sets,
              "maintenance_log": tickets}
    status = F.col("status")
    rules = [
        C.RowRule("id_not_null", "sensor_readings", F.col("id").isNull()),
        C.RowRule("temperature_in_range", "sensor_readings",
                  C.range_violation("temperature", TEMPERATURE_LOW, TEMPERATURE_HIGH)),
        C.RowRule("machine_status_allowed", "machines",
                  status.isNotNull() & ~status.isin(list(ALLOWED_MACHINE_STATUSES))),
        C.RowRule("reps_positive", "workout_sets", F.col("reps") < 1),
    ]
    scored = [
        C.ScoredCheck("sensor_known", "sensor_readings",
                      C.check_orphans(readings, "sensor_id",
                                      _t(spark, data_dir, "sensor_registry"), "sensor_id")),
        C.ScoredCheck("machine_code_unique", "machines",
                      C.check_unique_key(machines, ["machine_code"])),
        C.ScoredCheck("visit_sequence", "maintenance_log",
                      C.check_sequence(tickets, "visit_no", 1, group_by=["machine_code"],
                                       tie_breakers=["ticket_id"],
                                       bucket=number_bucket(F.col("visit_no"),
                                                            VISIT_BUCKET_WIDTH))),
    ]
    return C.quality_report(tables, rules, scored, warn_share=WARN_SHARE)


def tickets_overlapping_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets that are empty, inverted or overlap the next ticket of any machine, as if a single
    crew worked on all of them."""
    return C.check_no_overlap(_t(spark, data_dir, "maintenance_log"), "opened_at", "closed_at",
                              tie_breakers=["ticket_id"],
                              bucket=time_bucket(F.col("opened_at"), TICKET_BUCKET_HOURS)).select(
        "ticket_id", "machine_code", "opened_at", "closed_at", "next_opened_at")


def gaps_in_record_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record numbers of the old logger's export that do not follow the number before by one."""
    number = F.regexp_extract("id", r"^L-([0-9]{1,18})\z", 1)
    numbers = _t(spark, data_dir, "legacy_readings").select(
        F.nullif(number, F.lit("")).cast("long").alias("record_no")).where("record_no is not null")
    return C.check_sequence(numbers, "record_no",
                            bucket=number_bucket(F.col("record_no"), RECORD_BUCKET_WIDTH))
