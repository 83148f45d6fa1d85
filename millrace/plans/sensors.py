"""Sensor jobs and reports over landed readings, the legacy export, the registry and sites.

Every function taking ``(spark, data_dir)`` reads the data set's tables from ``data_dir`` and
returns a lazy DataFrame; the job functions take their inputs and outputs as paths."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..checks.rows import check_range as range_check
from ..functions.arithmetic import bucket, haversine_distance
from ..functions.temporal import hour_start, micros_between, micros_since_epoch, \
    ntz_from_micros, parse_day_first_minutes, seconds_between
from ..functions.text import decimal_text_to_double, url_host, url_parameter
from ..operators.columns import unpivot
from ..operators.ordered import time_bucket, with_next
from ..operators.rows import deduplicate
from ..operators.union import union_tables
from ..session import work_dir
from ..sources.files import json_scan, with_landing_metadata
from ..sources.tables import Layers, read_table
from ..sources.versions import VersionedTable
from .readings import (FAULT_STATUS, READING_SCHEMA, TEMPERATURE_HIGH, TEMPERATURE_LOW,
                       latest_per_id, normalised_status, sensor_metrics, valid_readings,
                       valid_temperature, with_event_time, with_load_time)

# Run time of the scheduled sensor load these reports describe.
SENSOR_AS_OF = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
# Event days covered by the coverage grid, both included.
COVERAGE_FIRST_DAY = dt.date(2025, 3, 1)
COVERAGE_LAST_DAY = dt.date(2025, 4, 30)


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


# --- the batch sensor job ---------------------------------------------------------------

def run_sensor_metrics_job(spark: SparkSession, landing_glob: str, gold_path: str,
                           as_of: dt.datetime | None = None) -> DataFrame:
    """Read landed reading files (declared schema; no matching file is an error), keep valid
    temperatures, aggregate per sensor, stamp the load time and append the snapshot to the gold
    metrics table. A rerun appends another full snapshot.

    Each load is appended as its own ``load_id`` partition and the snapshot is returned as read
    back from that partition, so using the result does not scan the landing files again."""
    raw = with_landing_metadata(json_scan(spark, landing_glob, READING_SCHEMA))
    snapshot = with_load_time(sensor_metrics(valid_readings(raw)), as_of)
    load_id = uuid.uuid4().hex
    (snapshot.withColumn("load_id", F.lit(load_id))
     .write.mode("append").partitionBy("load_id").parquet(gold_path))
    written = T.StructType([*snapshot.schema.fields, T.StructField("load_id", T.StringType())])
    return (spark.read.schema(written).parquet(gold_path)
            .where(F.col("load_id") == load_id).drop("load_id"))


def sensor_metrics_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor job's per-sensor metrics computed straight from the readings table."""
    return with_load_time(sensor_metrics(valid_readings(readings(spark, data_dir))), SENSOR_AS_OF)


def valid_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed readings whose temperature is usable (not NULL, not NaN, within the device range)."""
    return valid_readings(readings(spark, data_dir))


# --- validation and silver tables -----------------------------------------------------

def classify_readings(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed test among missing_id, bad_timestamp, unknown_sensor and
    bad_temperature, NULL for a clean row. The registry keys are de-duplicated before the left
    join so no reading is ever repeated; Spark broadcasts them when their measured size allows."""
    known = registry.select(F.col("sensor_id").alias("__known_id")).distinct()
    flagged = df.join(known, df["sensor_id"] == known["__known_id"], "left")
    reason = (F.when(F.col("id").isNull(), F.lit("missing_id"))
              .when(F.col("event_time").isNull(), F.lit("bad_timestamp"))
              .when(F.col("__known_id").isNull(), F.lit("unknown_sensor"))
              .when(~valid_temperature(), F.lit("bad_temperature")))
    return with_event_time(flagged).withColumn("reason", reason).drop("__known_id")


def run_readings_quarantine(spark: SparkSession, data_dir: str, layers: Layers) -> DataFrame:
    """Validate landed readings: clean rows go to the table ``silver/readings``, rejected rows with
    their reason to ``silver/readings_quarantine``. Together they equal the rows read, and either
    table may be empty. Returns the quarantined rows."""
    classified = classify_readings(readings(spark, data_dir),
                                   read_table(spark, data_dir, "sensor_registry")).persist()
    try:
        layers.overwrite(classified.where(F.col("reason").isNull()).drop("reason"),
                         "silver", "readings")
        rejected = layers.overwrite(classified.where(F.col("reason").isNotNull()),
                                    "silver", "readings_quarantine")
    finally:
        classified.unpersist()
    return rejected.select("file_name", "id", "sensor_id", "reason")


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation job into a fresh folder under the shared work area and return the
    quarantined rows with their reasons."""
    layers = Layers(spark, work_dir(spark, "readings_quarantine"))
    return run_readings_quarantine(spark, data_dir, layers)


def silver_readings(df: DataFrame) -> DataFrame:
    """Landed readings in silver shape: the event time parsed, other columns copied."""
    return with_event_time(df).select("id", "file_name", "sensor_id", "event_time",
                                      "temperature", "pressure", "status", "received_at")


def merge_readings(batch: DataFrame, current: DataFrame | None) -> DataFrame:
    """Upsert a batch of landed readings into the current silver rows: one row per non-NULL id,
    the latest received_at winning, ties to the greatest file_name. Merging the same batch twice
    gives the same table."""
    staged = silver_readings(batch.where(F.col("id").isNotNull()))
    combined = staged if current is None else current.unionByName(staged)
    return latest_per_id(combined)


def load_readings(table: VersionedTable, batch: DataFrame, column: str) -> DataFrame:
    """Add landed readings to the silver log, one version per value of ``column``, and return its
    current rows. The load writes the batch only; which row of an id is current is settled on
    reading, so a batch that comes twice changes nothing."""
    table.load(batch, column)
    return merge_readings(table.read().drop(column), None)


def version_changes(readings: DataFrame) -> DataFrame:
    """What each landing day changed in the table of current readings, from all landed rows.

    An id's row changes on the days on which it lands, so each id is compared with itself once per
    such day, and the totals follow by adding up the changes of all days."""
    days = readings.withColumn("day", F.to_date("received_at"))
    current = deduplicate(days.where(F.col("id").isNotNull()), ["id", "day"],
                          [F.col("received_at").desc(), F.col("file_name").desc()])
    state = F.struct("file_name", F.when(valid_temperature(), F.col("temperature")).alias("t"))
    steps = current.select("day", state.alias("now"), F.lag(state).over(
        Window.partitionBy("id").orderBy("day")).alias("old"))
    now, old = F.col("now.t"), F.col("old.t")
    changes = steps.groupBy("day").agg(
        F.count_if(F.col("old").isNull()).alias("new_ids"),
        F.count_if(F.col("old.file_name") != F.col("now.file_name")).alias("replaced_ids"),
        F.sum(F.coalesce(now, F.lit(0.0)) - F.coalesce(old, F.lit(0.0))).alias("warmth"),
        F.sum(now.isNotNull().cast("long") - F.coalesce(old.isNotNull(), F.lit(False)).cast("long"))
        .alias("measured"))
    so_far = Window.orderBy("day")  # one row per day
    total = {c: F.sum(F.coalesce(c, F.lit(0))).over(so_far) for c in ("new_ids", "warmth",
                                                                      "measured")}
    return days.groupBy("day").agg(F.count(F.lit(1)).alias("landed_rows")) \
        .join(changes, "day", "left").select(
        "day", "landed_rows", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("new_ids",
                                                                           "replaced_ids")],
        total["new_ids"].alias("total_ids"),
        F.when(total["measured"] > 0, total["warmth"] / total["measured"]).alias("avg_temp"))


def run_readings_log_job(readings: DataFrame, table: VersionedTable) -> DataFrame:
    """Load every landing day that the silver log lacks as a new version, compact its small files
    and report what each version changed."""
    table.load(readings.withColumn("landed_on", F.to_date("received_at")), "landed_on")
    table.compact()
    return version_changes(table.read())


def readings_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver log of readings built day by day in a fresh folder, and what each day changed."""
    table = VersionedTable(spark, work_dir(spark, "readings_log"))
    return run_readings_log_job(readings(spark, data_dir), table)


def readings_dedup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver readings as the merge leaves them after every landed row: one current row per id."""
    return merge_readings(readings(spark, data_dir), None)


# --- reports ----------------------------------------------------------------------------

def sensor_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event day: readings, reported faults, bad temperatures and fault rate."""
    df = with_event_time(readings(spark, data_dir)).where(F.col("event_time").isNotNull())
    return (df.groupBy("sensor_id", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(normalised_status() == F.lit(FAULT_STATUS)).alias("faults"),
                 F.count_if(~valid_temperature()).alias("bad_temperature"))
            .withColumn("fault_rate", F.col("faults") / F.col("readings")))


def sensor_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly temperature statistics per normalised sensor name over de-duplicated valid
    readings."""
    latest = with_event_time(latest_per_id(readings(spark, data_dir)))
    kept = latest.where(valid_temperature() & F.col("event_time").isNotNull())
    hour = hour_start("event_time")
    return (kept.groupBy(F.upper(F.trim(F.col("sensor_id"))).alias("sensor"),
                         hour.alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("avg_temp"),
                 F.min("temperature").alias("min_temp"), F.max("temperature").alias("max_temp")))


def fill_short_gaps(hours: DataFrame, longest_hours: int = 6) -> DataFrame:
    """Add the missing hours of (``sensor``, ``hour_start``, ``avg_temp``) rows on a straight line
    between their neighbours, where these are at most ``longest_hours`` apart."""
    here = F.struct("hour_start", "avg_temp")
    rows = with_next(hours.select("sensor", "hour_start", "avg_temp"), ["sensor"],
                     F.struct("hour_start"), here, time_bucket(F.col("hour_start"), 24 * 7), "next")
    gap = F.floor(micros_between("hour_start", "next.v.hour_start") / F.lit(3_600_000_000))
    rows = rows.withColumn("gap", F.when(gap <= longest_hours, gap).otherwise(1)).withColumn(
        "step", F.explode(F.sequence(F.lit(0).cast("long"), F.col("gap") - 1)))
    rise = (F.col("next.v.avg_temp") - F.col("avg_temp")) * F.col("step") / F.col("gap")
    filled = F.col("step") > 0
    return rows.select(
        "sensor", ntz_from_micros(micros_since_epoch("hour_start") + F.col("step") * 3_600_000_000)
        .alias("hour_start"), F.when(filled, F.col("avg_temp") + rise).otherwise(
            F.col("avg_temp")).alias("avg_temp"), filled.alias("is_filled"))


def sensor_hourly_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular hourly temperatures per sensor: short gaps filled, long outages left open."""
    return fill_short_gaps(sensor_hourly_rollup(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str,
                        late_after_seconds: float = 3600.0) -> DataFrame:
    """Per event day: readings landed, those landing more than an hour after they were taken,
    and the largest delay in seconds."""
    df = with_event_time(readings(spark, data_dir)).where(F.col("event_time").isNotNull())
    delay = seconds_between(F.col("event_time"), F.col("received_at"))
    return (df.withColumn("__delay", delay)
            .groupBy(F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("__delay") > F.lit(late_after_seconds)).alias("late_readings"),
                 F.max("__delay").alias("max_delay_seconds")))


def landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing hour: rows landed, re-delivered files, repeated reading ids and NULL ids.

    Copies of a file are identical, so a file's copies all land in one hour; collapsing them is
    one aggregation on (hour, file). An id's first landing hour is the hour of its earliest
    received_at (files tied on that time land in the same hour), a hash aggregation whose
    partial results make a hot id cheap. Repeated ids per
    hour are the distinct files carrying an id minus the ids first seen in that hour, so no
    per-id window or join over the readings is needed."""
    df = readings(spark, data_dir).withColumn(
        "hour_start", hour_start("received_at"))
    files = (df.groupBy("hour_start", "file_name")
             .agg(F.count(F.lit(1)).alias("copies"), F.max(F.col("id").isNull()).alias("no_id")))
    per_hour = files.groupBy("hour_start").agg(
        F.sum("copies").alias("files"),
        F.sum(F.col("copies") - 1).alias("redelivered"),
        F.sum(F.when(F.col("no_id"), F.col("copies")).otherwise(0)).alias("null_ids"),
        F.count_if(~F.col("no_id")).alias("files_with_id"))
    first = (df.where(F.col("id").isNotNull()).groupBy("id")
             .agg(F.min("received_at").alias("first_at")))
    firsts = (first.groupBy(hour_start("first_at").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("first_ids")))
    joined = per_hour.join(firsts, "hour_start", "left")
    return joined.select(
        "hour_start", F.col("files").cast("bigint").alias("files"),
        F.col("redelivered").cast("bigint").alias("redelivered"),
        (F.col("files_with_id") - F.coalesce(F.col("first_ids"), F.lit(0)))
        .cast("bigint").alias("repeated_ids"),
        F.col("null_ids").cast("bigint").alias("null_ids"))


def sensor_daily_coverage(spark: SparkSession, data_dir: str,
                          first_day: dt.date = COVERAGE_FIRST_DAY,
                          last_day: dt.date = COVERAGE_LAST_DAY) -> DataFrame:
    """Zero-filled grid of readings and valid readings per registered sensor and event day.

    The grid is generated per registry row with ``sequence`` + ``explode`` (no cross join), and
    the readings are aggregated to (sensor, day) before the one join with it."""
    registry = read_table(spark, data_dir, "sensor_registry").select("sensor_id")
    days = F.sequence(F.lit(first_day), F.lit(last_day), F.expr("INTERVAL 1 DAY"))
    grid = registry.select("sensor_id", F.explode(days).alias("day"))
    df = with_event_time(readings(spark, data_dir)).withColumn("day", F.to_date("event_time"))
    counts = (df.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
              .groupBy("sensor_id", "day")
              .agg(F.count(F.lit(1)).alias("readings"),
                   F.count_if(valid_temperature()).alias("valid_readings")))
    return grid.join(counts, ["sensor_id", "day"], "left").select(
        "sensor_id", "day", F.coalesce(F.col("readings"), F.lit(0)).alias("readings"),
        F.coalesce(F.col("valid_readings"), F.lit(0)).alias("valid_readings"))


def sensor_anomaly_flags(spark: SparkSession, data_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Flag valid readings more than ``z_limit`` population standard deviations from their
    sensor's mean. Each landed file counts once: copies of a file are identical, so a hash
    ``distinct`` over the three needed columns removes them, and both the statistics and the
    flagged rows read that one de-duplicated relation. The per-sensor statistics are a small
    aggregate joined back to the readings, not a window that would put a hot sensor in one
    task."""
    kept = (valid_readings(readings(spark, data_dir))
            .select("file_name", "sensor_id", "temperature").distinct())
    stats = kept.groupBy("sensor_id").agg(F.avg("temperature").alias("__mean"),
                                          F.stddev_pop("temperature").alias("__sd"))
    z = F.when(F.col("__sd") != 0, (F.col("temperature") - F.col("__mean")) / F.col("__sd"))
    return (kept.join(stats, "sensor_id").withColumn("z", z)
            .select("file_name", "sensor_id", "temperature", "z",
                    F.coalesce(F.abs(F.col("z")) > F.lit(z_limit), F.lit(False))
                    .alias("is_anomaly")))


def temperature_histogram(spark: SparkSession, data_dir: str, low: float = TEMPERATURE_LOW,
                          high: float = TEMPERATURE_HIGH, bins: int = 15) -> DataFrame:
    """Readings per equal-width temperature bin, with underflow bin 0 and overflow bin n + 1."""
    t = F.col("temperature")
    df = readings(spark, data_dir).where(t.isNotNull() & ~F.isnan(t))
    return (df.groupBy(bucket(t, low, high, bins).cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n")))


def temperature_quantiles_approx(spark: SparkSession, data_dir: str,
                                 accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of valid temperatures per sensor, each an actual
    reading, with rank error at most n / ``accuracy``. The quantile sketches are built per
    task and merged, so a hot sensor is summarised without collecting its readings."""
    df = valid_readings(readings(spark, data_dir))
    t = F.col("temperature")
    return df.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(t, 0.5, accuracy).alias("p50"),
        F.percentile_approx(t, 0.95, accuracy).alias("p95"))


def legacy_readings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legacy logger export with typed event time and temperature."""
    legacy = read_table(spark, data_dir, "legacy_readings")
    return legacy.select("id", "sensor_id",
                         parse_day_first_minutes(F.col("timestamp")).alias("event_time"),
                         decimal_text_to_double(F.col("temperature")).alias("temperature"),
                         "humidity", "battery_pct")


def sensor_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensors and days that both loggers report: how many valid readings each has and how far
    their mean temperatures differ. Each feed is aggregated before the two meet."""
    old = union_tables({name: read_table(spark, data_dir, name)
                        for name in ("legacy_readings", "logger_handover")}, source_column=None)
    old = old.select("sensor_id", parse_day_first_minutes(F.col("timestamp")).alias("event_time"),
                     decimal_text_to_double(F.col("temperature")).alias("temperature"))

    def daily(df: DataFrame, feed: str) -> DataFrame:
        return (valid_readings(df).where(F.col("event_time").isNotNull())
                .groupBy(F.upper(F.trim("sensor_id")).alias("sensor"),
                         F.to_date("event_time").alias("day"))
                .agg(F.count(F.lit(1)).alias(f"{feed}_readings"),
                     F.avg("temperature").alias(f"{feed}_avg")))

    both = daily(old, "legacy").join(daily(with_event_time(readings(spark, data_dir)), "landed"),
                                     ["sensor", "day"])
    return both.select("sensor", "day", "legacy_readings", "landed_readings", "legacy_avg",
                       "landed_avg", (F.col("landed_avg") - F.col("legacy_avg"))
                       .alias("mean_difference"))


def readings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and legacy readings as one table by column name, tagged with their source table;
    legacy temperature text is parsed into a number first."""
    legacy = read_table(spark, data_dir, "legacy_readings").withColumn(
        "temperature", decimal_text_to_double(F.col("temperature")))
    return union_tables({"sensor_readings": readings(spark, data_dir),
                         "legacy_readings": legacy}, source_column="source_table")


def unpivot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of landed readings in long form: one row per reading and measure."""
    return unpivot(readings(spark, data_dir), cast_to="double",
                   exclude=["file_name", "id", "sensor_id"],
                   remove=["timestamp", "status", "received_at"],
                   field_name="field_name", value_name="value")


def sensor_site_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle distance in km from each registered sensor to its site (NULL when unknown).
    The site table is a small dimension; Spark broadcasts it when its measured size allows."""
    registry = read_table(spark, data_dir, "sensor_registry")
    sites = read_table(spark, data_dir, "sites").select(
        "site_code", F.col("latitude").alias("site_lat"), F.col("longitude").alias("site_lon"))
    joined = registry.join(sites, "site_code", "left")
    return joined.select("sensor_id", "site_code",
                         haversine_distance("latitude", "longitude", "site_lat", "site_lon",
                                            unit="km").alias("distance_km"))


def misplaced_sensors(spark: SparkSession, data_dir: str, limit_km: float = 1.0) -> DataFrame:
    """Registered sensors more than ``limit_km`` from their site."""
    return sensor_site_distance(spark, data_dir).where(F.col("distance_km") > F.lit(limit_km))


def rated_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings outside the rated temperature range of their sensor's model, both ends
    allowed: the range check with per-row bounds taken from the registry. Readings of unknown
    sensors are not judged. The registry is a small dimension joined by sensor id."""
    registry = read_table(spark, data_dir, "sensor_registry").select(
        "sensor_id", "model", "rated_min", "rated_max")
    joined = valid_readings(readings(spark, data_dir)).join(registry, "sensor_id")
    return range_check(joined, "temperature", F.col("rated_min"), F.col("rated_max")).select(
        "file_name", "sensor_id", "model", "temperature", "rated_min", "rated_max")


def readings_before_install(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sensors whose earliest parsed event time falls on a day before the day they
    were installed, with that first reading time and how many readings precede installation."""
    registry = read_table(spark, data_dir, "sensor_registry").select("sensor_id", "installed_on")
    events = (with_event_time(readings(spark, data_dir)).where(F.col("event_time").isNotNull())
              .select("sensor_id", "event_time"))
    early = (events.join(registry, "sensor_id")
             .where(F.to_date("event_time") < F.col("installed_on"))
             .groupBy("sensor_id", "installed_on")
             .agg(F.min("event_time").alias("first_event_time"),
                  F.count(F.lit(1)).alias("early_readings")))
    return early


def firmware_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sensors per firmware update host (lower case) and build, both cut from the
    update URL as text. The build parameter is matched exactly after '?' or '&', so a
    look-alike such as 'xbuild=' is not taken for it; a missing or empty build is NULL."""
    registry = read_table(spark, data_dir, "sensor_registry")
    url = F.col("firmware_url")
    return (registry.groupBy(F.lower(url_host(url)).alias("firmware_host"),
                             url_parameter(url, "build", exact=True).alias("build"))
            .agg(F.count(F.lit(1)).alias("sensors")))
