"""Streaming sensor jobs: running metrics, hourly event-time windows and id de-duplication.

Each job reads a landing folder as a stream, keeps its progress and state in a checkpoint and
writes exactly once: a restart resumes from the checkpoint without losing or recounting rows."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..plans.readings import (READING_SCHEMA, sensor_metrics, valid_readings, valid_temperature,
                              with_event_time)
from ..functions.temporal import shift
from .sinks import overwrite_table
from .sources import (arrival_clock, landing_stream, micros_since_epoch, ntz_from_micros,
                      start_query)

# The per-group state functions below run in Python workers; shipping this module's code with
# them means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US
NEVER = -(2 ** 62)
# How far behind the newest arrival a file may still be picked up. Spark drops older rows before
# they reach the state, so this is generous; it costs state kept longer, not accuracy.
ARRIVAL_DISORDER = "2 days"
# Keys share this many pieces of state, so a batch costs one Python call per piece and not one per
# key. A checkpoint is bound to the number it was started with.
STATE_BUCKETS = 1024


def _bucket(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(STATE_BUCKETS))


# --- running per-sensor metrics ----------------------------------------------------------

def start_sensor_metrics_stream(spark: SparkSession, landing_dir: str, metrics_path: str,
                                checkpoint: str, files_per_batch: int | None = None,
                                available_now: bool = True,
                                processing_time: str | None = None,
                                state_partitions: int | None = None) -> StreamingQuery:
    """Keep per-sensor metrics of valid readings current after each micro-batch.

    The aggregation state (sum, count, max per sensor) lives in the checkpointed state store;
    every batch writes the complete, bounded per-sensor table over the metrics table."""
    raw = landing_stream(spark, landing_dir, READING_SCHEMA, "json", files_per_batch,
                         landing_metadata=True)
    metrics = sensor_metrics(valid_readings(raw))
    writer = (metrics.writeStream.outputMode("complete")
              .foreachBatch(lambda batch, _id: overwrite_table(batch, metrics_path)))
    return start_query(spark, writer, checkpoint, available_now, processing_time, state_partitions)


# --- hourly windows by event time --------------------------------------------------------

WINDOW_STATE = "sensor_id array<string>, window_us array<long>, n array<long>, " \
               "total array<double>, peak array<double>"
WINDOW_ROWS = "sensor_id string, window_us long, readings long, avg_temp double, max_temp double"
_WINDOW = ["sensor_id", "window_us", "n", "total", "peak"]


def _hourly_window_state(lateness_us: int):
    """Per bucket: count, sum and maximum of its open (sensor, hour) windows. A window is finished
    once the arrival clock passes its end plus the allowed lateness; it is then emitted once and
    forgotten."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        parts = [pd.DataFrame(dict(zip(_WINDOW, state.get)))] if state.exists else []
        if not state.hasTimedOut:
            for pdf in batches:
                temperature = pdf["temperature"]
                parts.append(pd.DataFrame({"sensor_id": pdf["sensor_id"],
                                           "window_us": pdf["window_us"], "n": 1,
                                           "total": temperature, "peak": temperature}))
        windows = pd.concat(parts, ignore_index=True).groupby(
            ["sensor_id", "window_us"], sort=False, dropna=False).agg(
            {"n": "sum", "total": "sum", "peak": "max"}).reset_index()
        deadline_ms = (windows["window_us"] + HOUR_US + lateness_us) // 1000
        finished = deadline_ms <= state.getCurrentWatermarkMs()
        still_open = windows[~finished]
        if len(still_open):
            sensors = [None if pd.isna(s) else s for s in still_open["sensor_id"]]
            state.update((sensors, *(still_open[c].tolist() for c in _WINDOW[1:])))
            state.setTimeoutTimestamp(int(deadline_ms[~finished].min()))
        elif state.exists:
            state.remove()
        done = windows[finished]
        if len(done):
            yield pd.DataFrame({"sensor_id": done["sensor_id"], "window_us": done["window_us"],
                                "readings": done["n"], "avg_temp": done["total"] / done["n"],
                                "max_temp": done["peak"]})

    return update


def accepted_window_readings(raw: DataFrame, lateness_us: int = 2 * HOUR_US) -> DataFrame:
    """Readings that count towards a window: a parsed event time, a valid temperature and an
    arrival no more than ``lateness_us`` after the event. Adds the hour and arrival clock."""
    df = with_event_time(raw)
    event_us = micros_since_epoch(F.col("event_time"))
    arrival_us = micros_since_epoch(F.col("received_at"))
    kept = df.where(F.col("event_time").isNotNull() & valid_temperature()
                    & (arrival_us - event_us <= F.lit(lateness_us)))
    return kept.select("sensor_id", "temperature",
                       (F.floor(event_us / HOUR_US) * HOUR_US).cast("long").alias("window_us"),
                       arrival_clock(F.col("received_at")).alias("arrival"))


def _window_table(rows: DataFrame) -> DataFrame:
    start = ntz_from_micros(F.col("window_us"))
    return rows.select("sensor_id", start.alias("window_start"),
                       shift(start, "hour", 1).alias("window_end"),
                       "readings", "avg_temp", "max_temp")


def start_sensor_window_stream(spark: SparkSession, landing_dir: str, windows_path: str,
                               checkpoint: str, lateness_us: int = 2 * HOUR_US,
                               files_per_batch: int | None = None, available_now: bool = True,
                               processing_time: str | None = None,
                               state_partitions: int | None = None,
                               arrival_disorder: str = ARRIVAL_DISORDER) -> StreamingQuery:
    """Hourly event-time windows per sensor; rows landing more than ``lateness_us`` after their
    event time are dropped. The watermark follows the arrival clock, so a device whose clock runs
    ahead cannot make the job drop others' rows; files may be picked up out of order by as much as
    ``arrival_disorder`` (see ``require_all_rows``). Each finished window is appended to the windows table exactly once."""
    raw = landing_stream(spark, landing_dir, READING_SCHEMA, "json", files_per_batch,
                         landing_metadata=True)
    accepted = accepted_window_readings(raw, lateness_us).withWatermark("arrival", arrival_disorder)
    windows = accepted.withColumn("bucket", _bucket("sensor_id", "window_us")).groupBy(
        "bucket").applyInPandasWithState(
        _hourly_window_state(lateness_us), WINDOW_ROWS, WINDOW_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    writer = (_window_table(windows).writeStream.outputMode("append").format("parquet")
              .option("path", windows_path))
    return start_query(spark, writer, checkpoint, available_now, processing_time, state_partitions)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held in the stream's state (not yet finished by the arrival clock), read
    from the checkpoint with Spark's state data source."""
    state = spark.read.format("statestore").load(checkpoint)
    rows = state.select("value.groupState.*").select(F.inline(F.arrays_zip(*_WINDOW))).select(
        "sensor_id", "window_us", F.col("n").alias("readings"),
        (F.col("total") / F.col("n")).alias("avg_temp"), F.col("peak").alias("max_temp"))
    return _window_table(rows)


def sensor_windows_so_far(spark: SparkSession, windows_path: str, checkpoint: str) -> DataFrame:
    """Finished windows from the table plus the open ones from state: every window with a
    counted reading up to the last processed batch."""
    finished = spark.read.parquet(windows_path)
    return finished.unionByName(open_windows(spark, checkpoint))


# --- de-duplication by reading id --------------------------------------------------------

DEDUP_STATE = "id array<string>, last_us array<long>"
DEDUP_ROWS = "file_name string, id string, sensor_id string, received_us long"


_DEDUP_OUT = ["file_name", "id", "sensor_id", "received_us"]


def _dedup_state(forget_after_us: int):
    """Per bucket: its ids and the arrival time of each one's latest row. A row is emitted unless
    the id's previous row arrived at most ``forget_after_us`` earlier. When rows come, ids are
    forgotten that the arrival clock has left that far behind; a bucket without new rows goes as a
    whole once its newest id is that old."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        ids, last = state.get if state.exists else ([], [])
        seen = pd.Series(last, index=pd.Index(ids, dtype=object), dtype="int64")
        rows = pd.concat(list(batches), ignore_index=True).sort_values(
            ["id", "received_us", "file_name"], kind="mergesort", ignore_index=True)
        first = ~rows["id"].duplicated()
        # Arrival times are ordered within an id, but what is remembered may be newer than they are
        known = seen.reindex(rows["id"]).fillna(NEVER).astype("int64").to_numpy()
        before = rows["received_us"].shift(fill_value=NEVER).mask(first, NEVER).clip(lower=known)
        out = rows.loc[(before == NEVER) | (rows["received_us"] - before > forget_after_us),
                       _DEDUP_OUT]
        newest = rows.groupby("id", sort=False)["received_us"].max()
        seen = pd.concat([seen, newest]).groupby(level=0, sort=False).max()
        seen = seen[(seen + forget_after_us) // 1000 + 1 > state.getCurrentWatermarkMs()]
        if len(seen):
            state.update((seen.index.tolist(), seen.tolist()))
            state.setTimeoutTimestamp((int(seen.max()) + forget_after_us) // 1000 + 1)
        elif state.exists:
            state.remove()
        if len(out):
            yield out

    return update


def start_readings_dedup_stream(spark: SparkSession, landing_dir: str, silver_path: str,
                                checkpoint: str, forget_after_us: int = DAY_US,
                                files_per_batch: int | None = None, available_now: bool = True,
                                processing_time: str | None = None,
                                state_partitions: int | None = None,
                                arrival_disorder: str = ARRIVAL_DISORDER) -> StreamingQuery:
    """Append each landed reading to the silver table unless its id was seen within the last
    day of arrival time; rows without id are dropped. Seen ids are kept in checkpointed state
    for a day of arrival time and the ``arrival_disorder`` that files may have."""
    raw = landing_stream(spark, landing_dir, READING_SCHEMA, "json", files_per_batch,
                         landing_metadata=True)
    rows = (raw.where(F.col("id").isNotNull())
            .select("file_name", "id", "sensor_id",
                    micros_since_epoch(F.col("received_at")).alias("received_us"),
                    arrival_clock(F.col("received_at")).alias("arrival"))
            .withWatermark("arrival", arrival_disorder))
    emitted = rows.withColumn("bucket", _bucket("id")).groupBy("bucket").applyInPandasWithState(
        _dedup_state(forget_after_us), DEDUP_ROWS, DEDUP_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    table = emitted.select("file_name", "id", "sensor_id",
                           ntz_from_micros(F.col("received_us")).alias("received_at"))
    writer = table.writeStream.outputMode("append").format("parquet").option("path", silver_path)
    return start_query(spark, writer, checkpoint, available_now, processing_time, state_partitions)
