"""Structured Streaming forms of the jobs: landing folders in, checkpointed state, exactly-once
tables out."""

from .sensors import (open_windows, sensor_windows_so_far, start_readings_dedup_stream,
                      start_sensor_metrics_stream, start_sensor_window_stream)
from .sinks import overwrite_table, upsert_partitions
from .sources import landing_stream
from .workouts import WORKOUT_SCHEMA, start_workout_daily_stream

__all__ = [
    "WORKOUT_SCHEMA", "landing_stream", "open_windows", "overwrite_table",
    "sensor_windows_so_far", "start_readings_dedup_stream", "start_sensor_metrics_stream",
    "start_sensor_window_stream", "start_workout_daily_stream", "upsert_partitions",
]
