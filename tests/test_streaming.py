"""Streaming jobs on crafted landed rows, stopped and restarted part way, against brute force."""

from __future__ import annotations

import datetime as dt

import pytest

from millrace.plans.readings import READING_SCHEMA
from millrace.plans.workouts import daily_performance, stage_workouts
from millrace.sources.files import json_export
from millrace.streaming.sources import require_all_rows
from millrace.streaming import (WORKOUT_SCHEMA, sensor_windows_so_far, start_readings_dedup_stream,
                                start_sensor_metrics_stream, start_sensor_window_stream,
                                start_workout_daily_stream)

T0 = dt.datetime(2025, 3, 1, 0, 0)


def reading(file_name, rid, sensor, event, temp, received):
    return (file_name, rid, sensor, event, temp, 14.5, "OPERATIONAL", received)


def land_and_run(spark, scratch, schema, batches, start, restart_after=1, **options):
    """Land each batch as one file; run the job after ``restart_after`` batches, stop, land the
    rest and run again from the same checkpoint."""
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    for i, rows in enumerate(batches):
        json_export(spark.createDataFrame(rows, schema).coalesce(1), landing, mode="append")
        if i + 1 == restart_after:
            start(spark, landing, out, checkpoint, **options).awaitTermination()
    query = start(spark, landing, out, checkpoint, **options)
    query.awaitTermination()
    require_all_rows(query)
    return out, checkpoint


def test_dedup_stream_forgets_after_a_day(spark, scratch):
    h = dt.timedelta(hours=1)
    rows = [reading("f1", "A", "S1", "x", 20.0, T0), reading("f2", "A", "S1", "x", 20.0, T0 + 20 * h),
            reading("f5", "B", "S2", "x", 20.0, T0 + 1 * h), reading("f5", "B", "S2", "x", 20.0, T0 + 1 * h),
            reading("f6", "C", "S3", "x", 20.0, T0 + 2 * h), reading("f0", None, "S3", "x", 20.0, T0 + 3 * h),
            reading("f3", "A", "S1", "x", 20.0, T0 + 40 * h),
            reading("f7", "C", "S3", "x", 20.0, T0 + 26 * h + dt.timedelta(seconds=1)),
            reading("f8", "C", "S3", "x", 20.0, T0 + 50 * h + dt.timedelta(seconds=1)),
            reading("f4", "A", "S1", "x", 20.0, T0 + 70 * h)]
    rows.sort(key=lambda r: (r[7], r[0]))
    batches = [[r for r in rows if r[7] < T0 + 10 * h],
               [r for r in rows if T0 + 10 * h <= r[7] < T0 + 30 * h],
               [r for r in rows if r[7] >= T0 + 30 * h]]
    out, _ = land_and_run(spark, scratch, READING_SCHEMA, batches, start_readings_dedup_stream)
    emitted = sorted(r["file_name"] for r in spark.read.parquet(out).collect())
    expected, last = [], {}
    for r in rows:
        if r[1] is None:
            continue
        if r[1] not in last or r[7] - last[r[1]] > dt.timedelta(hours=24):
            expected.append(r[0])
        last[r[1]] = r[7]
    assert emitted == sorted(expected) == ["f1", "f4", "f5", "f6", "f7"]


def test_window_stream_drops_late_rows_and_keeps_open_windows(spark, scratch):
    day = dt.datetime(2025, 3, 1)

    def at(hh, mm):
        return day + dt.timedelta(hours=hh, minutes=mm)

    rows = [reading("a", "1", "S1", "2025-03-01T10:10:00", 10.0, at(10, 11)),
            reading("b", "2", "S1", "2025-03-01T10:20:00", 99.0, at(13, 0)),
            reading("c", "3", "S1", "2025-03-01T10:30:00Z", 30.0, at(10, 25)),
            reading("d", "4", "S1", "2025-03-01 11:05:00", 40.0, at(11, 6)),
            reading("e", "5", "S1", "2025-03-01T11:06:00", float("nan"), at(11, 7)),
            reading("f", "6", "S1", "N/A", 20.0, at(11, 8)),
            reading("g", "7", "S2", "2025-03-01T09:00:00", 5.0, at(9, 0)),
            reading("h", "8", "S2", "2025-03-01T15:59:59", 7.0, at(16, 0))]
    rows.sort(key=lambda r: r[7])
    batches = [[r for r in rows if r[7] < day + dt.timedelta(hours=11)],
               [r for r in rows if day + dt.timedelta(hours=11) <= r[7] < day + dt.timedelta(hours=14)],
               [r for r in rows if r[7] >= day + dt.timedelta(hours=14)]]
    out, checkpoint = land_and_run(spark, scratch, READING_SCHEMA, batches,
                                   start_sensor_window_stream, restart_after=2,
                               arrival_disorder="1 minute")
    got = {(r["sensor_id"], r["window_start"].hour): (r["readings"], r["avg_temp"], r["max_temp"])
           for r in sensor_windows_so_far(spark, out, checkpoint).collect()}
    assert got == {("S1", 10): (2, 20.0, 30.0), ("S1", 11): (1, 40.0, 40.0),
                   ("S2", 9): (1, 5.0, 5.0), ("S2", 15): (1, 7.0, 7.0)}
    finished = {(r["sensor_id"], r["window_start"].hour) for r in spark.read.parquet(out).collect()}
    assert ("S2", 15) not in finished and ("S1", 10) in finished


def test_files_hours_out_of_order_are_counted_across_a_restart(spark, scratch):
    late = [reading(f"f{i}", str(i), "S1", f"2025-03-01T{h:02}:30:00", 20.0,
                    dt.datetime(2025, 3, 1, h, 31)) for i, h in enumerate((20, 21, 9, 22, 8))]
    batches = [late[:2], late[2:3], late[3:]]
    out, checkpoint = land_and_run(spark, f"{scratch}/w", READING_SCHEMA, batches,
                                   start_sensor_window_stream, files_per_batch=1)
    windows = sensor_windows_so_far(spark, out, checkpoint).collect()
    assert sorted(r["window_start"].hour for r in windows) == [8, 9, 20, 21, 22]
    out, _ = land_and_run(spark, f"{scratch}/d", READING_SCHEMA, batches,
                          start_readings_dedup_stream, files_per_batch=1)
    assert spark.read.parquet(out).count() == 5


def test_dropped_rows_are_an_error(spark, scratch):
    rows = [reading(str(h), str(h), "S1", "x", 20.0, T0 + dt.timedelta(hours=h)) for h in (90, 99, 1)]
    with pytest.raises(RuntimeError, match="1 rows came later"):
        land_and_run(spark, scratch, READING_SCHEMA, [[r] for r in rows],
                     start_readings_dedup_stream, restart_after=2, files_per_batch=1,
                     arrival_disorder="1 minute")


def test_ids_of_the_dedup_stream_share_pieces_of_state(spark, scratch):
    rows = [reading(str(i), str(i), "S1", "x", 20.0, T0) for i in range(3000)]
    out, checkpoint = land_and_run(spark, scratch, READING_SCHEMA, [rows, rows[:10]],
                                   start_readings_dedup_stream)
    assert spark.read.parquet(out).count() == 3000
    assert spark.read.format("statestore").load(checkpoint).count() < 1500


def test_windows_share_pieces_of_state(spark, scratch):
    rows = [reading(str(i), str(i), f"S{i}", "2025-03-01T00:10:00", 20.0, T0) for i in range(3000)]
    out, checkpoint = land_and_run(spark, scratch, READING_SCHEMA, [rows, rows[:10]],
                                   start_sensor_window_stream)
    found = sensor_windows_so_far(spark, out, checkpoint)
    assert sorted(r["readings"] for r in found.collect()) == [1] * 2990 + [2] * 10
    assert spark.read.format("statestore").load(checkpoint).count() < 1500


def test_metrics_stream_counts_each_row_once(spark, scratch):
    rows = [reading(f"f{i}", None if i == 3 else str(i), "S1" if i % 2 else "s1 ", "x",
                    float(i) if i != 4 else 999.9, T0 + dt.timedelta(minutes=i)) for i in range(8)]
    batches = [rows[:3], rows[3:5], rows[5:]]
    out, _ = land_and_run(spark, scratch, READING_SCHEMA, batches, start_sensor_metrics_stream,
                          restart_after=2)
    got = {r["sensor_id"]: (r["avg_temp"], r["max_temp"], r["reading_count"])
           for r in spark.read.parquet(out).collect()}
    assert got == {"S1": (4.0, 7.0, 3), "s1 ": (8 / 3, 6.0, 3)}


def test_workout_stream_updates_a_reported_day(spark, scratch):
    d = dt.datetime(2025, 3, 3, 9)
    rows = [(1, 1, "Leg Press", 100.0, 10, 8, d), (1, 1, "Leg Press", 102.5, 8, 9, d + dt.timedelta(hours=1)),
            (2, 2, None, 50.0, None, None, d), (None, 1, "Leg Press", 10.0, 5, 7, d),
            (1, 1, "Leg Press", 100.0, 10, 8, d + dt.timedelta(days=1)),
            (1, 1, "Leg Press", 60.0, 37, 10, d + dt.timedelta(hours=2))]
    batches = [rows[:4], rows[4:5], rows[5:]]
    out, _ = land_and_run(spark, scratch, WORKOUT_SCHEMA, batches, start_workout_daily_stream)
    cols = ["user_id", "machine_name", "day", "volume", "best_1rm", "avg_rpe", "set_count"]
    got = sorted(map(tuple, spark.read.parquet(out).select(*cols).collect()), key=repr)
    batch = daily_performance(stage_workouts(spark.createDataFrame(rows, WORKOUT_SCHEMA)))
    assert got == sorted(map(tuple, batch.select(*cols).collect()), key=repr)
    assert len(got) == 3
