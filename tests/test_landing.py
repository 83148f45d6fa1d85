"""Landing statistics on crafted readings against a plain-Python statement of the rule."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from millrace.plans import sensors
from millrace.plans.readings import READING_SCHEMA
from millrace.plans.sensors import run_readings_quarantine, run_sensor_metrics_job
from millrace.sources.files import json_export
from millrace.sources.tables import Layers


def brute_force(rows):
    ordered = sorted(rows, key=lambda r: (r[7], r[0]))
    seen_files, seen_ids, out = set(), {}, {}
    for row in ordered:
        file_name, rid, received = row[0], row[1], row[7]
        hour = received.replace(minute=0, second=0, microsecond=0)
        files, redelivered, repeated, nulls = out.get(hour, (0, 0, 0, 0))
        files += 1
        if file_name in seen_files:
            redelivered += 1
        elif rid is not None and any(f != file_name for f in seen_ids.get(rid, ())):
            repeated += 1
        if rid is None:
            nulls += 1
        seen_files.add(file_name)
        if rid is not None:
            seen_ids.setdefault(rid, set()).add(file_name)
        out[hour] = (files, redelivered, repeated, nulls)
    return out


def test_landing_summary_matches_the_rule(spark, scratch):
    rng = random.Random(4)
    base = dt.datetime(2025, 3, 1, 10, 0)
    rows = []
    for i in range(120):
        received = base + dt.timedelta(minutes=rng.randint(0, 300), microseconds=rng.randint(0, 9))
        rid = None if rng.random() < 0.15 else f"id{rng.randint(0, 70)}"
        row = (f"log_{i:04d}.json", rid, "S1", "2025-03-01T10:00:00", 20.0, 14.5, "OPERATIONAL",
               received)
        rows.append(row)
        if rng.random() < 0.2:
            # the same file delivered again, identical
            rows.append(row)
    spark.createDataFrame(rows, READING_SCHEMA).write.parquet(f"{scratch}/sensor_readings.parquet")
    got = {r["hour_start"]: (r["files"], r["redelivered"], r["repeated_ids"], r["null_ids"])
           for r in sensors.landing_summary(spark, scratch).collect()}
    assert got == brute_force(rows)


def test_jobs_with_nothing_valid_or_nothing_rejected_return_no_rows(spark, scratch):
    """A load without a valid reading, and one whose readings are all clean."""
    row = {"file_name": "log_1.json", "id": "1", "sensor_id": "S1", "timestamp": "2025-03-01T10:00:00",
           "temperature": 999.9, "pressure": 14.4, "status": "OPERATIONAL",
           "received_at": dt.datetime(2025, 3, 1, 10)}
    df = spark.createDataFrame([row], READING_SCHEMA)
    json_export(df, f"{scratch}/landing")
    assert run_sensor_metrics_job(spark, f"{scratch}/landing", f"{scratch}/gold").count() == 0
    df.withColumn("temperature", F.lit(20.0)).write.parquet(f"{scratch}/sensor_readings.parquet")
    spark.createDataFrame([("S1",)], "sensor_id string").write.parquet(
        f"{scratch}/sensor_registry.parquet")
    layers = Layers(spark, f"{scratch}/lake")
    assert run_readings_quarantine(spark, scratch, layers).count() == 0
    assert layers.read("silver", "readings").count() == 1
