"""Streaming workout job: the gold daily performance table kept up to date as sets arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from ..plans.workouts import daily_performance, stage_workouts
from .sinks import upsert_partitions
from .sources import landing_stream, start_query

# Declared schema of a landed workout set.
WORKOUT_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("machine_id", LongType()),
    StructField("machine_name", StringType()),
    StructField("weight_kg", DoubleType()),
    StructField("reps", LongType()),
    StructField("rpe", LongType()),
    StructField("timestamp", TimestampNTZType()),
])
PERFORMANCE_KEYS = ("user_id", "machine_name", "day")


def start_workout_daily_stream(spark: SparkSession, landing_dir: str, gold_path: str,
                               checkpoint: str, files_per_batch: int | None = None,
                               available_now: bool = True,
                               processing_time: str | None = None,
                               state_partitions: int | None = None) -> StreamingQuery:
    """Stage landed sets and keep the daily performance aggregates in checkpointed state; after
    each batch the changed (user, machine name, day) rows are upserted into the gold table,
    rewriting only the days they touch. A late set for a day already reported updates it."""
    raw = landing_stream(spark, landing_dir, WORKOUT_SCHEMA, "json", files_per_batch)
    daily = daily_performance(stage_workouts(raw))
    writer = (daily.writeStream.outputMode("update")
              .foreachBatch(lambda batch, _id: upsert_partitions(batch, gold_path,
                                                                 PERFORMANCE_KEYS, "day")))
    return start_query(spark, writer, checkpoint, available_now, processing_time, state_partitions)
