"""Streaming sources: a landing folder read as a stream with a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.temporal import micros_since_epoch, ntz_from_micros
from ..sources.files import with_landing_metadata

__all__ = ["arrival_clock", "landing_stream", "micros_since_epoch", "ntz_from_micros",
           "require_all_rows", "start_query"]


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType | str,
                   fmt: str = "json", files_per_batch: int | None = None,
                   landing_metadata: bool = False) -> DataFrame:
    """Read a landing folder as a stream. New files are picked up in arrival order; the declared
    schema avoids inference, and ``files_per_batch`` bounds each micro-batch. With
    ``landing_metadata`` a record without ``file_name`` / ``received_at`` takes them from its
    file."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(landing_dir)
    return with_landing_metadata(stream) if landing_metadata else stream


def arrival_clock(ts: Column) -> Column:
    """An instant whose epoch value equals the wall-clock value of ``ts``: a watermark column that
    does not depend on the session time zone."""
    return F.timestamp_micros(micros_since_epoch(ts))


def start_query(spark: SparkSession, writer, checkpoint: str, available_now: bool = True,
                processing_time: str | None = None, state_partitions: int | None = None):
    """Start a streaming write with its checkpoint and trigger.

    ``state_partitions`` sets how many partitions the query's shuffles and state use. Spark
    fixes that number in the checkpoint when the query first starts, so it is applied only while
    the query starts and the session's own setting is restored afterwards."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    if state_partitions is None:
        return writer.start()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def require_all_rows(query) -> None:
    """Raise an error when a stateful stream has dropped rows that arrived behind its watermark,
    as far as its recent progress tells."""
    dropped = sum(state.get("numRowsDroppedByWatermark", 0) for batch in query.recentProgress
                  for state in batch["stateOperators"])
    if dropped:
        raise RuntimeError(f"{dropped} rows came later than the stream's arrival disorder allows")
