"""Micro-batch sinks for ``foreachBatch``: idempotent overwrite and partition-scoped upsert.

Both are safe to re-run for the same batch after a failure, which ``foreachBatch`` requires for
exactly-once results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def overwrite_table(batch: DataFrame, path: str) -> None:
    """Replace the table with the batch (for complete-mode results of bounded size)."""
    batch.write.mode("overwrite").parquet(path)


def _exists(batch: DataFrame, path: str) -> bool:
    try:
        batch.sparkSession.read.parquet(path).schema
        return True
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err) or \
                "does not exist" in str(err):
            return False
        raise


def upsert_partitions(batch: DataFrame, path: str, keys: Sequence[str], partition_column: str) -> None:
    """Upsert changed rows by ``keys`` into a table partitioned by ``partition_column``.

    Only partitions the batch touches are rewritten: their new content (old rows whose key did
    not change, plus the changed rows) is checkpointed to cut the read of the old files, then
    written with dynamic partition overwrite. Keys match NULL-safely. Re-running a batch gives
    the same table."""
    batch = batch.persist()  # used three times below; its state must be computed once
    try:
        _upsert(batch, path, keys, partition_column)
    finally:
        batch.unpersist()


def _upsert(batch: DataFrame, path: str, keys: Sequence[str], partition_column: str) -> None:
    spark = batch.sparkSession
    if not _exists(batch, path):
        batch.write.mode("overwrite").partitionBy(partition_column).parquet(path)
        return
    touched = batch.select(partition_column).distinct()
    old = spark.read.parquet(path).join(touched, partition_column, "left_semi")
    cond = None
    for k in keys:
        eq = old[k].eqNullSafe(batch[k])
        cond = eq if cond is None else cond & eq
    kept = old.join(batch, cond, "left_anti")
    merged = kept.unionByName(batch.select(*old.columns)).checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_column).parquet(path))
