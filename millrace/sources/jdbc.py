"""Database tables over JDBC: partitioned reads, appends and definition-keeping overwrites."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a whole table. With a numeric ``partition_column`` and bounds, the read is split into
    ``num_partitions`` range queries that run in parallel instead of one connection."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def _writer(df: DataFrame, url: str, table: str, properties: Mapping[str, str]):
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        writer = writer.option(key, value)
    return writer


def jdbc_append(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Append the rows; running it again appends another full copy."""
    _writer(df, url, table, properties).mode("append").save()


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: Mapping[str, str]) -> None:
    """Replace the rows but keep the table's definition (TRUNCATE instead of DROP/CREATE)."""
    _writer(df, url, table, properties).option("truncate", "true").mode("overwrite").save()
