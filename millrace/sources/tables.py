"""Reading the lab's data set (one Parquet file per table in a folder) and path-based layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The lab's own raw tables.
LAB_TABLES = ("sensor_readings", "legacy_readings", "sites", "sensor_registry", "machines",
              "maintenance_log", "workout_sets", "members", "logger_handover")
# Other tables that may sit beside them in the same data-set folder.
SHARED_TABLES = ("region", "nation", "customer", "supplier", "part", "orders", "lineitem",
                 "events", "documents", "embeddings", "pages", "benchmark", "labels",
                 "conversations")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data-set folder. Parquet keeps the scan columnar: Catalyst prunes columns
    and pushes filters into it."""
    return spark.read.parquet(table_path(data_dir, name))


def register_tables(spark: SparkSession, data_dir: str,
                    names: tuple[str, ...] | list[str] | None = None) -> list[str]:
    """Expose a data-set folder's tables in the session catalog as views named after them.

    Only metadata is registered; no data is read. Tables missing from the folder are skipped, and
    a view of that name from another folder is dropped."""
    registered = []
    for name in names or LAB_TABLES + SHARED_TABLES:
        try:
            df = read_table(spark, data_dir, name)
        except Exception as err:  # a table absent from this folder
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                spark.catalog.dropTempView(name)
                continue
            raise
        df.createOrReplaceTempView(name)
        registered.append(name)
    return registered


class Layers:
    """Path-based bronze / silver / gold tables under one root folder.

    A table is a Parquet folder at ``<root>/<layer>/<name>``; nothing but the path is needed to
    find it again, so any job or session can read what another wrote."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def overwrite(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Fully rebuild a table. Not atomic: readers during the write may see it missing."""
        df.write.mode("overwrite").parquet(self.path(layer, name))
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        df.write.mode("append").parquet(self.path(layer, name))
