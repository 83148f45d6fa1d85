"""A table kept as a log of batches: loads only add files, and every version stays readable.

A batch's rows are written to a folder of their own; then one small file in ``versions`` names them.
That file appears whole or not at all, so readers find the last complete version also while a load
runs or after one has failed. One job at a time may write.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

_ENTRY = "version long, batch string, folder string"


class VersionedTable:
    """Versions 1, 2, ... of a table under one root folder, each with one batch more."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> DataFrame:
        """One row per load (version, batch, folder); compactions have no batch."""
        try:
            return self.spark.read.schema(_ENTRY).parquet(f"{self.root}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _ENTRY)

    def _publish(self, entries: list[tuple]) -> None:
        self.spark.createDataFrame(entries, _ENTRY).coalesce(1).write.mode("append").parquet(
            f"{self.root}/versions")

    def load(self, rows: DataFrame, batch: str) -> list[int]:
        """Add each batch, told apart by the column ``batch``, as the next version, in order.

        Batches that the table has already are left alone. Files of earlier batches are not
        touched. Returns the new versions."""
        known = self.versions().collect()
        name = F.coalesce(F.col(batch).cast("string"), F.lit(""))
        found = {r[0] for r in rows.select(name).distinct().collect()}
        new = sorted(found - {entry["batch"] for entry in known})
        if not new:
            return []
        first = max((entry["version"] for entry in known), default=0) + 1
        number = F.create_map(*[F.lit(x) for i, value in enumerate(new, first) for x in (value, i)])
        folder = f"rows/{uuid.uuid4().hex}"
        rows.withColumn("version", number[name]).where(F.col("version").isNotNull()) \
            .write.partitionBy("version").parquet(f"{self.root}/{folder}")
        self._publish([(i, value, f"{folder}/version={i}") for i, value in enumerate(new, first)])
        return [*range(first, first + len(new))]

    def _folders(self, entries: list[Row], version: int) -> list[str]:
        """A version's rows: the last compaction up to it and the batches loaded since."""
        past = [entry for entry in entries if entry["version"] <= version]
        whole = max((e for e in past if e["batch"] is None), key=lambda e: e["version"],
                    default=Row(version=0, folder=None))
        return [e["folder"] for e in past if e["batch"] is not None
                and e["version"] > whole["version"]] + [whole["folder"]] * bool(whole["version"])

    def read(self, version: int | None = None) -> DataFrame:
        """All rows loaded up to a version, by default the last one."""
        entries = self.versions().collect()
        last = max((entry["version"] for entry in entries), default=0)
        version = last if version is None else version
        if not 1 <= version <= last:
            raise ValueError(f"{self.root} has versions 1 to {last}, not {version}")
        folders = self._folders(entries, version)
        return self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in folders])

    def compact(self) -> None:
        """Write the last version's rows again as few files of a good size. The old files stay, so
        all versions keep their rows; later reads take the new ones."""
        entries = self.versions().collect()
        last = max((entry["version"] for entry in entries), default=0)
        if len(self._folders(entries, last)) < 2:
            return
        folder = f"rows/{uuid.uuid4().hex}"
        self.read(last).hint("rebalance").write.parquet(f"{self.root}/{folder}")
        self._publish([(last, None, folder)])
