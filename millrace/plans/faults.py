"""Sensor faults: unbroken episodes of bad readings, and a fault classifier for landed readings,
trained on the device status with Spark ML.

Training and scoring are distributed: tree statistics are aggregated across partitions, and
scoring is a per-row transform. Only the fitted model (a few kilobytes) reaches the driver."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordered import sort_key, time_bucket, with_running_max_before
from ..session import work_dir
from ..sources.tables import read_table
from .readings import FAULT_STATUS, OK_STATUS, TEMPERATURE_HIGH, TEMPERATURE_LOW, latest_per_id, \
    normalised_status, valid_temperature, with_event_time

FEATURES = ("temp_missing", "temp_nan", "temp_value", "temp_out_of_range", "pressure_missing",
            "pressure_value")


def fault_label() -> F.Column:
    """1.0 for a reported fault, 0.0 for an operational reading, NULL when unlabelled."""
    s = normalised_status()
    return (F.when(s == F.lit(FAULT_STATUS), F.lit(1.0))
            .when(s == F.lit(OK_STATUS), F.lit(0.0)))


def fault_features(df: DataFrame) -> DataFrame:
    """Numeric features; missing and NaN values become indicator columns, not errors."""
    t, p = F.col("temperature"), F.col("pressure")
    t_nan = F.coalesce(F.isnan(t), F.lit(False))
    usable = t.isNotNull() & ~t_nan
    return df.withColumns({
        "temp_missing": t.isNull().cast("double"),
        "temp_nan": t_nan.cast("double"),
        "temp_value": F.when(usable, t).otherwise(F.lit(0.0)),
        "temp_out_of_range": F.when(
            usable & ((t < F.lit(TEMPERATURE_LOW)) | (t > F.lit(TEMPERATURE_HIGH))), 1.0
        ).otherwise(0.0),
        "pressure_missing": p.isNull().cast("double"),
        "pressure_value": F.coalesce(F.nanvl(p, F.lit(0.0)), F.lit(0.0)),
    })


def train_fault_model(examples: DataFrame, max_depth: int = 6, seed: int = 7) -> PipelineModel:
    """Fit a decision tree on labelled examples (``label`` column plus raw readings)."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=max_depth,
                                  seed=seed)
    labelled = fault_features(examples).where(F.col("label").isNotNull())
    return Pipeline(stages=[assembler, tree]).fit(labelled)


def score_readings(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """``p_fault`` in [0, 1] and ``predicted_fault`` (p_fault >= 0.5) per example."""
    scored = model.transform(fault_features(examples))
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select("file_name", p.alias("p_fault"),
                         (p >= F.lit(0.5)).alias("predicted_fault"))


def landed_examples(df: DataFrame) -> DataFrame:
    """One example per landed file with its label; copies of a file are identical, so a hash
    ``distinct`` over the used columns removes them."""
    return (df.select("file_name", "temperature", "pressure", "status").distinct()
            .withColumn("label", fault_label()))


def run_fault_classifier(spark: SparkSession, readings: DataFrame, model_path: str) -> DataFrame:
    """Train on the labelled landed readings, save the model to ``model_path`` and score every
    landed file, labelled or not."""
    examples = landed_examples(readings)
    model = train_fault_model(examples)
    model.write().overwrite().save(model_path)
    return score_readings(PipelineModel.load(model_path), examples)


def reading_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier job with its model saved in a fresh folder of the shared work area."""
    model_path = work_dir(spark, "reading_fault_classifier") + "/model"
    return run_fault_classifier(spark, read_table(spark, data_dir, "sensor_readings"), model_path)


def fault_episodes(readings: DataFrame, bucket_hours: int = 24) -> DataFrame:
    """Runs of bad temperatures per sensor, from readings (id, sensor, event_time, temperature).

    All bad readings between two good ones have the same last good reading before them, and so has
    the good one that ends their run. One running maximum per sensor finds it, computed within
    buckets of time, and a plain aggregation does the rest, so a sensor with most of the readings
    is many tasks."""
    at = F.struct("event_time", "id")
    good = valid_temperature()
    rows = with_running_max_before(
        readings, ["sensor"], sort_key(F.col("event_time"), F.col("id")), F.when(good, at),
        time_bucket(F.col("event_time"), bucket_hours), "last_good")
    first = F.min(F.when(~good, at))
    return rows.groupBy("sensor", "last_good").agg(
        first["id"].alias("first_id"), first["event_time"].alias("started_at"),
        F.max(F.when(~good, F.col("event_time"))).alias("last_bad_at"),
        F.count_if(~good).alias("bad_readings"),
        F.min(F.when(good, F.col("event_time"))).alias("recovered_at")) \
        .where(F.col("bad_readings") > 0).drop("last_good")


def sensor_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's unbroken runs of bad temperatures: start, last bad reading, length, recovery."""
    readings = with_event_time(latest_per_id(read_table(spark, data_dir, "sensor_readings")))
    return fault_episodes(readings.where(F.col("event_time").isNotNull()).select(
        "id", F.upper(F.trim("sensor_id")).alias("sensor"), "event_time", "temperature"))
