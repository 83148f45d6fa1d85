"""How members train: gym visits, machines used together, segments and the risk of leaving."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.temporal import micros_between
from ..operators.intervals import sessions
from ..session import work_dir
from ..sources.tables import read_table

# A break longer than this ends a gym visit.
LONGEST_BREAK_MINUTES = 90
SEGMENTS = 4
# Different profiles that one task compares with the segments' centres in each round.
PROFILES_PER_TASK = 100_000
# A member counts as active for so many days after a set, and as lost after so many without one.
ACTIVE_DAYS = 28
CHURN_DAYS = 14
SCORED_DAY = dt.date(2025, 4, 17)
# Days to learn from; the last one's outcome is known just before the scored day.
LEARNED_DAYS = tuple(dt.date(2025, 3, 29) + dt.timedelta(days=n) for n in (0, 2, 5))
HABITS = ("days_since", "days_7", "days_14", "days_28", "sets_28", "longest_break", "machines")


def _sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workout_sets").where(F.col("user_id").isNotNull())


def training_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's gym visits: logged sets parted by breaks of more than an hour and a half."""
    found = sessions(_sets(spark, data_dir), "user_id", "timestamp", "machine_id",
                     LONGEST_BREAK_MINUTES)
    return found.select("user_id", "session_start", "session_end",
                        (micros_between("session_start", "session_end") / F.lit(60_000_000.0))
                        .alias("minutes"), F.col("rows").alias("sets"),
                        F.col("different").alias("machines"))


def peak_attendance(visits: DataFrame, place: str) -> DataFrame:
    """Per place and day, the members there and the earliest moment with the most of them at once.

    ``visits`` has the place, ``user_id``, ``session_start`` and ``session_end``, both included;
    one member's visits do not overlap. A visit counts on every day it touches. Starts and ends are
    counted per moment before a day's moments are put in order."""
    days = F.explode(F.sequence(F.to_date("session_start"), F.to_date("session_end")))
    midnight = F.col("day").cast("timestamp_ntz")
    stays = visits.withColumn("day", days).select(
        place, "day", "user_id", F.greatest("session_start", midnight).alias("start"),
        F.least("session_end", midnight + F.expr("interval '1' day - interval '1' microsecond"))
        .alias("end"))
    moments = stays.select(place, "day", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("come"), F.lit(0).alias("go")),
        F.struct(F.col("end").alias("at"), F.lit(0).alias("come"), F.lit(1).alias("go")))).alias("m")) \
        .groupBy(place, "day", "m.at").agg(F.sum("m.come").alias("come"), F.sum("m.go").alias("go"))
    order = Window.partitionBy(place, "day").orderBy("at")
    gone = F.sum("go").over(order.rowsBetween(Window.unboundedPreceding, -1))
    there = F.sum("come").over(order.rowsBetween(Window.unboundedPreceding, 0)) \
        - F.coalesce(gone, F.lit(0))
    peaks = moments.select(place, "day", F.struct((-there).alias("less"), "at").alias("moment")) \
        .groupBy(place, "day").agg(F.min("moment").alias("peak"))
    members = stays.groupBy(place, "day").agg(F.count_distinct("user_id").alias("members"))
    return members.join(peaks, [place, "day"]).select(
        place, "day", "members", (-F.col("peak.less")).alias("peak_members"),
        F.col("peak.at").alias("peak_at"))


def site_peak_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members of each home site train at the same time at a day's busiest moment."""
    homes = read_table(spark, data_dir, "members").where(F.col("home_site").isNotNull()) \
        .select("user_id", "home_site")
    return peak_attendance(training_sessions(spark, data_dir).join(homes, "user_id"), "home_site")


def used_together(baskets: DataFrame, item: str) -> DataFrame:
    """Pairs of items that share a basket, from (``items``, sorted arrays of distinct values).

    Equal baskets are counted first, so pairs are made once per different basket. Returns
    ``first`` < ``second``, ``together`` (baskets with both), ``support`` and ``lift``."""
    kinds = baskets.groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    total = kinds.agg(F.sum("n").cast("double").alias("total"))
    single = kinds.select(F.explode("items").alias(item), "n").groupBy(item).agg(
        F.sum("n").alias("own"))
    later = F.expr("slice(items, place + 2, size(items))")
    pairs = kinds.select("items", "n", F.posexplode("items").alias("place", "first")) \
        .select("first", "n", F.explode(later).alias("second")) \
        .groupBy("first", "second").agg(F.sum("n").alias("together"))
    counted = pairs.join(single.toDF("first", "n_first"), "first") \
        .join(single.toDF("second", "n_second"), "second").withColumn("total", total.scalar())
    return counted.select("first", "second", "together",
                          (F.col("together") / F.col("total")).alias("support"),
                          (F.col("together") * F.col("total") / (F.col("n_first") * F.col("n_second")))
                          .alias("lift"))


def machines_used_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of machines that members use on the same day, with support and lift."""
    days = _sets(spark, data_dir).groupBy("user_id", F.to_date("timestamp").alias("day")).agg(
        F.array_sort(F.collect_set("machine_id")).alias("items"))
    return used_together(days, "machine_id").select(
        F.col("first").alias("machine_a"), F.col("second").alias("machine_b"),
        F.col("together").alias("days_together"), "support", "lift")


def _standardised(df: DataFrame, columns: list[str]) -> DataFrame:
    """Columns less their mean and divided by their population deviation (0 without deviation)."""
    stats = df.agg(*[f(c).alias(f"{c}_{n}") for c in columns
                     for f, n in ((F.avg, "mean"), (F.stddev_pop, "sd"))]).first()

    def scaled(c: str) -> Column:
        mean, sd = stats[f"{c}_mean"], stats[f"{c}_sd"]
        return (F.col(c) - F.lit(mean)) / F.lit(sd) if sd and sd > 1e-12 else F.lit(0.0)

    return df.withColumns({c: scaled(c) for c in columns})


def member_segments(spark: SparkSession, data_dir: str, seed: int = 5) -> DataFrame:
    """Members in four segments by how often, how much and how variedly they train, numbered by
    rising mean number of training days.

    Members with equal profiles are one weighted point, so they share a segment. There are fewer
    segments only if there are fewer different profiles."""
    users = _sets(spark, data_dir).groupBy("user_id").agg(
        F.count_distinct(F.to_date("timestamp")).alias("training_days"),
        F.count(F.lit(1)).alias("sets"), F.count_distinct("machine_id").alias("machines")) \
        .withColumn("sets_per_day", F.col("sets") / F.col("training_days"))
    habits, shape = ["training_days", "sets", "machines"], ["often", "much", "varied"]
    profiles = _standardised(users.withColumns(dict(zip(shape, (
        F.log("training_days"), F.log("sets_per_day"), F.log("machines")), strict=True))), shape)
    points = VectorAssembler(inputCols=shape, outputCol="features").transform(
        profiles.groupBy(*habits, *shape).agg(F.count(F.lit(1)).cast("double").alias("users"))) \
        .persist()
    profiles_found = points.count()
    size = min(SEGMENTS, profiles_found)
    if size == 0:
        return users.select("user_id", "training_days", "sets_per_day", "machines",
                            F.lit(None).cast("int").alias("segment"))
    # Every task reports to the driver in each of up to 300 rounds, so there are no more than needed
    packed = points.coalesce(-(-profiles_found // PROFILES_PER_TASK)).persist()
    try:
        for attempt in range(seed, seed + 20):
            model = KMeans(k=size, seed=attempt, maxIter=300, tol=0.0, weightCol="users",
                           predictionCol="cluster").fit(packed)
            placed = model.transform(points)
            order = placed.groupBy("cluster").agg(
                (F.sum(F.col("training_days") * F.col("users")) / F.sum("users")).alias("days")) \
                .orderBy("days", "cluster").collect()
            if len(order) == size:
                break
    finally:
        packed.unpersist()
        points.unpersist()
    number = F.create_map(*[F.lit(x) for i, r in enumerate(order, 1) for x in (r["cluster"], i)])
    segments = placed.select(*habits, number[F.col("cluster")].alias("segment"))
    return users.join(segments, habits).select("user_id", "training_days", "sets_per_day",
                                               "machines", "segment")


def member_habits(days: DataFrame, cut_off: dt.date) -> DataFrame:
    """What is known on ``cut_off`` about members active before it, from their training days
    (user_id, day, sets, machines); nothing from that day on is read."""
    ago = F.datediff(F.lit(cut_off), F.col("day"))
    past = days.where((ago > 0) & (ago <= ACTIVE_DAYS)).withColumn("ago", ago)
    spread = F.max("ago") - F.min("ago")
    return past.groupBy("user_id").agg(
        F.max("day").alias("last_trained_on"), F.min("ago").cast("double").alias("days_since"),
        *[F.count_if(F.col("ago") <= n).cast("double").alias(f"days_{n}") for n in (7, 14, 28)],
        F.log1p(F.sum("sets").cast("double")).alias("sets_28"),
        (spread / F.count(F.lit(1))).alias("longest_break"),
        F.max("machines").cast("double").alias("machines"))


def run_churn_job(days: DataFrame, model_path: str, learned: tuple[dt.date, ...] = LEARNED_DAYS,
                  scored: dt.date = SCORED_DAY) -> DataFrame:
    """Learn on past days which active members then stay away, save the model to ``model_path``
    and score the members active on ``scored``. Rows from that day on are left out first."""
    days = days.where(F.col("day") < F.lit(scored))
    examples = None
    for day in learned:
        if day + dt.timedelta(days=CHURN_DAYS) > scored:
            raise ValueError(f"what members did after {day} is not known on {scored}")
        after = F.datediff("day", F.lit(day))
        stayed = days.where((after >= 0) & (after < CHURN_DAYS)).select("user_id").distinct()
        known = member_habits(days, day).join(stayed.withColumn("stayed", F.lit(1.0)), "user_id",
                                              "left")
        examples = known if examples is None else examples.unionByName(known)
    examples = examples.withColumn("label", 1 - F.coalesce("stayed", F.lit(0.0))).persist()
    now = member_habits(days, scored)
    try:
        if examples.select("label").distinct().count() < 2:
            share = examples.agg(F.coalesce(F.avg("label"), F.lit(0.5))).first()[0]
            return now.select("user_id", "last_trained_on", F.lit(share).alias("p_churn"))
        stages = [VectorAssembler(inputCols=list(HABITS), outputCol="features"),
                  LogisticRegression(regParam=0.01, maxIter=50)]
        Pipeline(stages=stages).fit(examples).write().save(model_path)
    finally:
        examples.unpersist()
    scores = PipelineModel.load(model_path).transform(now)
    return scores.select("user_id", "last_trained_on",
                         vector_to_array("probability")[1].alias("p_churn"))


def member_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each active member is to stay away for the next two weeks, learned from the past;
    the model is saved in a fresh folder of the shared work area."""
    days = _sets(spark, data_dir).groupBy("user_id", F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("sets"), F.count_distinct("machine_id").alias("machines"))
    return run_churn_job(days, work_dir(spark, "member_churn") + "/model")
