"""Workout jobs and reports: logged sets, members and their signup links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keys import surrogate_key
from ..functions.strength import estimated_1rm, set_volume, weight_decimal
from ..functions.temporal import week_start
from ..functions.text import url_host, url_parameter, url_path
from ..operators.intervals import longest_runs
from ..operators.pivot import pivot
from ..operators.rows import deduplicate, top_values
from ..session import work_dir
from ..sources.catalog import publish_view
from ..sources.tables import Layers, read_table

# Machine names counted by the per-user pivot, in column order.
PIVOT_MACHINES = ("Chest Press", "Leg Press", "Lat Pulldown", "Squat Rack", "Cable Row",
                  "Shoulder Press", "Leg Curl", "Pec Deck", "Smith Machine", "Hip Thrust",
                  "Calf Raise", "Dip Station")
MACHINE_NAME_LENGTH = 100
# Relative standard deviation of the distinct-member estimate (errors stay far below 5%).
ACTIVE_USERS_RSD = 0.01


def workout_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "workout_sets")


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def stage_workouts(df: DataFrame) -> DataFrame:
    """Staging shape of logged sets: rows without a user dropped; ``set_id`` = MD5 of user,
    time and machine as text; machine name cut to 100 characters; weight as decimal(10,2);
    reps and effort as integers. Repeated rows stay and share their set_id."""
    return df.where(F.col("user_id").isNotNull()).select(
        surrogate_key(["user_id", "timestamp", "machine_id"]).alias("set_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("machine_id").cast("int").alias("machine_id"),
        F.substring(F.col("machine_name"), 1, MACHINE_NAME_LENGTH).alias("machine_name"),
        F.col("timestamp").alias("trained_at"),
        weight_decimal("weight_kg").alias("weight_kg"),
        F.col("reps").cast("int").alias("reps"),
        F.col("rpe").cast("int").alias("rpe"))


def daily_performance(staged: DataFrame) -> DataFrame:
    """Per user, machine name and calendar day: volume (sum of weight x reps), best estimated
    one-rep max, mean effort and set count. One hash aggregation; a member who logs a large
    share of all sets is combined map-side before the shuffle."""
    return (staged.groupBy("user_id", "machine_name", F.to_date("trained_at").alias("day"))
            .agg(F.sum(set_volume("weight_kg", "reps")).cast("decimal(38,2)").alias("volume"),
                 F.max(estimated_1rm("weight_kg", "reps")).alias("best_1rm"),
                 F.avg("rpe").alias("avg_rpe"),
                 F.count(F.lit(1)).alias("set_count")))


def performance_ordered(df: DataFrame) -> DataFrame:
    """Newest day first, then best 1RM, both descending with NULLs first."""
    return df.orderBy(F.col("day").desc_nulls_first(), F.col("best_1rm").desc_nulls_first())


def run_workout_job(spark: SparkSession, sets: DataFrame, layers: Layers) -> DataFrame:
    """Stage the raw sets and publish them as the view ``stg_workouts``, then rebuild the gold
    daily performance table in full. Returns the gold table, ordered."""
    staged = publish_view(stage_workouts(sets), "stg_workouts")
    gold = layers.overwrite(daily_performance(staged), "gold", "workout_performance")
    return performance_ordered(gold)


def workout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The workout job run into a fresh folder of the shared work area."""
    layers = Layers(spark, work_dir(spark, "workout_job"))
    return run_workout_job(spark, workout_sets(spark, data_dir), layers)


def staged_workouts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged sets published as the view ``stg_workouts`` and read back by name."""
    return publish_view(stage_workouts(workout_sets(spark, data_dir)), "stg_workouts")


def deduplicate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (user, time, machine): the heaviest weight, then most reps and effort (NULL
    lowest), then machine name ascending (NULL last)."""
    df = workout_sets(spark, data_dir)
    order = [F.col("weight_kg").desc_nulls_last(), F.col("reps").desc_nulls_last(),
             F.col("rpe").desc_nulls_last(), F.col("machine_name").asc_nulls_last()]
    return deduplicate(df, ["user_id", "timestamp", "machine_id"], order)


def pivot_sets_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with a column counting the user's sets on each listed machine name."""
    return pivot(workout_sets(spark, data_dir), ["user_id"], "machine_name",
                 list(PIVOT_MACHINES), agg="sum", then_value=1, else_value=0)


def _counted_sets(df: DataFrame) -> DataFrame:
    """Sets that carry a strength estimate: known user and weight and at least one rep."""
    kept = df.where(F.col("user_id").isNotNull() & F.col("weight_kg").isNotNull()
                    & (F.col("reps") > 0))
    return kept.withColumn("estimate", estimated_1rm(weight_decimal("weight_kg"), F.col("reps")))


def personal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and machine: best estimated 1RM, when it was first reached, and sets counted.
    The minimum of (-estimate, time) gives both in one aggregation."""
    df = _counted_sets(workout_sets(spark, data_dir))
    best = F.min(F.struct((-F.col("estimate")).alias("neg"), F.col("timestamp").alias("at")))
    return (df.groupBy("user_id", "machine_id")
            .agg(best.alias("__best"), F.count(F.lit(1)).alias("sets"))
            .select("user_id", "machine_id",
                    (-F.col("__best.neg")).cast("decimal(38,2)").alias("best_1rm"),
                    F.col("__best.at").alias("first_reached_at"), "sets"))


def weekly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, machine and training week: the best estimate and its change from the previous
    week with a counted set. The window runs over weekly aggregates, at most one row per
    calendar week per user and machine, so it stays small however active a member is."""
    df = _counted_sets(workout_sets(spark, data_dir))
    weekly = (df.groupBy("user_id", "machine_id", week_start("timestamp").alias("week_start"))
              .agg(F.max("estimate").alias("best_1rm")))
    w = Window.partitionBy("user_id", "machine_id").orderBy("week_start")
    change: Column = F.col("best_1rm") - F.lag("best_1rm").over(w)
    return weekly.select("user_id", "machine_id", "week_start",
                         F.col("best_1rm").cast("decimal(38,2)").alias("best_1rm"),
                         change.cast("decimal(38,2)").alias("change"))


def training_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's training days, longest run of consecutive days and its first day."""
    df = workout_sets(spark, data_dir).where(F.col("user_id").isNotNull())
    runs = longest_runs(df, "user_id", "timestamp")
    return runs.select("user_id", F.col("days").cast("bigint").alias("training_days"),
                       F.col("longest").alias("longest_streak"),
                       F.col("run_start").alias("streak_start"))


def top_machine_names(spark: SparkSession, data_dir: str, k: int = 5,
                      min_rpe: int = 8) -> DataFrame:
    """The k most frequent machine names among hard sets (effort ``min_rpe`` or more)."""
    return top_values(workout_sets(spark, data_dir), "machine_name", max_records=k,
                      where=F.col("rpe") >= F.lit(min_rpe))


def daily_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: exact set count and an estimate of distinct training members (HyperLogLog++
    sketches merged across tasks, so no member list is ever gathered)."""
    df = workout_sets(spark, data_dir)
    return (df.groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("sets"),
                 F.approx_count_distinct("user_id", ACTIVE_USERS_RSD).alias("active_users")))


def member_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per joining-month cohort and week: members of the cohort who trained that week, the
    cohort size and the active share. Sets are first reduced to distinct (member, week) pairs,
    so only those meet the member table in the join."""
    m = members(spark, data_dir).select(
        "user_id", F.trunc(F.col("joined_on"), "month").alias("cohort_month"))
    sizes = m.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (workout_sets(spark, data_dir).where(F.col("user_id").isNotNull())
              .select("user_id", week_start("timestamp").alias("week_start")).distinct())
    weekly = (active.join(m, "user_id")
              .groupBy("cohort_month", "week_start")
              .agg(F.count(F.lit(1)).alias("active_members")))
    return (weekly.join(sizes, "cohort_month")
            .select("cohort_month", "week_start", "active_members", "cohort_size",
                    (F.col("active_members") / F.col("cohort_size")).alias("active_share")))


def member_url_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's signup host, cut from the signup URL as text."""
    return members(spark, data_dir).select("user_id", url_host("signup_url").alias("url_host"))


def member_url_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's signup path, cut from the signup URL as text, without leading slash."""
    return members(spark, data_dir).select("user_id", url_path("signup_url").alias("url_path"))


def member_utm_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's campaign source (utm_source) cut from the signup URL as text."""
    return members(spark, data_dir).select(
        "user_id", url_parameter("signup_url", "utm_source").alias("utm_source"))


def signup_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per (signup host, campaign source), both lower-cased; NULLs group together."""
    df = members(spark, data_dir)
    return (df.groupBy(F.lower(url_host("signup_url")).alias("url_host"),
                       F.lower(url_parameter("signup_url", "utm_source")).alias("utm_source"))
            .agg(F.count(F.lit(1)).alias("members")))


def member_home_site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training days of every member against the opening date of their home site. Sets shrink to
    one row per member and day before anything is joined."""
    days = (workout_sets(spark, data_dir).where(F.col("user_id").isNotNull())
            .select("user_id", F.to_date("timestamp").alias("day")).distinct()
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("training_days"),
                                    F.min("day").alias("first_training_day")))
    opened = read_table(spark, data_dir, "sites").select(
        F.col("site_code").alias("home_site"), F.col("opened_on").alias("site_opened_on"))
    members = read_table(spark, data_dir, "members").select(
        "user_id", F.lower(F.trim("plan")).alias("plan"), "home_site")
    return (members.join(opened, "home_site", "left").join(days, "user_id", "left")
            .select("user_id", "plan", "home_site", "site_opened_on",
                    F.coalesce("training_days", F.lit(0)).alias("training_days"),
                    "first_training_day", F.datediff("first_training_day", "site_opened_on")
                    .alias("days_after_opening")))
