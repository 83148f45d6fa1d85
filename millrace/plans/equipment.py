"""Equipment jobs and reports: the machine inventory and its maintenance tickets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.arithmetic import safe_difference, safe_ratio, safe_sum
from ..functions.temporal import hours_between, micros_between, micros_since_epoch, months_since, \
    ntz_literal, week_start
from ..operators.columns import blank_to_null, select_except, unpivot
from ..operators.intervals import covered_length
from ..operators.ordered import time_bucket, with_next
from ..operators.pivot import pivot_discovered
from ..operators.rows import attach_scalar
from ..session import work_dir
from ..sources.catalog import publish_view
from ..sources.files import csv_scan, csv_typed_load
from ..sources.tables import Layers, read_table

# Run date of the daily equipment job these reports describe.
EQUIPMENT_AS_OF = dt.date(2025, 4, 30)
# A machine is due for service this many whole months after its last one.
SERVICE_DUE_MONTHS = 6
# Declared column types of the inventory CSV export, in file order.
MACHINE_COLUMN_TYPES = {
    "machine_code": "string", "brand": "string", "model": "string", "max_load_lbs": "int",
    "last_service": "date", "status": "string", "site_code": "string",
}
# Default for the newest service date when no machine has one.
NO_SERVICE_DEFAULT = dt.date(2025, 1, 1)


def machines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "machines")


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "maintenance_log")


def stage_machines(df: DataFrame, upper_columns=("brand", "model", "status")) -> DataFrame:
    """Staging shape of the inventory: six columns, brand, model and status upper-cased
    (full Unicode, no trimming); nothing is filtered."""
    cols = ["machine_code", "brand", "model", "max_load_lbs", "last_service", "status"]
    return df.select([F.upper(F.col(c)).alias(c) if c in upper_columns else F.col(c)
                      for c in cols])


def service_status(df: DataFrame, as_of: dt.date = EQUIPMENT_AS_OF,
                   due_months: int = SERVICE_DUE_MONTHS) -> DataFrame:
    """Upper-case the status, add ``months_since_service`` and ``service_due`` (NULL date: not
    due) and keep machines whose maximum load is above 0 (a NULL load drops the row)."""
    months = months_since(as_of, F.col("last_service"))
    return (df.where(F.col("max_load_lbs") > 0)
            .withColumn("status", F.upper(F.col("status")))
            .withColumn("months_since_service", months)
            .withColumn("service_due",
                        F.coalesce(F.col("months_since_service") >= F.lit(due_months),
                                   F.lit(False))))


def _keep_definition(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Cast ``df`` to the schema of the table already at ``path`` (if any), so an overwrite keeps
    the table's column names, order and types. Columns that the table lacks are an error."""
    try:
        existing = spark.read.parquet(path).schema
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) or \
                "UNABLE_TO_INFER_SCHEMA" in str(err):
            return df
        raise
    extra = [c for c in df.columns if c.lower() not in {n.lower() for n in existing.names}]
    if extra:
        raise ValueError(f"{path} has no columns {', '.join(extra)}; overwriting would drop them")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in existing.fields])


def run_equipment_job(spark: SparkSession, csv_path: str, layers: Layers,
                      as_of: dt.date = EQUIPMENT_AS_OF) -> DataFrame:
    """Daily equipment job: land the inventory CSV in bronze as read (header, inferred types),
    read bronze back, publish the staged machines view over it, derive the service age and due
    flag, and overwrite silver keeping its definition. Returns silver as written."""
    raw = csv_scan(spark, csv_path)
    bronze = layers.overwrite(raw, "bronze", "machines")
    publish_view(stage_machines(bronze), "stg_machines")
    silver_path = layers.path("silver", "machines")
    silver = _keep_definition(spark, service_status(bronze, as_of), silver_path)
    silver.write.mode("overwrite").parquet(silver_path)
    return layers.read("silver", "machines")


def run_machines_typed_load(spark: SparkSession, csv_path: str, layers: Layers) -> DataFrame:
    """Load the inventory CSV with declared column types ('' fields become NULL) into the typed
    bronze table and return it as written."""
    typed = csv_typed_load(spark, csv_path, MACHINE_COLUMN_TYPES)
    return layers.overwrite(typed, "bronze", "machines_typed")


def machines_service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """The equipment job's silver rows computed straight from the inventory table."""
    return service_status(machines(spark, data_dir))


def staged_machines_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged machines published as the view ``stg_machines`` and read back by name."""
    return publish_view(stage_machines(machines(spark, data_dir)), "stg_machines")


def machines_blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inventory with '' turned into NULL in every string column."""
    return blank_to_null(machines(spark, data_dir))


def machines_service_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's days behind the newest service date in the inventory. The newest date is
    a scalar subquery (a top-1, computed once) attached to every row; no join."""
    df = machines(spark, data_dir)
    newest = (df.where(F.col("last_service").isNotNull())
              .orderBy(F.col("last_service").desc()).select("last_service"))
    lagged = attach_scalar(df, newest, "latest_service", default=NO_SERVICE_DEFAULT)
    return lagged.select("machine_code", "last_service", "latest_service",
                         F.datediff(F.col("latest_service"), F.col("last_service"))
                         .cast("int").alias("days_behind"))


def service_due_by_site(spark: SparkSession, data_dir: str,
                        as_of: dt.date = EQUIPMENT_AS_OF) -> DataFrame:
    """Per site: in-service machines (positive load), how many are due, and the share due.
    Repeated inventory rows are copies and count once per machine code."""
    flagged = service_status(machines(spark, data_dir), as_of)
    per_machine = flagged.select("site_code", "machine_code", "service_due").distinct()
    return (per_machine.groupBy("site_code")
            .agg(F.count(F.lit(1)).alias("machines"),
                 F.count_if(F.col("service_due")).alias("due"))
            .withColumn("due_share", F.col("due") / F.col("machines")))


def maintenance_cost_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket counts and costs per site and ticket kind.

    Tickets are first reduced to one row per (machine, kind) - map-side partial sums make hot
    machines cheap - and only that aggregate is joined to the de-duplicated inventory."""
    per_machine = (tickets(spark, data_dir)
                   .groupBy("machine_code", "kind")
                   .agg(F.count(F.lit(1)).alias("tickets"),
                        F.sum(safe_sum(["parts_cost", "labor_cost"])).alias("cost")))
    sites = machines(spark, data_dir).select("machine_code", "site_code").distinct()
    joined = per_machine.join(sites, "machine_code", "left")
    return (joined.groupBy("site_code", "kind")
            .agg(F.sum("tickets").cast("bigint").alias("tickets"),
                 F.sum("cost").alias("total_cost")))


def maintenance_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per machine: hours covered by its closed tickets (overlaps counted once), the number of
    closed tickets and of open ones. Tickets closing at or before opening count in neither.

    The union of a machine's intervals is measured with a running maximum computed per
    (machine, day of opening), so a machine with most of the tickets is not one task."""
    df = tickets(spark, data_dir)
    closed = F.col("closed_at").isNotNull() & (F.col("closed_at") > F.col("opened_at"))
    counts = df.groupBy("machine_code").agg(
        F.count_if(closed).alias("closed_tickets"),
        F.count_if(F.col("closed_at").isNull()).alias("open_tickets"))
    covered = covered_length(df.where(closed), ["machine_code"],
                             micros_since_epoch(F.col("opened_at")),
                             micros_since_epoch(F.col("closed_at")),
                             bucket=time_bucket(F.col("opened_at")))
    hours = covered.select("machine_code",
                           (F.col("covered") / F.lit(3_600_000_000.0)).alias("downtime_hours"))
    return counts.join(hours, "machine_code", "left").select(
        "machine_code", F.coalesce(F.col("downtime_hours"), F.lit(0.0)).alias("downtime_hours"),
        "closed_tickets", "open_tickets")


def ticket_total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket's parts plus labour cost, NULL counting as 0."""
    return tickets(spark, data_dir).select(
        "ticket_id", safe_sum(["parts_cost", "labor_cost"]).alias("total_cost"))


def ticket_cost_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quoted minus actual cost per ticket, NULL counting as 0."""
    return tickets(spark, data_dir).select(
        "ticket_id",
        safe_difference(["quoted_cost", "parts_cost", "labor_cost"]).alias("cost_variance"))


def ticket_labor_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labour cost per hour a ticket was open; NULL for an open ticket or zero duration."""
    df = tickets(spark, data_dir)
    return df.select("ticket_id", safe_ratio(F.col("labor_cost"),
                                             hours_between("opened_at", "closed_at"))
                     .alias("labor_per_hour"))


def tickets_without_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance tickets without the free-text columns, renamed with the 'mx_' prefix."""
    return select_except(tickets(spark, data_dir), ["NOTES", "Technician"], prefix="mx_")


def technician_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets opened per technician (NULL: unassigned) and week (Monday of the opening day),
    with how many are still open and the hours of the closed ones."""
    df = tickets(spark, data_dir)
    closed = F.col("closed_at").isNotNull() & (F.col("closed_at") > F.col("opened_at"))
    return (df.groupBy("technician", week_start("opened_at").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.count_if(F.col("closed_at").isNull()).alias("open_tickets"),
                 F.sum(F.when(closed, hours_between("opened_at", "closed_at")))
                 .alias("closed_hours")))


def machine_status_history(spark: SparkSession, data_dir: str,
                           as_of: dt.date = EQUIPMENT_AS_OF) -> DataFrame:
    """Inventory status of each machine against its tickets open at the end of the run date, with
    a flag for machines marked active while a repair is open."""
    end = ntz_literal(as_of + dt.timedelta(days=1))
    tickets = read_table(spark, data_dir, "maintenance_log").where(
        (F.col("opened_at") < end) & (F.col("closed_at").isNull() | (F.col("closed_at") >= end)))
    per_machine = tickets.groupBy("machine_code").agg(
        F.count(F.lit(1)).alias("open_tickets"),
        F.count_if(F.lower(F.trim("kind")) == "repair").alias("open_repairs"),
        F.min("opened_at").alias("oldest_open_at"))
    stock = machines(spark, data_dir).select("machine_code", "status").distinct()
    joined = stock.join(per_machine, "machine_code", "left").fillna(
        0, ["open_tickets", "open_repairs"])
    under_repair = (F.col("open_repairs") > 0) & (F.lower(F.trim("status")) == "active")
    return joined.select("machine_code", "status", "open_tickets", "open_repairs",
                         "oldest_open_at", F.coalesce(under_repair, F.lit(False))
                         .alias("active_under_repair"))


def survival(runs: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier survival from (group, ``days``, ``finished``) runs: one row per group and length
    of a finished run, with the runs at least that long and those that end there.

    Runs are counted per length first, so the ordered part sees one row per group and length."""
    lengths = runs.groupBy(group, "days").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("finished").alias("repairs"))
    longer = Window.partitionBy(group).orderBy(F.desc("days"))
    shorter = Window.partitionBy(group).orderBy("days")
    ends = lengths.withColumn("at_risk", F.sum("runs").over(longer)).where("repairs > 0")
    return ends.select(group, "days", "at_risk", "repairs", F.product(
        1 - F.col("repairs") / F.col("at_risk")).over(shorter).alias("survival"))


def repair_survival_by_brand(spark: SparkSession, data_dir: str,
                             until: dt.date = EQUIPMENT_AS_OF + dt.timedelta(days=1)) -> DataFrame:
    """How long machines of each brand run from one repair to the next. Machines not repaired again
    by ``until`` count as running until then."""
    end = ntz_literal(until)
    brand = F.nullif(F.upper(F.trim("brand")), F.lit(""))
    brands = machines(spark, data_dir).select("machine_code", brand.alias("brand")).distinct()
    repairs = tickets(spark, data_dir).where(
        (F.lower(F.trim("kind")) == "repair") & (F.col("opened_at") < end)) \
        .select("machine_code", "ticket_id", "opened_at")
    runs = with_next(repairs, ["machine_code"], F.struct("opened_at", "ticket_id"),
                     F.col("opened_at"), time_bucket(F.col("opened_at"), 24 * 7), "next")
    length = micros_between("opened_at", F.coalesce(F.col("next.v"), end))
    return survival(runs.join(brands, "machine_code").select(
        "brand", F.floor(length / F.lit(86_400_000_000)).cast("int").alias("days"),
        F.col("next").isNotNull().alias("finished")), "brand")


def run_ticket_kinds_job(spark: SparkSession, tickets: DataFrame, layers: Layers) -> DataFrame:
    """Rebuild the gold table ``tickets_by_kind``: one row per technician and one column per ticket
    kind found in the data, upper and lower case and outer spaces aside. Returns the table."""
    kinds = tickets.select("technician", F.lower(F.trim("kind")).alias("kind"))
    return layers.overwrite(pivot_discovered(kinds, "technician", "kind", "n_"),
                            "gold", "tickets_by_kind")


def ticket_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cells of the table of tickets by technician and kind: one row per cell, zeros included."""
    layers = Layers(spark, work_dir(spark, "tickets_by_kind"))
    table = run_ticket_kinds_job(spark, read_table(spark, data_dir, "maintenance_log"), layers)
    return unpivot(table, cast_to="bigint", exclude=["technician"], field_name="column_name",
                   value_name="tickets")
