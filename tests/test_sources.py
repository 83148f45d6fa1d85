"""Sources, sinks and jobs that write: round trips, rerun semantics and catalog matching."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from millrace import sources as S
from millrace.plans import equipment, sensors
from millrace.plans.readings import READING_SCHEMA

# Inventory rows made up for the test, with blanks, padding, quotes, commas and non-ASCII text.
MACHINE_ROWS = [
    ("M-000000001", "brightlift", "Vector Pro", 251, dt.date(2024, 6, 25), "Active", "ST-006"),
    ("M-000000002", "", "  Glide, 500 ", 0, None, "Out of order", "ST-019"),
    ("M-000000003", None, 'Atlas "Mk2"', None, dt.date(2024, 2, 29), "", "ST-029"),
    ("M-000000004", "Ironvalé", "x" * 150, -5, dt.date(2025, 6, 1), None, "ST-037"),
    ("M-000000004", "Ironvalé", "x" * 150, -5, dt.date(2025, 6, 1), None, "ST-037"),
    ("M-000000005", "  ", "Ridge 3", 320, dt.date(2024, 10, 31), "service ", "ST-001"),
]
MACHINE_DDL = ("machine_code string, brand string, model string, max_load_lbs int, "
               "last_service date, status string, site_code string")


def test_number_series_and_errors(spark):
    assert [r[0] for r in S.number_series(spark, 10).collect()] == list(range(1, 11))
    with pytest.raises(ValueError):
        S.number_series(spark, 0)


def test_date_spine(spark):
    days = [r[0] for r in S.date_spine(spark, "day", dt.date(2018, 1, 1), dt.date(2018, 1, 10))
            .collect()]
    assert len(days) == 9 and days[0] == dt.date(2018, 1, 1) and days[-1] == dt.date(2018, 1, 9)
    months = [r[0] for r in S.date_spine(spark, "month", dt.date(2018, 1, 31), dt.date(2018, 4, 15))
              .collect()]
    assert months == [dt.date(2018, 1, 31), dt.date(2018, 2, 28), dt.date(2018, 3, 31)]
    hours = S.date_spine(spark, "hour", dt.datetime(2018, 1, 1, 22), dt.datetime(2018, 1, 2, 1))
    assert hours.columns == ["date_hour"] and hours.count() == 3
    with pytest.raises(ValueError):
        S.date_spine(spark, "day", dt.date(2018, 1, 2), dt.date(2018, 1, 2))


def test_csv_round_trip_keeps_values(spark, scratch):
    df = spark.createDataFrame(MACHINE_ROWS, MACHINE_DDL)
    S.csv_export(df, f"{scratch}/machines")
    back = S.csv_scan(spark, f"{scratch}/machines")
    assert back.dtypes == df.dtypes
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(MACHINE_ROWS, key=repr)


def test_csv_typed_load_turns_blanks_to_null(spark, scratch):
    df = spark.createDataFrame(MACHINE_ROWS, MACHINE_DDL)
    S.csv_export(df, f"{scratch}/machines")
    typed = S.csv_typed_load(spark, f"{scratch}/machines", equipment.MACHINE_COLUMN_TYPES)
    got = {r["machine_code"]: r for r in typed.collect()}
    assert got["M-000000002"]["brand"] is None and got["M-000000003"]["status"] is None
    assert got["M-000000005"]["brand"] == "  "
    assert typed.count() == len(MACHINE_ROWS)


def test_json_scan_requires_files_and_keeps_microseconds(spark, scratch):
    with pytest.raises(Exception):
        S.json_scan(spark, f"{scratch}/nothing/*.json", READING_SCHEMA).count()
    rows = [("f1", "a", "S_1", "2025-03-01T00:00:00", float("nan"), None, None,
             dt.datetime(2025, 3, 1, 0, 0, 1, 123456))]
    S.json_export(spark.createDataFrame(rows, READING_SCHEMA), f"{scratch}/landing")
    back = S.json_scan(spark, f"{scratch}/landing/*.json", READING_SCHEMA).first()
    assert back["received_at"] == dt.datetime(2025, 3, 1, 0, 0, 1, 123456)
    assert math.isnan(back["temperature"]) and back["pressure"] is None


def test_tables_like_and_union_by_pattern(spark):
    names = ("qlab_events_a", "qlab_events_b", "qlabxevents_c", "qother_events")
    for name in names:
        spark.createDataFrame([(1, name)], "user_id int, event string").createOrReplaceTempView(name)
    assert S.tables_like(spark, "QLAB_EVENTS%") == ["qlab_events_a", "qlab_events_b",
                                                    "qlabxevents_c"]
    assert S.tables_like(spark, "qlab_%", exclude="%_b") == ["qlab_events_a", "qlabxevents_c"]
    by_prefix = S.union_by_prefix(spark, "qlab_", include=["event"])
    assert by_prefix.columns == ["source_table", "event"] and by_prefix.count() == 3
    out = S.union_by_pattern(spark, "q%events%")
    assert out.count() == 4 and out.columns == ["source_table", "user_id", "event"]
    assert {r[0] for r in out.select("source_table").collect()} == set(names)
    with pytest.raises(ValueError):
        S.union_by_pattern(spark, "no_such_table%")


def test_publish_view(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert S.publish_view(df, "published_once").collect() == spark.table("published_once").collect()


def test_sensor_job_rerun_appends_another_snapshot(spark, scratch):
    rows = [("f1", "a", "S_1", "2025-03-01T00:00:00", 20.0, 14.5, "OPERATIONAL",
             dt.datetime(2025, 3, 1)),
            ("f2", None, "S_1", "2025-03-01T00:00:00", 30.0, 14.5, "OPERATIONAL",
             dt.datetime(2025, 3, 1)),
            ("f3", "c", "S_2", "2025-03-01T00:00:00", 999.9, 14.5, "SENSOR_ERROR",
             dt.datetime(2025, 3, 1))]
    S.json_export(spark.createDataFrame(rows, READING_SCHEMA), f"{scratch}/landing")
    as_of = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    first = sensors.run_sensor_metrics_job(spark, f"{scratch}/landing/*.json", f"{scratch}/gold", as_of)
    assert [tuple(r)[:4] for r in first.collect()] == [("S_1", 25.0, 30.0, 1)]
    sensors.run_sensor_metrics_job(spark, f"{scratch}/landing/*.json", f"{scratch}/gold", as_of)
    assert spark.read.parquet(f"{scratch}/gold").count() == 2
    with pytest.raises(Exception):
        sensors.run_sensor_metrics_job(spark, f"{scratch}/none/*.json", f"{scratch}/gold2", as_of)


def test_equipment_job_rerun_overwrites_and_keeps_definition(spark, scratch):
    df = spark.createDataFrame(MACHINE_ROWS, MACHINE_DDL)
    S.csv_export(df, f"{scratch}/export")
    layers = S.Layers(spark, f"{scratch}/lake")
    first = equipment.run_equipment_job(spark, f"{scratch}/export", layers, dt.date(2025, 4, 30))
    first_count, first_types = first.count(), first.dtypes
    again = equipment.run_equipment_job(spark, f"{scratch}/export", layers, dt.date(2025, 4, 30))
    assert first_count == again.count() == 2
    assert again.dtypes == first_types
    got = {r["machine_code"]: (r["status"], r["months_since_service"], r["service_due"])
           for r in again.collect()}
    assert got["M-000000001"] == ("ACTIVE", 10, True)
    assert got["M-000000005"] == ("SERVICE ", 6, True)
    assert spark.table("stg_machines").count() == len(MACHINE_ROWS)
    assert os.path.isdir(layers.path("bronze", "machines"))


def _reading(name, key, day, temperature):
    at = dt.datetime(2025, 3, day, 0, 0, 5)
    return (name, key, "S_1", at.isoformat(), temperature, 14.5, "OPERATIONAL", at)


def test_log_of_readings_only_adds_files_and_keeps_versions(spark, scratch):
    """Made-up readings of three days; the second day replaces one id and is loaded twice."""
    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(scratch) for f in names}

    def load(*rows):
        df = spark.createDataFrame(rows, READING_SCHEMA).withColumn("day", F.to_date("received_at"))
        return sorted((r["id"], r["file_name"]) for r in sensors.load_readings(table, df, "day")
                      .collect())

    table = S.VersionedTable(spark, f"{scratch}/log")
    with pytest.raises(ValueError):
        table.read()
    second = [_reading("f3", "a", 2, 21.0), _reading("f4", None, 2, 1.0)]
    assert load(_reading("f1", "a", 1, 20.0), _reading("f2", "b", 1, 999.9)) == [
        ("a", "f1"), ("b", "f2")]
    before = files()
    assert load(*second) == [("a", "f3"), ("b", "f2")]
    assert before < files()
    before = files()
    assert load(*second) == [("a", "f3"), ("b", "f2")]
    assert before == files()
    table.compact()
    assert before < files()
    table.compact()
    # rows whose version was never published, as a load leaves them that is cut off
    spark.range(3).write.parquet(f"{scratch}/log/rows/cut_off")
    assert load(_reading("f5", "c", 3, 25.0)) == [("a", "f3"), ("b", "f2"), ("c", "f5")]
    assert [table.read(v).count() for v in (1, 2, 3)] == [2, 4, 5]
    assert len(table.read(2).inputFiles()) < 4
    changes = sensors.version_changes(table.read()).orderBy("day").collect()
    assert [tuple(r)[1:] for r in changes] == [
        (2, 2, 0, 2, 20.0), (2, 0, 1, 2, 21.0), (1, 1, 0, 3, 23.0)]


def test_landed_files_are_named_after_where_they_lie(spark, scratch):
    """Two made-up readings, one per file, without the columns that landing adds."""
    import json
    os.makedirs(f"{scratch}/hall")
    for name, degrees in (("sauna", 81.5), ("pool", None)):
        with open(f"{scratch}/hall/{name}.json", "w") as file:
            json.dump({"id": f"first-{name}", "temperature": degrees}, file)
    df = S.with_landing_metadata(S.json_scan(spark, f"{scratch}/hall/*.json", READING_SCHEMA))
    found = {(r["file_name"], r["id"], r["temperature"], r["sensor_id"]) for r in df.collect()}
    assert found == {("sauna.json", "first-sauna", 81.5, None), ("pool.json", "first-pool", None, None)}
    assert df.where("received_at IS NULL").count() == 0


def test_tables_of_several_schemas_are_read_as_one(spark, scratch):
    """Each gym keeps its own ticket tables; the one for spare parts is not asked for."""
    for gym, tables in (("gym_north", {"tickets_2024": 2, "parts": 4}), ("gym_south", {"tickets_2025": 3})):
        spark.sql(f"CREATE DATABASE {gym} LOCATION '{scratch}/{gym}'")
        for name, rows in tables.items():
            spark.range(rows).toDF("ticket_id").write.saveAsTable(f"{gym}.{name}")
    assert S.tables_like(spark, "TICKETS%", schema_pattern="gym%") == [
        "gym_north.tickets_2024", "gym_south.tickets_2025"]
    assert S.union_by_pattern(spark, "tickets%", schema_pattern="gym%").count() == 5
    assert S.union_by_prefix(spark, "tickets", schema_pattern="gym_south").count() == 3


def test_csv_with_byte_order_mark_keeps_header_and_values(spark, scratch):
    with open(f"{scratch}/stock.csv", "wb") as file:
        file.write("\ufeffmachine_code,max_load_lbs,last_service\nM-000000001,250,2025-02-28\n".encode())
    typed = S.csv_typed_load(spark, f"{scratch}/stock.csv", {
        "machine_code": "string", "max_load_lbs": "int", "last_service": "date"})
    assert [tuple(r) for r in typed.collect()] == [("M-000000001", 250, dt.date(2025, 2, 28))]
    assert S.csv_scan(spark, f"{scratch}/stock.csv").columns[0] == "machine_code"


def test_csv_of_other_programs_loads_value_for_value(spark, scratch):
    """Quotes, commas and line breaks inside fields, as Python's csv module writes them."""
    rows = [["M-1", 'Atlas "Mk2", long'], ["M-2", "two\nlines"], ["M-3", 'ends in "'], ["M-4", "a\\b"]]
    with open(f"{scratch}/stock.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([["machine_code", "model"], *rows])
    types = {"machine_code": "string", "model": "string"}
    for df in (S.csv_scan(spark, f"{scratch}/stock.csv"),
               S.csv_typed_load(spark, f"{scratch}/stock.csv", types)):
        assert sorted(map(list, df.collect())) == rows
    S.csv_export(df, f"{scratch}/again")
    assert sorted(map(list, S.csv_scan(spark, f"{scratch}/again").collect())) == rows
