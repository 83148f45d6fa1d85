"""Reports on wall-clock (timestamp_ntz) data give the same result whatever the session zone,
including inside a daylight-saving gap."""

from __future__ import annotations

import datetime as dt

import pytest

from millrace import functions as M

from .support import data_dir

ZONED = ["landing_summary", "sensor_hourly_rollup", "late_arrival_report", "maintenance_downtime",
         "sensor_health_daily", "check_freshness", "with_safe_ratio", "check_no_overlap",
         "technician_weekly_load", "sensor_daily_coverage"]


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_arithmetic_inside_a_gap(new_york):
    df = new_york.createDataFrame([(dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 2, 30, 0, 5))],
                                  "a timestamp_ntz, b timestamp_ntz")
    row = df.select(M.micros_between("a", "b").alias("d"), M.hour_start("b").alias("h"),
                    M.ntz_from_micros(M.micros_since_epoch("b")).alias("back"),
                    M.shift("a", "hour", 1).alias("later")).first()
    assert row["d"] == 3_600_000_005
    assert row["h"] == dt.datetime(2025, 3, 9, 2, 0)
    assert row["back"] == dt.datetime(2025, 3, 9, 2, 30, 0, 5)
    assert row["later"] == dt.datetime(2025, 3, 9, 2, 30)
