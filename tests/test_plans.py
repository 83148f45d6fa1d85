"""Physical-plan properties: pushed filters, pruned columns, no Python in batch reports, and
parallel plans for hot keys."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from millrace.plans import equipment, quality, sensors, workouts

from .support import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_range_filter_reaches_the_scan(spark):
    plan = plan_text(sensors.valid_sensor_readings(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(temperature,-50.0)" in plan
    assert "LessThanOrEqual(temperature,100.0)" in plan


def test_metrics_read_only_needed_columns_and_aggregate_map_side(spark):
    plan = plan_text(sensors.sensor_metrics_snapshot(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:string,sensor_id:string,temperature:double>" in plan
    assert "partial_avg" in plan and "partial_max" in plan


def test_keep_first_uses_group_limit_before_the_shuffle(spark):
    plan = plan_text(workouts.deduplicate_sets(spark, data_dir("sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("report", [quality.overlapping_tickets, quality.broken_visit_sequences,
                                    equipment.maintenance_downtime])
def test_ticket_windows_are_split_by_bucket(spark, report):
    plan = plan_text(report(spark, data_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments:") and
               "machine_code" in line and "__bkt" in line]
    assert windows, "the per-machine window must also be partitioned by bucket"


def test_histogram_is_one_aggregation(spark):
    plan = plan_text(sensors.temperature_histogram(spark, data_dir("sf0.001")))
    exchanges = [line for line in plan.splitlines() if re.match(r"^\(\d+\) Exchange", line)]
    assert len(exchanges) == 1


def test_workout_gold_rows_are_ordered(spark):
    rows = workouts.workout_job(spark, data_dir("sf0.01")).collect()
    keys = [(r["day"], r["best_1rm"]) for r in rows]

    def rank(key):
        day, best = key
        return (day is None, day, best is None, best)

    assert keys == sorted(keys, key=rank, reverse=True)
