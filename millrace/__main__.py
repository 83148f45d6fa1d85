"""Command line: list the reports, or run one over a data-set folder.

    python -m millrace list
    python -m millrace run sensor_health_daily /data/lab --show 20
    python -m millrace run quality_report /data/lab --out /lake/reports/quality

A report reads the folder's ``<table>.parquet`` files. ``--out`` writes the result as Parquet
to a new path (an existing path is refused, never replaced); otherwise the first ``--show`` rows
are printed.
"""

from __future__ import annotations

import argparse
import sys

from .plans import catalog_tables, equipment, faults, members, quality, sensors, sites, workouts
from .session import get_session

REPORTS = {
    "sensor_metrics": sensors.sensor_metrics_snapshot,
    "valid_readings": sensors.valid_sensor_readings,
    "readings_quarantine": sensors.readings_quarantine,
    "readings_dedup": sensors.readings_dedup_table,
    "readings_log": sensors.readings_log_job,
    "readings_history": sensors.readings_history,
    "legacy_readings_clean": sensors.legacy_readings_clean,
    "unpivot_readings": sensors.unpivot_readings,
    "sensor_health_daily": sensors.sensor_health_daily,
    "sensor_hourly_rollup": sensors.sensor_hourly_rollup,
    "late_arrival_report": sensors.late_arrival_report,
    "landing_summary": sensors.landing_summary,
    "sensor_daily_coverage": sensors.sensor_daily_coverage,
    "sensor_anomaly_flags": sensors.sensor_anomaly_flags,
    "temperature_histogram": sensors.temperature_histogram,
    "temperature_quantiles_approx": sensors.temperature_quantiles_approx,
    "sensor_site_distance": sensors.sensor_site_distance,
    "misplaced_sensors": sensors.misplaced_sensors,
    "rated_range_violations": sensors.rated_range_violations,
    "readings_before_install": sensors.readings_before_install,
    "firmware_rollout": sensors.firmware_rollout,
    "sensor_feed_overlap": sensors.sensor_feed_overlap,
    "reading_fault_classifier": faults.reading_fault_classifier,
    "sensor_fault_episodes": faults.sensor_fault_episodes,
    "ticket_site_temperature": sites.ticket_site_temperature,
    "site_climate": sites.site_climate_job,
    "service_status": equipment.machines_service_status,
    "stage_machines": equipment.staged_machines_view,
    "machines_service_lag": equipment.machines_service_lag,
    "service_due_by_site": equipment.service_due_by_site,
    "maintenance_cost_by_site": equipment.maintenance_cost_by_site,
    "maintenance_downtime": equipment.maintenance_downtime,
    "technician_weekly_load": equipment.technician_weekly_load,
    "machine_status_history": equipment.machine_status_history,
    "ticket_kind_counts": equipment.ticket_kind_counts,
    "workout_job": workouts.workout_job,
    "stage_workouts": workouts.staged_workouts_view,
    "deduplicate_sets": workouts.deduplicate_sets,
    "pivot_sets_by_machine": workouts.pivot_sets_by_machine,
    "personal_records": workouts.personal_records,
    "weekly_progress": workouts.weekly_progress,
    "training_streaks": workouts.training_streaks,
    "top_machine_names": workouts.top_machine_names,
    "daily_active_users_approx": workouts.daily_active_users_approx,
    "member_cohort_activity": workouts.member_cohort_activity,
    "member_home_site_activity": workouts.member_home_site_activity,
    "signup_source_summary": workouts.signup_source_summary,
    "training_sessions": members.training_sessions,
    "machines_used_together": members.machines_used_together,
    "member_segments": members.member_segments,
    "member_churn": members.member_churn_job,
    "readings_tables_by_pattern": catalog_tables.readings_tables_by_pattern,
    "sensor_tables_by_prefix": catalog_tables.sensor_tables_by_prefix,
    "quality_report": quality.lab_quality_report,
    "overlapping_tickets": quality.overlapping_tickets,
    "broken_visit_sequences": quality.broken_visit_sequences,
    "readings_of_unknown_sensors": quality.readings_of_unknown_sensors,
    "silent_sensors": quality.silent_sensors,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m millrace")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report over a data-set folder")
    run.add_argument("report", choices=sorted(REPORTS))
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet to this path")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(REPORTS):
            doc = (REPORTS[name].__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0
    spark = get_session("millrace-cli", master=args.master)
    result = REPORTS[args.report](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
