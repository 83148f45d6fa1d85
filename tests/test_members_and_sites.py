"""As-of joins, sessions, episodes, discovered pivots, segments and churn against plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from millrace.operators import as_of_join, sessions
from millrace.plans.faults import fault_episodes
from millrace.plans.equipment import survival
from millrace.plans.members import SCORED_DAY, member_churn_job, member_segments, \
    peak_attendance, run_churn_job, used_together
from millrace.plans.sensors import fill_short_gaps

from .support import data_dir

START = dt.datetime(2025, 3, 1, 22)


def _minutes(n: int) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


@pytest.mark.parametrize("bucket_hours", [1, 24])
def test_as_of_join_equals_a_search(spark, bucket_hours):
    """Half of all readings belong to one site; times repeat, and some sites have none."""
    draw = random.Random(bucket_hours)
    readings = [(draw.choice(["A", "A", "A", "B", "C", None]), _minutes(10 * draw.randrange(900)),
                 f"f{i:04d}", float(i)) for i in range(400)] + [("A", None, "f", 0.0)]
    tickets = [(i, draw.choice(["A", "B", "C", "D", None]),
                None if i == 7 else _minutes(5 * draw.randrange(2000))) for i in range(200)]
    found = as_of_join(
        spark.createDataFrame(tickets, "ticket long, site string, opened timestamp_ntz"),
        spark.createDataFrame(readings, "site string, read_at timestamp_ntz, file string, t double"),
        ["site"], "opened", "read_at", 24, prefer=["file"], bucket_hours=bucket_hours)
    assert found.columns == ["ticket", "site", "opened", "read_at", "file", "t"]
    want = []
    for ticket, site, opened in tickets:
        near = [r for r in readings if site and opened and r[0] == site and r[1]
                and dt.timedelta(0) <= opened - r[1] <= dt.timedelta(hours=24)]
        best = max((r for r in near), key=lambda r: r[1], default=None)
        ties = sorted((r for r in near if r[1] == best[1]), key=lambda r: r[2]) if best else []
        want.append((ticket, site, opened, *(ties[0][1:] if ties else (None, None, None))))
    assert sorted(tuple(r) for r in found.collect()) == want


@pytest.mark.parametrize("bucket_hours", [1, 24])
def test_sessions_cross_midnight_and_buckets(spark, bucket_hours):
    draw = random.Random(3)
    rows = [(user, _minutes(at), draw.randrange(4)) for user in (1, 1, 1, 2)
            for at in draw.sample(range(0, 9000, 30), 120)]
    rows += [(3, _minutes(80 * i), i) for i in range(50)] + [(4, _minutes(0), 1)] * 2
    want = []
    for user in {r[0] for r in rows}:
        own, current = sorted(r[1:] for r in rows if r[0] == user), []
        for row in own:
            if current and row[0] - current[-1][0] > dt.timedelta(minutes=90):
                want.append((user, current))
                current = []
            current = [*current, row]
        want.append((user, current))
    found = sessions(spark.createDataFrame(rows, "u long, at timestamp_ntz, machine long"), "u",
                     "at", "machine", 90, bucket_hours)
    assert sorted(tuple(r) for r in found.collect()) == sorted(
        (u, s[0][0], s[-1][0], len(s), len({m for _, m in s})) for u, s in want)


@pytest.mark.parametrize("bucket_hours", [1, 24])
def test_every_bad_reading_is_in_one_episode(spark, bucket_hours):
    """One sensor has most readings; runs of bad ones reach over many buckets."""
    draw, rows, state = random.Random(8), [], 20.0
    for i in range(600):
        if draw.random() < 0.1:
            state = draw.choice([20.0, None, 999.9, float("nan")])
        rows.append((f"r{i:03d}", "HOT" if i % 5 else "COLD", _minutes(7 * (i // 2)), state))
    want = []
    for sensor in ("HOT", "COLD"):
        own = sorted((at, key, t) for key, s, at, t in rows if s == sensor)
        run = []
        for at, key, t in [*own, (None, None, 0.0)]:
            if t is None or t != t or t > 100:
                run.append((at, key))
            elif run:
                want.append((sensor, run[0][1], run[0][0], run[-1][0], len(run), at))
                run = []
    df = spark.createDataFrame(
        rows, "id string, sensor string, event_time timestamp_ntz, temperature double")
    found = fault_episodes(df, bucket_hours).collect()
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_pairs_of_items_in_equal_and_other_baskets(spark):
    baskets = spark.createDataFrame([([1, 2, 3],), ([1, 2, 3],), ([2, 3],), ([4],)],
                                    "items array<int>")
    found = {(r["first"], r["second"]): tuple(r)[2:] for r in used_together(baskets, "x").collect()}
    assert found == {(1, 2): (2, 0.5, 2 * 4 / 6), (1, 3): (2, 0.5, 2 * 4 / 6),
                     (2, 3): (3, 0.75, 3 * 4 / 9)}


def test_peak_of_visits_that_touch_and_cross_midnight(spark):
    visits = [("A", 1, _minutes(0), _minutes(30)), ("A", 2, _minutes(30), _minutes(60)),
              ("A", 3, _minutes(100), _minutes(180)), ("A", 4, _minutes(150), _minutes(150)),
              ("A", 3, _minutes(400), _minutes(410)), ("B", 5, _minutes(5), _minutes(5))]
    found = peak_attendance(spark.createDataFrame(
        visits, "site string, user_id long, session_start timestamp_ntz, session_end timestamp_ntz"),
        "site")
    first, second = START.date(), START.date() + dt.timedelta(days=1)
    assert sorted(map(tuple, found.collect())) == [
        ("A", first, 3, 2, _minutes(30)), ("A", second, 2, 2, _minutes(150)),
        ("B", first, 1, 1, _minutes(5))]


def test_survival_counts_unfinished_runs_as_at_risk(spark):
    runs = [(None, 2, True), (None, 2, False), (None, 5, True), ("X", 0, True), ("X", 9, False)]
    found = survival(spark.createDataFrame(runs, "brand string, days int, finished boolean"), "brand")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(None, 2, 3, 1, 1 - 1 / 3), (None, 5, 1, 1, 0.0), ("X", 0, 2, 1, 0.5)], key=str)


def test_only_short_gaps_are_filled(spark):
    hours = [("S", _minutes(60 * h), t) for h, t in ((0, 20.0), (3, 23.0), (9, 11.0), (16, 5.0))]
    found = fill_short_gaps(spark.createDataFrame(
        hours, "sensor string, hour_start timestamp_ntz, avg_temp double"))
    assert sorted((r["hour_start"], round(r["avg_temp"], 9), r["is_filled"]) for r in found.collect()) == [
        (_minutes(60 * h), t, h not in (0, 3, 9, 16)) for h, t in (
            (0, 20.0), (1, 21.0), (2, 22.0), (3, 23.0), (4, 21.0), (5, 19.0), (6, 17.0), (7, 15.0),
            (8, 13.0), (9, 11.0), (16, 5.0))]


def _profile_distances(rows, own):
    """Share of members that are nearest to the centre of their own segment."""
    import numpy as np

    x = np.log(np.array([[r["training_days"], r["sets_per_day"], r["machines"]] for r in rows]))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    centres = np.array([x[own == s].mean(axis=0) for s in np.unique(own)])
    distance = np.linalg.norm(x[:, None] - centres, axis=2)
    mine = distance[np.arange(len(x)), own - 1]
    return (mine <= distance.min(axis=1) + 1e-9).mean()


def test_segments_are_stable_and_ordered(spark):
    import numpy as np

    rows = member_segments(spark, data_dir("sf0.1")).collect()
    own = np.array([r["segment"] for r in rows])
    assert set(own) == {1, 2, 3, 4}
    assert _profile_distances(rows, own) >= 0.99
    days = np.array([r["training_days"] for r in rows])
    assert sorted(days[own == s].mean() for s in range(1, 5)) == [
        days[own == s].mean() for s in range(1, 5)]
    profile = {}
    for r in rows:
        key = (r["training_days"], r["sets_per_day"], r["machines"])
        assert profile.setdefault(key, r["segment"]) == r["segment"]


def test_few_profiles_are_grouped_by_one_task(spark, scratch):
    sets = [(u, m, START + dt.timedelta(days=d)) for u in range(30) for d in range(u % 6 + 1)
            for m in range(u % 5 + 1)]
    spark.createDataFrame(sets, "user_id long, machine_id long, timestamp timestamp_ntz") \
        .write.parquet(f"{scratch}/workout_sets.parquet")
    spark.sparkContext.setJobGroup("segments", "member segments")
    member_segments(spark, scratch)
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("", "")
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("segments")
              for s in tracker.getJobInfo(job).stageIds]
    assert {s.numTasks for s in stages if s and "collectAsMap at KMeans" in s.name} == {1}


def test_fewer_profiles_than_segments(spark, scratch):
    sets = [(u, 1 if u < 5 else m, START) for u in range(9) for m in (1, 2)]
    spark.createDataFrame(sets, "user_id long, machine_id long, timestamp timestamp_ntz") \
        .write.parquet(f"{scratch}/workout_sets.parquet")
    found = {r["user_id"]: r["segment"] for r in member_segments(spark, scratch).collect()}
    assert len({found[u] for u in range(5)}) == len({found[u] for u in range(5, 9)}) == 1
    assert set(found.values()) == {1, 2}


def test_churn_scores_rank_those_who_leave_first(spark):
    folder = data_dir("sf0.1")
    scores = {r["user_id"]: r["p_churn"] for r in member_churn_job(spark, folder).collect()}
    sets = spark.read.parquet(f"{folder}/workout_sets.parquet")
    after = F.datediff("timestamp", F.lit(SCORED_DAY))
    stayed = {r[0] for r in sets.where((after >= 0) & (after < 14)).select("user_id").distinct()
              .collect()}
    gone = [p for u, p in scores.items() if u not in stayed]
    here = [p for u, p in scores.items() if u in stayed]
    assert len(scores) >= 500 and gone and here
    right = sum((g > h) + 0.5 * (g == h) for g in gone for h in here)
    assert right >= 0.75 * len(gone) * len(here)


def test_later_rows_have_no_influence_on_churn_scores(spark, scratch):
    days = [(u, SCORED_DAY - dt.timedelta(days=n), 3, 2) for u in range(40)
            for n in range(1, 45) if (n + u) % (2 + u % 9) == 0 and (u % 3 or n > 20)]
    later = [(u, SCORED_DAY + dt.timedelta(days=n), 9, 9) for u in range(60) for n in (0, 1, 5)]
    schema = "user_id long, day date, sets long, machines long"
    found = [{tuple(r) for r in run_churn_job(spark.createDataFrame(rows, schema), f"{scratch}/{i}")
              .collect()} for i, rows in enumerate((days, days + later))]
    assert found[0] == found[1] and found[0]
