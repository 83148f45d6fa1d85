"""Table operators on small inline rows; interval and run operators against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace import operators as O


def test_deduplicate_keeps_heaviest_set_and_one_row_without_member(spark):
    df = spark.createDataFrame([(7, "Leg Press", 80.0), (7, "Leg Press", 95.5), (8, "Cable Row", 40.0),
                                (None, "Hip Thrust", 60.0), (None, "Leg Curl", 20.0)],
                               "member int, machine string, weight_kg double")
    out = O.deduplicate(df, ["member"], [F.col("weight_kg").desc()])
    assert {(r["member"], r["weight_kg"]) for r in out.collect()} == {
        (7, 95.5), (8, 40.0), (None, 60.0)}


def test_top_values_rank_technicians_of_repairs(spark):
    tickets = [("T-3", "repair")] * 3 + [(None, "repair")] * 3 + [("T-9", "cleaning")] * 5 + [
        ("T-5", "repair"), ("T-1", "repair"), ("T-9", "repair"), ("T-9", "repair")]
    df = spark.createDataFrame(tickets, "technician string, kind string")
    repairs = O.top_values(df, "technician", where=F.col("kind") == "repair").collect()
    assert [r[1] for r in repairs] == [3, 3, 2, 1, 1]
    assert {r[0] for r in repairs[:2]} == {"T-3", None} and repairs[2][0] == "T-9"
    assert [tuple(r) for r in O.top_values(df, "technician", max_records=1).collect()] == [("T-9", 7)]


def test_union_tables_lines_up_columns_of_two_loggers(spark):
    old = spark.createDataFrame([("L-1", "21,5", 40.0), ("L-2", None, 41.0)],
                                "id string, temperature string, humidity double")
    new = spark.createDataFrame([("a", 20.25, 14.4), ("b", 19.5, 14.5), ("c", 18.0, None)],
                                "ID string, Temperature double, pressure double")
    out = O.union_tables({"old": old, "new": new})
    assert out.columns == ["source_table", "id", "temperature", "humidity", "pressure"]
    assert dict(out.dtypes)["temperature"] == "string"
    found = {r["id"]: r for r in out.collect()}
    assert len(found) == 5
    assert (found["a"]["source_table"], found["a"]["temperature"], found["a"]["humidity"]) == (
        "new", "20.25", None)
    assert O.union_tables({"old": old, "new": new}, include=["Id"], source_column=None).columns \
        == ["id"]
    assert O.union_tables({"old": old, "new": new}, where="temperature is null").count() == 1
    with pytest.raises(ValueError):
        O.union_tables({"old": old}, include=["id"], exclude=["humidity"])
    with pytest.raises(ValueError):
        O.union_tables({"old": old}, exclude=["id", "temperature", "humidity"])


def test_attach_scalar_default_and_null_cell(spark):
    df = spark.createDataFrame([(1,), (2,)], "k int")
    empty = spark.createDataFrame([], "v date")
    assert {r["s"] for r in O.attach_scalar(df, empty, "s", default=dt.date(2025, 1, 1)).collect()} \
        == {dt.date(2025, 1, 1)}
    null_cell = spark.createDataFrame([(None,)], "v date")
    assert {r["s"] for r in O.attach_scalar(df, null_cell, "s", default=dt.date(2025, 1, 1))
            .collect()} == {None}
    values = spark.createDataFrame([(3,), (9,)], "v int").orderBy(F.col("v").desc())
    assert {r["s"] for r in O.attach_scalar(df, values, "s").collect()} == {9}


def _union_length(intervals):
    total, end = 0, None
    for s, e in sorted(intervals):
        if end is None or s > end:
            total += e - s
            end = e
        elif e > end:
            total += e - end
            end = e
    return total


@pytest.mark.parametrize("width", [None, 7])
def test_covered_length_against_brute_force(spark, width):
    rng = random.Random(11)
    rows = []
    for key in ("a", "b", "c"):
        for _ in range(40):
            s = rng.randint(0, 200)
            rows.append((key, s, s + rng.randint(1, 30)))
    rows += [("d", 5, 10), ("d", 10, 20), ("d", 0, 30), ("e", 0, 100), ("e", 50, 60),
             ("e", 150, 160)]
    df = spark.createDataFrame(rows, "k string, s int, e int")
    bucket = None if width is None else O.number_bucket(F.col("s"), width)
    got = {r[0]: r[1] for r in O.covered_length(df, ["k"], F.col("s"), F.col("e"), bucket).collect()}
    expected = {}
    for k, s, e in rows:
        expected.setdefault(k, []).append((s, e))
    assert got == {k: _union_length(v) for k, v in expected.items()}


def test_bucketed_neighbours_match_plain_windows(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.6 else f"k{rng.randint(1, 4)}", rng.randint(0, 300),
             rng.choice([None, rng.randint(0, 50)]), i) for i in range(400)]
    rows += [(None, 5, 1, 1000), (None, 7, None, 1001), ("hot", None, 3, 1002),
             ("hot", None, None, 1003), ("k1", None, 9, 1004)]
    df = spark.createDataFrame(rows, "k string, t int, u int, id int")
    order = O.sort_key(F.col("t"), F.col("u"), F.col("id"), nulls_last=[False, True, False])
    w = Window.partitionBy("k").orderBy(F.col("t"), F.col("u").asc_nulls_last(), F.col("id"))
    plain = df.select("id", F.lead("u").over(w).alias("nxt"), F.lead(F.lit(1)).over(w).alias("has"),
                      F.lag("u").over(w).alias("prv"), F.lag(F.lit(1)).over(w).alias("had"),
                      F.max("u").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("mx"))
    expected = {r["id"]: (r["has"], r["nxt"], r["had"], r["prv"], r["mx"]) for r in plain.collect()}
    bucket = O.number_bucket(F.col("t"), 13)
    out = O.with_next(df, ["k"], order, F.col("u"), bucket, "n")
    out = O.with_previous(out, ["k"], order, F.col("u"), bucket, "p")
    out = O.with_running_max_before(out, ["k"], order, F.col("u"), bucket, "m")
    got = {r["id"]: (None if r["n"] is None else 1, None if r["n"] is None else r["n"]["v"],
                     None if r["p"] is None else 1, None if r["p"] is None else r["p"]["v"], r["m"])
           for r in out.collect()}
    assert got == expected


def _longest(days):
    days = sorted(set(days))
    best, best_start, run, start = 0, None, 0, None
    prev = None
    for d in days:
        if prev is not None and d == prev + dt.timedelta(days=1):
            run += 1
        else:
            run, start = 1, d
        if run > best:
            best, best_start = run, start
        prev = d
    return len(days), best, best_start


def test_longest_runs_against_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2025, 3, 1, 6)
    rows = [(u, base + dt.timedelta(days=rng.randint(0, 40), hours=rng.randint(0, 12)))
            for u in range(1, 8) for _ in range(rng.randint(1, 30))]
    rows += [(9, base), (9, base + dt.timedelta(days=2)), (9, base + dt.timedelta(hours=3))]
    df = spark.createDataFrame(rows, "user_id bigint, ts timestamp_ntz")
    got = {r[0]: (r[1], r[2], r[3]) for r in O.longest_runs(df, "user_id", "ts").collect()}
    expected = {}
    for u, ts in rows:
        expected.setdefault(u, []).append(ts.date())
    assert got == {u: _longest(v) for u, v in expected.items()}


def test_top_values_by_other_aggregate_and_missing_table_default(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 9), (None, 5)], "f string, w int")
    out = O.top_values(df, "f", order_by=F.sum("w"))
    assert [r[0] for r in out.collect()] == ["b", None, "a"]
    fallback = O.column_values(spark, "no_such_table_here", "f", default=["x", "y"])
    assert [r[0] for r in fallback.collect()] == ["x", "y"]
    with pytest.raises(ValueError):
        O.column_values(spark, "no_such_table_here", "f")


def test_enrichments_add_one_column_each(spark):
    df = spark.createDataFrame([(100.0, 10, "https://a.test/p?utm_source=x", dt.date(2024, 8, 31))],
                               "weight_kg double, reps int, url string, d date")
    out = (df.transform(O.with_set_metrics)
           .transform(O.with_url_host, "url")
           .transform(O.with_url_parameter, "url", "utm_source")
           .transform(O.with_age_months, "d", dt.date(2025, 2, 28))
           .transform(O.with_surrogate_key, ["reps", "url"], "key"))
    r = out.first()
    assert (float(r["volume"]), float(r["estimated_1rm"]), r["url_host"], r["utm_source"],
            r["months_since"]) == (1000.0, 133.37, "a.test", "x", 6)
    assert len(r["key"]) == 32
