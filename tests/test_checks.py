"""Quality checks on passing, failing, NULL and empty inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace import checks as C


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_check_range(spark):
    df = spark.createDataFrame([(-1.0,), (11.0,), (None,), (float("nan"),), (12.0,)], "id double")
    assert C.check_range(df, "id", -1, 11).count() == 2
    assert C.check_range(df, "id", -1, 11, inclusive=False).count() == 4
    assert C.check_range(df, "id").count() == 0
    bounded = spark.createDataFrame([(5, 1, 4), (2, 1, 4), (None, 1, 4)], "v int, lo int, hi int")
    assert C.check_range(bounded, "v", F.col("lo"), F.col("hi")).count() == 1


def test_check_expression(spark):
    df = spark.createDataFrame([(0.5, 0.5), (0.2, 0.8), (0.1, None), (0.9, 0.9)],
                               "col_a double, col_b double")
    assert C.check_expression(df, "col_a + col_b = 1").count() == 1
    assert C.check_expression(df, ">= 0.5", column_name="col_a").count() == 2


def test_check_not_blank(spark):
    df = spark.createDataFrame([(1, ""), (2, "  "), (3, None), (4, "a"), (5, "\t")],
                               "id int, s string")
    out = C.check_not_blank(df, "s")
    assert out.columns == ["s"] and out.count() == 2
    assert C.check_not_blank(df, "s", trim_whitespace=False).count() == 1


def test_forbidden_and_allowed_values(spark):
    df = spark.createDataFrame([("Active",), ("active",), ("Scrapped",), ("Scrapped",), (None,)],
                               "status string")
    assert rows(C.check_forbidden_values(df, "status", ["Scrapped", "Retired"])) == [("Scrapped",)]
    assert rows(C.check_allowed_values(df, "status", ["Active"])) == [("Scrapped", 2),
                                                                      ("active", 1)]


def test_check_orphans(spark):
    child = spark.createDataFrame([(1,), (2,), (4,), (4,), (None,)], "id int")
    parent = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    assert rows(C.check_orphans(child, "id", parent, "id")) == [(4,), (4,)]
    assert C.check_orphans(child, "id", parent, "id", from_condition="id != 4").count() == 0


def test_rowcount_checks(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "g int")
    b = spark.createDataFrame([(1,), (3,), (None,), (None,)], "g int")
    eq = {r["g"]: (r["count_a"], r["count_b"], r["diff_count"])
          for r in C.check_equal_rowcount(a, b, ["g"]).collect()}
    assert eq == {1: (2, 1, 1), 2: (1, 0, 1), 3: (0, 1, 1), None: (1, 2, 1)}
    assert rows(C.check_equal_rowcount(a, a)) == [(4, 4, 0)]
    fewer = {r["g"]: r["row_count_delta"] for r in C.check_fewer_rows(a, b, ["g"]).collect()}
    assert fewer == {1: 1, 2: 1, 3: 0, None: 0}
    three = spark.createDataFrame([(1,)] * 3, "g int")
    four = spark.createDataFrame([(1,)] * 4, "g int")
    assert rows(C.check_fewer_rows(three, four)) == [(3, 4, 0)]
    assert rows(C.check_fewer_rows(four, four)) == [(4, 4, 1)]
    empty = spark.createDataFrame([], "g int")
    assert rows(C.check_equal_rowcount(empty, empty)) == [(0, 0, 0)]


def test_group_checks(spark):
    df = spark.createDataFrame([("x", None), ("x", None), ("y", 1), ("y", None), (None, None)],
                               "g string, v int")
    assert {tuple(r) for r in C.check_has_value(df, "v", ["g"]).collect()} == {(None, 0), ("x", 0)}
    assert rows(C.check_has_value(spark.createDataFrame([], "v int"), "v")) == [(0,)]
    gauges = spark.createDataFrame([("stuck", 14.5), ("stuck", 14.5), ("stuck", None), ("live", 14.5),
                                    ("live", 14.6), ("dead", None)], "gauge string, psi double")
    assert rows(C.check_not_constant(gauges, "psi", ["gauge"])) == [("stuck", 1)]
    # three of four repairs have a price, no cleaning has one
    tickets = spark.createDataFrame([("repair", 80.0), ("repair", 12.5), ("repair", 9.0),
                                     ("repair", None), ("cleaning", None)], "kind string, cost double")
    for least, most, failing in ((0.75, 1, {"cleaning"}), (0.76, 1, {"cleaning", "repair"}),
                                 (0, 0.74, {"repair"}), (0, 0.75, set())):
        found = C.check_fill_rate(tickets, "cost", least, most, group_by=["kind"]).collect()
        assert {r["kind"] for r in found} == failing
    assert C.check_fill_rate(tickets.limit(0), "cost", 0.5).count() == 0


def test_check_freshness_ignoring_time(spark):
    as_of = dt.datetime(2025, 5, 1, 10, 0)
    df = spark.createDataFrame([(1, dt.datetime(2025, 4, 30, 0, 0)), (2, None)],
                               "g int, created_at timestamp_ntz")
    assert rows(C.check_freshness(df, "created_at", "day", 1, as_of, group_by=["g"])) == [
        (1, dt.datetime(2025, 4, 30), dt.datetime(2025, 4, 30, 10, 0))]
    assert C.check_freshness(df, "created_at", "day", 1, as_of, ignore_time_component=True,
                             group_by=["g"]).count() == 0


def test_check_unique_key(spark):
    df = spark.createDataFrame([("M-1", 1), ("M-1", 2), ("M-2", 1), ("M-2", 1), ("M-2", 1), (None, 4),
                                (None, 4)], "machine_code string, visit_no int")
    found = C.check_unique_key(df, ["machine_code", "visit_no"]).collect()
    assert {tuple(r) for r in found} == {("M-2", 1, 3), (None, 4, 2)}
    assert C.check_unique_key(df, ["machine_code"]).count() == 3


def test_checks_of_a_whole_table_equal_a_plain_order(spark):
    numbers = [3, 4, 4, 5, 9, 10, 25, 26, 27, 60]
    df = spark.createDataFrame([(n,) for n in numbers], "n long")
    expected = [(b, a) for a, b in zip(numbers, numbers[1:]) if b != a + 1]
    assert sorted(rows(C.check_sequence(df, "n", bucket=F.floor(F.col("n") / 7)))) == expected
    spans = spark.createDataFrame([(1, 5), (5, 9), (8, 12), (40, 41), (41, 41)], "a long, b long")
    found = C.check_no_overlap(spans, "a", "b", bucket=F.floor(F.col("a") / 4))
    assert sorted(rows(found)) == [(5, 9, 8), (41, 41, None)]
    for check in (lambda: C.check_sequence(df, "n"), lambda: C.check_no_overlap(spans, "a", "b")):
        with pytest.raises(ValueError, match="bucket"):
            check()


def test_visits_may_touch_part_or_overlap(spark):
    """Hours of a technician's visits: two that touch, then a pause, then two that overlap."""
    visits = spark.createDataFrame(
        [("touch", 8, 9), ("touch", 9, 11), ("pause", 8, 9), ("pause", 10, 11), ("overlap", 8, 10),
         ("overlap", 9, 11), ("empty", 8, 8), ("open", 8, None)], "day string, start int, stop int")

    def failing(**options) -> set[str]:
        return {r["day"] for r in C.check_no_overlap(visits, "start", "stop", ["day"], **options)
                .collect()}

    assert failing() == {"overlap", "empty", "open"}
    assert failing(gaps="not_allowed") == {"pause", "overlap", "empty", "open"}
    assert failing(gaps="required") == {"touch", "overlap", "empty", "open"}
    assert failing(zero_length_range_allowed=True) == {"overlap", "open"}
    with pytest.raises(ValueError):
        failing(gaps="sometimes")


def test_check_sequence(spark):
    df = spark.createDataFrame([(1, 2), (1, 4), (1, 6), (2, 1), (2, 3), (2, 3), (2, 7), (2, None)],
                               "g int, v int")
    got = C.check_sequence(df, "v", 2, group_by=["g"])
    assert sorted((r["v"], r["previous_v"]) for r in got.collect()) == [(3, 3), (7, 3)]
    hours = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, h)) for h in (0, 1, 2, 4)],
                                  "g int, t timestamp_ntz")
    assert C.check_sequence(hours, "t", 1, datepart="hour", group_by=["g"]).count() == 1


def test_set_checks(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "z")], "id int, s string")
    b = spark.createDataFrame([(1, "x"), (2, None), (4, "w")], "id int, s string")
    assert rows(C.check_tables_equal(a, b)) == [("a_minus_b", 3, "z"), ("b_minus_a", 4, "w")]
    assert C.check_tables_equal(a, a.union(a)).count() == 0
    assert C.check_tables_equal(a, b, ["id"]).count() == 2
    sold = spark.createDataFrame([("basic",), ("basic",), ("plus",), (None,)], "plan string")
    used = spark.createDataFrame([(7, "plus"), (8, "basic"), (9, None)], "user_id int, tariff string")
    assert {tuple(r) for r in C.check_value_counts(sold, "plan", used, "tariff").collect()} == {
        ("basic", 2), ("basic", 1)}
    assert C.check_value_counts(sold, "plan", sold.distinct().union(
        sold.where("plan = 'basic'").limit(1)), "plan").count() == 0


def test_quality_report_statuses(spark):
    t = spark.createDataFrame([(i, None if i == 0 else i) for i in range(200)], "k int, v int")
    report = C.quality_report(
        {"t": t},
        rules=[C.RowRule("v_not_null", "t", F.col("v").isNull()),
               C.RowRule("v_small", "t", F.col("v") > 10),
               C.RowRule("k_positive", "t", F.col("k") < 0)],
        checks=[C.ScoredCheck("k_unique", "t", C.check_unique_key(t, ["k"]))])
    assert {r["check_name"]: (r["failures"], r["status"]) for r in report.collect()} == {
        "v_not_null": (1, "warn"), "v_small": (189, "error"), "k_positive": (0, "pass"),
        "k_unique": (0, "pass")}


def test_quality_report_thresholds_and_stored_violations(spark, scratch):
    t = spark.createDataFrame([(i, None if i < 3 else i) for i in range(50)], "k int, v int")
    rules = [C.RowRule("v_not_null", "t", F.col("v").isNull(), warn_above=0, error_above=5),
             C.RowRule("v_small", "t", F.col("v") > 40, where=F.col("k") > 45)]
    report = C.quality_report({"t": t}, rules=rules)
    assert {r["check_name"]: (r["failures"], r["status"]) for r in report.collect()} == {
        "v_not_null": (3, "warn"), "v_small": (4, "error")}
    C.store_violations({"t": t}, rules, [], scratch)
    assert spark.read.parquet(f"{scratch}/v_not_null").count() == 3


def test_rowcount_checks_can_skip_unmatched_groups(spark):
    a = spark.createDataFrame([(1,), (1,), (2,)], "g int")
    b = spark.createDataFrame([(1,), (3,)], "g int")
    assert rows(C.check_equal_rowcount(a, b, ["g"], skip_unmatched=True)) == [(1, 2, 1, 1)]
    assert rows(C.check_fewer_rows(a, b, ["g"], skip_unmatched=True)) == [(1, 2, 1, 1)]


def test_report_scores_for_comparison_checks(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (3,)], "g int")
    b = spark.createDataFrame([(1,), (2,), (2,), (2,), (4,)], "g int")
    checks = [
        C.ScoredCheck("rowcount", "a", C.check_equal_rowcount(a, b, ["g"]), score=C.rowcount_score()),
        C.ScoredCheck("fewer", "a", C.check_fewer_rows(a, b, ["g"]), score=C.fewer_rows_score()),
        C.ScoredCheck("equal", "a", C.check_tables_equal(a, b), score=C.tables_equal_score()),
    ]
    got = {r["check_name"]: r["failures"] for r in C.quality_report({"a": a}, checks=checks).collect()}
    # per group |a - b|: g1 1, g2 2, g3 1, g4 1; deltas: g1 1, g3 1; as sets a has 3, b has 4
    assert got == {"rowcount": 5, "fewer": 2, "equal": 2 + 0}
