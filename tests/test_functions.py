"""Column functions on small inline rows, including NULLs and edge values."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from millrace import functions as M


def one(spark, ddl, rows, expr):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_surrogate_key_known_hashes(spark):
    rows = [("a", "b", "c"), ("a", None, "c")]
    got = one(spark, "c1 string, c2 string, c3 string", rows, M.surrogate_key(["c1", "c2", "c3"]))
    assert got == ["7b193b3d33184464106f41ddf733783b", "4f32a73dc87b7bbb7a654d8898d58c7e"]


def test_surrogate_key_separator_collides_and_legacy_null(spark):
    rows = [("a-b", "c"), ("a", "b-c"), (None, "c")]
    got = one(spark, "x string, y string", rows, M.surrogate_key(["x", "y"]))
    assert got[0] == got[1]
    legacy = one(spark, "x string, y string", rows, M.surrogate_key(["x", "y"], legacy_null=True))
    assert legacy[2] == one(spark, "x string", [("-c",)], F.md5("x"))[0]


def test_surrogate_key_of_timestamp_and_integers(spark):
    df = spark.createDataFrame([(7, dt.datetime(2025, 3, 1, 5, 1, 1, 920100), 4),
                                (7, dt.datetime(2025, 3, 1, 5, 1, 1), 4)],
                               "u bigint, t timestamp_ntz, m bigint")
    got = [r[0] for r in df.select(M.surrogate_key(["u", "t", "m"])).collect()]
    assert got[0] == one(spark, "s string", [("7-2025-03-01 05:01:01.9201-4",)], F.md5("s"))[0]
    assert got[1] == one(spark, "s string", [("7-2025-03-01 05:01:01-4",)], F.md5("s"))[0]


def test_safe_arithmetic(spark):
    ddl = "a int, b int, c int"
    rows = [(None, None, 2), (None, None, None), (1, 2, 3)]
    assert one(spark, ddl, rows, M.safe_sum(["a", "b", "c"])) == [2, 0, 6]
    assert one(spark, ddl, rows, M.safe_difference(["a", "b", "c"])) == [-2, 0, -4]
    ratios = one(spark, "n int, d int", [(6, 0), (10, 5), (7, 2), (None, 3), (3, None)],
                 M.safe_ratio("n", "d"))
    assert ratios == [None, 2.0, 3.5, None, None]


def test_bucket_fixture_values(spark):
    rows = [(190000.0,), (399999.99,), (400000.0,), (610000.0,), (200000.0,), (600000.0,), (None,)]
    got = one(spark, "amount double", rows, M.bucket("amount", 200000, 600000, 4))
    assert got == [0, 2, 3, 5, 1, 5, None]


def test_haversine_paris_amsterdam(spark):
    ddl = "a double, b double, c double, d double"
    rows = [(48.864716, 2.349014, 52.379189, 4.899431), (None, 2.0, 1.0, 1.0)]
    mi = one(spark, ddl, rows, M.haversine_distance("a", "b", "c", "d"))
    km = one(spark, ddl, rows, M.haversine_distance("a", "b", "c", "d", unit="km"))
    assert round(mi[0]) == 267 and round(km[0]) == 430
    assert mi[1] is None


def test_url_parts(spark):
    """Host, path and campaign of each link, cut as plain text."""
    cases = {
        "https://join.gym.test?utm_source=poster&plan=plus": ("join.gym.test", "", "poster"),
        "gym.test/spring/?utm_source=&a=1": ("gym.test", "spring/", None),
        "http://gym.test:8443/a/b?utm_source=mail": ("gym.test:8443", "a/b", "mail"),
        "android-app://gym.test/open?x": ("gym.test", "/gym.test/open", None),
        "https://gym.test/club#hours": ("gym.test", "club#hours", None),
        "": ("", "", None),
        None: (None, None, None),
    }
    urls = [(u,) for u in cases]
    for i, part in enumerate((M.url_host("u"), M.url_path("u"), M.url_parameter("u", "utm_source"))):
        assert one(spark, "u string", urls, part) == [c[i] for c in cases.values()]


def test_exact_parameter_ends_at_a_fragment(spark):
    rows = [("https://fw.test/get?xbuild=1&build=751#notes",), ("fw.test?build=#notes",),
            ("fw.test?build=7&channel=beta",)]
    assert one(spark, "u string", rows, M.url_parameter("u", "build", exact=True)) == [
        "751", None, "7"]


def test_text_with_a_line_break_at_its_end_is_no_time_or_number(spark):
    for parse, good in ((M.parse_event_time, "2025-03-01T00:00:00"),
                        (M.parse_day_first_minutes, "01/03/2025 10:00")):
        found = one(spark, "t string", [(good,), (good + "\n",)], parse("t"))
        assert found[0] is not None and found[1] is None
    assert one(spark, "t string", [("1,5",), ("1,5\n",)], M.decimal_text_to_double("t")) == [1.5, None]


def test_url_parameter_text_and_exact_match(spark):
    rows = [("https://x.test/?xid=1&id=2",), ("https://x.test/?id=&a=1",)]
    assert one(spark, "u string", rows, M.url_parameter("u", "id")) == ["1", None]
    assert one(spark, "u string", rows, M.url_parameter("u", "id", exact=True)) == ["2", None]


def test_months_since_month_ends_and_nulls(spark):
    rows = [(dt.date(2023, 8, 31),), (dt.date(2023, 8, 30),), (dt.date(2024, 3, 15),), (None,),
            (dt.date(2023, 8, 29),)]
    got = one(spark, "d date", rows, M.months_since(dt.date(2024, 2, 29), "d"))
    assert got == [6, 5, 0, None, 6]
    future = one(spark, "d date", [(dt.date(2025, 8, 1),)], M.months_since(dt.date(2025, 4, 30), "d"))
    assert future == [-3]


def test_parse_event_time(spark):
    rows = [("2025-03-01T00:01:13.092240",), ("2025-03-01T00:01:13.09Z",), ("2025-03-01 02:46:35",),
            ("2025-03-01T02:46:35",), ("2025-02-30T00:00:00",), ("2025-03-01T24:00:00",),
            ("N/A",), ("",), (None,), ("2025-03-01T00:00:00.1234567",), ("2025-03-01 02:46:35Z",),
            ("2025-03-01T00:00:60",)]
    got = one(spark, "t string", rows, M.parse_event_time("t"))
    assert got == [dt.datetime(2025, 3, 1, 0, 1, 13, 92240), dt.datetime(2025, 3, 1, 0, 1, 13, 90000),
                   dt.datetime(2025, 3, 1, 2, 46, 35), dt.datetime(2025, 3, 1, 2, 46, 35),
                   None, None, None, None, None, None, None, None]


def test_parse_day_first_minutes(spark):
    rows = [("31/01/2025 23:59",), ("1/2/2025 10:00",), ("30/02/2025 10:00",), ("01/02/2025 24:00",),
            (None,)]
    got = one(spark, "t string", rows, M.parse_day_first_minutes("t"))
    assert got == [dt.datetime(2025, 1, 31, 23, 59), None, None, None, None]


def test_decimal_text_to_double(spark):
    rows = [(" 23,1 ",), ("24.3",), ("NaN",), ("",), ("abc",), ("999.9",), (None,), ("-5",)]
    got = one(spark, "t string", rows, M.decimal_text_to_double("t"))
    assert got[:2] == [23.1, 24.3] and math.isnan(got[2])
    assert got[3:] == [None, None, 999.9, None, -5.0]


def test_estimated_1rm_edges(spark):
    ddl = "w double, r int"
    rows = [(100.0, 37), (100.0, 0), (100.0, None), (None, 5), (100.0, 10), (100.0, 1), (2.675, 1)]
    got = one(spark, ddl, rows, M.estimated_1rm(M.weight_decimal("w"), F.col("r")))
    assert got == [Decimal("-125000.00"), Decimal("0.00"), Decimal("0.00"), None,
                   Decimal("133.37"), Decimal("100.00"), Decimal("2.68")]


def test_slugify():
    assert M.slugify("blue's") == "blues"
    assert M.slugify("Chest Press") == "chest_press"
    assert M.slugify("1st place") == "_1st_place"
    assert M.slugify("a - b") == "a_b"


def test_week_start(spark):
    rows = [(dt.date(2025, 3, 2),), (dt.date(2025, 3, 3),), (dt.date(2025, 3, 9),)]
    got = one(spark, "d date", rows, M.week_start("d"))
    assert got == [dt.date(2025, 2, 24), dt.date(2025, 3, 3), dt.date(2025, 3, 3)]


def test_hours_between(spark):
    rows = [(dt.datetime(2025, 1, 1, 0, 0), dt.datetime(2025, 1, 1, 1, 30)),
            (dt.datetime(2025, 1, 1, 2, 0), dt.datetime(2025, 1, 1, 1, 0)),
            (dt.datetime(2025, 1, 1, 2, 0), None)]
    got = one(spark, "a timestamp_ntz, b timestamp_ntz", rows, M.hours_between("a", "b"))
    assert got == [1.5, -1.0, None]
