"""Property tests: URL cutting and strict time parsing against plain-Python statements of the
rules, on generated inputs (made up for the test)."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace import functions as M

SCHEMES = ["", "http://", "https://", "android-app://", "HTTP://", "ftp://"]
HOSTS = ["join.gym.test", "a.test:8443", "x", "", "m.site.test", "h?t"]
PATHS = ["", "/", "/offer", "/offer/x/", "/a/b?c", "/p#frag", "//double"]
QUERIES = ["", "?utm_source=mail", "?utm_source=", "?a=1&utm_source=x&b=2", "?xutm_source=old",
           "?xutm_source=old&utm_source=new", "?utm_source=a=b", "?q"]
FRAGMENTS = ["", "#form", "#utm_source=frag"]

urls = st.one_of(st.none(), st.builds(lambda *p: "".join(p), st.sampled_from(SCHEMES),
                                      st.sampled_from(HOSTS), st.sampled_from(PATHS),
                                      st.sampled_from(QUERIES), st.sampled_from(FRAGMENTS)))


def host_rule(url):
    if url is None:
        return None
    for prefix in ("android-app://", "http://", "https://"):
        url = url.replace(prefix, "")
    return url.split("/", 1)[0].split("?", 1)[0]


def path_rule(url):
    if url is None:
        return None
    for prefix in ("http://", "https://"):
        url = url.replace(prefix, "")
    after = url.split("/", 1)[1] if "/" in url else ""
    return after.split("?", 1)[0]


def parameter_rule(url, name="utm_source"):
    if url is None or name + "=" not in url:
        return None
    value = url.split(name + "=", 1)[1].split("&", 1)[0]
    return value or None


@settings(max_examples=8, deadline=None)
@given(st.lists(urls, min_size=40, max_size=40))
def test_url_parts_follow_the_text_rules(spark, batch):
    df = spark.createDataFrame([(u,) for u in batch], "u string")
    rows = df.select(M.url_host("u"), M.url_path("u"), M.url_parameter("u", "utm_source")).collect()
    for url, row in zip(batch, rows):
        assert tuple(row) == (host_rule(url), path_rule(url), parameter_rule(url)), url


_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?Z?"
                  r"| (\d{2}):(\d{2}):(\d{2}))", re.ASCII)


def event_time_rule(text):
    if text is None:
        return None
    m = _ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d = int(m[1]), int(m[2]), int(m[3])
    h, mi, s = (m[4], m[5], m[6]) if m[4] is not None else (m[8], m[9], m[10])
    frac = int((m[7] or "0").ljust(6, "0"))
    try:
        return dt.datetime(y, mo, d, int(h), int(mi), int(s), frac)
    except ValueError:
        return None


digits = st.integers(min_value=0, max_value=99).map(lambda v: f"{v:02d}")
times = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, z: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{z}",
    st.sampled_from(["2024", "2025", "2023", "0999"]), digits, digits,
    st.sampled_from(["T", " ", "t", "  "]), digits, digits, digits,
    st.sampled_from(["", ".1", ".123456", ".1234567", "."]), st.sampled_from(["", "Z", "+01:00"]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), times, st.text(max_size=12)), min_size=60, max_size=60))
def test_event_time_parsing_follows_the_format(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(M.parse_event_time("t")).collect()]
    assert got == [event_time_rule(t) for t in batch]


def months_rule(as_of: dt.date, d: dt.date | None):
    if d is None:
        return None

    def last_day(x: dt.date) -> bool:
        return (x + dt.timedelta(days=1)).month != x.month

    whole = 12 * (as_of.year - d.year) + (as_of.month - d.month)
    frac = 0 if (last_day(as_of) and last_day(d)) else (as_of.day - d.day) / 31
    return int(whole + frac)


dates = st.one_of(st.none(), st.dates(min_value=dt.date(2020, 1, 1), max_value=dt.date(2027, 12, 31)))


@settings(max_examples=8, deadline=None)
@given(st.dates(min_value=dt.date(2024, 1, 1), max_value=dt.date(2026, 12, 31)),
       st.lists(dates, min_size=40, max_size=40))
def test_months_since_follows_the_rule(spark, as_of, batch):
    df = spark.createDataFrame([(d,) for d in batch], "d date")
    got = [r[0] for r in df.select(M.months_since(as_of, "d")).collect()]
    assert got == [months_rule(as_of, d) for d in batch]


def decimal_rule(text):
    if text is None:
        return None
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)", t):
        return float(t.replace(",", "."))
    return float("nan") if t == "NaN" else None


decimal_texts = st.one_of(
    st.none(), st.sampled_from(["", "NaN", " NaN ", "nan", "999.9", "12,5", ",5", "7.", "-3,25"]),
    st.builds(lambda a, sep, b, pad: f"{pad}{a}{sep}{b}{pad}", st.integers(-999, 999),
              st.sampled_from([".", ","]), st.integers(0, 99), st.sampled_from(["", " ", "  "])),
    st.text(max_size=6))


@settings(max_examples=8, deadline=None)
@given(st.lists(decimal_texts, min_size=40, max_size=40))
def test_decimal_text_follows_the_rule(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(M.decimal_text_to_double("t")).collect()]
    for text, value in zip(batch, got):
        want = decimal_rule(text)
        if want is not None and want != want:
            assert value != value, text
        else:
            assert value == want, text


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-10**12, 10**12)),
                          st.one_of(st.none(), st.text(max_size=8))), min_size=30, max_size=30))
def test_surrogate_key_is_md5_of_joined_text(spark, batch):
    import hashlib
    df = spark.createDataFrame(batch, "a bigint, b string")
    got = [r[0] for r in df.select(M.surrogate_key(["a", "b"])).collect()]
    null = M.SURROGATE_KEY_NULL
    want = [hashlib.md5(f"{null if a is None else a}-{null if b is None else b}".encode())
            .hexdigest() for a, b in batch]
    assert got == want
