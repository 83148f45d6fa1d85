"""Date and time functions: service age in months, strict text-to-timestamp parsing, weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import ColumnOrName, to_col

# ISO event time: date 'T' time with an optional 1-6 digit fraction and optional trailing 'Z'
# (ignored), or date, one space, whole-second time.
_EVENT_TIME = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
               r"(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?| [0-9]{2}:[0-9]{2}:[0-9]{2})\z")
# Day-first logger time 'DD/MM/YYYY HH:MM'.
_DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"


def as_of_literal(as_of: dt.date | dt.datetime | str | Column) -> Column:
    """A run-time parameter as a literal column (date, datetime or ISO text)."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return F.lit(dt.date.fromisoformat(as_of)) if len(as_of) == 10 else F.lit(dt.datetime.fromisoformat(as_of))
    return F.lit(as_of)


def ntz_literal(value: dt.date | dt.datetime | str) -> Column:
    """A wall-clock timestamp_ntz literal; built from text so no time zone can shift it."""
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()
    return F.lit(value).cast("timestamp_ntz")


def months_since(as_of: dt.date | str | Column, date: ColumnOrName) -> Column:
    """Whole months from ``date`` to ``as_of``, truncated toward zero (negative for future dates).

    12 x year difference + month difference, plus the day difference / 31 unless both dates are
    the last days of their months; NULL date gives NULL."""
    months = F.months_between(as_of_literal(as_of), to_col(date), roundOff=False)
    return months.cast("int")


def parse_event_time(text: ColumnOrName) -> Column:
    """Strictly parse device event-time text into timestamp_ntz.

    Accepts 'YYYY-MM-DDTHH:MM:SS' with an optional 1-6 digit fraction and an optional final 'Z'
    (ignored), or 'YYYY-MM-DD HH:MM:SS'. Anything else, or a date/time that does not exist,
    gives NULL; nothing is shifted by a time zone. One pattern test guards the shape, then
    Spark's own text-to-timestamp cast (which rejects impossible dates and times) does the
    conversion, so no part is extracted by a regular expression."""
    t = to_col(text)
    return F.when(t.rlike(_EVENT_TIME), F.rtrim(t, F.lit("Z")).try_cast("timestamp_ntz"))


def parse_day_first_minutes(text: ColumnOrName) -> Column:
    """Parse 'DD/MM/YYYY HH:MM' (24-hour clock, seconds 0) into timestamp_ntz; NULL when the text
    does not match or names no real date and time."""
    t = to_col(text)
    iso = F.concat(F.substr(t, F.lit(7), F.lit(4)), F.lit("-"), F.substr(t, F.lit(4), F.lit(2)),
                   F.lit("-"), F.substr(t, F.lit(1), F.lit(2)), F.lit(" "),
                   F.substr(t, F.lit(12), F.lit(5)), F.lit(":00"))
    return F.when(t.rlike(_DAY_FIRST), iso.try_cast("timestamp_ntz"))


def week_start(date: ColumnOrName) -> Column:
    """The Monday on or before a date (or the date of a timestamp)."""
    d = to_col(date).cast("date")
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


# Spark's timestamp_add / timestamp_diff pass timestamp_ntz values through the session time zone,
# which shifts wall-clock times inside a daylight-saving gap. The helpers below read zone-free
# fields (date, hour, minute, second) and add intervals instead, so they never go through a zone.

# Epoch as a wall-clock timestamp_ntz, the origin for zone-free microsecond arithmetic.
EPOCH_NTZ = "1970-01-01 00:00:00"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Wall-clock microseconds from ``start`` to ``end`` (timestamp_ntz), negative when end is
    earlier."""
    return micros_since_epoch(end) - micros_since_epoch(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional hours from ``start`` to ``end`` (negative when end precedes start)."""
    return micros_between(start, end) / F.lit(3_600_000_000.0)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def micros_since_epoch(ts: ColumnOrName) -> Column:
    """Wall-clock microseconds of a timestamp_ntz since 1970-01-01 00:00:00 (no time zone): the
    day number of its date plus its time of day, all read from zone-free fields."""
    t = to_col(ts).cast("timestamp_ntz")
    days = F.unix_date(t.cast("date")).cast("long")
    seconds = F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)
    return (days * F.lit(86_400_000_000) + F.hour(t).cast("long") * F.lit(3_600_000_000)
            + F.minute(t).cast("long") * F.lit(60_000_000) + seconds.cast("long"))


def ntz_from_micros(us: ColumnOrName) -> Column:
    """Inverse of ``micros_since_epoch``."""
    seconds = (to_col(us) / F.lit(1_000_000)).cast("decimal(20,6)")
    return F.lit(EPOCH_NTZ).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds)


def shift(ts: ColumnOrName, datepart: str, amount: ColumnOrName | int,
          is_date: bool = False) -> Column:
    """``ts`` moved by ``amount`` units of ``datepart`` (year, quarter, month, week, day, hour,
    minute, second) on the wall clock. With ``is_date`` the value is a date and stays one
    (day-or-coarser units only); month arithmetic clamps to the last day of shorter months."""
    n = amount if isinstance(amount, Column) else F.lit(amount)
    unit = datepart.lower()
    c = to_col(ts)
    if unit in ("year", "quarter", "month"):
        months = (n * F.lit({"year": 12, "quarter": 3, "month": 1}[unit])).cast("int")
        return F.add_months(c, months) if is_date else c + F.make_ym_interval(F.lit(0), months)
    if unit in ("week", "day"):
        days = (n * F.lit(7 if unit == "week" else 1)).cast("int")
        if is_date:
            return F.date_add(c, days)
        return c + F.make_dt_interval(days, F.lit(0), F.lit(0), F.lit(0).cast("decimal(18,6)"))
    if is_date:
        raise ValueError(f"a date cannot move by {datepart!r}")
    if unit in ("hour", "minute", "second"):
        zero = F.lit(0)
        hours = n.cast("int") if unit == "hour" else zero
        minutes = n.cast("int") if unit == "minute" else zero
        seconds = (n if unit == "second" else zero).cast("decimal(18,6)")
        return c + F.make_dt_interval(zero, hours, minutes, seconds)
    raise ValueError(f"unknown datepart {datepart!r}")


def hour_start(ts: ColumnOrName) -> Column:
    """A timestamp_ntz truncated to its hour, rebuilt from its zone-free fields (no session zone,
    so no daylight-saving shift)."""
    t = to_col(ts).cast("timestamp_ntz")
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0),
                                F.lit(0))
