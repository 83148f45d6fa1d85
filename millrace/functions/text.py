"""Text functions: URL parts cut as plain text, decimal-comma numbers, blank handling, slugs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import ColumnOrName, to_col

# Scheme prefixes removed before cutting the host, in the order they are removed.
HOST_SCHEME_PREFIXES = ("android-app://", "http://", "https://")
# Scheme prefixes removed before cutting the path (an app scheme is kept there).
PATH_SCHEME_PREFIXES = ("http://", "https://")


def _strip_all(c: Column, prefixes: tuple[str, ...]) -> Column:
    for p in prefixes:
        c = F.replace(c, F.lit(p), F.lit(""))
    return c


def url_host(url: ColumnOrName) -> Column:
    """Host of a URL cut as text: drop every scheme prefix, keep what precedes the first '/',
    then what precedes the first '?'. A port stays; case is kept; NULL gives NULL."""
    rest = _strip_all(to_col(url), HOST_SCHEME_PREFIXES)
    return F.split_part(F.split_part(rest, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: ColumnOrName) -> Column:
    """Path of a URL cut as text, without leading slash: drop 'http(s)://', take the text after
    the first remaining '/' ('' when there is none), then cut it at the first '?'."""
    rest = _strip_all(to_col(url), PATH_SCHEME_PREFIXES)
    slash = F.instr(rest, "/")
    after = F.when(slash > 0, F.substr(rest, slash + 1)).when(slash == 0, F.lit(""))
    return F.split_part(after, F.lit("?"), F.lit(1))


def url_parameter(url: ColumnOrName, name: str, exact: bool = False) -> Column:
    """Value of a query parameter cut as text: what follows the first '<name>=' up to the next
    '&' or the end. NULL when the URL is NULL, the name is absent or the value is ''.

    By default the name may end a longer one (``id`` also matches ``xid=``); ``exact=True``
    only accepts it right after '?' or '&' and ends its value at a fragment ('#') as well."""
    u = to_col(url)
    if exact:
        value = F.regexp_extract(u, r"[?&]" + re.escape(name) + r"=([^&#]*)", 1)
        found = u.rlike(r"[?&]" + re.escape(name) + r"=")
        return F.when(found, F.nullif(value, F.lit("")))
    needle = name + "="
    pos = F.instr(u, needle)
    value = F.split_part(F.substr(u, pos + F.lit(len(needle))), F.lit("&"), F.lit(1))
    return F.when(pos > 0, F.nullif(value, F.lit("")))


def blank_to_null(c: ColumnOrName) -> Column:
    """'' becomes NULL; strings of spaces or padded strings are left as they are."""
    return F.nullif(to_col(c), F.lit(""))


def decimal_text_to_double(c: ColumnOrName) -> Column:
    """Parse decimal text that may use ',' as the decimal point.

    Surrounding spaces are trimmed; 'NaN' gives NaN; anything that is not a plain decimal
    number ('' included) gives NULL."""
    t = F.trim(to_col(c))
    number = t.rlike(r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)\z")
    return (F.when(number, F.regexp_replace(t, ",", ".").cast("double"))
            .when(t == F.lit("NaN"), F.lit(float("nan"))))


def slugify(text: str) -> str:
    """Column name made of a value: its ASCII letters (lower case), digits and underscores, with
    one '_' for each run of spaces and dashes, and a '_' before a digit at the start."""
    allowed = "abcdefghijklmnopqrstuvwxyz0123456789_"
    out: list[str] = []
    in_gap = False
    for char in text.lower():
        gap = char in " -"
        if gap and not in_gap:
            out.append("_")
        elif char in allowed:
            out.append(char)
        in_gap = gap
    return ("_" if out and out[0].isdecimal() else "") + "".join(out)
