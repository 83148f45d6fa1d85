"""Surrogate keys: an MD5 of several fields rendered as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import ColumnOrName, to_col

# Text that stands in for a NULL field before hashing. This is the placeholder of the common
# SQL surrogate-key convention, so keys built here equal keys built by that convention.
SURROGATE_KEY_NULL = "_dbt_utils_surrogate_key_null_"
SURROGATE_KEY_SEPARATOR = "-"


def surrogate_key(fields: Sequence[ColumnOrName], null_text: str = SURROGATE_KEY_NULL,
                  legacy_null: bool = False) -> Column:
    """Lower-case hex MD5 of the fields' text joined by '-'.

    Each field is cast to text (timestamps as 'YYYY-MM-DD HH:MM:SS[.fraction]', integers as
    plain digits). A NULL field becomes ``null_text``, or '' with ``legacy_null``. The separator
    is not escaped, so ('a-b', 'c') and ('a', 'b-c') collide, as in the convention."""
    if not fields:
        raise ValueError("surrogate_key needs at least one field")
    fill = F.lit("" if legacy_null else null_text)
    parts = [F.coalesce(to_col(f).cast("string"), fill) for f in fields]
    return F.md5(F.concat_ws(SURROGATE_KEY_SEPARATOR, *parts))
