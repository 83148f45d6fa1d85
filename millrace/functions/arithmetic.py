"""NULL-tolerant arithmetic, equal-width binning and great-circle distance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import ColumnOrName, to_col

# Mean Earth radius in statute miles and the mile-to-kilometre factor used for distances.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def safe_sum(columns: Sequence[ColumnOrName]) -> Column:
    """Row-wise sum in which a NULL operand counts as 0; all NULL gives 0, never NULL."""
    if not columns:
        raise ValueError("safe_sum needs at least one column")
    total = F.coalesce(to_col(columns[0]), F.lit(0))
    for c in columns[1:]:
        total = total + F.coalesce(to_col(c), F.lit(0))
    return total


def safe_difference(columns: Sequence[ColumnOrName]) -> Column:
    """The first column minus all others, each NULL operand counting as 0."""
    if not columns:
        raise ValueError("safe_difference needs at least one column")
    result = F.coalesce(to_col(columns[0]), F.lit(0))
    for c in columns[1:]:
        result = result - F.coalesce(to_col(c), F.lit(0))
    return result


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """True division that yields NULL for a zero divisor or a NULL operand instead of failing."""
    return F.try_divide(to_col(numerator), to_col(denominator))


def bucket(value: ColumnOrName, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bin number: 1..n inside [min, max), 0 below min, n + 1 at or above max."""
    if num_buckets <= 0:
        raise ValueError("num_buckets must be positive")
    return F.width_bucket(to_col(value), F.lit(float(min_value)), F.lit(float(max_value)),
                          F.lit(num_buckets))


def haversine_distance(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName,
                       lon2: ColumnOrName, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees, in miles ('mi') or km ('km')."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    la1, lo1 = F.radians(to_col(lat1)), F.radians(to_col(lon1))
    la2, lo2 = F.radians(to_col(lat2)), F.radians(to_col(lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    miles = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles
