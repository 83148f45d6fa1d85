"""Strength-training arithmetic on logged sets, in exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import ColumnOrName, to_col

# Brzycki one-rep-max estimate: weight / (1.0278 - 0.0278 x reps).
BRZYCKI_INTERCEPT = Decimal("1.0278")
BRZYCKI_SLOPE = Decimal("0.0278")
WEIGHT_TYPE = "decimal(10,2)"


def weight_decimal(weight: ColumnOrName) -> Column:
    """Weight as decimal(10,2), rounded half away from zero from its shortest decimal text."""
    return to_col(weight).cast(WEIGHT_TYPE)


def set_volume(weight: ColumnOrName, reps: ColumnOrName) -> Column:
    """Volume of a set: weight x reps (NULL when either is NULL)."""
    return to_col(weight) * to_col(reps)


def estimated_1rm(weight: ColumnOrName, reps: ColumnOrName) -> Column:
    """Brzycki estimate rounded to 2 places (half away from zero) when reps > 0, otherwise 0.

    NULL reps give 0; NULL weight with reps > 0 gives NULL. From 37 reps the divisor turns
    negative and so does the estimate; integer reps never make it zero."""
    w, r = to_col(weight), to_col(reps)
    divisor = F.lit(BRZYCKI_INTERCEPT) - F.lit(BRZYCKI_SLOPE) * r
    return (F.when(r > 0, F.round(w / divisor, 2))
            .otherwise(F.lit(Decimal("0.00")))
            .cast("decimal(38,2)"))
