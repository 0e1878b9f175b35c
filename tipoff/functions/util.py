"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator, denominator) -> Column:
    """numerator / denominator as double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(as_col(numerator).cast("double"), as_col(denominator).cast("double"))


def ratio_or_zero(numerator, denominator) -> Column:
    """numerator / denominator as double, 0 when the divisor is 0 (an undefined metric)."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def round_half_up(c, places: int) -> Column:
    """Round half away from zero through decimal arithmetic, so 0.4745 gives 0.475."""
    return F.round(as_col(c).cast("decimal(38,18)"), places).cast("double")
