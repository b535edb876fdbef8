"""Column expressions for validating, comparing and formatting doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is finite, preserving nulls. Spark sorts NaN above infinity, so one check covers both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def round_for_comparison(
    value: Column | str, decimals: int = COMPARISON_DECIMALS
) -> Column:
    """Round ``value`` so that order-dependent floating-point error in sums cannot break a tie or flip a sign."""
    return F.round(value, decimals)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def format_double(value: Column) -> Column:
    """Return the shortest string that round-trips to ``value``: ``4200.0``, ``17.25``, ``5.0E-4``, ``1.25E7``, ``NaN``."""
    # Before Java 19, some very large and very small doubles are formatted with unnecessary digits.
    needs_reformat = (value != 0) & ~F.abs(value).between(1e-3, 1e15) & is_finite(value)
    candidates = F.transform(
        F.lit(["%.14E", "%.15E", "%.16E"]), lambda fmt: F.printf(fmt, value)
    )
    shortest_exact = F.get(
        F.filter(candidates, lambda candidate: candidate.cast("double") == value), 0
    )
    unpadded = F.regexp_replace(shortest_exact, r"(\.\d+?)0*E\+?(-?)0*", "$1E$2")
    return F.coalesce(F.when(needs_reformat, unpadded), value.cast("string"))
