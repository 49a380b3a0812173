"""Fixed-point sums and means that round like decimals with the performance of doubles.

A floating-point sum depends on the order of its terms, so a mean that lies on a rounding boundary
(12.325) would change with the partitioning. To avoid this, each value is first converted to fixed point:
scaled by 1e9 and rounded to an integer. Doubles add integers exactly in any order, and a single correctly
rounded division then preserves exact ties. This holds for totals up to about a billion with two-decimal
values, which is ample for a day or a window. Totals over many cities or the full history are summed as
decimals instead, using :func:`decimal_sum` or :func:`to_wide_decimal`, and are exact at any size.

Individual values don't need this: Spark's ``round`` and ``bround`` use a double's decimal representation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE_DIGITS = 9
SCALE_FACTOR = 10.0**SCALE_DIGITS


def to_fixed_point(value: Column | str) -> Column:
    """Convert ``value`` to fixed point by scaling it by 1e9 and rounding to an integer."""
    return F.rint((F.col(value) if isinstance(value, str) else value) * SCALE_FACTOR)


def divide_fixed_point(
    total: Column, count: Column | int = 1, shift: int = 0
) -> Column:
    """Return fixed-point ``total / count`` as an unscaled double times ``10 ** shift``, or null if ``count`` is 0."""
    return F.try_divide(
        total.cast("double"), F.lit(count * 10.0 ** (SCALE_DIGITS - shift))
    )


def divide_half_even(total: Column, count: Column | int = 1, *, places: int) -> Column:
    """Divide fixed-point ``total`` by ``count``, rounding half to even. Never returns negative zero."""
    return F.rint(divide_fixed_point(total, count, places)) / 10.0**places + 0.0


def divide_half_up(total: Column, count: Column | int = 1, *, places: int) -> Column:
    """Divide fixed-point ``total`` by ``count``, rounding half away from zero."""
    return F.round(divide_fixed_point(total, count, places)) / 10.0**places


def fixed_point_sum(value: Column | str) -> Column:
    """Aggregate: return the fixed-point sum, or null if there are no values."""
    return F.sum(to_fixed_point(value))


def to_wide_decimal(scaled_value: Column) -> Column:
    """Cast a fixed-point value to a wide decimal so that large sums stay exact."""
    return scaled_value.cast("decimal(24, 0)")


def decimal_sum(value: Column | str) -> Column:
    """Aggregate: like :func:`fixed_point_sum`, but exact for any number of range-checked values."""
    return F.sum(to_wide_decimal(to_fixed_point(value).cast("long")))


def total(value: Column | str) -> Column:
    """Aggregate: return the unrounded sum, or null if there are no values."""
    return divide_fixed_point(fixed_point_sum(value))


def mean(value: Column | str) -> Column:
    """Aggregate: return the unrounded mean, or null if there are no values."""
    return divide_fixed_point(fixed_point_sum(value), F.count(value))


def decimal_mean(value: Column | str) -> Column:
    """Aggregate: like :func:`mean`, but safe for any number of range-checked values."""
    return divide_fixed_point(decimal_sum(value), F.count(value))


def rounded_mean(value: Column | str, places: int) -> Column:
    """Aggregate: return the mean of range-checked values, rounded half away from zero as in reports."""
    return divide_half_up(decimal_sum(value), F.count(value), places=places)


def difference(left: Column | str, right: Column | str) -> Column:
    """Return ``left - right`` without floating-point error, so that 0.3 - 0.2 is 0.1."""
    return divide_fixed_point(to_fixed_point(left) - to_fixed_point(right))
