"""Exact arithmetic on counts."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, when


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, divisor)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` rounded half up to two decimals, or 0.0 if ``denominator`` is 0."""
    return when(
        denominator > 0,
        integer_divide(200 * numerator + denominator, 2 * denominator) / 100,
    ).otherwise(0.0)
