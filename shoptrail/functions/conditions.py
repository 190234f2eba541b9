"""Optional filter predicates. Each matches all rows if its parameter is empty; otherwise nulls never match.

The parameters are columns, so the same predicates work for a single task's literals and for a table of tasks.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, arrays_overlap, size


def in_range(value: Column, low: Column, high: Column) -> Column:
    """Check an inclusive range. Matches all rows if either bound is null."""
    return low.isNull() | high.isNull() | value.between(low, high)


def in_list(value: Column, allowed: Column) -> Column:
    return (size(allowed) == 0) | array_contains(allowed, value)


def overlaps(values: Column, filter_values: Column) -> Column:
    return (size(filter_values) == 0) | arrays_overlap(values, filter_values)


def equals(value: Column, filter_value: Column) -> Column:
    return filter_value.isNull() | (value == filter_value)
