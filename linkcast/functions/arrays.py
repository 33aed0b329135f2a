"""Aggregation and slicing helpers for array columns. Positions are 1-based."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    greatest,
    lit,
    nullif,
    size,
    sqrt,
    transform,
    try_divide,
    try_element_at,
    zip_with,
)


def between(array: Column | str, start: Column | int, end: Column | int) -> Column:
    """Return the slice from ``start`` to ``end`` inclusive; empty if the range has no elements."""
    return F.slice(array, start, greatest(lit(end) - start + 1, lit(0)))


def last_element(array: Column | str) -> Column:
    """Return the last element, or null for an empty array."""
    return try_element_at(array, lit(-1))


def array_sum(array: Column | str) -> Column:
    """Return the sum of the elements."""
    return aggregate(array, lit(0.0), lambda acc, value: acc + value)


def mean(array: Column | str) -> Column:
    """Return the mean of the elements, or null for an empty array."""
    return try_divide(array_sum(array), size(array))


def mean_square(array: Column | str) -> Column:
    """Return the mean of the squared elements, or null for an empty array."""
    sum_of_squares = aggregate(array, lit(0.0), lambda acc, value: acc + value * value)
    return try_divide(sum_of_squares, size(array))


def root_mean_square(array: Column | str) -> Column:
    """Return the square root of :func:`mean_square`."""
    return sqrt(mean_square(array))


def consecutive_differences(
    array: Column | str, start: Column | int, end: Column | int
) -> Column:
    """Return the first differences for positions ``start`` (at least 2) to ``end`` inclusive."""
    return zip_with(
        between(array, start, end),
        between(array, start - 1, end - 1),
        lambda value, previous: value - previous,
    )


def first_position_above(array: Column | str, threshold: Column) -> Column:
    """Return the position of the first element strictly above ``threshold``, or null if none."""
    position = array_position(transform(array, lambda value: value > threshold), True)
    return nullif(position, lit(0)).cast("int")
