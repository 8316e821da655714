"""Column helpers for medians, sorting, and arithmetic on counts that could overflow 64 bits."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def wide_product(left: Column, right: Column) -> Column:
    """Multiply two 64-bit integers exactly, so sums of the product are independent of row order."""
    return left.cast("decimal(19,0)") * right.cast("decimal(19,0)")


def binomial_coefficient(count: Column, size: int) -> Column:
    """Return ``count`` choose ``size`` as an exact decimal."""
    result = count.cast("decimal(38,0)")
    for i in range(1, size):
        result = (result * (count - i) / (i + 1)).cast("decimal(38,0)")
    return result


def square(value: Column) -> Column:
    """Square a count as a double. The result is exact up to 2^53."""
    return value.cast("double") * value


def normalize_second_moment(moment: Column, length: Column) -> Column:
    """Divide a second moment by the squared stream length. Returns null for an empty stream."""
    return F.try_divide(moment.cast("double"), square(length))


def total(value: str | Column) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two if its length is even."""
    size = F.size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return (lower.cast("double") + upper) / 2


def sort_three(columns: Sequence[str], aliases: Sequence[str]) -> list[Column]:
    """Sort three columns in ascending order and alias them, without building an array per row."""
    x, y, z = columns
    middle = F.greatest(F.least(x, y), F.least(F.greatest(x, y), z))
    ordered = (F.least(x, y, z), middle, F.greatest(x, y, z))
    return [column.alias(alias) for column, alias in zip(ordered, aliases, strict=True)]
