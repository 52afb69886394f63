"""Arithmetic on measures that may be null, NaN or infinite.

Spark orders NaN above infinity, so ``x > 0`` is true for NaN and ``x < inf`` excludes it.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, leaving infinities unchanged."""
    return F.nanvl(value, F.lit(None))


def is_finite(value: Column | str) -> Column:
    """Return whether the value is finite, or null for null input."""
    return F.abs(value) < math.inf


def is_positive(value: Column | str) -> Column:
    """Return whether the value is finite and positive, or null for null input."""
    value = _to_column(value)
    return (value > 0) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), _to_column(value))


def positive_or_null(value: Column | str) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), _to_column(value))


def simple_return(current: Column | str, previous: Column | str) -> Column:
    """Compute the simple return from the previous price to the current price."""
    return F.try_divide(current, previous) - 1


def relative_change(current: Column | str, previous: Column | str) -> Column:
    """Divide the change by ``|previous|``; null if that is zero or either input is not finite."""
    previous = finite_or_null(previous)
    return F.try_divide(finite_or_null(current) - previous, F.abs(previous))


def lower_middle(sorted_array: Column) -> Column:
    """Return the exact lower median of a sorted array (2 for 1, 2, 3, 4), or null if empty."""
    return F.get(sorted_array, F.shiftright(F.size(sorted_array) - 1, 1))


def percent_rank(rows_below: Column | str, row_count: Column | str) -> Column:
    """Return the fraction of other rows ranked strictly lower, or 0 for a single-row group."""
    return _to_column(rows_below) / F.greatest(_to_column(row_count) - 1, F.lit(1))


def ratio_to_median(value: Column | str, median: Column | str) -> Column:
    """Divide a value by its median; null if either is null or the median is zero."""
    return F.try_divide(value, median)


def mask_rank_without_rate(rank: Column, rate: Column) -> Column:
    """Return the rank, or null where the rate is null."""
    return F.when(rate.isNotNull(), rank)
