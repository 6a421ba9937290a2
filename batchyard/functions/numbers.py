"""Exact integer arithmetic and range bucketing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchyard.functions.columns import array_literal


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Unlike ``/``, this does not cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding down."""
    return trunc_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding up."""
    return trunc_div(dividend, divisor) + (dividend % divisor > 0).cast("bigint")


def is_finite(number: Column) -> Column:
    """Return whether a double is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def bucketize(
    value: Column, boundaries: Sequence, equal_goes_up: bool = True
) -> Column:
    """Find a value's bucket index by binary search over ``boundaries``. Null input returns null.

    Bucket 0 is below the lowest boundary. A value equal to a boundary falls in the upper bucket,
    or in the lower bucket when ``equal_goes_up`` is false.
    """
    if not boundaries:
        return F.when(value.isNotNull(), 0)
    sorted_boundaries = array_literal(sorted(boundaries))
    steps = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        candidate = index + step
        boundary = F.try_element_at(sorted_boundaries, candidate)
        return F.when(
            boundary <= value if equal_goes_up else boundary < value, candidate
        ).otherwise(index)

    return F.when(value.isNotNull(), F.aggregate(F.lit(steps), F.lit(0), advance))
