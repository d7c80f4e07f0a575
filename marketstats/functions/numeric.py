"""Exact rounded means.

A mean of two-decimal values often lands exactly on a rounding tie (x.xx5). Summing doubles
decides such ties by summation order, so the same query could give two answers on two
partitionings. These helpers scale the inputs to integers, sum them exactly as longs and
round the integer quotient half away from zero, which gives one answer everywhere.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_units(value: str | Column, decimals: int) -> Column:
    """``value`` times 10**decimals as an exact long (inputs carry at most ``decimals`` places)."""
    return F.round(_col(value) * float(10**decimals)).cast("long")


def rounded_quotient(numer: Column, denom: Column) -> Column:
    """numer / denom rounded half away from zero to a long, for long numer and positive denom."""
    q = F.call_function("div", F.abs(numer) * 2 + denom, denom * 2)
    return F.when(numer < 0, -q).otherwise(q)


def _ratio(input_decimals: int, decimals: int) -> tuple[int, int]:
    """Factors (a, b) with mean_rounded = round(a * sum / (b * count)) / 10**decimals."""
    a, b = 10**decimals, 10**input_decimals
    g = gcd(a, b)
    return a // g, b // g


def _rounded_mean(total: Column, count: Column, input_decimals: int, decimals: int) -> Column:
    a, b = _ratio(input_decimals, decimals)
    numer = total * a if a != 1 else total
    denom = count * b if b != 1 else count
    return F.when(count > 0, rounded_quotient(numer, denom) / float(10**decimals))


def exact_mean(value: str | Column, decimals: int = 2, input_decimals: int = 2) -> Column:
    """Aggregate: mean of the non-null values, exact, rounded half away from zero.

    ``input_decimals`` bounds the decimal places of the inputs (two for rounded returns).
    Null when every value is null.
    """
    units = scaled_units(value, input_decimals)
    return _rounded_mean(F.sum(units), F.count(units), input_decimals, decimals)


def exact_rolling_mean(
    value: str | Column, frame: WindowSpec, decimals: int = 2, input_decimals: int = 6
) -> Column:
    """Window: exact mean of the non-null values in ``frame``, rounded half away from zero."""
    units = scaled_units(value, input_decimals)
    return _rounded_mean(
        F.sum(units).over(frame), F.count(units).over(frame), input_decimals, decimals
    )


def _stddev_from_sums(n: Column, s1: Column, s2: Column, input_decimals: int) -> Column:
    """sqrt((n * s2 - s1^2) / (n (n - 1))) / 10**input_decimals, the numerator exact."""
    wide = "decimal(38,0)"
    numer = n.cast(wide) * s2.cast(wide) - s1.cast(wide) * s1.cast(wide)
    var_units = numer.cast("double") / (n * (n - 1)).cast("double")
    return F.when(n >= 2, F.sqrt(var_units) / float(10**input_decimals))


def _square(units: Column) -> Column:
    wide = units.cast("decimal(19,0)")
    return wide * wide


def exact_stddev(value: str | Column, input_decimals: int = 2) -> Column:
    """Aggregate: sample standard deviation of the non-null values, from exact integer sums.

    The values carry at most ``input_decimals`` places (two for rounded returns), so the sums
    of their scaled values and squares are exact integers, squares as 38-digit decimals, and
    the result does not depend on partitioning or summation order. Null with fewer than two
    values.
    """
    units = scaled_units(value, input_decimals)
    return _stddev_from_sums(F.count(units), F.sum(units), F.sum(_square(units)), input_decimals)


def exact_rolling_stddev(value: str | Column, frame: WindowSpec, input_decimals: int = 2) -> Column:
    """Window: ``exact_stddev`` over ``frame``."""
    units = scaled_units(value, input_decimals)
    return _stddev_from_sums(
        F.count(units).over(frame), F.sum(units).over(frame), F.sum(_square(units)).over(frame), input_decimals
    )
