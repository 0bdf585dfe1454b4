"""Aggregate and arithmetic expressions with the null and rounding rules all reports share."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    rint,
    stddev_samp,
    try_divide,
    when,
)

from innledger.schemas import MONEY_TOTAL


def money_or_zero(amount: Column | str) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def money_sum(amount: Column | str) -> Column:
    """Return the exact decimal sum, or 0 if the input is empty or all null."""
    return money_or_zero(F.sum(amount))


def count_sum(count: Column | str) -> Column:
    """Return the sum of partial counts, or 0 if the input is empty or all null."""
    return coalesce(F.sum(count), lit(0))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide in double precision, returning 0 unless the denominator is positive."""
    return when(denominator > 0, safe_divide(numerator, denominator)).otherwise(0.0)


def mean(value: Column) -> Column:
    """Return the unrounded mean. ``avg`` would round a decimal mean to six places."""
    return safe_divide(F.sum(value), F.count(value))


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation: exactly 0 if constant, null for under two rows."""
    return stddev_samp(value) * (F.min(value) < F.max(value)).cast("int")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_half_even(value: Column, places: int) -> Column:
    """Scale by ``10**places``, round to the nearest integer with ties to even, and scale back.

    This differs from ``bround``, which rounds the decimal representation of the unscaled number.
    """
    return rint(value * 10**places) / 10**places


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the exact quotient of integers or decimals, truncated towards zero."""
    return call_function("div", numerator, denominator)


def null_as_false(condition: Column) -> Column:
    """Return ``condition`` with null replaced by false."""
    return coalesce(condition, lit(False))
