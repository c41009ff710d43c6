"""Strict decimal number syntax and finiteness checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then digits with at most one point and at least one digit
# and an optional exponent; or NaN or Infinity. Nothing else, no white space.
NUMBER_PATTERN = "^[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)\\z"


def is_number(text: Column) -> Column:
    """True if the whole string is a number in the strict syntax above."""
    return text.rlike(NUMBER_PATTERN)


def to_double(text: Column) -> Column:
    """Nearest double of a number string (null if it is not one)."""
    return text.try_cast("double")


def is_finite(value: Column) -> Column:
    """True unless the value is NaN or infinite."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
