"""Exact products of single-precision probabilities.

A sentence's probability is the product of its words' float32 factors. The
product underflows every Spark numeric type for long sentences, so it is
computed exactly with Python integers: each factor is ``m * 2**e`` with an
integer ``m``, the mantissas are multiplied by a balanced product tree and the
result ``P * 2**E`` is written in plain decimal as ``P * 5**-E / 10**-E``.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need
# only numpy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOG10_2 = math.log10(2.0)


def _mantissa_product(factors) -> tuple[int, int]:
    """Return ``(P, E)`` with ``prod(factors) == P * 2**E`` and ``P`` odd (or 0)."""
    values = np.asarray(factors, dtype=np.float64)
    if values.size == 0:
        return 1, 0
    if np.any(values == 0.0):
        return 0, 0
    mant, expo = np.frexp(values)
    ints = [int(v) for v in (mant * 2.0**53).astype(np.int64)]
    exponent = int(expo.astype(np.int64).sum()) - 53 * len(ints)
    while len(ints) > 1:
        paired = [ints[i] * ints[i + 1] for i in range(0, len(ints) - 1, 2)]
        if len(ints) % 2:
            paired.append(ints[-1])
        ints = paired
    product = ints[0]
    shift = (product & -product).bit_length() - 1
    return product >> shift, exponent + shift


def plain_decimal(product: int, exponent: int) -> str:
    """``product * 2**exponent`` in plain decimal, no exponent or trailing zeros."""
    if product == 0:
        return "0"
    if exponent >= 0:
        return str(product << exponent)
    places = -exponent
    if sys.get_int_max_str_digits() != 0:
        sys.set_int_max_str_digits(0)
    digits = str(product * 5**places)
    if len(digits) <= places:
        digits = "0" * (places - len(digits) + 1) + digits
    whole, frac = digits[:-places], digits[-places:].rstrip("0")
    return whole + ("." + frac if frac else "")


def exact_product(factors) -> str:
    """Exact product of the given doubles as a plain decimal string."""
    return plain_decimal(*_mantissa_product(factors))


def log10_product(factors) -> float:
    """log10 of the exact product, finite however small the product is."""
    product, exponent = _mantissa_product(factors)
    if product == 0:
        return float("-inf")
    return math.log10(product) + exponent * _LOG10_2


@F.pandas_udf(T.StringType())
def _exact_product_udf(factors: pd.Series) -> pd.Series:
    return factors.map(lambda f: None if f is None else exact_product(f))


@F.pandas_udf(T.DoubleType())
def _log10_product_udf(factors: pd.Series) -> pd.Series:
    return factors.map(lambda f: None if f is None else log10_product(f)).astype("float64")


def exact_product_col(factors: Column) -> Column:
    """Column of ``exact_product`` over an ``array<double>`` column."""
    return _exact_product_udf(factors)


def log10_product_col(factors: Column) -> Column:
    """Column of ``log10_product`` over an ``array<double>`` column."""
    return _log10_product_udf(factors)
