"""Root-mean-square distance between vectors, as JVM-side expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def rms_distance(a: Column, b: Column) -> Column:
    """``sqrt(sum((a_i - b_i)^2) / d)``; null when the lengths differ."""
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    total = F.aggregate(squares, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(a) == F.size(b), F.sqrt(total / F.size(a)))
