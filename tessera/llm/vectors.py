"""Vectors as integers, whose sums and squares are exact in any order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def as_integers(vector: Column, scale: float, offset: int = 0) -> Column:
    """Each entry times ``scale``, rounded down, plus ``offset``, as ``array<bigint>``.

    Null if the vector is null or an entry is null, not a number or infinite.
    An entry whose integer does not fit a long is an error.
    """
    entry = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(finite, F.transform(entry, lambda c: F.floor(c * F.lit(float(scale))) + F.lit(offset).cast("long")))


def rows_of(vectors: pa.Array, at_once: int = 4096) -> Iterator[np.ndarray]:
    """Matrices of a batch's vectors, one a row; all have the same length."""
    for start in range(0, len(vectors), at_once):
        some = vectors.slice(start, at_once)
        yield some.flatten().to_numpy(zero_copy_only=False).reshape(len(some), -1)
