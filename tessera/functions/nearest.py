"""Sums over the points nearest to each center, with NumPy over columns of a batch.

Distances are those of ``functions.vectors.rms_distance``: the same sums in the
same order, so the same center is nearest and equal distances stay equal.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Ship this module's functions to Python workers by value, so executors need
# only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _columns(vectors: pa.Array, dim: int) -> np.ndarray:
    """The vectors of ``dim`` numbers, none missing, one column a row."""
    whole = vectors.filter(pc.fill_null(pc.equal(pc.list_value_length(vectors), dim), False))
    values = whole.flatten()
    rows = values.to_numpy(zero_copy_only=False).reshape(-1, dim)
    if values.null_count:
        rows = rows[values.is_valid().to_numpy(zero_copy_only=False).reshape(-1, dim).all(axis=1)]
    return np.ascontiguousarray(rows.T)


def nearest_centers(columns: np.ndarray, centers: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
    """Each point's distance to the nearest center and that center's place in the list; ties to the first."""
    dim, n = columns.shape
    best, at = np.full(n, np.nan), np.zeros(n, np.int64)
    total, part = np.empty(n), np.empty(n)
    for i, center in enumerate(centers):
        total.fill(0.0)
        for column, value in zip(columns, center, strict=True):
            np.subtract(column, value, out=part)
            np.multiply(part, part, out=part)
            np.add(total, part, out=total)
        np.divide(total, dim, out=total)
        np.sqrt(total, out=total)
        # As in Spark's order, any number comes before NaN.
        closer = (total < best) | (np.isnan(best) & ~np.isnan(total))
        np.copyto(best, total, where=closer)
        at[closer] = i
    return best, at


def sum_clusters(runs: dict[int, list[tuple[int, list[float]]]], dim: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that turns a task's points into ``(run, cid, n, sse, s0, s1, ...)``, one row for each cluster that has any.

    Each run assigns all points to its own centers, given by ascending ``cid``.
    ``sse`` sums squared distances, the last columns the points' coordinates.
    """
    comparable = {run: [(cid, vec) for cid, vec in centers if len(vec) == dim] for run, centers in runs.items()}

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {run: np.zeros((dim + 2, len(centers))) for run, centers in comparable.items()}
        for batch in batches:
            columns = _columns(batch.column(0), dim)
            for run, centers in comparable.items():
                if centers and columns.shape[1]:
                    with np.errstate(over="ignore", invalid="ignore"):
                        distance, at = nearest_centers(columns, [vec for _, vec in centers])
                        for row, x in zip(sums[run], (None, distance * distance, *columns), strict=True):
                            row += np.bincount(at, x, len(centers))
        found = [(run, cid, *column) for run, centers in comparable.items() for (cid, _), column in zip(centers, sums[run].T, strict=True) if column[0]]
        names = ["run", "cid", "n", "sse", *(f"s{i}" for i in range(dim))]
        types = [pa.int32(), pa.int32(), pa.int64(), *[pa.float64()] * (dim + 1)]
        columns = list(zip(*found, strict=True)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(np.array(x), t) if len(x) else pa.array([], t) for x, t in zip(columns, types, strict=True)], names)

    return sum_up
