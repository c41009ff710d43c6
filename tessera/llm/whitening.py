"""Whiten vectors by principal components from an exact covariance.

Variances alone give every covariance: for two dimensions a and b,
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. So the tasks add up squared
centred values of every dimension and of every sum of two dimensions, in whole
numbers, and the driver assembles the matrix from the totals without rounding.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import Stages
from tessera.llm.vectors import rows_of

_TOTAL = pa.decimal128(38, 0)


def _squares(x: np.ndarray) -> list[int]:
    """Sums over the rows of each column's squares, exact."""
    largest = int(np.abs(x).max(initial=0))
    if largest * largest * len(x) < 2**63:
        return np.einsum("ij,ij->j", x, x).tolist()
    return [sum(v * v for v in column) for column in x.T.tolist()]


def _pairs(size: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(size) for b in range(a, size)]


def _covariance(points: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance of all dimensions over ``points(x)``, each entry the double next to its exact value."""
    center = np.array([s // n for s in sums])

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0] * (len(sums) * (len(sums) + 1) // 2)
        for batch in batches:
            for x in rows_of(batch["x"]):
                x = np.asfortranarray(x - center)
                found = []
                for a in range(len(sums)):
                    found += _squares(x[:, a : a + 1]) + _squares(x[:, a + 1 :] + x[:, a : a + 1])
                totals = [t + f for t, f in zip(totals, found, strict=True)]
        column = pa.array([Decimal(t) for t in totals], _TOTAL)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), column], ["pair", "total"])

    parts = points.select("x").mapInArrow(squares, "pair bigint, total decimal(38,0)")
    totals = {r["pair"]: int(r["total"]) for r in parts.groupBy("pair").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}
    # Values were centred at whole numbers; what is left of each sum corrects the squares exactly.
    rest = [s - n * int(c) for s, c in zip(sums, center, strict=True)]
    pairs = _pairs(len(sums))
    square = {p: n * totals[i] - (rest[p[0]] + (p[1] != p[0]) * rest[p[1]]) ** 2 for i, p in enumerate(pairs)}
    out = np.empty((len(sums), len(sums)))
    for a, b in pairs:
        twice = square[a, b] - square[a, a] - square[b, b] if a != b else 2 * square[a, a]
        out[a, b] = out[b, a] = twice / (2 * n * n)
    return out


def whiten(points: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Principal components of integer vectors, scaled to unit variance.

    ``vector_col`` is ``array<bigint>``. Returns ``(id, component, n, deviation,
    whitened, explained, identity_error)`` for every vector and component, from
    the one of the largest variance (1) to at most ``components``:

    * ``n``: the number of vectors; ``deviation``: the sum over all dimensions of
      ``(n * x - sum of x) ** 2``, as ``decimal(38,0)``
    * ``whitened``: the centred vector along the component, over its standard
      deviation; null if all vectors are alike along it
    * ``explained``: the component's share of the variance; null if there is none
    * ``identity_error``: how far the covariance of ``whitened`` is from the
      identity matrix, in its worst entry

    Null vectors are left out, and so are those of another length than most
    have. Repeated rows count each time. Other columns are neither read nor
    returned. An empty table gives no rows.
    """
    stages = Stages(points.sparkSession, "whiten")
    x = F.col("x")
    points = stages.store(points.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).filter(F.size("x") > 0), "points")
    size = points.agg(F.mode(F.size("x"), True)).first()[0] or 0
    points = points.filter(F.size("x") == size)
    totals = points.agg(F.count("*"), *(F.sum(F.get(x, i).cast("decimal(20,0)")) for i in range(size))).first()
    n, sums = totals[0], [int(s) for s in totals[1:] if s is not None]
    variance, directions = np.linalg.eigh(_covariance(points, n, sums)) if n else (np.zeros(0), np.zeros((0, 0)))
    order = np.argsort(-variance, kind="stable")[:components]
    trace, variance, directions = float(variance.sum()), variance[order], directions[:, order]
    # Below this, a variance is what rounding left of zero.
    flat = variance <= trace * 1e-14
    scaled = directions / np.sqrt(np.where(flat, np.nan, variance))
    center = np.array([s // n for s in sums])
    rest = np.array([s % n for s in sums])

    @F.arrow_udf("struct<deviation:decimal(38,0),whitened:array<double>>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            deviation, whitened = [pa.array([], _TOTAL)], [np.zeros(0)]
            for x in rows_of(batch):
                x = x - center
                if (n * (int(np.abs(x).max()) + 1)) ** 2 * size < 2**63:
                    far = n * x - rest
                    deviation.append(pa.array(np.einsum("ij,ij->i", far, far)).cast(_TOTAL))
                else:
                    far = [sum((n * v - r) ** 2 for v, r in zip(row, rest.tolist(), strict=True)) for row in x.tolist()]
                    deviation.append(pa.array([Decimal(f) for f in far], _TOTAL))
                whitened.append(((x - rest / n) @ scaled).ravel())
            values = pa.array(np.concatenate(whitened), from_pandas=True)
            ends = pa.array((np.arange(len(batch) + 1) * len(order)).astype(np.int32))
            columns = [pa.concat_arrays(deviation), pa.ListArray.from_arrays(ends, values)]
            yield pa.StructArray.from_arrays(columns, ["deviation", "whitened"])

    found = stages.store(points.select("id", project("x").alias("p")).select("id", "p.*"), "whitened")
    pairs = [(a, b) for a, b in _pairs(len(order)) if not flat[a] and not flat[b]]
    entry = [F.covar_pop(F.get("whitened", F.lit(a)), F.get("whitened", F.lit(b))) for a, b in pairs]
    errors = [abs(v - (a == b)) for v, (a, b) in zip(found.agg(*entry).first(), pairs, strict=True)] if pairs else []
    share = F.array(*(F.lit(float(v) / trace if trace else None).cast("double") for v in variance)).cast("array<double>")
    return found.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(share, F.col("at")).alias("explained"), F.lit(max(errors, default=None)).cast("double").alias("identity_error"),
    )
