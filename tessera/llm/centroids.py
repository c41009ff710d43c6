"""Cluster integer vectors around centroids that are found by the threshold algorithm.

Every dimension keeps its centroids sorted by value. From a vector's own value,
each list is walked outward, nearest first, and every centroid met for the first
time is compared exactly. One that no list has reached is at least as far away
in each dimension as the list's last step, so the search ends once the sum of
those squared steps exceeds the best distance. All sums are whole numbers:
results depend on neither partitions nor row order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import Stages
from tessera.llm.vectors import rows_of

#: Stands at both ends of every list, farther than any allowed value.
_FAR = 1 << 40


class SortedCentroids:
    """Centroids in one sorted list for each dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n, size = centroids.shape
        #: Squared distances of entries below this fit a long.
        self.limit = int((2**62 / size) ** 0.5) // 2
        order = np.argsort(centroids, axis=0, kind="stable")
        ends = np.full((1, size), 1)
        self.values = np.concatenate([-_FAR * ends, np.take_along_axis(centroids, order, 0), _FAR * ends]).T
        self.numbers = np.concatenate([n * ends, order, n * ends]).T.ravel()
        self.starts = np.arange(size) * (n + 2)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every row, the lower number if several are, and its squared distance."""
        if np.abs(points).max(initial=0) >= self.limit:
            raise ValueError(f"entries must lie below {self.limit} in size")
        n, size = len(self.centroids), points.shape[1]
        best = np.full(len(points), np.iinfo(np.int64).max)
        cluster = np.full(len(points), n)
        values = self.values.ravel()
        above = self.starts + np.stack([np.searchsorted(v[1:-1], x) for v, x in zip(self.values, points.T, strict=True)], 1) + 1
        below = above - 1
        met = np.zeros((len(points), n + 1), bool)
        rows = np.arange(len(points))
        while len(rows):
            x = points[rows]
            down, up = x - values[below], values[above] - x
            lower = down <= up
            step = np.where(lower, down, up)
            new = np.zeros((len(rows), n + 1), bool)
            new[np.arange(len(rows))[:, None], self.numbers[np.where(lower, below, above)]] = True
            new &= ~met[rows]
            for c in range(n):
                some = np.flatnonzero(new[:, c])
                gap = x[some] - self.centroids[c]
                distance = np.einsum("ij,ij->i", gap, gap)
                at = rows[some]
                better = (distance < best[at]) | (distance == best[at]) & (c < cluster[at])
                best[at[better]], cluster[at[better]] = distance[better], c
            met[rows] |= new
            # Steps are cut at the limit, so that their squares fit; such a sum exceeds every distance anyway.
            step = np.minimum(step, 2 * self.limit)
            go_on = (np.einsum("ij,ij->i", step, step) <= best[rows]) & ~met[rows, :n].all(axis=1)
            below, above = (below - lower)[go_on], (above + ~lower)[go_on]
            rows = rows[go_on]
        return cluster, best


def _move(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the means of their vectors, rounded down; those without vectors stay."""
    lists = SortedCentroids(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for x in rows_of(batch["x"]):
                cluster, _ = lists.nearest(x)
                order = np.argsort(cluster, kind="stable")
                some, first = np.unique(cluster[order], return_index=True)
                sums[some] += np.add.reduceat(x[order], first)
                counts += np.bincount(cluster, minlength=len(counts))
            columns = [np.arange(len(counts)), counts]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(list(sums))], ["cluster", "n", "sums"])

    parts = points.select("x").mapInArrow(add_up, "cluster bigint, n bigint, sums array<bigint>").filter("n > 0")
    sums = (F.sum(F.get("sums", F.lit(i)).cast("decimal(20,0)")) for i in range(centroids.shape[1]))
    moved = centroids.copy()
    for cluster, n, *total in parts.groupBy("cluster").agg(F.sum("n"), *sums).collect():
        moved[cluster] = [int(s) // n for s in total]
    return moved


def cluster_vectors(
    points: DataFrame, k: int = 40, rounds: int = 5, seed: str = "2", id_col: str = "vec_id", vector_col: str = "vector"
) -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid)`` for every integer vector.

    ``vector_col`` is ``array<bigint>``. Centroids start as the ``k`` vectors with
    the smallest SHA-256 of ``seed:id``, in that order. Each round assigns every
    vector to its nearest centroid by squared Euclidean distance, ties to the
    lower number, and moves the centroids to the means, rounded down; one
    without vectors stays. Then vectors are assigned once more. ``inertia``
    is the sum of all distances. With fewer than ``k`` vectors, each is a centroid.

    Null vectors are left out, and so are those of another length than most
    have. Repeated rows and ids count each time. Other columns are neither read
    nor returned. An empty table gives no rows.
    """
    spark = points.sparkSession
    stages = Stages(spark, "cluster_vectors")
    points = stages.store(points.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).filter(F.size("x") > 0), "points")
    size = points.agg(F.mode(F.size("x"), True)).first()[0] or 0
    points = points.filter(F.size("x") == size)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.select(digest.alias("digest"), "x").orderBy("digest", "x").limit(k).collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(len(first), size)
    for _ in range(rounds if first else 0):
        centroids = _move(points, centroids)
    lists = SortedCentroids(centroids) if first else None

    @F.arrow_udf("struct<cluster:int,distance:bigint>")
    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [lists.nearest(x) for x in rows_of(batch)]
            cluster, distance = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found, strict=True) if found else ((), ())))
            yield pa.StructArray.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(distance)], ["cluster", "distance"])

    assigned = stages.store(points.select("id", assign("x").alias("a")).select("id", "a.*"), "assigned")
    inertia = {r["cluster"]: int(r["d"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("d")).collect()}
    rows = [(c, d, sum(inertia.values()), centroids[c].tolist()) for c, d in inertia.items()]
    found = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(found), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
