"""Seeded k-means with root-mean-square distance and held-back small moves.

Each round scans the points once: the current centers (k rows of d values)
go to every task, which sums up its points by cluster. Points are neither
joined nor shuffled; only those sums are, and k rows come back. A center moves only if its cluster mean lies
more than ``tol`` away (strictly); small moves are held back, empty clusters
keep their center. Rounds can be saved to a state folder and resumed.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.nearest import sum_clusters
from tessera.functions.vectors import rms_distance
from tessera.sources import files

CENTERS_SCHEMA = T.StructType(
    [T.StructField("cid", T.IntegerType()), T.StructField("features", T.ArrayType(T.DoubleType()))]
)

Centers = list[tuple[int, list[float]]]


def collect_centers(centers: DataFrame) -> Centers:
    """``(cid, features)`` rows of a centers DataFrame, by cid."""
    rows = centers.select("cid", "features").collect()
    return sorted((int(r["cid"]), [float(x) for x in r["features"]]) for r in rows)


def centers_frame(spark: SparkSession, centers: Centers) -> DataFrame:
    """A small ``(cid, features)`` DataFrame of driver-side centers."""
    return spark.createDataFrame([(c, f) for c, f in centers], CENTERS_SCHEMA)


def _centers_literal(centers: Centers) -> Column:
    """All centers as one constant: parsed once when the query is planned, whatever their number."""
    rows = json.dumps([{"cid": cid, "f": [float(x) for x in vec]} for cid, vec in centers])
    return F.from_json(F.lit(rows), "array<struct<cid:int,f:array<double>>>")


def nearest(features: Column, centers: Centers) -> Column:
    """struct(distance, cid) of the nearest center; ties to the lowest cid.

    Null distances (unequal lengths) never win; null if none is comparable.
    """
    if not centers:
        raise ValueError("no centers")
    distances = F.transform(
        _centers_literal(centers), lambda c: F.struct(rms_distance(features, c["f"]).alias("distance"), c["cid"].alias("cid"))
    )
    return F.array_min(F.filter(distances, lambda s: s["distance"].isNotNull()))


def center_distances(points: DataFrame, centers: Centers) -> DataFrame:
    """``(rec_key, cid, distance)`` for every point and center (narrow; k rows per point)."""
    pairs = F.transform(
        _centers_literal(centers),
        lambda c: F.struct(c["cid"].alias("cid"), rms_distance(F.col("features"), c["f"]).alias("distance")),
    )
    return points.select("rec_key", F.inline(pairs))


def assign_nearest(points: DataFrame, centers: Centers, keep: list[str] | None = None) -> DataFrame:
    """``(rec_key, cid, distance)`` of each point's nearest center (narrow).

    The nearest center leaves a generator, below which filters on it are not
    pushed: distances are computed once.
    """
    best = F.inline(F.array(nearest(F.col("features"), centers))).alias("distance", "cid")
    return points.select("rec_key", *(keep or []), best).select("rec_key", *(keep or []), "cid", "distance")


def cluster_means(assigned: DataFrame, dim: int) -> DataFrame:
    """``(cid, features, n_points)``: element-wise mean per cluster.

    One partial aggregate, so a cluster holding most points is summed
    map-side and only k rows per partition are shuffled.
    """
    sums = [F.avg(F.get(F.col("features"), i)).alias(f"_m{i}") for i in range(dim)]
    return (
        assigned.where(F.col("cid").isNotNull())
        .groupBy("cid")
        .agg(F.count(F.lit(1)).alias("n_points"), *sums)
        .select("cid", F.array(*[F.col(f"_m{i}") for i in range(dim)]).alias("features"), "n_points")
    )


def center_shifts(means: DataFrame, centers: DataFrame) -> DataFrame:
    """``(cid, old_features, new_features, shift)`` for each cluster with points."""
    old = centers.select("cid", F.col("features").alias("old_features"))
    return means.select("cid", F.col("features").alias("new_features")).join(old, "cid").select(
        "cid", "old_features", "new_features", rms_distance(F.col("new_features"), F.col("old_features")).alias("shift")
    )


def moved_centers(shifts: DataFrame, tol: float) -> DataFrame:
    """Centers whose shift is strictly above ``tol``: ``(cid, features, shift)``."""
    return shifts.where(F.col("shift") > F.lit(tol)).select("cid", F.col("new_features").alias("features"), "shift")


def count_moved(moved: DataFrame) -> DataFrame:
    """One row, ``n_moved``; an aggregate, so a retried task is not counted twice."""
    return moved.agg(F.count(F.lit(1)).alias("n_moved"))


def kmeans_step(points: DataFrame, centers: Centers, tol: float) -> DataFrame:
    """One round: ``(cid, features, moved, n_points)`` for every center."""
    spark = points.sparkSession
    dim = len(centers[0][1])
    means = cluster_means(assign_nearest(points, centers, keep=["features"]), dim)
    old = centers_frame(spark, centers)
    shift = rms_distance(F.col("m.features"), F.col("c.features"))
    moved = F.coalesce(shift > F.lit(tol), F.lit(False))
    return (
        old.alias("c")
        .join(means.alias("m"), "cid", "left")
        .select(
            "cid",
            F.when(moved, F.col("m.features")).otherwise(F.col("c.features")).alias("features"),
            moved.alias("moved"),
            F.coalesce(F.col("m.n_points"), F.lit(0)).cast("long").alias("n_points"),
        )
    )


def _rms(a: list[float], b: list[float]) -> float | None:
    """The same sum order and rounding as ``rms_distance``."""
    if len(a) != len(b):
        return None
    total = 0.0
    for x, y in zip(a, b):
        total = total + (x - y) * (x - y)
    return math.sqrt(total / len(a))


def _round(points: DataFrame, centers: Centers, tol: float):
    """One round as ``kmeans_step`` computes it, with the k-row move rule on the driver.

    Returns the per-center rows and the round's cost: the sum of squared
    distances of the points to the centers they were assigned to.
    """
    clusters = _shared_round(points, {0: centers})[0]
    means = {cid: (mean, n) for cid, mean, n, _ in clusters}
    cost = float(sum(sse for *_, sse in clusters))
    out = []
    for cid, old in centers:
        new, n = means.get(cid, (None, 0))
        shift = _rms(new, old) if new is not None else None
        moved = shift is not None and shift > tol
        out.append((cid, new if moved else old, moved, n))
    return out, cost


@dataclass
class KMeansRun:
    centers: Centers
    n_points: dict[int, int]
    rounds: int
    converged: bool
    history: list[tuple[int, int]] = field(default_factory=list)
    costs: list[float] = field(default_factory=list)

    def result(self, spark: SparkSession) -> DataFrame:
        rows = [(cid, vec, int(self.n_points.get(cid, 0)), self.rounds, self.converged) for cid, vec in self.centers]
        return spark.createDataFrame(
            rows, "cid int, features array<double>, n_points bigint, rounds int, converged boolean"
        )

    def history_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.history, "round int, n_moved bigint")

    def cost_frame(self, spark: SparkSession) -> DataFrame:
        """``(round, n_moved, sse)``; ``sse`` is measured at the round's assignment."""
        rows = [(r, n, c) for (r, n), c in zip(self.history, self.costs)]
        return spark.createDataFrame(rows, "round int, n_moved bigint, sse double")


_STATE_SCHEMA = "round int, cid int, features array<double>, moved boolean, n_points bigint, sse double"


def _round_path(state_dir: str, round_no: int) -> str:
    return f"{state_dir.rstrip('/')}/round-{round_no:06d}"


def _load_state(spark: SparkSession, state_dir: str):
    """Rows of every finished round, or None if nothing was saved."""
    finished = []
    round_no = 1
    while files.is_committed(spark, _round_path(state_dir, round_no)):
        finished.append(_round_path(state_dir, round_no))
        round_no += 1
    if not finished:
        return None
    return spark.read.schema(_STATE_SCHEMA).parquet(*finished).collect()


def _check_state(points: DataFrame, centers: Centers, tol: float, state_dir: str) -> None:
    """Note which run the state folder belongs to; refuse the state of another."""
    spark = points.sparkSession
    rows = points.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("rec_key", "features")).alias("mark")).first()
    run = json.dumps([tol, sorted(centers), rows["n"], rows["mark"]])
    path = f"{state_dir.rstrip('/')}/run"
    if not files.is_committed(spark, path):
        files.write_text_lines(spark.createDataFrame([(run,)], "value string").coalesce(1), path)
    elif spark.read.text(path).first()["value"] != run:
        raise ValueError(f"{state_dir} holds the rounds of another run: its points, centers or tol differ")


def kmeans(points: DataFrame, centers: Centers, tol: float = 0.1, max_rounds: int = 100,
           state_dir: str | None = None, round_budget: int | None = None) -> KMeansRun:
    """Cluster ``(rec_key, features)`` points from ``centers``.

    Stops after the first round in which no center moves, or after
    ``max_rounds``. With ``state_dir`` every finished round is saved (a
    round's write commits or leaves nothing usable) and a later call resumes
    after the last saved round; other points, centers or ``tol`` are an error. ``round_budget`` caps the rounds run by this
    call, so a long run can be split over several calls.
    """
    if not centers:
        raise ValueError("k must be at least 1")
    spark = points.sparkSession
    current = sorted(centers)
    history: list[tuple[int, int]] = []
    costs: list[float] = []
    counts: dict[int, int] = {}
    round_no = 0
    converged = False
    if state_dir:
        _check_state(points, current, tol, state_dir)
        saved = _load_state(spark, state_dir)
        if saved:
            by_round: dict[int, list] = {}
            for r in saved:
                by_round.setdefault(int(r["round"]), []).append(r)
            for rn in sorted(by_round):
                history.append((rn, sum(1 for r in by_round[rn] if r["moved"])))
                costs.append(float(by_round[rn][0]["sse"]))
            round_no = max(by_round)
            last = by_round[round_no]
            current = sorted((int(r["cid"]), list(r["features"])) for r in last)
            counts = {int(r["cid"]): int(r["n_points"]) for r in last}
            converged = history[-1][1] == 0
    cached = points.select("rec_key", "features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ran = 0
        while not converged and round_no < max_rounds and (round_budget is None or ran < round_budget):
            rows, cost = _round(cached, current, tol)
            costs.append(cost)
            round_no += 1
            ran += 1
            current = [(cid, vec) for cid, vec, _, _ in rows]
            counts = {cid: n for cid, _, _, n in rows}
            n_moved = sum(1 for _, _, moved, _ in rows if moved)
            history.append((round_no, n_moved))
            if state_dir:
                state = [(round_no, cid, vec, moved, n, cost) for cid, vec, moved, n in rows]
                spark.createDataFrame(state, _STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
                    _round_path(state_dir, round_no)
                )
            converged = n_moved == 0
        if not converged and round_no > 0:
            # The last round moved centers, so its counts belong to the old ones.
            final = assign_nearest(cached, current).groupBy("cid").count().collect()
            counts = {int(r["cid"]): int(r["count"]) for r in final if r["cid"] is not None}
    finally:
        cached.unpersist()
    return KMeansRun(current, counts, round_no, converged, history, costs)


def _shared_round(points: DataFrame, runs: dict[int, Centers]) -> dict[int, list[tuple[int, list[float], int, float]]]:
    """``(cid, mean, n_points, sse)`` of each run's non-empty clusters, from one scan of the points.

    Every run assigns each point to the nearest of its own centers. A task sums
    up its points, so one row for each center of each run leaves it.
    """
    dim = len(next(iter(runs.values()))[0][1])
    names = [f"s{i}" for i in range(dim)]
    schema = "run int, cid int, n bigint, sse double, " + ", ".join(f"{name} double" for name in names)
    parts = points.select("features").mapInArrow(sum_clusters(runs, dim), schema)
    found: dict[int, list[tuple[int, list[float], int, float]]] = {run: [] for run in runs}
    for run, cid, n, sse, *total in parts.groupBy("run", "cid").agg(*(F.sum(x) for x in ("n", "sse", *names))).collect():
        found[run].append((cid, [x / n for x in total], n, sse))
    return found


def kmeans_many(points: DataFrame, starts: dict[int, Centers], tol: float = 0.1, max_rounds: int = 100) -> dict[int, KMeansRun]:
    """Several clusterings of the same points at once; each gives what ``kmeans`` would give it.

    All runs that are still moving share one scan a round. ``costs`` ends with
    the cost of the final centers, and ``n_points`` has every center.
    """
    if not all(starts.values()):
        raise ValueError("k must be at least 1")
    done = {run: KMeansRun(sorted(centers), {}, 0, False) for run, centers in starts.items()}
    cached = points.select("features").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One scan more than there are rounds: it counts the points of runs that never settled.
        for round_no in range(1, max_rounds + 2):
            moving = {run: state.centers for run, state in done.items() if not state.converged}
            if not moving:
                break
            for run, clusters in _shared_round(cached, moving).items():
                state = done[run]
                means = {cid: mean for cid, mean, _, _ in clusters}
                state.n_points = {cid: 0 for cid, _ in state.centers} | {cid: n for cid, _, n, _ in clusters}
                state.costs.append(float(sum(cost for *_, cost in clusters)))
                if round_no > max_rounds:
                    continue
                shifts = {cid: _rms(means[cid], old) for cid, old in state.centers if cid in means}
                moved = {cid for cid, shift in shifts.items() if shift is not None and shift > tol}
                state.centers = [(cid, means[cid] if cid in moved else old) for cid, old in state.centers]
                state.rounds, state.converged = round_no, not moved
                state.history.append((round_no, len(moved)))
    finally:
        cached.unpersist()
    return done


def init_centers(points: DataFrame, k: int, seed: int = 100) -> DataFrame:
    """``(cid, rec_key, features)``: the ``k`` points with the smallest MD5 of ``seed:rec_key``.

    A distributed top-k on a digest of the key, so the choice depends on
    neither partitioning nor row order.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("rec_key").cast("string")))
    chosen = points.select("rec_key", "features", digest.alias("_d")).orderBy("_d", "rec_key").limit(k)
    cid = (F.row_number().over(Window.orderBy("_d", "rec_key")) - 1).cast("int")
    return chosen.select(cid.alias("cid"), "rec_key", "features")


def cluster_quality(assigned: DataFrame, cids: list[int]) -> DataFrame:
    """``(cid, n_points, sse, max_distance)`` for every center, empty ones included."""
    spark = assigned.sparkSession
    stats = assigned.groupBy("cid").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum(F.col("distance") * F.col("distance")).alias("sse"),
        F.max("distance").alias("max_distance"),
    )
    all_cids = spark.createDataFrame([(c,) for c in cids], "cid int")
    return all_cids.join(stats, "cid", "left").select(
        "cid",
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
        F.coalesce("sse", F.lit(0.0)).alias("sse"),
        "max_distance",
    )
